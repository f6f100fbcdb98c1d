"""Tests for validation rules and outlier filters, using hand-computed cases."""

import math

import pytest

from candlemill.operators import cleaning
from candlemill.operators.clipping import clip_volumes
from candlemill.sources.tables import read_table
from tests.awkward_market import write_tables
from tests.builders import (
    MONDAY,
    make_bar,
    make_valid_bars_df,
    column,
    make_market,
    make_series,
    table,
)


def test_only_low_prices_far_from_maximum_are_outliers(spark):
    baseline = [100] * 29
    closes = {
        "crash": [*baseline, 1],
        "spike": [*baseline, 1000],
        "dip": [*baseline, 96],
        None: [*baseline, 1],
    }
    bars = make_valid_bars_df(
        spark, make_market(closes | {"single": [5], "flat": [0.1] * 40})
    )
    dropped_df = bars.subtract(cleaning.drop_low_outliers(bars))
    assert {(row.symbol, row.close) for row in dropped_df.collect()} == {
        ("crash", 1),
        (None, 1),
    }


def test_variance_overflow_does_not_drop_rows(spark):
    values = [100, 1e200, 101, 1.7e308, 1.7e308, 99]
    bars = make_valid_bars_df(spark, make_series(values, volumes=values))
    assert cleaning.filter_volume_inliers(
        cleaning.drop_low_outliers(bars)
    ).count() == len(values)


def test_validation_report_includes_lower_and_upper_bounds(spark):
    bars = make_valid_bars_df(
        spark, make_market({"crash": [100] * 29 + [1], "spike": [100] * 29 + [1000]})
    )
    crash, spike = cleaning.price_validation_report(bars).orderBy("symbol").collect()
    assert (crash.lower_bound, crash.upper_bound) == pytest.approx(
        (6.3258, 187.0742), abs=1e-4
    )
    assert (crash.dropped_count, crash.above_count, crash.clean_min) == (1, 0, 100)
    assert spike.lower_bound == pytest.approx(-691.5838, abs=1e-4)
    assert (spike.dropped_count, spike.above_count, spike.clean_max) == (0, 1, 1000)


def test_volume_bounds_are_clamped_at_zero(spark):
    bars = make_valid_bars_df(spark, make_series([1] * 20, volumes=[10] * 19 + [1000]))
    inliers = cleaning.filter_volume_inliers(bars).collect()
    assert [row.volume for row in inliers] == [10] * 19
    bounds = inliers[0].lower_bound, inliers[0].upper_bound
    assert bounds == pytest.approx((0, 723.6122), abs=1e-4)


def test_single_bar_is_inlier_with_null_bounds(spark):
    (row,) = cleaning.filter_volume_inliers(
        make_valid_bars_df(spark, make_series([1]))
    ).collect()
    assert (row.lower_bound, row.upper_bound) == (None, None)


def test_rejection_reason_uses_first_matching_rule(spark):
    overrides = [
        {"epoch": math.nan, "close": None},
        {"open": None, "close": math.inf},
        {"high": -math.inf, "low": 0.0},
        {"low": 0.0, "volume": 0.0},
        {"volume": -1.0},
        {"high": 1.0, "low": 9.0},
    ]
    rows = [
        make_bar(index, MONDAY, 5) | override
        for index, override in enumerate(overrides)
    ]
    raw_df = table(spark, "bars", rows)
    reasons = column(cleaning.with_rejection_reason(raw_df), "reason")
    assert reasons == [
        "bad_time",
        "missing_value",
        "not_finite",
        "bad_price",
        "no_volume",
        None,
    ]


def test_nan_passes_positive_filter_even_when_file_statistics_omit_it(spark, tmp_path):
    write_tables(
        tmp_path,
        bars=[
            make_bar(0, MONDAY, 5, volume=0.0),
            make_bar(1, MONDAY, 5, volume=math.nan),
        ],
    )
    positive_df = cleaning.filter_positive_bars(
        read_table(spark, str(tmp_path), "bars")
    )
    assert column(positive_df, "bar_id") == [1]


@pytest.mark.parametrize(
    ("most_passes", "outcome"), [(20, (3, 30, 2)), (2, (2, 31, 100))]
)
def test_clipping_removes_outliers_iteratively(spark, any_size, most_passes, outcome):
    volumes = [1, 2] * 15 + [100, 10_000, 1_000_000]
    bars = make_valid_bars_df(spark, make_series([1] * len(volumes), volumes=volumes))
    (summary,) = clip_volumes(bars, most_passes=most_passes).collect()
    assert (summary.rounds, summary.kept_count, summary.max_volume) == outcome
