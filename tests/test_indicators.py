"""Tests for technical indicators, using hand-computed cases and property-based checks."""

import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings, strategies

from candlemill.functions import indicators
from candlemill.operators.enrichment import with_indicators, with_local_calendar
from candlemill.operators.windows import lookback, with_rolling
from tests.builders import (
    DAY,
    make_bar,
    make_valid_bars_df,
    column,
    make_market,
    make_series,
    table,
)
from tests.comparison import to_pandas


def compute_indicators(spark, rows):
    return to_pandas(with_indicators(make_valid_bars_df(spark, rows))).sort_values(
        "bar_id", ignore_index=True
    )


def approx(values):
    return pytest.approx(values, abs=1e-6, nan_ok=True)


def test_warmup_rows_use_partial_windows(spark):
    result = compute_indicators(spark, make_series([10, 12, 11, 11, 15]))
    assert list(result.sma_90) == approx([10, 11, 11, 11, 11.8])
    assert list(result.stddev_20) == approx([math.nan, 1.414214, 1, 0.816497, 1.923538])
    assert list(result.bb_upper) == approx(
        [math.nan, 13.828427, 13, 12.632993, 15.647077]
    )
    assert list(result.bb_lower) == approx([math.nan, 8.171573, 9, 9.367007, 7.952923])
    assert list(result.rsi_14) == approx([100, 100, 66.666667, 66.666667, 85.714286])
    assert (result[["macd", "macd_signal", "macd_hist"]] == 0).all(axis=None)


def test_windows_are_row_based_and_partitioned_by_symbol(spark, any_size):
    rows = make_market({"A": range(1, 801), "B": range(800, 0, -1)})
    for row in rows[60:800]:
        row["epoch"] += (365 * DAY).total_seconds()
    result = compute_indicators(spark, rows)
    selected = result.iloc[[11, 12, 25, 32, 33, 89, 119, 799]]
    assert list(selected.sma_7) == approx([9, 10, 23, 30, 31, 87, 117, 797])
    assert list(selected.sma_90) == approx([6.5, 7, 13.5, 17, 17.5, 45.5, 75.5, 755.5])
    assert list(selected.macd) == approx([0, 0.5, 7, 7, 7, 7, 7, 7])
    assert list(selected.macd_signal) == approx([0, 0.055556, 5, 6.944444, 7, 7, 7, 7])
    assert list(result.rsi_30) == [100] * 801 + [0] * 799


def test_flat_series_has_zero_band_width_and_rsi_of_100(spark):
    result = compute_indicators(spark, make_series([100] * 40))[1:]
    assert (result[["bb_upper", "bb_lower", "rsi_14", "rsi_30"]] == 100).all(axis=None)


def test_lookback_accumulates_across_chained_windows():
    assert indicators.macd().signal.lookback == 33
    assert indicators.rsi(30).lookback == 30
    assert lookback(indicators.STANDARD_INDICATORS) == 89


def test_periods_are_configurable(spark):
    columns = [indicators.sma(200), indicators.macd(2, 3, 2, prefix="quick").signal]
    result = with_rolling(
        make_valid_bars_df(spark, make_series(range(1, 301))), columns
    )
    assert column(result, "sma_200")[-1] == approx(200.5)
    assert column(result, "quick_signal")[:5] == approx([0, 0, 0.25, 0.5, 0.5])


def test_rejects_conflicting_indicator_names(spark):
    with pytest.raises(ValueError, match="called macd"):
        with_rolling(
            make_valid_bars_df(spark, make_series([1])),
            [indicators.macd().line, indicators.macd(5).line],
        )


def test_rejects_non_positive_period():
    with pytest.raises(ValueError, match="at least one row"):
        indicators.sma(0)


def test_rsi_of_exactly_70_or_30_is_neutral(spark):
    bars = make_valid_bars_df(
        spark, make_market({"A": [1.0, 1.7, 1.4], "B": [1.0, 1.3, 0.6]})
    )
    zones = column(with_rolling(bars, [indicators.rsi_zone()]), "zone")
    assert zones == ["overbought", "overbought", "neutral"] * 2


def test_repeated_dst_hour_is_disambiguated_by_utc_offset(spark):
    rows = [
        make_bar(hour, datetime(2024, 11, 3, hour, 30, tzinfo=UTC), 1)
        for hour in (5, 6)
    ]
    instruments = table(
        spark, "instruments", [{"symbol": "A", "time_zone": "America/New_York"}]
    )
    result = with_local_calendar(make_valid_bars_df(spark, rows), instruments)
    assert column(result, "hour") == [1, 1]
    assert column(result, "utc_offset_seconds") == [-4 * 3600, -5 * 3600]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    closes=strategies.lists(strategies.floats(1e-6, 1e6), min_size=2, max_size=60),
    chance=strategies.randoms(),
)
def test_indicators_are_bounded_and_invariant_to_row_order_and_price_scale(
    spark, closes, chance
):
    rows = make_market({"A": closes, "B": [close * 1024 for close in closes]})
    result = compute_indicators(spark, chance.sample(rows, len(rows)))
    assert result.rsi_14.between(0, 100).all()
    assert result.dropna().eval("bb_lower <= sma_20 <= bb_upper").all()
    assert list(result.rsi_14[: len(closes)]) == list(result.rsi_14[len(closes) :])
