"""Tests for period summaries, using four bars with hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from candlemill.operators import charts, summaries
from candlemill.plans.analysis import Analysis
from tests.builders import make_bar, make_valid_bars_df, column, make_series


def make_dated_bars(*dated_closes):
    return [
        make_bar(
            index,
            datetime.fromisoformat(date).replace(tzinfo=UTC),
            close,
            volume=float(index + 1),
        )
        for index, (date, close) in enumerate(dated_closes)
    ]


@pytest.fixture(scope="module")
def analysis(spark):
    rows = make_dated_bars(
        ("2022-01-02", 10), ("2022-02-07", 30), ("2023-01-01", 20), ("2023-03-06", 60)
    )
    return Analysis(make_valid_bars_df(spark, rows))


@pytest.mark.parametrize(
    ("dataset", "expected"),
    [
        ("yearly_stats", [(2022, 20, 30, 10, 1.5), (2023, 40, 60, 20, 3.5)]),
        ("monthly_stats", [(1, 15, 2), (2, 30, 2), (3, 60, 4)]),
        ("daily_stats", [(1, 15, 2), (2, 45, 3)]),
        ("yearly_volatility", [(2022, 70.710678), (2023, 70.710678)]),
        ("volume_by_day", [(1, 1, 4, 2, 2), (2, 2, 6, 3, 2)]),
        ("volume_price_correlation", [(0, 6.372983, 4, 0.836660)]),
    ],
)
def test_dataset_matches_expected_rows(analysis, dataset, expected):
    rows = sorted(analysis.dataset(dataset).drop("symbol").collect())
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def test_report_contains_summary_metrics(analysis):
    (report,) = analysis.report().collect()
    assert (report.max_price, report.min_price, report.latest_year_avg_price) == (
        60,
        10,
        40,
    )
    assert (report.best_month, report.worst_month) == (3, 1)
    assert (report.median_volume, report.total_volume, report.bar_count) == (2, 10, 4)
    assert (report.last_close, report.sma_20) == (60, 30)


def test_overall_volatility_is_not_mean_of_yearly_volatilities(analysis):
    (summary,) = summaries.volatility_summary(analysis.profile).collect()
    assert tuple(summary)[1:] == pytest.approx((72.008230, 70.710678, 70.710678))


@pytest.mark.parametrize(
    ("earlier_rows", "kept"), [(0, [2, 3]), (1, [1, 2, 3]), (9, [0, 1, 2, 3])]
)
def test_latest_year_includes_only_requested_lookback_rows(
    analysis, earlier_rows, kept
):
    assert (
        column(charts.latest_year_with_history(analysis.bars, earlier_rows), "bar_id")
        == kept
    )


def test_months_tied_within_floating_point_error_resolve_to_earliest(spark):
    bars_df = make_valid_bars_df(
        spark, make_dated_bars(("2024-02-01", 0.3), ("2024-05-01", 0.1 + 0.2))
    )
    profile_df = summaries.period_profile(bars_df, "year", "month_of_year")
    (highlights,) = summaries.price_highlights(profile_df).collect()
    assert (highlights.best_month, highlights.worst_month) == (2, 2)


def test_metrics_undefined_for_single_bar_are_null(spark):
    (report,) = Analysis(make_valid_bars_df(spark, make_series([7]))).report().collect()
    assert [name for name, value in report.asDict().items() if value is None] == [
        "avg_volatility",
        "max_volatility",
        "correlation",
        "bb_upper",
        "bb_lower",
    ]
    assert report.rsi_14 == 100
