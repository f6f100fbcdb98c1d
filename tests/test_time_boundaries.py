"""Tests for behaviour at exact time window boundaries, with hand-computed expected results."""

from datetime import timedelta

import pytest

from candlemill.operators import daily, risk, timeframes, trades
from tests.builders import (
    DAY,
    MINUTE,
    MONDAY,
    make_bar,
    make_valid_bars_df,
    column,
    make_market,
    make_series,
    table,
    make_trade,
)
from tests.comparison import to_pandas

SECOND = timedelta(seconds=1)


def test_rolling_average_drops_bar_at_window_boundary_without_precision_loss(spark):
    week_later = MONDAY + 7 * DAY
    rows = [
        make_bar(0, MONDAY, 1e15),
        make_bar(1, week_later - SECOND, 1e-6),
        make_bar(2, week_later, 3e-6),
    ]
    averages_df = timeframes.with_elapsed_averages(
        make_valid_bars_df(spark, rows), spans=[7]
    )
    assert column(averages_df, "bars_7d") == [1, 2, 2]
    assert column(averages_df, "avg_7d") == pytest.approx(
        [1e15, 5e14, 2e-6], rel=1e-12, abs=0
    )


def test_one_day_rolling_average_uses_only_partial_days(spark):
    bars_df = make_valid_bars_df(spark, make_series([1, 2, 3, 4], step=DAY / 2))
    assert column(timeframes.with_elapsed_averages(bars_df, spans=[1]), "avg_1d") == [
        1,
        1.5,
        2.5,
        3.5,
    ]


def test_weeks_start_on_monday(spark):
    bars_df = make_valid_bars_df(
        spark, make_series([1, 2, 3], step=SECOND, start=MONDAY - SECOND)
    )
    weekly_pdf = to_pandas(timeframes.resample(bars_df, ["week"])).sort_values(
        "period_start"
    )
    assert list(weekly_pdf.period_start.dt.day) == [25, 1]
    assert weekly_pdf[["open", "close", "bar_count"]].to_numpy().tolist() == [
        [1, 1, 1],
        [2, 3, 2],
    ]


def test_asof_join_matches_latest_bar_ending_at_or_before_trade(spark, any_size):
    offsets = [
        MINUTE - timedelta(microseconds=1),
        MINUTE,
        *[2 * MINUTE] * 20,
        900 * DAY,
    ]
    trades_df = table(
        spark,
        "trades",
        [make_trade(n, MONDAY + offset) for n, offset in enumerate(offsets)],
    )
    instruments_df = table(spark, "instruments", [{"symbol": "A", "bar_seconds": 60}])
    matched_df = trades.trades_with_bands(
        trades_df, make_valid_bars_df(spark, make_series([10, 20])), instruments_df
    )
    assert column(matched_df, "sma_20", order="trade_id") == [None, 10, *[15] * 21]


def test_symbol_stays_active_for_exactly_the_window_length(spark):
    rows = make_series([1], "once") + make_series(
        [1] * 4, "daily", step=DAY, first_id=10
    )
    counts_df = daily.active_symbol_counts(make_valid_bars_df(spark, rows), spans=[3])
    assert column(counts_df, "symbols_3d", order="bar_date") == [2, 2, 2, 1]


def test_max_drawdown_picks_earliest_tie_and_recovers_when_close_equals_peak(
    spark, any_size
):
    bars_df = make_valid_bars_df(
        spark, make_market({"falls": [8, 10, 10, 5, 9, 10, 5], "rises": [1, 1, 2]})
    )
    falling, rising = (
        to_pandas(risk.max_drawdown(bars_df)).sort_values("symbol").itertuples()
    )
    timestamps = falling.peak_ts, falling.trough_ts, falling.recovery_ts
    assert (falling.max_drawdown, [ts.minute for ts in timestamps]) == (0.5, [1, 3, 5])
    assert rising.max_drawdown == 0
