"""Edge-case tests for queries, using small synthetic inputs with hand-computed expected results."""

from datetime import timedelta
from math import e, exp, log, sqrt

import pytest
from pytest import approx

from candlemill.queries import cleaning, history, indicators, signals, summaries
from candlemill.queries import market as markets
from tests.awkward_market import write_tables
from tests.builders import DAY, MINUTE, MONDAY, make_bar, make_market, make_series

SECOND = timedelta(seconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and returns selected columns as sorted tuples."""

    def run_query(query, columns, bars=(), **tables):
        write_tables(tmp_path, bars=list(bars), **tables)
        rows = query(spark, str(tmp_path)).selectExpr(*columns.split()).collect()
        return sorted(map(tuple, rows))

    return run_query


def test_macd_crossover_requires_prior_direction_with_unbounded_lookback(run):
    # On the k-th bar closing at 2, MACD is min(k, 12)/12 - k/26, which crosses below its signal
    # line at k = 15. The histogram returns to zero long before the next rise.
    actual = run(
        signals.macd_crossovers,
        "bar_id direction macd",
        make_series([1] * 40 + [2] * 60 + [3]),
    )
    assert actual == [
        (54, "bearish", approx(11 / 26)),
        (100, "bullish", approx(1 / 12 - 1 / 26)),
    ]


def test_bollinger_breakout_flags_only_first_bar_outside_bands(run):
    bars = make_series([10] * 19 + [30, 60], volumes=[1] * 19 + [21, 1])
    actual = run(
        signals.bollinger_breakouts, "bar_id side band_width volume_ratio", bars
    )
    assert actual == [(19, "above", approx(4 * sqrt(20) / 11), 10.5)]


def test_rsi_episodes_exclude_values_of_exactly_70_or_30(run):
    # The RSI is 100, 100, 70, 30 and 21.
    bars = make_series([100, 121, 112, 72, 42])
    actual = run(
        signals.rsi_zone_episodes, "start_bar_id zone bar_count extreme_rsi", bars
    )
    assert actual == [(0, "overbought", 2, 100), (4, "oversold", 1, approx(21))]


def test_forward_returns_require_later_bar_and_do_not_count_zero_as_up(run):
    columns = "zone horizon bar_count avg_return up_share"
    actual = run(signals.rsi_forward_returns, columns, make_series([1, 2, 2, 2, 2, 3]))
    assert actual == [("overbought", 1, 5, 0.3, 0.4), ("overbought", 5, 1, 2, 1)]


def test_sma_crossover_holds_no_position_on_equal_averages_or_last_bar(run):
    columns = "fast_period slow_period bars_held entries log_return"
    actual = run(signals.sma_crossover_sweep, columns, make_series(range(1, 11)))
    assert actual[:6] == [
        (7, slow, 2, 1, approx(log(10 / 8))) for slow in (12, 14, 20, 26, 30, 90)
    ]
    assert [row[2:] for row in actual[6:]] == [(0, 0, 0)] * 15


def test_lead_lag_detects_one_bar_volume_lead_with_minimum_thirty_pairs(run):
    bars = [
        make_bar(n, MONDAY + n * MINUTE, 1, volume=1.0 + n % 2, high=2.0 - n % 2)
        for n in range(31)
    ]
    actual = run(
        signals.volume_range_lead_lag, "row_shift pair_count correlation", bars
    )
    assert actual == [(-1, 30, approx(1)), (0, 31, approx(-1)), (1, 30, approx(1))]


def test_market_breadth_compares_with_previous_close_across_gaps(run):
    bars = make_series([1, 2, 2], step=DAY) + make_series(
        [5, 4], None, step=2 * DAY, first_id=10
    )
    columns = "day(bar_date) series_count advancing declining above_sma_20 advance_decline_line"
    actual = run(markets.market_breadth, columns, bars)
    assert actual == [(1, 2, 0, 0, 0, 0), (2, 1, 1, 0, 1, 1), (3, 2, 0, 1, 1, 0)]


def test_top_movers_are_limited_to_ten_and_break_near_ties_by_symbol(run):
    closes = {symbol: [1, 2 + n * 1e-12] for n, symbol in enumerate("ABCDEFGHIJK")}
    closes |= {"down": [2, 1], "flat": [1, 1], None: [1, 9]}
    actual = run(
        markets.daily_top_movers, "side place symbol", make_market(closes, DAY)
    )
    gainers = [("gainer", *mover) for mover in enumerate("ABCDEFGHIJ", 1)]
    assert actual == [*gainers, ("loser", 1, "down")]


def test_beta_requires_twenty_paired_days(run):
    # The benchmark alternates between returns of 0 and 1, and "double" between 0 and 2.
    bases = {markets.BENCHMARK_SYMBOL: 2, "double": 3, "flat": 1}
    closes = {
        symbol: [base ** (day // 2) for day in range(21)]
        for symbol, base in bases.items()
    }
    actual = run(
        markets.benchmark_beta,
        "symbol day_count beta correlation",
        make_market(closes, DAY),
    )
    assert actual == [("double", 20, approx(2), approx(1)), ("flat", 20, 0, None)]


def test_returns_require_consecutive_days_or_months(run):
    closes = {30: 1, 31: 2, 32: 2, 99: 3}
    bars = [make_bar(day, MONDAY + day * DAY, close) for day, close in closes.items()]
    columns = "month(month_start) return_days annual_volatility month_return"
    actual = run(markets.monthly_return_volatility, columns, bars)
    assert actual == [
        (1, 0, None, None),
        (2, 2, approx(sqrt(365 / 2)), 1),
        (4, 0, None, None),
    ]


def test_trend_requires_distinct_timestamps_and_r_squared_requires_distinct_prices(run):
    bars = make_market({"flat": [1, 1], "up": [1, e, e]}, DAY / 2) + make_series(
        [1, 2], "one", step=0 * DAY
    )
    actual = run(
        markets.yearly_price_trend, "symbol daily_slope mean_log_price r_squared", bars
    )
    assert actual == [
        ("flat", 0, 0, None),
        ("up", approx(1), approx(2 / 3), approx(0.75)),
    ]


def test_csv_quality_counts_lines_by_category_and_overlap_only_across_files(run):
    files = {
        "a": [
            "header",
            "1.5,1,1,1,1,1",
            *["2,1,1,1,1,1"] * 2,
            "  ",
            "3,1",
            "4,NaN,1,1,1,1",
        ],
        "b": ["header", '"1", 2,2,2,2,2,extra', "2,0,1,1,1,1"],
        "c": ["header"],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    columns = "data_lines unreadable_lines invalid_lines valid_lines overlap_lines int(last_ts)"
    actual = run(history.csv_file_quality, columns, bar_csv_lines=lines)
    assert actual == [(0, 0, 0, 0, 0, None), (2, 0, 1, 1, 1, 1), (5, 1, 1, 3, 1, 2)]


def test_feed_gaps_flag_intervals_longer_than_bar_duration(run):
    bars = [
        make_bar(n, MONDAY + offset * SECOND, 1)
        for n, offset in enumerate([0, 60, 60, 121, 241, 362])
    ]
    instruments = [{"symbol": "A", "bar_seconds": 60}]
    bars += make_series([1, 1], "unlisted", step=DAY, first_id=10)
    actual = run(
        cleaning.feed_gaps, "gap_seconds missing_bars", bars, instruments=instruments
    )
    assert actual == [(61, 1), (120, 1), (121, 2)]


def test_price_spikes_exceed_log_threshold_and_interpolate_even_count_median(run):
    bars = make_market({"A": [1, 1, exp(0.101), 1, exp(-0.099), 1, 1], "B": [10, 12.2]})
    actual = run(
        cleaning.local_price_spikes, "symbol close local_median direction", bars
    )
    assert actual == [("A", exp(0.101), 1, "high"), ("B", 10, 11.1, "low")]


def test_true_range_includes_price_gap_and_stochastic_is_null_for_flat_channel(run):
    bars = [
        make_bar(0, MONDAY, 10),
        make_bar(1, MONDAY + MINUTE, 15, high=14.0, low=13.0),
    ]
    columns = "true_range atr_14 channel_high channel_low stochastic_14"
    actual = run(indicators.range_indicators, columns, bars)
    assert actual == [(0, 0, 10, 10, None), (4, 2, 14, 10, 125)]


def test_on_balance_volume_skips_flat_bars_and_accumulates_across_years(run):
    bars = make_series([5, 6, 6, 4], volumes=[1, 2, 4, 8], step=300 * DAY)
    actual = run(indicators.on_balance_volume, "running_volume signed_volume obv", bars)
    assert actual == [(1, 0, 0), (3, 2, 2), (7, 0, 2), (15, -8, -6)]


def test_vwap_accumulates_tied_timestamps_row_by_row_and_resets_at_midnight(run):
    last_second = MONDAY - SECOND
    bars = [
        make_bar(0, last_second, 1, high=4.0),
        make_bar(1, last_second, 6, volume=3.0),
        make_bar(2, MONDAY, 9),
    ]
    actual = run(indicators.intraday_vwap, "bar_id day_volume vwap", bars)
    assert actual == [(0, 1, 2), (1, 4, 5), (2, 1, 9)]


def test_boundary_price_falls_in_upper_bin_and_max_price_in_last_bin(run):
    bars = make_market({"A": [0.1, 0.3, 5.05, 5.1], "flat": [7, 7]})
    actual = run(
        summaries.volume_at_price, "symbol price_bin bar_count volume_share", bars
    )
    assert actual == [
        ("A", 0, 1, 0.25),
        ("A", 2, 1, 0.25),
        ("A", 49, 2, 0.5),
        ("flat", 0, 2, 1),
    ]


def test_missing_days_are_forward_filled_not_backfilled(run):
    bars = [
        make_bar(1, MONDAY, 2),
        make_bar(0, MONDAY, 1),
        make_bar(2, MONDAY + 3 * DAY, 9),
    ]
    actual = run(
        markets.daily_close_gap_fill, "day(bar_date) close volume stale_days", bars
    )
    assert actual == [(1, 2, 2, 0), (2, 2, 0, 1), (3, 2, 0, 2), (4, 9, 1, 0)]
