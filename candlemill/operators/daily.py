"""Daily aggregations: closes and returns per UTC day, and market-wide statistics.

Bars are first aggregated to one row per series and day. Valid epochs span at most 46,297 days, so
per-series and market-wide daily windows stay small regardless of the number of bars.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.bars import PRICE_TOLERANCE
from candlemill.functions.calendar import utc_date
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.rolling import lag
from candlemill.operators.lookup import join_lookup
from candlemill.operators.windows import with_rolling_on_short_series

DAY_ORDER = ("bar_date",)
DAILY_WINDOW = "OVER (PARTITION BY symbol ORDER BY bar_date)"


def daily_closes(bars: DataFrame) -> DataFrame:
    """Aggregate bars to the last close, high, low and total volume per series and ``bar_date``."""
    return aggregate_by(
        with_derived_columns(bars, bar_date=utc_date()),
        ["symbol", "bar_date"],
        close="max(struct(ts, bar_id, close)).close",
        high="max(high)",
        low="min(low)",
        volume="sum(volume)",
    )


def with_day_return(daily_bars: DataFrame) -> DataFrame:
    """Add ``day_return`` to daily closes; it is null if the previous calendar day has no close."""
    is_consecutive_day = f"datediff(bar_date, lag(bar_date) {DAILY_WINDOW}) = 1"
    return with_derived_columns(
        daily_bars,
        day_return=f"IF({is_consecutive_day}, close / lag(close) {DAILY_WINDOW} - 1, NULL)",
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily closes and returns, dropping days with a null return."""
    returns = with_day_return(daily_closes(bars)).filter("day_return IS NOT NULL")
    return returns.select("symbol", "bar_date", "close", "day_return")


def gap_filled_closes(bars: DataFrame) -> DataFrame:
    """Return one row per day in each series' date range, forward-filling missing closes."""
    daily_bars = with_derived_columns(
        daily_closes(bars),
        days_held=f"datediff(lead(bar_date) {DAILY_WINDOW}, bar_date)",
    )
    filled = with_derived_columns(
        daily_bars, stale_days="explode(sequence(0, coalesce(days_held, 1) - 1))"
    )
    return filled.selectExpr(
        "symbol",
        "date_add(bar_date, stale_days) AS bar_date",
        "close",
        "IF(stale_days = 0, volume, 0) AS volume",
        "stale_days",
    )


def with_daily_trend(bars: DataFrame) -> DataFrame:
    """Add the daily close, SMA and RSI to each bar, as of its series' last completed day."""
    trend_columns = ("close", indicators.sma(20), indicators.rsi(14))
    as_of_columns = [lag("bar_date").called("as_of_date")]
    as_of_columns += [lag(column).called(f"daily_{column}") for column in trend_columns]
    daily_trend = with_rolling_on_short_series(
        daily_closes(bars), as_of_columns, DAY_ORDER
    )
    join_keys = ["symbol", "bar_date"]
    daily_trend = daily_trend.select(
        *join_keys, *(column.name for column in as_of_columns)
    )
    return join_lookup(
        with_derived_columns(bars, bar_date=utc_date()), daily_trend, join_keys
    ).drop("bar_date")


def market_breadth(bars: DataFrame, period: int = 20) -> DataFrame:
    """Count advancing, declining and above-SMA series per day, and add the advance-decline line."""
    price_change = indicators.PRICE_CHANGE
    sma = indicators.sma(period)
    daily_bars = with_rolling_on_short_series(
        daily_closes(bars), [price_change, sma], DAY_ORDER
    )
    breadth = aggregate_by(
        daily_bars,
        ["bar_date"],
        series_count="count(*)",
        advancing=f"count_if({price_change} > 0)",
        declining=f"count_if({price_change} < 0)",
        **{f"above_{sma}": f"count_if(close - {sma} > {PRICE_TOLERANCE} * close)"},
    )
    # This unpartitioned window is safe because its input has only one row per day.
    cumulative_net_advances = "sum(advancing - declining) OVER (ORDER BY bar_date)"
    return with_derived_columns(breadth, advance_decline_line=cumulative_net_advances)


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers, breaking ties (at ten decimals) by symbol."""
    returns = daily_returns(bars.filter("symbol IS NOT NULL")).filter("day_return != 0")
    returns = with_derived_columns(
        returns,
        side="IF(day_return > 0, 'gainer', 'loser')",
        size="abs(round(day_return, 10))",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY bar_date, side ORDER BY size DESC, symbol)"
    )
    # Spark also applies this rank limit before the shuffle, so each day's task receives few rows.
    ranked = with_derived_columns(returns, place=rank_expr).filter(f"place <= {top_n}")
    return ranked.select("bar_date", "side", "place", "symbol", "close", "day_return")


def active_symbol_counts(
    bars: DataFrame, spans: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """For each day with bars, count the distinct symbols traded in each trailing span of days.

    Each day a symbol trades opens an interval that ends when the span expires or it trades again.
    A running sum over the start and end events gives exact counts for about the cost of shuffling
    daily sketches.
    """
    dated_bars = with_derived_columns(
        bars.filter("symbol IS NOT NULL"), bar_date=utc_date()
    )
    active_days = aggregate_by(dated_bars, ["symbol", "bar_date"], bar_count="count(*)")
    active_days = with_derived_columns(
        active_days, next_date=f"lead(bar_date) {DAILY_WINDOW}"
    )
    end_events = ", ".join(
        f"least(next_date, date_add(bar_date, {span})), {span}, 0L" for span in spans
    )
    events = active_days.selectExpr(
        f"stack({1 + len(spans)}, bar_date, 0, bar_count, {end_events}) AS (bar_date, ends_span, bars)"
    )
    delta_aggs = {
        f"symbols_{span}d": f"count_if(ends_span = 0) - count_if(ends_span = {span})"
        for span in spans
    }
    daily_deltas = aggregate_by(
        events, ["bar_date"], bar_count="sum(bars)", **delta_aggs
    )
    # This unpartitioned window is safe because its input has only one row per day.
    running_totals = {
        name: f"sum({name}) OVER (ORDER BY bar_date)" for name in delta_aggs
    }
    return with_derived_columns(daily_deltas, **running_totals).filter("bar_count > 0")
