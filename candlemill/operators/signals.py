"""Trading signals derived from indicators, with forward returns and backtests."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.bars import PRICE_TOLERANCE
from candlemill.functions.formulas import aggregate_by
from candlemill.functions.rolling import derive_rolling, lead, lag
from candlemill.functions.statistics import correlation
from candlemill.operators.enrichment import with_bar_metrics
from candlemill.operators.windows import (
    last_non_null,
    build_rolling_blocks,
    with_rolling,
    with_running_aggregates,
)


def _exceeds_expr(left: object, right: object) -> str:
    return f"{left} - {right} > {PRICE_TOLERANCE} * close"


def macd_crossovers(bars: DataFrame) -> DataFrame:
    """Find the bars where the MACD line crosses its signal line."""
    line, signal, _ = indicators.macd()
    direction_expr = f"""CASE
        WHEN {_exceeds_expr(line, signal)} THEN 'bullish' WHEN {_exceeds_expr(signal, line)} THEN 'bearish'
    END"""
    blocks = build_rolling_blocks(
        bars, [line, signal, derive_rolling("direction", direction_expr, line, signal)]
    )
    directions = with_running_aggregates(
        blocks, last_direction=last_non_null("direction", include_current=False)
    )
    return directions.filter("direction != last_direction").select(
        "bar_id", "symbol", "ts", "direction", "close", line.name, signal.name
    )


def bollinger_breakouts(bars: DataFrame) -> DataFrame:
    """Find the bars where the close breaks out of the bands, with band width and relative volume."""
    upper, middle, lower = indicators.bollinger_bands()
    side_expr = f"""CASE
        WHEN {_exceeds_expr("close", upper)} THEN 'above' WHEN {_exceeds_expr(lower, "close")} THEN 'below'
    END"""
    side = derive_rolling("side", side_expr, upper, lower)
    width = derive_rolling(
        "band_width", f"({upper} - {lower}) / {middle}", upper, middle, lower
    )
    bars_with_side = with_rolling(
        bars, [side, lag(side), width, indicators.relative_volume()]
    )
    return bars_with_side.filter(
        f"side IS NOT NULL AND side IS DISTINCT FROM {lag(side)}"
    ).select("bar_id", "symbol", "ts", "side", "close", "band_width", "volume_ratio")


def rsi_zone_episodes(bars: DataFrame, period: int = 14) -> DataFrame:
    """Return one row per run of consecutive overbought or consecutive oversold bars."""
    rsi = indicators.rsi(period)
    zone = indicators.rsi_zone(period)
    episode_start = derive_rolling(
        "opener", f"IF({zone} = {lag(zone)}, NULL, bar_id)", lag(zone)
    )
    blocks = build_rolling_blocks(bars, [rsi, zone, episode_start])
    episode_bars = with_running_aggregates(blocks, start_bar_id=last_non_null("opener"))
    return aggregate_by(
        episode_bars.filter("zone != 'neutral'"),
        ["start_bar_id", "symbol", "zone"],
        start_ts="min(ts)",
        end_ts="max(ts)",
        bar_count="count(*)",
        extreme_rsi=f"IF(zone = 'overbought', max({rsi}), min({rsi}))",
    )


def rsi_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the mean forward return and share of gains per series, RSI zone and horizon in bars."""
    future_closes = {horizon: lead("close", horizon) for horizon in horizons}
    stack_args = ", ".join(
        f"{horizon}, {column}" for horizon, column in future_closes.items()
    )
    unpivoted = with_rolling(
        bars, [indicators.rsi_zone(), *future_closes.values()]
    ).selectExpr(
        "symbol",
        "zone",
        "close",
        f"stack({len(future_closes)}, {stack_args}) AS (horizon, later_close)",
    )
    return aggregate_by(
        unpivoted.filter("later_close IS NOT NULL"),
        ["symbol", "zone", "horizon"],
        bar_count="count(*)",
        avg_return="avg(later_close / close - 1)",
        up_share="count_if(later_close > close) / count(*)",
    )


def sma_crossover_sweep(
    bars: DataFrame, periods: Sequence[int] = indicators.SMA_PERIODS
) -> DataFrame:
    """Backtest going long while the fast SMA is above the slow SMA, for each pair of periods.

    A bar's positions under all rules are packed into a bitmask. Bars are pre-aggregated by bitmask
    before it is unpacked, so each bar is processed once rather than once per rule.
    """
    rules = list(combinations(sorted(periods), 2))
    if not 0 < len(rules) < 64:
        raise ValueError("A sweep takes from 2 to 11 periods")
    smas = {period: indicators.sma(period) for period in periods}
    bitmask_expr = " | ".join(
        f"IF({_exceeds_expr(smas[fast], smas[slow])}, {1 << bit}L, 0L)"
        for bit, (fast, slow) in enumerate(rules)
    )
    next_close = lead("close")
    position_mask = derive_rolling(
        "held",
        f"IF({next_close} IS NULL, 0L, {bitmask_expr})",
        next_close,
        *smas.values(),
    )
    entry_mask = derive_rolling(
        "entered",
        f"{position_mask} & ~coalesce({lag(position_mask)}, 0L)",
        lag(position_mask),
    )
    positions = aggregate_by(
        with_rolling(bars, [position_mask, entry_mask, next_close]),
        ["symbol", "held", "entered"],
        size="count(*)",
        gained=f"sum(ln({next_close} / close))",
    )
    stack_args = ", ".join(
        f"{fast}, {slow}, {bit}" for bit, (fast, slow) in enumerate(rules)
    )
    stack_expr = f"stack({len(rules)}, {stack_args}) AS (fast_period, slow_period, bit)"
    return aggregate_by(
        positions.selectExpr("*", stack_expr),
        ["symbol", "fast_period", "slow_period"],
        bars_held="sum(size * bit_get(held, bit))",
        entries="sum(size * bit_get(entered, bit))",
        log_return="sum(IF(bit_get(held, bit) = 1, gained, 0))",
    )


def volume_range_lead_lag(
    bars: DataFrame, max_shift: int = 5, min_pairs: int = 30
) -> DataFrame:
    """Correlate each bar's log volume with the range of the bar ``row_shift`` rows later."""
    shifted_ranges = {
        shift: lead("bar_range", shift) if shift >= 0 else lag("bar_range", -shift)
        for shift in range(-max_shift, max_shift + 1)
    }
    stack_args = ", ".join(
        f"{shift}, {column}" for shift, column in shifted_ranges.items()
    )
    pairs = with_rolling(
        with_bar_metrics(bars), list(shifted_ranges.values())
    ).selectExpr(
        "symbol",
        "log_volume",
        f"stack({len(shifted_ranges)}, {stack_args}) AS (row_shift, shifted_range)",
    )
    return aggregate_by(
        pairs.filter("shifted_range IS NOT NULL"),
        ["symbol", "row_shift"],
        pair_count="count(*)",
        correlation=correlation("log_volume", "shifted_range"),
    ).filter(f"pair_count >= {min_pairs}")
