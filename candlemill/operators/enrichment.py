"""Enrich bars with calendar fields, per-bar metrics and indicators."""

import zoneinfo
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.bars import BAR_METRICS, BAR_ORDER, OHLCV_COLUMNS
from candlemill.functions.calendar import calendar_fields, utc_date
from candlemill.functions.formulas import with_derived_columns
from candlemill.functions.rolling import derive_rolling
from candlemill.operators.blocks import split_into_blocks
from candlemill.operators.lookup import join_lookup
from candlemill.operators.windows import (
    build_rolling_blocks,
    running_sum,
    with_rolling,
    with_running_aggregates,
)

INDICATOR_COLUMNS = tuple(column.name for column in indicators.STANDARD_INDICATORS)
PREPARED_COLUMNS = ("ts", *OHLCV_COLUMNS, *calendar_fields(), *BAR_METRICS)
ENRICHED_COLUMNS = (*PREPARED_COLUMNS, *INDICATOR_COLUMNS)


def with_calendar(bars: DataFrame) -> DataFrame:
    """Add the UTC ``year``, ``month``, ``day``, ``hour`` and ``day_of_week``."""
    return with_derived_columns(bars, **calendar_fields())


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Add ``bar_return`` and ``bar_range``, both as fractions of the open, and ``log_volume``."""
    return with_derived_columns(bars, **BAR_METRICS)


def prepare_bars(bars: DataFrame) -> DataFrame:
    """Add the row-level derived columns: calendar fields and bar metrics."""
    return with_bar_metrics(with_calendar(bars))


def with_indicators(bars: DataFrame, order_by: Sequence[str] = BAR_ORDER) -> DataFrame:
    """Add the 15 standard indicators: moving averages, Bollinger Bands, MACD and RSI."""
    return with_rolling(bars, indicators.STANDARD_INDICATORS, order_by)


def with_local_calendar(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the venue's ``time_zone``, local calendar fields and ``utc_offset_seconds``.

    Venues without a recognised IANA zone default to UTC. ``ts`` is left unchanged, so the two hours
    that share a wall-clock time when daylight saving ends remain distinct.
    """
    zone_literals = ", ".join(f"'{name}'" for name in _iana_zones())
    is_supported_by_spark = (
        "try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"
    )
    valid_zones = instruments.filter(
        f"time_zone IN ({zone_literals}) AND {is_supported_by_spark}"
    )
    bars = join_lookup(bars, valid_zones.select("symbol", "time_zone"), how="left")
    return with_derived_columns(
        bars.fillna({"time_zone": "UTC"}),
        wall_clock="from_utc_timestamp(ts, time_zone)",
        **calendar_fields("wall_clock"),
        utc_offset_seconds="int(unix_seconds(wall_clock) - unix_seconds(ts))",
    ).drop("wall_clock")


@cache
def _iana_zones() -> list[str]:
    return sorted(zoneinfo.available_timezones())


def with_on_balance_volume(bars: DataFrame) -> DataFrame:
    """Add ``signed_volume``, its running total ``obv``, and the unsigned ``running_volume``."""
    price_change = indicators.PRICE_CHANGE
    signed_volume = derive_rolling(
        "signed_volume", f"coalesce(sign({price_change}) * volume, 0)", price_change
    )
    return with_running_aggregates(
        build_rolling_blocks(bars, [signed_volume]),
        obv=running_sum(signed_volume.name),
        running_volume=running_sum("volume"),
    )


def with_intraday_vwap(bars: DataFrame) -> DataFrame:
    """Add cumulative ``day_volume`` and ``vwap`` (volume-weighted typical price) per UTC day."""
    bars = with_derived_columns(
        bars, bar_date=utc_date(), turnover="(high + low + close) / 3 * volume"
    )
    running_totals = with_running_aggregates(
        split_into_blocks(bars),
        restart_by=["bar_date"],
        day_volume=running_sum("volume"),
        day_turnover=running_sum("turnover"),
    )
    return with_derived_columns(running_totals, vwap="day_turnover / day_volume").drop(
        "turnover", "day_turnover"
    )
