"""Trade tape operators: validation, aggregation into bars, and as-of joins to earlier bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.bars import finite_and_positive
from candlemill.functions.calendar import period_start
from candlemill.functions.formulas import (
    with_derived_columns,
    struct_expr,
    aggregate_by,
)
from candlemill.operators.blocks import split_into_blocks
from candlemill.operators.lookup import join_lookup
from candlemill.operators.windows import (
    last_non_null,
    with_rolling,
    with_running_aggregates,
)
from candlemill.sources.workspace import stage_as_parquet

IS_VALID_TRADE = f"traded_at IS NOT NULL AND {finite_and_positive('price', 'quantity')}"

# OHLCV aggregates over a group of trades. Timestamp ties are broken by trade_id.
TRADE_BAR_AGGREGATES = {
    "open": "min(struct(traded_at, trade_id, price)).price",
    "high": "max(price)",
    "low": "min(price)",
    "close": "max(struct(traded_at, trade_id, price)).price",
    "volume": "sum(quantity)",
}


def valid_trades(raw_trades: DataFrame) -> DataFrame:
    """Return deduplicated trades with a timestamp and a finite, positive price and quantity."""
    columns = ("trade_id", "symbol", "traded_at", "price", "quantity", "taker_side")
    return raw_trades.filter(IS_VALID_TRADE).select(*columns).distinct()


def bars_from_trades(trades: DataFrame, bar_seconds: int = 60) -> DataFrame:
    """Build OHLCV bars with buy volume, VWAP and trade count for each UTC period with trades."""
    return aggregate_by(
        with_derived_columns(trades, ts=period_start("traded_at", bar_seconds)),
        ["symbol", "ts"],
        **TRADE_BAR_AGGREGATES,
        buy_volume="sum(IF(taker_side = 'buy', quantity, 0))",
        vwap="sum(price * quantity) / sum(quantity)",
        trade_count="count(*)",
    )


def with_bar_length(df: DataFrame, instruments: DataFrame, spread_by: str) -> DataFrame:
    """Add ``bar_seconds``, dropping rows whose instrument has no known bar length."""
    bar_lengths = instruments.filter("bar_seconds > 0").select("symbol", "bar_seconds")
    return join_lookup(df, bar_lengths, spread_by=spread_by)


def with_last_finished_bar(
    trades: DataFrame, bars: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """As-of join each trade to ``columns`` of its symbol's latest bar completed by trade time.

    The bars need ``bar_seconds``. Bars and trades are unioned into one timeline and the bar
    values are forward-filled, which avoids a range join.
    """
    bar_events = bars.selectExpr(
        "symbol",
        "timestamp_seconds(unix_seconds(ts) + bar_seconds) AS moment",
        "false AS is_trade",
        "bar_id AS event_id",
        f"{struct_expr(*columns)} AS bar",
    )
    trade_events = with_derived_columns(
        trades, moment="traded_at", is_trade="true", event_id="trade_id"
    )
    timeline = stage_as_parquet(
        trade_events.unionByName(bar_events, allowMissingColumns=True)
    )
    blocks = split_into_blocks(timeline, order=("moment", "is_trade", "event_id"))
    matched = with_running_aggregates(blocks, finished_bar=last_non_null("bar")).filter(
        "is_trade"
    )
    return matched.select(*trades.columns, "finished_bar.*")


def trades_with_bands(
    trades: DataFrame, bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Join each trade to the Bollinger Bands known at trade time, without look-ahead bias."""
    bands = indicators.bollinger_bands()
    bars_with_bands = with_rolling(with_bar_length(bars, instruments, "bar_id"), bands)
    trades = trades.select("trade_id", "symbol", "traded_at", "price")
    return with_last_finished_bar(
        trades, bars_with_bands, ["bar_id", *(band.name for band in bands)]
    )
