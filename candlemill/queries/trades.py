"""Queries over the trades table."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import trades
from candlemill.queries.inputs import read_valid_bars
from candlemill.sources.tables import read_table


def trades_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into one-minute OHLCV bars."""
    return trades.bars_from_trades(
        trades.valid_trades(read_table(spark, data_dir, "trades"))
    )


def trades_with_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the Bollinger Bands of the latest bar completed by trade time."""
    return trades.trades_with_bands(
        trades.valid_trades(read_table(spark, data_dir, "trades")),
        read_valid_bars(spark, data_dir),
        read_table(spark, data_dir, "instruments"),
    )
