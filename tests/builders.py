"""Builders for small test inputs. All prices, symbols and ids are synthetic."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.cleaning import filter_valid_bars
from candlemill.session import BLOCK_ROWS_SETTING
from candlemill.sources.tables import SCHEMAS

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

# Split series into tiny blocks and disable automatic broadcast joins. The session time zone has
# daylight saving time and a half-hour offset, and must not affect results.
LARGE_SCALE_SETTINGS = {
    BLOCK_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema((field, _ARROW_TYPES[sql_type]) for field, sql_type in fields)
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Like ``make_arrow_table``, but return a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_bar(
    bar_id: int, bar_time: datetime, close: float, symbol: str | None = "A", **changes
) -> dict:
    """Build a raw bar with equal OHLC prices, received at its start time."""
    prices = dict.fromkeys(("open", "high", "low", "close"), float(close))
    timestamps = {"epoch": bar_time.timestamp(), "received_at": bar_time}
    return (
        {"bar_id": bar_id, "symbol": symbol, "volume": 1.0}
        | prices
        | timestamps
        | changes
    )


def make_series(
    closes: Sequence[float],
    symbol: str | None = "A",
    volumes: Sequence[float] | None = None,
    step: timedelta = MINUTE,
    first_id: int = 0,
    start: datetime = MONDAY,
) -> list[dict]:
    """Build evenly spaced raw bars for one symbol."""
    volumes = [1] * len(closes) if volumes is None else volumes
    return [
        make_bar(
            first_id + index, start + index * step, close, symbol, volume=float(volume)
        )
        for index, (close, volume) in enumerate(zip(closes, volumes, strict=True))
    ]


def make_market(
    closes_by_symbol: Mapping[str | None, Sequence[float]],
    step: timedelta = MINUTE,
    first_id: int = 0,
) -> list[dict]:
    """Build raw bars for multiple symbols."""
    return [
        row
        for index, (symbol, prices) in enumerate(closes_by_symbol.items())
        for row in make_series(
            prices, symbol, step=step, first_id=first_id + index * 1_000_000
        )
    ]


def make_valid_bars_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame from raw bars and filter out the invalid ones."""
    return filter_valid_bars(table(spark, "bars", rows))


def make_trade(
    trade_id: int,
    trade_time: datetime,
    price: float = 10,
    delay: timedelta = timedelta(),
    **changes,
) -> dict:
    """Build a trade with quantity 1, reported after ``delay``."""
    fields = {
        "trade_id": trade_id,
        "symbol": "A",
        "price": float(price),
        "quantity": 1.0,
    }
    return (
        fields | {"traded_at": trade_time, "reported_at": trade_time + delay} | changes
    )


def make_revision(
    revision_id: int, bar_time: datetime, issued_at: datetime, close: float | None
) -> dict:
    """Build an upsert revision with the given close, or a delete if ``close`` is None."""
    key = {"revision_id": revision_id, "issued_at": issued_at}
    key |= {"symbol": "A", "epoch": bar_time.timestamp()}
    if close is None:
        return key | {"change_kind": "delete"}
    prices = dict.fromkeys(("open", "high", "low", "close"), float(close))
    return key | prices | {"change_kind": "upsert", "volume": 1.0}


def column(df: DataFrame, name: str, order: str = "bar_id") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]
