"""Queries that build and maintain stored bar tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import indicators
from candlemill.functions.calendar import timestamp_literal
from candlemill.operators import timeframes, versions
from candlemill.plans.upkeep import BarStore, IndicatorStore
from candlemill.queries.inputs import resolve_output_folder, read_valid_bars
from candlemill.sources.datasets import write_dataset, overwrite_year_partitions
from candlemill.sources.tables import read_table

LAST_LOAD_START = datetime(2024, 7, 1, tzinfo=UTC)


def deduplicate_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate bars by symbol and timestamp and write them to a table partitioned by year."""
    current_bars = versions.current_bars(read_valid_bars(spark, data_dir))
    return overwrite_year_partitions(
        current_bars, f"{resolve_output_folder(spark, output_dir)}/current_bars"
    )


def resample_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample the current bars to hourly, daily, weekly and monthly bars and write the result."""
    resampled_bars = timeframes.resample(
        versions.current_bars(read_valid_bars(spark, data_dir))
    )
    return write_dataset(
        resampled_bars, f"{resolve_output_folder(spark, output_dir)}/resampled_bars"
    )


def merge_bar_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the current bars, merge the vendor's revisions into them, and return the table."""
    store = BarStore(spark, f"{resolve_output_folder(spark, output_dir)}/bar_store")
    store.create(read_valid_bars(spark, data_dir))
    store.merge(read_table(spark, data_dir, "bar_revisions"))
    return store.read()


def bar_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each bar with its validity interval (SCD Type 2)."""
    revisions = read_table(spark, data_dir, "bar_revisions")
    history = versions.build_version_history(
        read_valid_bars(spark, data_dir), revisions
    )
    return write_dataset(
        history, f"{resolve_output_folder(spark, output_dir)}/bar_history"
    )


def incremental_indicator_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_from: datetime = LAST_LOAD_START,
) -> DataFrame:
    """Refresh stored indicators incrementally and return the inserted and updated rows.

    Bars received before ``load_from`` form the initial load; the rest form the incremental load.
    """
    bars = read_valid_bars(spark, data_dir)
    columns = (indicators.sma(90), indicators.macd().signal, indicators.rsi(14))
    store = IndicatorStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/indicator_store", columns
    )
    store.create(bars.filter(f"received_at < {timestamp_literal(load_from)}"))
    changes = store.load(bars.filter(f"received_at >= {timestamp_literal(load_from)}"))
    return changes.select("bar_id", "symbol", "ts", "change_kind", *map(str, columns))
