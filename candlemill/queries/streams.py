"""Queries that replay stored tables through a streaming job and return its final table.

Each job has its own folder in ``output_dir``, so a later call resumes from the previous run.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.calendar import timestamp_literal
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.queries.inputs import resolve_output_folder
from candlemill.sources.filesystem import make_transient_folder
from candlemill.sources.tables import read_table
from candlemill.streaming import bars, indicators, off_range, trades
from candlemill.streaming.job import StreamJob
from candlemill.streaming.replay import Feed, create_csv_feed, replay, create_table_feed

ALERTS_FROM = datetime(2024, 1, 1, tzinfo=UTC)

# Revision IDs are not chronological, so revisions are replayed out of order.
_ARRIVAL_ORDER = {
    "bars": "received_at",
    "bar_revisions": "revision_id",
    "trades": "reported_at",
}

_INDICATORS = (
    "ts",
    "close",
    "sma_20",
    "bb_upper",
    "bb_lower",
    "macd",
    "macd_signal",
    "rsi_14",
)


def _resolve_job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the job's folder.

    A job without ``output_dir`` is never resumed, so its inbox is deleted on application exit.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{name}"
    if not output_dir:
        make_transient_folder(spark, f"{folder}/inbox")
    return folder


def _create_feed(spark: SparkSession, data_dir: str, table: str, folder: str) -> Feed:
    source_df = read_table(spark, data_dir, table)
    inbox_dir = f"{folder}/inbox/{table}"
    if table == "bar_csv_lines":
        return create_csv_feed(source_df, inbox_dir)
    return create_table_feed(source_df, _ARRIVAL_ORDER[table], inbox_dir)


def _run_replay(
    define: Callable[[DataFrame, str], StreamJob],
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> StreamJob:
    folder = _resolve_job_folder(spark, output_dir, define.__name__)
    feed = _create_feed(spark, data_dir, table, folder)
    return replay(define(feed.stream, folder), [feed])


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive and return the valid, enriched bars."""
    job = _run_replay(bars.ingest_csv, "bar_csv_lines", spark, data_dir, output_dir)
    return job.table("bars")


def stream_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the indicators emitted for each bar on arrival."""
    job = _run_replay(indicators.live_indicators, "bars", spark, data_dir, output_dir)
    return job.table("indicators").select("bar_id", "symbol", *_INDICATORS)


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live snapshot of each instrument's latest bar and indicators."""
    job = _run_replay(indicators.live_snapshot, "bars", spark, data_dir, output_dir)
    return job.table("snapshot").select("symbol", "bar_id", *_INDICATORS)


def stream_yearly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the yearly trend and volatility table incrementally, without rereading history."""
    job = _run_replay(bars.live_yearly_stats, "bars", spark, data_dir, output_dir)
    return job.table("yearly_stats")


def stream_apply_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each bar's latest correction, handling duplicate and out-of-order revisions."""
    job = _run_replay(
        bars.live_corrections, "bar_revisions", spark, data_dir, output_dir
    )
    return job.table("corrections")


def stream_day_ticker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each instrument's high, low and volume over 24-hour windows sliding by six hours."""
    job = _run_replay(bars.day_ticker, "bars", spark, data_dir, output_dir)
    return job.table("ticker")


def stream_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alerts_from: datetime = ALERTS_FROM,
) -> DataFrame:
    """Alert on incoming bars outside the volume bounds of bars received before ``alerts_from``."""
    raw_bars = read_table(spark, data_dir, "bars")
    history = filter_valid_bars(
        raw_bars.filter(f"received_at < {timestamp_literal(alerts_from)}")
    )
    incoming_bars = raw_bars.filter(f"received_at >= {timestamp_literal(alerts_from)}")
    folder = _resolve_job_folder(spark, output_dir, "volume_alerts")
    feed = create_table_feed(incoming_bars, "received_at", f"{folder}/inbox/bars")
    job = bars.volume_alerts(feed.stream, history, folder)
    return replay(job, [feed]).table("alerts")


def stream_trade_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the trade stream into five-minute bars, dropping duplicate and late trades."""
    job = _run_replay(trades.live_trade_bars, "trades", spark, data_dir, output_dir)
    return job.table("bars")


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize trades into bursts using a five-minute inactivity gap."""
    job = _run_replay(trades.trading_bursts, "trades", spark, data_dir, output_dir)
    return job.table("bursts")


def stream_off_range_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find trades priced outside their bar's high-low range using a stream-stream join."""
    folder = _resolve_job_folder(spark, output_dir, "off_range_trades")
    bar_feed, trade_feed = (
        _create_feed(spark, data_dir, table, folder) for table in ("bars", "trades")
    )
    instruments = read_table(spark, data_dir, "instruments")
    job = off_range.off_range_trades(
        trade_feed.stream, bar_feed.stream, instruments, folder
    )
    return replay(job, [bar_feed, trade_feed]).table("off_range")
