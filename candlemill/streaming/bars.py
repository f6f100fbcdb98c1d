"""Streaming jobs that maintain tables from raw bars, CSV files and revisions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from candlemill.functions.bars import BAR_METRICS, REJECTION_REASON, OHLCV_COLUMNS
from candlemill.functions.formulas import with_derived_columns, to_aliased_columns
from candlemill.operators.cleaning import filter_valid_bars, volume_bounds
from candlemill.operators.enrichment import prepare_bars
from candlemill.operators.lookup import join_lookup
from candlemill.operators.summaries import period_profile
from candlemill.operators.versions import (
    BAR_KEY,
    get_latest_revisions,
    find_unapplied_revisions,
)
from candlemill.sources.batch_tables import UpsertTable
from candlemill.streaming.job import StreamJob


def ingest_csv(lines: DataFrame, folder: str) -> StreamJob:
    """Append valid, enriched CSV rows to ``bars``, and rejects with a reason to ``quarantine``."""
    bars_df = prepare_bars(filter_valid_bars(lines)).select(
        "file_name", "ts", *OHLCV_COLUMNS, "year", *BAR_METRICS
    )
    rejected_df = with_derived_columns(lines, reason=REJECTION_REASON).filter(
        "reason IS NOT NULL"
    )
    return (
        StreamJob(lines.sparkSession, folder)
        .append("bars", bars_df)
        .append("quarantine", rejected_df)
    )


def live_yearly_stats(raw: DataFrame, folder: str) -> StreamJob:
    """Maintain ``yearly_stats``. State is a few aggregates per year, so no late bar is dropped."""
    keys = ["symbol", "year"]
    yearly_stats_df = period_profile(filter_valid_bars(raw), "year").select(
        *keys,
        "bar_count",
        "avg_price",
        "max_price",
        "min_price",
        "avg_volume",
        "volatility"
    )
    return StreamJob(raw.sparkSession, folder).upsert(
        "yearly_stats", yearly_stats_df, keys
    )


def live_corrections(revisions: DataFrame, folder: str) -> StreamJob:
    """Upsert each bar's latest-issued revision into ``corrections``, regardless of arrival order.

    Each micro-batch is merged against the stored table, so the query itself is stateless.
    """
    job = StreamJob(revisions.sparkSession, folder)
    schema = get_latest_revisions(revisions).schema
    corrections_table = UpsertTable(job.spark, job.path("corrections"), schema, BAR_KEY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        corrections_table.write(
            find_unapplied_revisions(corrections_table.read(before=batch_id), batch_df),
            batch_id,
        )

    return job.for_each_batch(revisions, merge_batch, corrections=corrections_table)


def day_ticker(
    raw: DataFrame, folder: str, allowance: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Append each series' trailing 24-hour high, low and volume to ``ticker`` every six hours."""
    job = StreamJob(raw.sparkSession, folder)
    bars_df = job.on_time(filter_valid_bars(raw), "ts", "received_at", allowance)
    agg_exprs = {"high": "max(high)", "low": "min(low)", "volume": "sum(volume)"}
    windowed_df = bars_df.groupBy("symbol", window("ts", "24 hours", "6 hours")).agg(
        *to_aliased_columns(**agg_exprs, bar_count="count(*)")
    )
    ticker_df = windowed_df.selectExpr(
        "symbol", "window.end AS window_end", *agg_exprs, "bar_count"
    )
    return job.append("ticker", ticker_df)


def volume_alerts(raw: DataFrame, history_df: DataFrame, folder: str) -> StreamJob:
    """Append to ``alerts`` each bar outside the volume bounds of its series' valid history."""
    job = StreamJob(raw.sparkSession, folder)
    bounds_df = job.pinned("bounds", volume_bounds(history_df).filter("volume_varies"))
    classified_df = with_derived_columns(
        join_lookup(filter_valid_bars(raw), bounds_df),
        side="CASE WHEN volume > upper_bound THEN 'high' WHEN volume < lower_bound THEN 'low' END",
    )
    alerts_df = classified_df.filter("side IS NOT NULL").select(
        "bar_id", "symbol", "ts", "volume", "lower_bound", "upper_bound", "side"
    )
    return job.append("alerts", alerts_df)
