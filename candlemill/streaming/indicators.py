"""Streaming technical indicators.

Each series' most recent bars are stored in a state table. Every micro-batch is combined with them
and run through the batch operators, which split a skewed symbol into blocks. Per-key streaming
state would instead send all of that symbol's bars through a single task.
"""

from functools import partial

from pyspark.sql import DataFrame

from candlemill.functions.formulas import aggregate_by
from candlemill.functions.indicators import SNAPSHOT_INDICATORS
from candlemill.operators.blocks import split_into_blocks, newest_rows
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.lookup import join_lookup, null_safe_join
from candlemill.operators.windows import (
    lookback,
    running_max,
    with_rolling,
    with_rolling_on_short_series,
    with_running_aggregates,
)
from candlemill.session import run_concurrently
from candlemill.sources.batch_tables import AppendTable, UpsertTable
from candlemill.sources.workspace import checkpoint_result
from candlemill.streaming.job import StreamJob

_BAR_COLUMNS = ("symbol", "bar_id", "ts", "close")
_RETAINED_BAR_COUNT = lookback(SNAPSHOT_INDICATORS) + 1

_INDICATOR_SCHEMA = (
    "symbol string, bar_id bigint, ts timestamp, close double, "
    + ", ".join(f"{column} double" for column in SNAPSHOT_INDICATORS)
)


class _RecentBarsState:
    """State table with enough recent bars per series to cover the indicator lookback."""

    def __init__(self, job: StreamJob):
        schema = "symbol string, bars array<struct<bar_id: bigint, ts: timestamp, close: double>>"
        self._table = UpsertTable(
            job.spark, job.path("recent_bars"), schema, ["symbol"]
        )

    def before(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Return the bars stored before this batch for the symbols that appear in it."""
        symbols_df = batch_df.select("symbol").distinct()
        state_df = null_safe_join(
            self._table.read(before=batch_id), symbols_df, ["symbol"], "semi"
        )
        return checkpoint_result(state_df.selectExpr("symbol", "inline(bars)"))

    def keep(self, batch_id: int, bars_df: DataFrame) -> DataFrame:
        """Store each series' most recent bars and return them with their ``recency`` rank."""
        newest_first_expr = "sort_array(collect_list(struct(recency, struct(bar_id, ts, close) AS bar)))"
        state_df = aggregate_by(
            newest_rows(bars_df, _RETAINED_BAR_COUNT),
            ["symbol"],
            bars=f"{newest_first_expr}.bar",
        )
        retained_df = self._table.write(state_df, batch_id).selectExpr(
            "symbol", "posexplode(bars)"
        )
        return retained_df.selectExpr("symbol", "col.*", "pos + 1 AS recency")


def live_indicators(raw: DataFrame, folder: str) -> StreamJob:
    """Append each bar with its indicators to ``indicators`` as it arrives.

    Emitted rows are final, so out-of-order bars and duplicate timestamps in a series are dropped.
    """
    job = StreamJob(raw.sparkSession, folder)
    output_table = AppendTable(job.spark, job.path("indicators"), _INDICATOR_SCHEMA)
    state = _RecentBarsState(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = state.before(batch_id, batch_df)
        in_order_df = _drop_out_of_order_bars(batch_df, history_df).selectExpr(
            *_BAR_COLUMNS, "true AS is_new"
        )
        bars_df = checkpoint_result(
            in_order_df.union(history_df.selectExpr(*_BAR_COLUMNS, "false"))
        )

        def write_indicators() -> None:
            output_table.write(
                with_rolling(bars_df, SNAPSHOT_INDICATORS).filter("is_new"), batch_id
            )

        run_concurrently(
            batch_df.sparkSession,
            [write_indicators, partial(state.keep, batch_id, bars_df)],
        )

    valid_df = filter_valid_bars(raw).select(*_BAR_COLUMNS, "received_at")
    return job.for_each_batch(valid_df, process_batch, indicators=output_table)


def _drop_out_of_order_bars(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Keep only bars with a later timestamp than every stored or earlier bar of their series."""
    bars_df = join_lookup(
        batch_df, aggregate_by(history_df, ["symbol"], stored_ts="max(ts)"), how="left"
    )
    arrival_blocks = split_into_blocks(bars_df, order=("received_at", "bar_id"))
    bars_df = with_running_aggregates(
        arrival_blocks, seen_ts=running_max("ts", include_current=False)
    )
    return bars_df.filter("(ts > greatest(stored_ts, seen_ts)) IS NOT FALSE")


def live_snapshot(raw: DataFrame, folder: str) -> StreamJob:
    """Upsert each series' latest bar and indicators into ``snapshot``, corrected for late bars."""
    job = StreamJob(raw.sparkSession, folder)
    snapshot_table = UpsertTable(
        job.spark, job.path("snapshot"), _INDICATOR_SCHEMA, ["symbol"]
    )
    state = _RecentBarsState(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        retained_df = state.keep(
            batch_id, batch_df.union(state.before(batch_id, batch_df))
        )
        enriched_df = with_rolling_on_short_series(retained_df, SNAPSHOT_INDICATORS)
        snapshot_table.write(enriched_df.filter("recency = 1"), batch_id)

    return job.for_each_batch(
        filter_valid_bars(raw).select(*_BAR_COLUMNS),
        process_batch,
        snapshot=snapshot_table,
    )
