"""Validate the trade stream against the bar stream.

Trades and bars are joined on time slots one bar long. Spark's stream-stream join would process a
slot in one task, however skewed it is. Instead, events are logged to a table, and each micro-batch
joins the slots it affects, salting each slot into a number of tiles that depends on its size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from candlemill.functions.calendar import SECONDS_PER_DAY
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.lookup import join_lookup
from candlemill.operators.trades import IS_VALID_TRADE, with_bar_length
from candlemill.sources.batch_tables import AppendTable
from candlemill.sources.workspace import checkpoint_result
from candlemill.streaming.job import StreamJob, is_late

_SLOT_KEYS = ["symbol", "slot"]

_FLAGGED_SCHEMA = (
    "trade_id bigint, bar_id bigint, symbol string, traded_at timestamp, price double, "
    "high double, low double, side string"
)
_BATCH_BOUNDS_SCHEMA = (
    "logged_in bigint, is_trade boolean, last_moment bigint, last_arrival bigint"
)


def off_range_trades(
    raw_trades_df: DataFrame,
    raw_bars_df: DataFrame,
    instruments_df: DataFrame,
    folder: str,
    allowed_lateness: timedelta = timedelta(hours=48),
    tile_rows: int = 2_000,
) -> StreamJob:
    """Append to ``off_range`` each trade priced outside the range of a bar covering its timestamp.

    Each stream must be in arrival order. Rows delayed beyond ``allowed_lateness`` are dropped.
    """
    job = StreamJob(raw_trades_df.sparkSession, folder)
    bar_lengths_df = instruments_df.filter(f"bar_seconds <= {SECONDS_PER_DAY}").select(
        "symbol", "bar_seconds"
    )
    events_df = _events(
        raw_trades_df,
        raw_bars_df,
        job.pinned("bar_lengths", bar_lengths_df),
        allowed_lateness,
    )
    arrival_log = ArrivalLog(job, events_df, allowed_lateness)
    flagged_table = AppendTable(job.spark, job.path("off_range"), _FLAGGED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_table.write(
            _find_new_flagged_pairs(
                arrival_log.add(batch_df, batch_id), batch_id, tile_rows
            ),
            batch_id,
        )

    return job.for_each_batch(events_df, process_batch, off_range=flagged_table)


class ArrivalLog:
    """An event log by batch that also tracks which batches can still match future events."""

    def __init__(
        self, job: StreamJob, events_df: DataFrame, allowed_lateness: timedelta
    ):
        self._events = AppendTable(job.spark, job.path("arrivals"), events_df.schema)
        self._live = AppendTable(
            job.spark, job.path("live_batches"), _BATCH_BOUNDS_SCHEMA
        )
        self._reach = int(allowed_lateness.total_seconds()) + SECONDS_PER_DAY + 1

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch and return its slots' deduplicated events, each with its first batch ID."""
        new_events_df = self._events.write(batch_df, batch_id)
        new_bounds_df = aggregate_by(
            with_derived_columns(new_events_df, logged_in=f"{batch_id}L"),
            ["logged_in", "is_trade"],
            last_moment="unix_seconds(max(moment))",
            last_arrival="unix_seconds(max(arrived_at))",
        )
        previous_bounds_df = self._live.read_batches(
            self._live.batches(before=batch_id)[-1:]
        ).drop("batch")
        live_bounds = new_bounds_df.union(previous_bounds_df).collect()
        last_arrival_by_stream = {
            row.is_trade: row.last_arrival for row in sorted(live_bounds)
        }
        watermark = (
            min(
                last_arrival_by_stream.get(True, 0),
                last_arrival_by_stream.get(False, 0),
            )
            - self._reach
        )
        retained_bounds_df = new_bounds_df.union(previous_bounds_df).filter(
            f"last_moment >= {watermark}"
        )
        self._live.write(retained_bounds_df.repartition(1), batch_id)

        live_events_df = self._events.read_batches(
            sorted({row.logged_in for row in live_bounds})
        )
        affected_df = join_lookup(
            live_events_df,
            new_events_df.select(*_SLOT_KEYS).distinct(),
            _SLOT_KEYS,
            spread_by="id",
        )
        return checkpoint_result(
            aggregate_by(affected_df, new_events_df.columns, batch="min(batch)")
        )


def _events(
    raw_trades_df: DataFrame,
    raw_bars_df: DataFrame,
    bar_lengths_df: DataFrame,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Union on-time trades and bars, one row per overlapped slot; a trade's high/low is its price."""
    trades_df = raw_trades_df.filter(IS_VALID_TRADE).selectExpr(
        "true AS is_trade",
        "trade_id AS id",
        "symbol",
        "traded_at AS moment",
        "reported_at AS arrived_at",
        "price AS high",
        "price AS low",
    )
    bars_df = filter_valid_bars(raw_bars_df).selectExpr(
        "false", "bar_id", "symbol", "ts", "received_at", "high", "low"
    )
    on_time_df = trades_df.union(bars_df).filter(
        f"NOT {is_late('moment', 'arrived_at', allowed_lateness)}"
    )
    start_expr = "unix_seconds(moment)"
    end_expr = f"{start_expr} + IF(is_trade, 0, bar_seconds - 1)"
    slot_expr = (
        f"explode(sequence({start_expr} DIV bar_seconds, ({end_expr}) DIV bar_seconds))"
    )
    return with_derived_columns(
        with_bar_length(on_time_df, bar_lengths_df, "id"), slot=slot_expr
    )


def _find_new_flagged_pairs(
    events_df: DataFrame, batch_id: int, tile_rows: int
) -> DataFrame:
    """Return this batch's new off-range trade/bar pairs, pruning non-candidates before the join."""
    slot_stats_df = aggregate_by(
        events_df,
        _SLOT_KEYS,
        dearest="max(high) FILTER (WHERE is_trade)",
        cheapest="min(low) FILTER (WHERE is_trade)",
        lowest_high="min(high) FILTER (WHERE NOT is_trade)",
        highest_low="max(low) FILTER (WHERE NOT is_trade)",
        trade_parts=f"ceil(count_if(is_trade) / {tile_rows})",
        bar_parts=f"ceil(count_if(NOT is_trade) / {tile_rows})",
    )
    candidate_slots_df = slot_stats_df.filter(
        "dearest > lowest_high OR cheapest < highest_low"
    )
    events_df = join_lookup(
        events_df, candidate_slots_df, _SLOT_KEYS, spread_by="id", read_often=True
    )
    trades_df = events_df.filter(
        "is_trade AND (high > lowest_high OR low < highest_low)"
    ).selectExpr(
        *_build_tile_exprs("trade", "bar"), "moment AS traded_at", "high AS price"
    )
    bars_df = events_df.filter(
        "NOT is_trade AND (dearest > high OR cheapest < low)"
    ).selectExpr(
        *_build_tile_exprs("bar", "trade"),
        "unix_seconds(moment) AS start",
        "bar_seconds",
        "high",
        "low",
    )
    pairs_df = trades_df.join(bars_df, [*_SLOT_KEYS, "trade_part", "bar_part"]).filter(
        f"""{batch_id} IN (trade_batch, bar_batch) AND (price > high OR price < low)
        AND unix_seconds(traded_at) BETWEEN start AND start + bar_seconds - 1"""
    )
    return with_derived_columns(pairs_df, side="IF(price > high, 'above', 'below')")


def _build_tile_exprs(side: str, other_side: str) -> list[str]:
    """Hash each event to one salt on its own side and replicate it across the other side's salts."""
    return [
        *_SLOT_KEYS,
        f"id AS {side}_id",
        f"batch AS {side}_batch",
        f"pmod(hash(id), {side}_parts) AS {side}_part",
        f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
    ]
