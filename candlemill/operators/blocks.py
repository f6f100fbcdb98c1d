"""Range-partition long series into blocks of consecutive rows, so ordered work runs in parallel.

A window partitioned by symbol sorts a whole series in one task. Here, split points are chosen from
a sample of the rows instead, and the work is partitioned by symbol and ``block``. Split points are
full sort keys rather than dates, so a skewed day or many bars with one timestamp are split as well.
A sample that is itself too large for one task is split recursively.

A block can be padded with copies of adjacent rows, for window frames that cross its boundaries.
One extra pass over the keys of the split series finds the exact padding bounds.

The sample affects only load balancing, never results. It is checkpointed, so a task that is retried
after executor loss assigns every row to the same block as before.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, typeof, xxhash64

from candlemill.functions.bars import BAR_ORDER
from candlemill.functions.formulas import (
    with_derived_columns,
    struct_expr,
    aggregate_by,
)
from candlemill.operators.lookup import join_lookup, null_safe_join
from candlemill.session import block_rows, get_rows_per_task, whole_group_rows
from candlemill.sources.workspace import checkpoint_result

# ``slot`` is derived from the other two keys. It assigns a series' blocks to tasks round-robin.
BLOCK_KEYS = ("symbol", "block", "slot")

# Approximate cap on the blocks across all split series, so a table with one row per block can be
# broadcast at any data size. Blocks exceed a million rows only beyond a trillion rows in total.
MAX_BLOCKS = 1_000_000

_MAX_TASKS = 100_000
_SAMPLES_PER_BLOCK = 48

# Approximate minimum ratio of a block's size to its padding.
_ROWS_PER_PADDING_ROW = 4

# Rows are assigned to blocks by a multi-level range join, with at most this many ranges compared
# per row at each level.
_FAN_OUT = 32


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` number: 0 in an unsplit series, and 1, 2, ... in a split one.

    ``is_padding`` marks rows copied from adjacent blocks as window context. ``any_cut`` is false if
    no series is split, in which case no state has to be carried between blocks. ``tasks`` is the
    partition count for the pending repartition; if None, partitioning is left to Spark.
    """

    rows: DataFrame
    order: tuple[str, ...]
    any_cut: bool
    tasks: int | None = None

    @property
    def window(self) -> str:
        """The SQL window specification over each block, without a frame."""
        return f"PARTITION BY {', '.join(BLOCK_KEYS)} ORDER BY {', '.join(self.order)}"

    def holding(self, rows: DataFrame) -> "Blocks":
        """Return the same blocks with new ``rows``, which may have other columns or be filtered."""
        return replace(self, rows=rows)

    def gathered(self) -> "Blocks":
        """Repartition so that each block's rows are co-located.

        The cost of ordered work scales with row count, so tasks are sized by rows rather than by
        shuffle bytes.
        """
        if self.tasks is None:
            return self
        return replace(
            self, rows=self.rows.repartitionById(self.tasks, "slot"), tasks=None
        )

    def gathered_in_order(self) -> "Blocks":
        """Like ``gathered``, but by range, so window output is sorted by symbol and ``order``."""
        return replace(
            self,
            rows=self.rows.repartitionByRange(self.tasks, "symbol", "block"),
            tasks=None,
        )

    def unblocked(self) -> DataFrame:
        """Drop the padding rows and the block columns."""
        return self.rows.filter("NOT is_padding").drop("block", "slot", "is_padding")


def partition_by_series(rows: DataFrame, order: Sequence[str] = BAR_ORDER) -> Blocks:
    """Assign one block per series. Use this for series that are known to be short."""
    rows = with_derived_columns(
        rows, block="0", slot="hash(symbol)", is_padding="false"
    )
    return Blocks(rows, tuple(order), any_cut=False)


def split_into_blocks(
    rows: DataFrame,
    order: Sequence[str] = BAR_ORDER,
    before: int = 0,
    after: int = 0,
    fewest_rows: int = 1,
) -> Blocks:
    """Split long series into blocks of at least ``fewest_rows``, padded ``before`` and ``after``.

    ``order`` must be unique within a series.
    """
    spark = rows.sparkSession
    keyed_df = with_derived_columns(rows, sort_key=struct_expr(*order))
    sample = _sample_keys(keyed_df, _SAMPLES_PER_BLOCK / block_rows(spark))
    rows_per_task = get_rows_per_task(spark, sample.size / sample.rate)
    tasks = min(int(sample.size / sample.rate / rows_per_task) + 1, _MAX_TASKS)
    block_size = max(rows_per_task, _ROWS_PER_PADDING_ROW * (before + after))
    stride = max(
        int(block_size * sample.rate), fewest_rows, sample.size // MAX_BLOCKS + 1
    )
    if sample.longest < 2 * stride:
        return replace(partition_by_series(rows, order), tasks=tasks)

    def assign_rows(ranges: DataFrame) -> DataFrame:
        return _assign_to_ranges(
            keyed_df, ranges, sample.longest // stride, leading=order[0]
        )

    ranges = checkpoint_result(_ranges_from_sample(sample, stride))
    if before or after:
        ranges = checkpoint_result(
            _pad_ranges(ranges, assign_rows(ranges), before, after)
        )
    assigned_df = assign_rows(ranges).selectExpr(
        *rows.columns,
        "coalesce(node + 1, 0) AS block",
        "(hash(symbol) >> 1) + block AS slot",
        f"NOT ({_in_range_expr('own_from', 'own_to')}) AS is_padding",
    )
    return Blocks(assigned_df, tuple(order), any_cut=True, tasks=tasks)


def newest_rows(
    rows: DataFrame,
    count: int,
    order: Sequence[str] = BAR_ORDER,
    tasks: int | None = None,
) -> DataFrame:
    """Return the last ``count`` rows of each series, ranked by ``recency`` (1 is the latest).

    For a long series, only rows at or after its ``count``-th latest sampled key are shuffled.
    ``tasks`` is the number of partitions; if None, partitioning is left to Spark.
    """
    keyed_df = with_derived_columns(rows, sort_key=struct_expr(*order))
    sample = _sample_keys(
        keyed_df, min(_SAMPLES_PER_BLOCK / block_rows(rows.sparkSession), 1 / 8)
    )
    if sample.longest >= 4 * max(count, _SAMPLES_PER_BLOCK):
        nth_latest_keys = newest_rows(sample.keys, count, ["key"]).filter(
            f"recency = {count}"
        )
        cutoffs = nth_latest_keys.selectExpr("symbol", "key AS cutoff")
        keyed_df = join_lookup(keyed_df, cutoffs, how="left", spread_by="sort_key")
        rows = keyed_df.filter("cutoff IS NULL OR sort_key >= cutoff").select(
            *rows.columns
        )
    return newest_rows_of_short_series(rows, count, order, tasks)


def newest_rows_of_short_series(
    rows: DataFrame,
    count: int,
    order: Sequence[str] = BAR_ORDER,
    tasks: int | None = None,
) -> DataFrame:
    """Like ``newest_rows``, but without pre-filtering, for series that are known to be short."""
    if tasks:
        rows = rows.repartition(min(tasks, _MAX_TASKS), "symbol")
    order_desc = ", ".join(f"{column} DESC" for column in order)
    ranked = with_derived_columns(
        rows, recency=f"row_number() OVER (PARTITION BY symbol ORDER BY {order_desc})"
    )
    return ranked.filter(f"recency <= {count}")


class _KeySample(NamedTuple):
    """Sampled ``symbol`` and ``key`` pairs, with their total count and largest per-series count."""

    keys: DataFrame
    rate: float
    size: int
    longest: int


def _sample_keys(keyed_df: DataFrame, rate: float) -> _KeySample:
    """Sample sort keys by hash, which unlike random sampling is pushed below joins to the scan.

    Keys are nested one level deeper each time a sample is resampled, so including their type in the
    hash makes each sample independent of the previous one.
    """
    key_hash = pmod(xxhash64("sort_key", typeof("sort_key")), lit(2**48))
    keys = checkpoint_result(
        keyed_df.filter(key_hash < int(rate * 2**48)).selectExpr(
            "symbol", "sort_key AS key"
        )
    )
    series_counts = keys.groupBy("symbol").count()
    stats = series_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    return _KeySample(keys, min(rate, 1.0), *stats)


def _ranges_from_sample(sample: _KeySample, stride: int) -> DataFrame:
    """Build evenly sized ranges of at least ``stride`` sampled keys. A null bound is unbounded."""
    needs_split = sample.rate < 1 and sample.longest > whole_group_rows(
        sample.keys.sparkSession
    )
    if needs_split:
        sample_blocks = split_into_blocks(
            sample.keys, ["key"], fewest_rows=stride
        ).gathered()
    else:
        sample_blocks = partition_by_series(sample.keys, ["key"])
    ranked = with_derived_columns(
        sample_blocks.rows,
        place=f"row_number() OVER ({sample_blocks.window}) - 1",
        size=f"count(*) OVER (PARTITION BY {', '.join(BLOCK_KEYS)})",
    )
    num_ranges = f"(size DIV {stride})"
    range_starts = ranked.filter(
        f"({num_ranges} > 1 OR block > 0) AND place * {num_ranges} % size < {num_ranges}"
    )
    over_clause = "OVER (PARTITION BY symbol ORDER BY key)"
    range_starts = with_derived_columns(
        range_starts,
        node=f"row_number() {over_clause} - 1",
        own_to=f"lead(key) {over_clause}",
    )
    return range_starts.selectExpr(
        "symbol",
        "node",
        "IF(node > 0, key, NULL) AS own_from",
        "own_to",
        "own_from AS padded_from",
        "own_to AS padded_to",
    )


def _pad_ranges(
    ranges: DataFrame, assigned_df: DataFrame, before: int, after: int
) -> DataFrame:
    """Extend each range by ``before`` and ``after`` rows, going past any neighbour with too few."""
    keys = assigned_df.filter("node IS NOT NULL").select("symbol", "node", "sort_key")
    bound_specs = [("padded_from", before, "DESC", "ASC")] if before else []
    bound_specs += [("padded_to", after + 1, "ASC", "DESC")] if after else []
    for bound_col, offset, key_direction, node_direction in bound_specs:
        depth_expr = f"row_number() OVER (PARTITION BY symbol, node ORDER BY sort_key {key_direction})"
        boundary_keys = (
            with_derived_columns(keys, depth=depth_expr)
            .filter(f"depth = {offset}")
            .drop("depth")
        )
        nearest_key_expr = f"""last(sort_key, true) OVER (PARTITION BY symbol ORDER BY node {node_direction}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        ranges = null_safe_join(ranges, boundary_keys, ["symbol", "node"], "left")
        ranges = with_derived_columns(ranges, **{bound_col: nearest_key_expr}).drop(
            "sort_key"
        )
    return ranges


def _assign_to_ranges(
    rows: DataFrame, ranges: DataFrame, max_ranges: int, leading: str
) -> DataFrame:
    """Join each row to the padded ranges that contain it, narrowing recursively by parent range."""
    join_keys = ["symbol"]
    if max_ranges > _FAN_OUT:
        ranges = with_derived_columns(ranges, parent=f"int(node DIV {_FAN_OUT})")
        parent_ranges = aggregate_by(
            ranges,
            ["symbol", "parent"],
            padded_from="min_by(padded_from, node)",
            padded_to="max_by(padded_to, node)",
        ).withColumnRenamed("parent", "node")
        assigned_df = _assign_to_ranges(
            rows, parent_ranges, math.ceil(max_ranges / _FAN_OUT), leading
        )
        rows = assigned_df.selectExpr(*rows.columns, "node AS parent")
        join_keys.append("parent")
    # The leading sort column alone prunes most ranges and is much cheaper to compare.
    ranges = with_derived_columns(
        ranges, earliest=f"padded_from.{leading}", latest=f"padded_to.{leading}"
    )
    prefilter = f"({leading} < earliest OR {leading} > latest) IS NOT TRUE"
    join_condition = f"{prefilter} AND {_in_range_expr('padded_from', 'padded_to')}"
    return null_safe_join(rows, broadcast(ranges), join_keys, "left", join_condition)


def _in_range_expr(start: str, end: str) -> str:
    return f"({start} IS NULL OR sort_key >= {start}) AND ({end} IS NULL OR sort_key < {end})"
