"""Window computations that scale to series of any length and match a plain window's results."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candlemill.functions.bars import BAR_ORDER
from candlemill.functions.formulas import (
    with_derived_columns,
    struct_expr,
    aggregate_by,
)
from candlemill.functions.rolling import WINDOW_PLACEHOLDER, Rolling
from candlemill.operators.blocks import (
    BLOCK_KEYS,
    Blocks,
    split_into_blocks,
    partition_by_series,
)
from candlemill.operators.lookup import null_safe_join


def lookback(columns: Iterable[Rolling]) -> int:
    """Return the number of preceding rows needed to compute all the columns."""
    return max(column.lookback for column in columns)


def with_rolling(
    df: DataFrame, columns: Sequence[Rolling], order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """Add any number of rolling columns with a single shuffle and sort."""
    return build_rolling_blocks(df, columns, order).unblocked()


def with_rolling_on_short_series(
    df: DataFrame, columns: Sequence[Rolling], order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """Like ``with_rolling``, for series that are known to be short, such as one row per day."""
    return apply_rolling(partition_by_series(df, order), columns).unblocked()


def build_rolling_blocks(
    df: DataFrame, columns: Sequence[Rolling], order: Sequence[str] = BAR_ORDER
) -> Blocks:
    """Add rolling columns and keep the block partitioning, so later steps can reuse the sort."""
    lookahead = max(column.lookahead for column in columns)
    return apply_rolling(
        split_into_blocks(df, order, lookback(columns), lookahead), columns
    )


def apply_rolling(blocks: Blocks, columns: Sequence[Rolling]) -> Blocks:
    """Add rolling columns to sufficiently padded blocks, then drop the padding rows."""
    blocks, resolved = blocks.gathered(), _resolve_dependencies(columns, {})
    df = blocks.rows.drop(*resolved.keys() & blocks.rows.columns)
    output_columns = [*df.columns, *(column.name for column in columns)]
    by_pass = attrgetter("passes")
    for _, layer in groupby(sorted(resolved.values(), key=by_pass), by_pass):
        exprs = (
            f"{column.formula.replace(WINDOW_PLACEHOLDER, blocks.window)} AS {column}"
            for column in layer
        )
        df = df.selectExpr("*", *exprs)
    return blocks.holding(df.filter("NOT is_padding").selectExpr(*output_columns))


def _resolve_dependencies(
    columns: Iterable[Rolling], resolved: dict[str, Rolling]
) -> dict[str, Rolling]:
    """Add the columns and their inputs to ``resolved`` in topological order, without duplicates."""
    for column in columns:
        if column.name not in resolved:
            _resolve_dependencies(column.inputs, resolved)
        if resolved.setdefault(column.name, column) != column:
            raise ValueError(f"Two different rolling columns are called {column}")
    return resolved


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from a series' first row through the current or previous row.

    The SQL templates aggregate over a window (``along_window``), reduce a block to one value
    (``of_block``), and merge the ``{earlier}`` blocks' value with the value ``{within}`` the
    current block (``joined``).
    """

    column: str
    along_window: str
    of_block: str
    joined: str
    include_current: bool


def running_sum(column: str) -> RunningAggregate:
    """Define a cumulative sum."""
    merge_template = "coalesce({earlier} + {within}, {within}, {earlier})"
    return RunningAggregate(
        column, "sum({})", "sum({})", merge_template, include_current=True
    )


def running_max(column: str, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative maximum."""
    return RunningAggregate(
        column, "max({})", "max({})", "greatest({earlier}, {within})", include_current
    )


def last_non_null(column: str, include_current: bool = True) -> RunningAggregate:
    """Define a forward fill: the latest non-null value, with unbounded lookback."""
    block_template = "max_by({0}, {sort_key}) FILTER (WHERE {0} IS NOT NULL)"
    merge_template = "coalesce({within}, {earlier})"
    return RunningAggregate(
        column, "last({}, true)", block_template, merge_template, include_current
    )


def with_running_aggregates(
    blocks: Blocks, restart_by: Sequence[str] = (), **aggregates: RunningAggregate
) -> DataFrame:
    """Add cumulative aggregates from the start of each series. The blocks must not be padded.

    The aggregates reset whenever ``restart_by`` changes, so it must follow the series' sort order,
    as a date does. If a series spans several blocks, each block is joined to the aggregates of
    the blocks before it.
    """
    keys = [*BLOCK_KEYS, *restart_by]
    order = [column for column in blocks.order if column not in restart_by]
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    within_block = {
        name: _cumulative_expr(
            agg.along_window.format(agg.column), window, agg.include_current
        )
        for name, agg in aggregates.items()
    }
    df = with_derived_columns(blocks.gathered().rows, **within_block)
    if blocks.any_cut:
        preceding = broadcast(
            _preceding_block_aggregates(blocks, restart_by, aggregates)
        )
        merge_exprs = {
            name: agg.joined.format(earlier=f"earlier_{name}", within=name)
            for name, agg in aggregates.items()
        }
        joined = null_safe_join(df, preceding, ["symbol", "block", *restart_by], "left")
        df = with_derived_columns(joined, **merge_exprs).selectExpr(*df.columns)
    return blocks.holding(df).unblocked()


def _preceding_block_aggregates(
    blocks: Blocks, restart_by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the aggregate values that carry over into each block from the preceding ones.

    Only one ``restart_by`` group can cross a block boundary, so each block gets at most one row.
    """
    group_keys = ["symbol", *restart_by]
    block_exprs = {
        name: agg.of_block.format(agg.column, sort_key=struct_expr(*blocks.order))
        for name, agg in aggregates.items()
    }
    window = f"PARTITION BY {', '.join(group_keys)} ORDER BY block"
    preceding_exprs = {
        f"earlier_{name}": _cumulative_expr(
            agg.along_window.format(name), window, False
        )
        for name, agg in aggregates.items()
    }
    per_block = aggregate_by(
        blocks.rows.filter("block > 0"), [*group_keys, "block"], **block_exprs
    )
    per_block = with_derived_columns(
        per_block, continues=f"row_number() OVER ({window}) > 1", **preceding_exprs
    )
    return per_block.filter("continues").select(*group_keys, "block", *preceding_exprs)


def _cumulative_expr(aggregate: str, window: str, include_current: bool) -> str:
    frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
    return (
        f"{aggregate} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )
