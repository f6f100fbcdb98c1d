"""Exact quantiles for groups of any size, without sorting a large group in a single task.

Each quantile is tracked by a bracket: its ``low`` and ``high`` bounds, the row count within them
(``size``), and the quantile's ``rank`` among those rows. While a bracket holds too many rows, a
distributed histogram narrows it to one bucket. Only the remaining values are collected and sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.operators.lookup import join_lookup, null_safe_join
from candlemill.session import whole_group_rows
from candlemill.sources.workspace import checkpoint_result, stage_as_parquet

_NUM_BUCKETS = 4_096


def extent_aggregates(column: str) -> dict[str, str]:
    """Return the per-group count, min and max expressions that ``with_brackets`` requires."""
    return {"size": "count(*)", "low": f"min({column})", "high": f"max({column})"}


def with_brackets(
    groups: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Add a bracket column to ``groups`` for each quantile level.

    ``groups`` must be checkpointed and contain the ``extent_aggregates`` of ``column``.
    """
    max_rows = whole_group_rows(df.sparkSession)
    initial_brackets = {
        name: f"struct(low, high, size, {_rank_expr(level, 'size')} AS rank)"
        for name, level in levels.items()
    }
    large_groups = groups.filter(f"size > {max_rows} AND low < high").select(*keys)
    groups = with_derived_columns(groups, **initial_brackets).drop(
        "size", "low", "high"
    )
    if large_groups.isEmpty():
        return groups
    values = stage_as_parquet(
        join_lookup(df, large_groups, keys).selectExpr(
            *keys, "bar_id", f"{column} AS value"
        )
    )
    for name in levels:
        is_oversized = f"{name}.size > {max_rows} AND {name}.low < {name}.high"
        while not (
            oversized := groups.filter(is_oversized).select(*keys, f"{name}.*")
        ).isEmpty():
            narrowed = null_safe_join(
                groups, _narrow_brackets(values, oversized, keys), keys, "left"
            )
            groups = checkpoint_result(
                with_derived_columns(
                    narrowed, **{name: f"coalesce(next, {name})"}
                ).drop("next")
            )
    return groups


def quantile_aggregates(levels: Mapping[str, float], column: str) -> dict[str, str]:
    """Return aggregate expressions that select each quantile from rows joined to their brackets.

    Brackets may be null for groups small enough to be collected in full.
    """
    is_candidate = " OR ".join(
        f"{name} IS NULL OR {column} BETWEEN {name}.low AND {name}.high "
        f"AND {name}.low < {name}.high"
        for name in levels
    )
    sorted_values = f"sort_array(collect_list(IF({is_candidate}, {column}, NULL)))"
    return {
        name: f"""IF(max({name}.low) = max({name}.high), max({name}.low), get({sorted_values}, int(IF(
            max({name}.rank) IS NULL, {_rank_expr(level, f"size({sorted_values})")} - 1,
            array_position({sorted_values}, max({name}.low)) + max({name}.rank) - 2))))"""
        for name, level in levels.items()
    }


def _rank_expr(level: float, size_expr: str) -> str:
    return f"bigint(greatest(ceil({level}BD * {size_expr}), 1))"


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each bracket to the histogram bucket that contains its rank.

    Buckets are both linear and logarithmic, so an outlier can't force all other values into one.
    """
    bucketed = with_derived_columns(
        join_lookup(values, brackets, keys).filter("value BETWEEN low AND high"),
        share=f"floor({_NUM_BUCKETS} * try_divide(value / 2 - low / 2, high / 2 - low / 2))",
        magnitude="floor(sign(value) * (log2(abs(value)) + 1075))",
    )
    buckets = aggregate_by(
        bucketed, [*keys, "rank", "share", "magnitude"], **extent_aggregates("value")
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY low)"
    buckets = with_derived_columns(buckets, rank=f"rank - (sum(size) {window} - size)")
    target_buckets = buckets.filter("rank BETWEEN 1 AND size")
    return target_buckets.selectExpr(*keys, "struct(low, high, size, rank) AS next")
