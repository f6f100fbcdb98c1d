"""Exact return quantiles, and approximate volume quantiles from storable, mergeable sketches."""

from pyspark.sql import DataFrame

from candlemill.functions.bars import BAR_METRICS
from candlemill.functions.formulas import (
    with_derived_columns,
    to_aliased_columns,
    aggregate_by,
)
from candlemill.operators.enrichment import with_calendar
from candlemill.operators.lookup import join_lookup
from candlemill.operators.selection import (
    extent_aggregates,
    quantile_aggregates,
    with_brackets,
)
from candlemill.sources.workspace import checkpoint_result

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
VOLUME_QUANTILES = {"median_volume": 0.5, "p90_volume": 0.9, "p99_volume": 0.99}


def return_quantiles(bars: DataFrame) -> DataFrame:
    """Compute the exact median and tail quantiles of bar returns per series and year."""
    keys, value_col = ["symbol", "year"], "bar_return"
    returns = with_derived_columns(
        with_calendar(bars), bar_return=BAR_METRICS[value_col]
    )
    yearly_extents = checkpoint_result(
        aggregate_by(returns, keys, **extent_aggregates(value_col))
    )
    bracketed = join_lookup(
        returns,
        with_brackets(yearly_extents, returns, keys, value_col, RETURN_QUANTILES),
        keys,
    )
    return aggregate_by(
        bracketed,
        keys,
        bar_count="count(*)",
        **quantile_aggregates(RETURN_QUANTILES, value_col),
    )


def monthly_volume_sketches(bars: DataFrame, sketch_size: int = 400) -> DataFrame:
    """Build a KLL sketch of volume per series and month.

    At the default ``sketch_size``, a sketch takes about 10 KB and has a rank error of about 0.7%.
    """
    return aggregate_by(
        with_calendar(bars),
        ["symbol", "year", "month"],
        bar_count="count(*)",
        sketch=f"kll_sketch_agg_double(volume, {sketch_size})",
    )


def volume_quantiles(sketches: DataFrame) -> DataFrame:
    """Merge sketches into volume quantiles per series and year; a null year means all time."""
    merged = sketches.groupingSets(
        [["symbol", "year"], ["symbol"]], "symbol", "year"
    ).agg(
        *to_aliased_columns(
            bar_count="sum(bar_count)", sketch="kll_merge_agg_double(sketch)"
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {level}D) AS {name}"
        for name, level in VOLUME_QUANTILES.items()
    )
    return merged.selectExpr("symbol", "year", "bar_count", *quantile_exprs)
