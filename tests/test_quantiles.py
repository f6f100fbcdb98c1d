"""Tests for exact quantiles and the rank error bounds of quantile sketches, at any group size."""

import math

import numpy as np
import pytest

from candlemill.functions.bars import PRICE_COLUMNS
from candlemill.functions.formulas import aggregate_by
from candlemill.operators import quantiles
from candlemill.operators.selection import extent_aggregates, with_brackets
from candlemill.operators.summaries import (
    period_profile,
    volume_details,
    volume_profile,
)
from candlemill.queries.inputs import read_valid_bars
from candlemill.queries.summaries import return_quantiles, volume_quantile_rollup
from candlemill.session import whole_group_rows
from candlemill.sources.tables import read_table, get_table_path
from candlemill.sources.workspace import checkpoint_result
from tests.comparison import to_pandas


@pytest.fixture(scope="module")
def data_dir(spark, awkward_market, tmp_path_factory):
    """Write the edge-case bars plus a long, multi-file series with heavy-tailed volumes."""
    long_series = spark.range(10_000, 310_000, numPartitions=16).selectExpr(
        "id AS bar_id",
        "'long' AS symbol",
        "1.7e9 + id * 60 AS epoch",
        *(
            f"100 + randn({seed}) AS {price_col}"
            for seed, price_col in enumerate(PRICE_COLUMNS)
        ),
        "exp(2 * randn(9)) AS volume",
        "timestamp_seconds(epoch) AS received_at",
    )
    market_dir = str(tmp_path_factory.mktemp("long-market"))
    raw_df = read_table(spark, awkward_market, "bars").union(long_series)
    raw_df.write.parquet(get_table_path(market_dir, "bars"))
    return market_dir


@pytest.fixture(scope="module")
def values_of(spark, data_dir):
    """Return a function giving a column's sorted values for a result row's symbol and year, if any."""
    bars = to_pandas(read_valid_bars(spark, data_dir)).eval(
        "bar_return = (close - open) / open"
    )

    def get_sorted_values(result_row, column):
        rows = bars[bars.symbol.isin([result_row.symbol])]
        year = result_row.asDict().get("year")
        return np.sort(
            (rows if year is None else rows[rows.ts.dt.year == year])[column]
        )

    return get_sorted_values


def assert_within_rank_bounds(value, sorted_values, min_rank, max_rank):
    assert value in sorted_values
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= value
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def test_medians_are_exact(spark, data_dir, values_of, any_size):
    bars = read_valid_bars(spark, data_dir)
    details_df = volume_details(
        bars, checkpoint_result(period_profile(bars, "all")), ["all"]
    )
    for row in volume_profile(details_df).collect():
        assert row.median_volume == values_of(row, "volume")[(row.bar_count - 1) // 2]


def test_brackets_converge_despite_ties_outliers_and_narrow_ranges(spark, as_if_huge):
    value_exprs = {
        "tied": "double(id % 3)",
        "spiky": "IF(id % 50 = 0, pow(-10, id / 50), id)",
        "narrow": "1 + id * 3e-16",
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in value_exprs.items())
    df = spark.range(20_000).selectExpr(
        "id AS bar_id", f"stack(3, {stack_args}) AS (symbol, x)"
    )
    groups_df = checkpoint_result(
        aggregate_by(df, ["symbol"], **extent_aggregates("x"))
    )
    for symbol, bracket in with_brackets(
        groups_df, df, ["symbol"], "x", {"median": 0.5}
    ).collect():
        values = np.sort(to_pandas(df.where(f"symbol = '{symbol}'")).x)
        assert bracket.size <= whole_group_rows(spark) or bracket.low == bracket.high
        assert (
            values[(values >= bracket.low) & (values <= bracket.high)][bracket.rank - 1]
            == values[9_999]
        )


def test_return_quantiles_are_exact(spark, data_dir, values_of, any_size):
    for row in return_quantiles(spark, data_dir).collect():
        returns = values_of(row, "bar_return")
        assert row.bar_count == len(returns)
        for name, level in quantiles.RETURN_QUANTILES.items():
            assert row[name] == returns[math.ceil(round(level * len(returns), 6)) - 1]


def test_compact_stored_sketches_roll_up_to_yearly_and_all_time_quantiles(
    spark, data_dir, values_of, tmp_path
):
    rollup = volume_quantile_rollup(spark, data_dir, str(tmp_path))
    assert all("volume_sketches" in file for file in rollup.inputFiles())
    sketches = to_pandas(spark.read.parquet(str(tmp_path / "volume_sketches")))
    assert sketches.sketch.map(len).max() < 12_000

    rows = rollup.collect()
    assert (
        sum(row.bar_count for row in rows)
        == 2 * read_valid_bars(spark, data_dir).count()
    )
    for row in rows:
        volumes = values_of(row, "volume")
        count = row.bar_count
        assert count == len(volumes)
        for name, level in quantiles.VOLUME_QUANTILES.items():
            rank_bounds = (
                math.floor((level - 0.02) * count),
                math.ceil((level + 0.02) * count) + 1,
            )
            assert_within_rank_bounds(row[name], volumes, *rank_bounds)
