"""Tests that the BI export bounds per-task memory and that results don't depend on partitioning."""

import re

import pytest

from candlemill.functions.bars import OHLCV_COLUMNS
from candlemill.functions.formulas import aggregate_by
from candlemill.operators import summaries
from candlemill.operators.enrichment import with_calendar
from candlemill.operators.reports import latest_enriched_bars
from candlemill.plans.analysis import LATEST_BARS, Analysis
from tests.builders import DAY, make_valid_bars_df, make_market, make_series, settings
from tests.comparison import to_pandas, assert_same_rows, get_physical_plan


def make_synthetic_bars(spark, num_rows: int, num_symbols: int):
    """Generate synthetic bars distributed evenly across symbols."""
    return spark.range(num_rows).selectExpr(
        "id AS bar_id",
        f"string(id % {num_symbols}) AS symbol",
        "timestamp_seconds(id * 600) AS ts",
        *(f"double(1 + id % 97) AS {col_name}" for col_name in OHLCV_COLUMNS),
    )


@pytest.mark.parametrize("count", [300_000, 3_000_000])
def test_latest_bars_partition_size_stays_bounded_as_input_grows(spark, count):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        plan = get_physical_plan(
            Analysis(make_synthetic_bars(spark, count, 200)).dataset(LATEST_BARS)
        )
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(symbol#\d+, (\d+)\)", plan
    )
    assert count / int(num_partitions) <= 100_000


def test_latest_bars_compute_per_bar_metrics_after_final_sort(spark):
    plan = get_physical_plan(
        latest_enriched_bars(make_synthetic_bars(spark, 10, 2), all_short=True)
    )
    assert "log_volume" not in plan[plan.index("Sort [") :]


def test_repartitioning_latest_bars_preserves_null_symbols_and_duplicates(
    spark, any_size
):
    rows = (
        make_market({None: [3, 1, 2], "": [5], "A": range(1, 40)})
        + make_series([7], "B", first_id=-1) * 2
    )
    bars = make_valid_bars_df(spark, rows)
    latest = Analysis(bars).dataset(LATEST_BARS).toArrow()
    assert len(latest) == len(rows)
    assert_same_rows(latest, latest_enriched_bars(bars, all_short=True))
    assert (
        to_pandas(latest)
        .groupby("symbol", dropna=False)
        .recency.is_monotonic_increasing.all()
    )


def test_latest_bars_are_empty_for_empty_input(spark):
    assert Analysis(make_valid_bars_df(spark, [])).dataset(LATEST_BARS).isEmpty()


def test_volumes_are_shuffled_once_as_narrow_rows_into_small_partitions(spark):
    bars = make_synthetic_bars(spark, 300_000, 200)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        details_df = summaries.volume_details(
            bars, Analysis(bars).profile, ["weekday"], True
        )
        plan = get_physical_plan(details_df)
    shuffle = re.search(
        r"Exchange hashpartitioning\(symbol#\d+, part#\d+, (\d+)\).*\n(.*)", plan
    )
    assert shuffle and 300_000 / int(shuffle[1]) <= 100_000
    assert not re.search("total_volume|median_volume", shuffle[2])
    assert plan.rindex("Generate explode") < shuffle.start()


def test_repartitioning_volumes_preserves_null_symbols_ties_and_duplicates(
    spark, any_size
):
    volumes_by_symbol = {
        None: [4, 1, 3, 2],
        "": [5],
        "flat": [2] * 70,
        "long": [*range(1, 80), 1e6],
    }
    rows = [
        row
        for symbol, volumes in volumes_by_symbol.items()
        for row in make_series(
            range(1, len(volumes) + 1), symbol, volumes, step=7 * DAY
        )
    ]
    bars = make_valid_bars_df(spark, rows + rows[:2])
    with settings(
        spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2"}
    ):
        details_df = Analysis(bars, ["weekday"]).volumes()
    assert_same_rows(
        summaries.volume_correlations(details_df),
        summaries.volume_price_correlation(bars),
    )
    keys = ["symbol", "day_of_week"]
    median_expr = "percentile_disc(0.5) WITHIN GROUP (ORDER BY volume)"
    assert_same_rows(
        summaries.weekday_volumes(details_df).select(*keys, "median_volume"),
        aggregate_by(with_calendar(bars), keys, median_volume=median_expr),
    )


def test_volumes_are_empty_for_empty_input(spark):
    assert Analysis(make_valid_bars_df(spark, [])).volumes().isEmpty()
