"""Tests that lookup joins broadcast small tables and otherwise spread hot keys across partitions."""

import pytest

from candlemill.operators.lookup import join_lookup
from candlemill.session import BLOCK_ROWS_SETTING, get_broadcast_threshold
from tests.builders import settings
from tests.comparison import to_pandas, get_physical_plan

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rows(spark):
    symbol_expr = "CASE WHEN id % 2 = 0 THEN NULL ELSE string(id % 100) END AS symbol"
    return spark.range(20_000).selectExpr("id AS bar_id", symbol_expr)


@pytest.fixture
def labels(spark):
    symbol_expr = "nullif(string(id), '0') AS symbol"
    return spark.range(50).selectExpr(
        symbol_expr, "id AS label", "repeat('x', 1000) AS note"
    )


@pytest.mark.parametrize(("how", "count"), [("inner", 15_000), ("left", 20_000)])
def test_join_matches_rows_on_null_safe_key(any_size, rows, labels, how, count):
    joined = to_pandas(join_lookup(rows, labels.drop("note"), how=how))
    assert len(joined) == joined.bar_id.nunique() == count
    matched = joined.dropna(subset="label")
    assert list(matched.label) == list(matched.symbol.fillna("0").astype(int))


def test_small_lookup_table_avoids_shuffle(rows, labels):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_lookup(rows, labels)
    )


def test_long_strings_exceed_broadcast_threshold_and_join_avoids_skew(
    spark, rows, labels
):
    overrides = {
        BROADCAST_THRESHOLD_SETTING: "10k",
        BLOCK_ROWS_SETTING: "100",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        joined = join_lookup(rows, labels).selectExpr("spark_partition_id() AS task")
        assert "SortMergeJoin" in get_physical_plan(joined)
        assert to_pandas(joined).task.value_counts(normalize=True).max() < 0.25


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("512b", 512), ("64MB", 64 << 20)]
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: setting}):
        assert get_broadcast_threshold(spark) == limit
