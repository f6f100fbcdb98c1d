"""Tests for table maintenance: idempotent writes, failure recovery and incremental updates."""

import pytest
from pyspark.errors import SparkRuntimeException

from candlemill.functions.formulas import with_derived_columns
from candlemill.operators.enrichment import with_indicators
from candlemill.operators.versions import current_bars, build_version_history
from candlemill.plans.upkeep import BarStore, IndicatorStore, quarantine_feed
from candlemill.queries import upkeep, upkeep_sql
from candlemill.queries.inputs import read_valid_bars
from candlemill.sources.batch_tables import UpsertTable
from candlemill.sources.datasets import overwrite_year_partitions
from candlemill.sources.filesystem import COMMIT_MARKERS
from candlemill.sources.tables import read_table
from tests.builders import (
    DAY,
    MINUTE,
    MONDAY,
    make_valid_bars_df,
    column,
    make_market,
    make_revision,
    make_series,
    settings,
    table,
)
from tests.comparison import to_pandas, assert_same_rows, run_sql


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_market, tmp_path
):
    raw_df = read_table(spark, awkward_market, "bars")
    accepted_df, rejected_df = quarantine_feed(raw_df, str(tmp_path))
    assert_same_rows(accepted_df.union(rejected_df.drop("reason")), raw_df)


def test_overwriting_one_year_preserves_other_partitions(spark, tmp_path):
    bars_df = current_bars(
        make_valid_bars_df(spark, make_series([1, 2, 3], step=400 * DAY))
    )
    overwrite_year_partitions(bars_df, str(tmp_path))
    updated_df = overwrite_year_partitions(
        with_derived_columns(bars_df.where("year = 2025"), close="9D"), str(tmp_path)
    )
    assert column(updated_df, "close") == [1, 9, 3]


def test_small_year_partition_is_one_file_regardless_of_input_partitioning(
    spark, tmp_path
):
    overwrite_year_partitions(
        spark.range(900, numPartitions=8).selectExpr("id", "id % 3 AS year"),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("year=*/*.parquet"))) == 3


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (upkeep.merge_bar_revisions, upkeep_sql.REVISED_BARS),
        (upkeep.incremental_indicator_refresh, upkeep_sql.REFRESHED_INDICATORS),
    ],
    ids=["bars", "indicators"],
)
def test_store_works_without_success_files_and_rejects_different_input(
    spark, awkward_market, sample_market, tmp_path, query, statement
):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        stored_df = query(spark, awkward_market, str(tmp_path))
        with pytest.raises(ValueError, match="built from other bars"):
            query(spark, sample_market, str(tmp_path))
        query(spark, awkward_market, str(tmp_path))
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert_same_rows(stored_df, run_sql(awkward_market, statement))


class TestUpsertTable:
    @pytest.fixture
    def prices(self, spark, tmp_path):
        return UpsertTable(
            spark, str(tmp_path / "a [b]"), "key string, value int", ["key"], 3
        )

    @staticmethod
    def put(prices, batch_id, *rows):
        prices.write(prices.spark.createDataFrame(rows, prices.schema), batch_id)

    def test_latest_batch_takes_precedence_across_snapshots(self, prices):
        for batch_id in range(5):
            self.put(
                prices, batch_id, (None, batch_id), (f"key {batch_id % 4}", batch_id)
            )
        expected = {None: 4, "key 0": 4, "key 1": 1, "key 2": 2, "key 3": 3}
        assert dict(prices.read().collect()) == expected
        assert dict(prices.read(before=2).collect()) == {
            None: 1,
            "key 0": 0,
            "key 1": 1,
        }
        assert not any("batch=0" in file for file in prices.read().inputFiles())

    def test_rewriting_committed_batch_is_noop(self, prices):
        self.put(prices, 0, ("a", 1))
        self.put(prices, 0, ("a", 2))
        assert dict(prices.read().collect()) == {"a": 1}

    def test_uncommitted_batch_is_ignored_then_overwritten(self, prices, tmp_path):
        self.put(prices, 0, ("a", 1))
        self.put(prices, 1, ("a", 2))
        for marker in COMMIT_MARKERS:
            (tmp_path / "a [b]" / "batches" / "batch=1" / marker).unlink()
        assert dict(prices.read().collect()) == {"a": 1}
        self.put(prices, None, ("b", 3))
        assert dict(prices.read().collect()) == {"a": 1, "b": 3}


class TestBarStore:
    def test_merge_is_atomic_and_idempotent(self, spark, awkward_market, tmp_path):
        revisions_df = read_table(spark, awkward_market, "bar_revisions")
        store = BarStore(spark, str(tmp_path))
        store.create(read_valid_bars(spark, awkward_market))
        before_merge = store.read().toArrow()

        failing_df = with_derived_columns(
            revisions_df, open="IF(revision_id > 90, raise_error('stopped'), open)"
        )
        with pytest.raises(SparkRuntimeException, match="stopped"):
            store.merge(failing_df)
        assert_same_rows(store.read(), before_merge)

        assert not store.merge(revisions_df).isEmpty()
        assert store.merge(revisions_df).isEmpty()
        assert_same_rows(store.read(), run_sql(awkward_market, upkeep_sql.REVISED_BARS))

    def test_older_revision_does_not_restore_deleted_bar(self, spark, tmp_path):
        store = BarStore(spark, str(tmp_path))
        store.create(make_valid_bars_df(spark, make_series([5])))
        snapshots = []
        for day, close in [(2, None), (1, 6), (3, 7)]:
            revision = make_revision(day, MONDAY, MONDAY + day * DAY, close)
            store.merge(table(spark, "bar_revisions", [revision]))
            snapshots.append(
                [(row.close, row.origin) for row in store.read().collect()]
            )
        assert snapshots == [[], [], [(7, "inserted")]]


def test_scd2_versions_open_on_change_and_close_on_delete(spark):
    closes = [5, 6, None, None, 6]
    revision_rows = [
        make_revision(n, MONDAY, MONDAY + n * DAY, close)
        for n, close in enumerate(closes, 1)
    ]
    revisions_df = table(spark, "bar_revisions", revision_rows * 2)
    history_df = build_version_history(
        make_valid_bars_df(spark, make_series([5])), revisions_df
    )
    versions_pdf = to_pandas(history_df).sort_values("version")
    assert list(versions_pdf.close) == [5, 6, 6]
    assert list(versions_pdf.valid_from.dt.day) == [1, 3, 6]
    assert list(versions_pdf.valid_to.dt.day.fillna(0)) == [3, 4, 0]


def test_incremental_load_rewrites_only_affected_rows_and_matches_full_recompute(
    spark, tmp_path
):
    closes = [100 + (index * 37) % 23 for index in range(1_000)]
    bars_df = make_valid_bars_df(
        spark, make_market({"A": closes, None: closes[:50]}, step=360 * MINUTE)
    )
    is_late = "bar_id IN (100, 600, 999)"
    store = IndicatorStore(spark, str(tmp_path))
    store.create(bars_df.where(f"NOT {is_late}"))

    changes_df = store.load(bars_df.where(f"{is_late} OR bar_id BETWEEN 300 AND 599"))

    assert column(changes_df, "bar_id") == [*range(100, 190), *range(600, 690), 999]
    assert column(changes_df.where("change_kind = 'insert'"), "bar_id") == [
        100,
        600,
        999,
    ]
    assert store.load(bars_df.where(is_late)).isEmpty()
    assert_same_rows(
        store.read(), with_indicators(bars_df).select(*store.read().columns)
    )


def test_incremental_load_prunes_unneeded_month_partitions(spark, tmp_path):
    bars_df = make_valid_bars_df(spark, make_series(range(1, 367), step=DAY))
    store = IndicatorStore(spark, str(tmp_path))
    store.create(bars_df.where("bar_id < 364"))
    store.load(bars_df.where("bar_id = 364"))
    # Corrupt the January to September partitions so that reading any of them would fail.
    early_files = list(tmp_path.glob("batches/*/month=2024-0*/*.parquet"))
    for file in early_files:
        file.write_bytes(b"unreadable")

    (change,) = store.load(bars_df.where("bar_id = 365")).collect()
    assert len(early_files) == 9 and change.sma_90 == 366 - 44.5
