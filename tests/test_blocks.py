"""Test that splitting series into blocks mitigates skew without changing results."""

import pytest

from candlemill.functions.formulas import with_derived_columns
from candlemill.functions.rolling import window_agg, lead, lag, trailing_sum
from candlemill.operators import blocks, windows
from candlemill.session import BLOCK_ROWS_SETTING
from tests.builders import settings
from tests.comparison import to_pandas, assert_same_rows

ROW_COUNT = 60_000
REFERENCE_WINDOW_SPEC = "PARTITION BY symbol ORDER BY ts, bar_id"


@pytest.fixture
def skewed(spark):
    """Return skewed bars: a third share one symbol and timestamp, and a third have a null symbol."""
    return spark.range(ROW_COUNT).selectExpr(
        "id AS bar_id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS symbol",
        "timestamp_seconds(IF(id % 3 = 0, 0, pmod(hash(id), 5000))) AS ts",
        "double(pmod(hash(id, 1), 1000)) AS close",
        "IF(id % 7001 = 0, id, NULL) AS rare",
    )


@pytest.fixture(params=["every row", "a sample", "a sample that is cut itself"])
def cut_from(request, spark, monkeypatch):
    """Run each block boundary strategy, with a low fan-out to force multi-level block lookup."""
    monkeypatch.setattr(blocks, "_FAN_OUT", 3)
    if request.param == "a sample that is cut itself":
        monkeypatch.setattr(blocks, "_SAMPLES_PER_BLOCK", 250)
        monkeypatch.setattr(blocks, "whole_group_rows", lambda _: 2_000)
    with settings(
        spark, {BLOCK_ROWS_SETTING: "4" if request.param == "every row" else "1000"}
    ):
        yield


@pytest.mark.usefixtures("cut_from")
class TestCutSeries:
    def test_block_size_is_bounded_with_tied_timestamps(self, skewed):
        blocks_pdf = to_pandas(blocks.split_into_blocks(skewed, before=10).rows)
        assert (
            blocks_pdf.groupby(["symbol", "block"], dropna=False).size().max()
            < ROW_COUNT / 20
        )
        assert sorted(blocks_pdf.bar_id[~blocks_pdf.is_padding]) == list(
            range(ROW_COUNT)
        )
        padding_counts = (
            blocks_pdf[blocks_pdf.block > 1]
            .groupby(["symbol", "block"], dropna=False)
            .is_padding.sum()
        )
        assert set(padding_counts) == {10}

    def test_rolling_columns_match_native_windows(self, skewed):
        window_frames = {
            lag(trailing_sum("close", 70), 3): "72 PRECEDING AND 3 PRECEDING",
            window_agg("sum", "close", 2, 9): "2 PRECEDING AND 9 FOLLOWING",
            lead("close", 4): "4 FOLLOWING AND 4 FOLLOWING",
        }
        reference_exprs = {
            column.name: f"sum(close) OVER ({REFERENCE_WINDOW_SPEC} ROWS BETWEEN {frame})"
            for column, frame in window_frames.items()
        }
        assert_same_rows(
            windows.with_rolling(skewed, list(window_frames)),
            with_derived_columns(skewed, **reference_exprs),
        )

    def test_running_aggregates_match_native_windows(self, skewed):
        actual_df = windows.with_running_aggregates(
            blocks.split_into_blocks(skewed),
            total=windows.running_sum("close"),
            rare_total=windows.running_sum("rare"),
            record=windows.running_max("rare", include_current=False),
            known=windows.last_non_null("rare"),
        )
        expected_df = with_derived_columns(
            skewed,
            total=f"sum(close) OVER ({REFERENCE_WINDOW_SPEC})",
            rare_total=f"sum(rare) OVER ({REFERENCE_WINDOW_SPEC})",
            record=f"max(rare) OVER ({REFERENCE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
            known=f"last(rare, true) OVER ({REFERENCE_WINDOW_SPEC})",
        )
        assert_same_rows(actual_df, expected_df)

    def test_running_aggregates_reset_per_restart_key(self, skewed):
        total = windows.running_sum("close")
        actual_df = windows.with_running_aggregates(
            blocks.split_into_blocks(skewed), restart_by=["ts"], total=total
        )
        expected_df = with_derived_columns(
            skewed, total="sum(close) OVER (PARTITION BY symbol, ts ORDER BY bar_id)"
        )
        assert_same_rows(actual_df, expected_df)

    def test_newest_rows_match_unsplit_ranking(self, skewed):
        expected_df = blocks.newest_rows_of_short_series(skewed, 300)
        assert_same_rows(blocks.newest_rows(skewed, 300), expected_df)


def test_short_series_are_not_split(skewed):
    assert not blocks.split_into_blocks(skewed.where("symbol != 'hot'")).any_cut


def test_single_series_is_distributed_evenly_across_partitions(skewed):
    partitioned_df = (
        blocks.split_into_blocks(with_derived_columns(skewed, symbol="''"), before=89)
        .gathered()
        .rows
    )
    partition_sizes = to_pandas(
        with_derived_columns(partitioned_df, task="spark_partition_id()")
    ).task.value_counts()
    assert (
        len(partition_sizes) >= 4
        and partition_sizes.max() < 1.4 * partition_sizes.mean()
    )
    assert partition_sizes.sum() == ROW_COUNT + 89 * (len(partition_sizes) - 1)


@pytest.mark.usefixtures("as_if_huge")
def test_blocks_are_independent_of_input_partitioning(skewed):
    assert_same_rows(
        blocks.split_into_blocks(skewed.repartition(3)).rows,
        blocks.split_into_blocks(skewed).rows,
    )
