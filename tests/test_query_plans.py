"""Tests that physical plans avoid unnecessary shuffles, scans and operators that scale poorly."""

import re

import pytest

from candlemill.queries import (
    history,
    indicators,
    market,
    reports,
    signals,
    summaries,
    trades,
)
from candlemill.session import BLOCK_ROWS_SETTING
from tests.builders import settings
from tests.comparison import collect_executed_operators, get_physical_plan


@pytest.fixture(autouse=True)
def long_series_are_cut(spark):
    with settings(spark, {BLOCK_ROWS_SETTING: "100"}):
        yield


@pytest.mark.parametrize(
    "query",
    [
        history.single_series_indicators,
        indicators.technical_indicators,
        signals.bollinger_breakouts,
    ],
)
def test_all_indicators_share_one_shuffle_and_one_sort_by_block(
    spark, sample_market, query
):
    plan = get_physical_plan(query(spark, sample_market))
    (shuffle,) = re.findall(r" Exchange (.*)", plan)
    assert "slot" in shuffle and "block" in plan
    assert plan.count(" Sort [") == 1


@pytest.mark.parametrize(
    "query",
    [indicators.on_balance_volume, trades.trades_with_bands, market.benchmark_beta],
)
def test_plan_has_no_python_udfs_single_partitions_or_nested_loop_joins(
    spark, sample_market, query
):
    plan = get_physical_plan(query(spark, sample_market))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_validity_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_market
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(summaries.volatility_summary(spark, sample_market))
    (scan,) = re.findall("FileScan .*", plan)
    assert "GreaterThan(close,0.0)" in scan and "received_at" not in scan
    assert "sum(volume" not in plan


def test_each_csv_line_is_parsed_once(spark, sample_market):
    assert (
        get_physical_plan(history.load_and_preprocess(spark, sample_market)).count(
            "from_csv"
        )
        == 1
    )


def test_top_movers_apply_window_group_limit_before_shuffle(spark, sample_market):
    plan = get_physical_plan(market.daily_top_movers(spark, sample_market))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (reports.summary_report, 4),
        (reports.export_bi_datasets, 4),
        (reports.bollinger_chart_series, 3),
        (reports.chart_images, 3),
        (history.run_analysis, 0),
    ],
)
def test_reports_limit_source_scans_and_compute_indicators_once(
    spark, sample_market, query, scans
):
    plan_nodes = collect_executed_operators(spark, lambda: query(spark, sample_market))
    assert (
        sum(node.startswith("FileScan") and "epoch" in node for node in plan_nodes)
        == scans
    )
    assert (
        sum(
            node.startswith("Window") and "stddev(close)" in node for node in plan_nodes
        )
        == 1
    )
    assert not any(
        re.match(r"Exchange rangepartitioning\(.*\bts ASC", node) for node in plan_nodes
    )
