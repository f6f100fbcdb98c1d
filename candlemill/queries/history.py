"""Queries over the CSV price history of a single instrument."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.bars import OHLCV_COLUMNS
from candlemill.operators import enrichment, quality
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.plans import history
from candlemill.queries.inputs import resolve_output_folder
from candlemill.sources import csv_history
from candlemill.sources.tables import read_table, get_table_path

_CSV_LINES_TABLE = "bar_csv_lines"


def run_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse the history, write the BI datasets and chart tables, and return the report."""
    output_folder = resolve_output_folder(spark, output_dir)
    return history.analyse_history(
        spark, get_table_path(data_dir, _CSV_LINES_TABLE), output_folder
    ).report


def read_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV data line into six double columns, with nulls for unparseable fields."""
    return csv_history.read_history(
        spark, get_table_path(data_dir, _CSV_LINES_TABLE)
    ).drop("file_name")


def load_and_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's valid bars with calendar fields and bar metrics."""
    return enrichment.prepare_bars(filter_valid_bars(read_bars_csv(spark, data_dir)))


def single_series_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 standard indicators over the full cleaned history."""
    bars = history.read_clean_history(spark, get_table_path(data_dir, _CSV_LINES_TABLE))
    enriched_bars = enrichment.with_indicators(bars, history.HISTORY_ORDER)
    return enriched_bars.selectExpr("ts", *OHLCV_COLUMNS, *enrichment.INDICATOR_COLUMNS)


def single_series_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history's mean close, overall volatility, and volume stddev and outlier bounds."""
    return history.profile_series(
        read_bars_csv(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def export_latest_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history's latest 1,000 bars with all 29 enriched columns."""
    output_folder = resolve_output_folder(spark, output_dir)
    return history.export_latest_bars(
        spark, get_table_path(data_dir, _CSV_LINES_TABLE), output_folder
    )


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's valid and invalid line counts, time range and overlap with other files."""
    lines = csv_history.mark_data_lines(read_table(spark, data_dir, _CSV_LINES_TABLE))
    return quality.csv_file_quality(csv_history.parse_lines(lines))
