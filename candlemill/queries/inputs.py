"""Shared input readers and output path resolution for the queries."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.cleaning import clean_bars, filter_valid_bars
from candlemill.sources.tables import read_table
from candlemill.sources.workspace import new_scratch_path


def read_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's valid bars, including duplicates and outliers."""
    return filter_valid_bars(read_table(spark, data_dir, "bars"))


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's valid bars, excluding low price outliers."""
    return clean_bars(read_table(spark, data_dir, "bars"))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")
