"""Validation and data quality queries for the bar feed."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.bars import OHLCV_COLUMNS
from candlemill.operators import cleaning, clipping, quality
from candlemill.plans.upkeep import quarantine_feed
from candlemill.queries.inputs import (
    resolve_output_folder,
    read_clean_bars,
    read_valid_bars,
)
from candlemill.sources.datasets import write_dataset
from candlemill.sources.tables import read_table


def positive_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars whose OHLCV values are all positive."""
    filtered_bars = cleaning.filter_positive_bars(read_table(spark, data_dir, "bars"))
    return filtered_bars.select("bar_id", "symbol", "epoch", *OHLCV_COLUMNS)


def validate_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the clean bars and write each series' price range and mean to ``clean_prices``."""
    bars = read_clean_bars(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    write_dataset(cleaning.price_statistics(bars), f"{output_folder}/clean_prices")
    return bars.select("bar_id", "symbol", "ts", *OHLCV_COLUMNS)


def price_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' outlier bounds and its price statistics before and after cleaning."""
    return cleaning.price_validation_report(read_valid_bars(spark, data_dir))


def volume_inlier_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded bars with volume within three standard deviations of their series' mean."""
    inliers = cleaning.filter_volume_inliers(
        cleaning.filter_traded_bars(read_table(spark, data_dir, "bars"))
    )
    return inliers.select(
        "bar_id", "symbol", "epoch", "volume", "lower_bound", "upper_bound"
    )


def iterated_volume_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' volume statistics after iterative three-sigma clipping."""
    return clipping.clip_volumes(
        cleaning.filter_traded_bars(read_table(spark, data_dir, "bars"))
    )


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into accepted and quarantined bars, and return the rejection reasons."""
    raw_bars = read_table(spark, data_dir, "bars")
    _, rejected = quarantine_feed(raw_bars, resolve_output_folder(spark, output_dir))
    return rejected.select("bar_id", "symbol", "epoch", "reason")


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps in each instrument's series, which row-based windows silently span."""
    instruments = read_table(spark, data_dir, "instruments")
    return quality.feed_gaps(read_valid_bars(spark, data_dir), instruments)


def local_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that are far above or below the median of the surrounding bars."""
    return quality.local_price_spikes(read_valid_bars(spark, data_dir))
