"""Queries that summarise price, volatility and volume per instrument and period."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.calendar import month_name
from candlemill.functions.formulas import with_derived_columns
from candlemill.operators import quantiles, summaries
from candlemill.plans.analysis import CORRELATIONS, require_inliers
from candlemill.plans.export import publish_dataset
from candlemill.queries.inputs import (
    resolve_output_folder,
    read_clean_bars,
    read_valid_bars,
)
from candlemill.sources.datasets import write_dataset
from candlemill.sources.tables import read_table
from candlemill.sources.workspace import checkpoint_result


def _build_period_profile(
    spark: SparkSession, data_dir: str, *grains: str
) -> DataFrame:
    return summaries.period_profile(read_clean_bars(spark, data_dir), *grains)


def _build_volume_details(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    bars = read_clean_bars(spark, data_dir)
    return summaries.volume_details(
        bars, checkpoint_result(summaries.period_profile(bars, grain)), [grain]
    )


def yearly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean, highest and lowest close and the mean volume per year."""
    df = summaries.yearly_stats(_build_period_profile(spark, data_dir, "year"))
    return publish_dataset(df, resolve_output_folder(spark, output_dir), "yearly_stats")


def monthly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean close and volume per month of the year, aggregated across all years."""
    df = summaries.monthly_stats(
        _build_period_profile(spark, data_dir, "month_of_year")
    )
    return publish_dataset(
        df, resolve_output_folder(spark, output_dir), "monthly_stats"
    )


def daily_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean close and volume per day of the week."""
    df = summaries.weekday_stats(_build_period_profile(spark, data_dir, "weekday"))
    return publish_dataset(df, resolve_output_folder(spark, output_dir), "daily_stats")


def yearly_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the close's coefficient of variation per year, in percent."""
    df = summaries.yearly_volatility(_build_period_profile(spark, data_dir, "year"))
    return publish_dataset(
        df, resolve_output_folder(spark, output_dir), "yearly_volatility"
    )


def volume_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the median, total and mean volume per day of the week, outliers included."""
    df = summaries.weekday_volumes(_build_volume_details(spark, data_dir, "weekday"))
    return publish_dataset(
        df, resolve_output_folder(spark, output_dir), "volume_by_day"
    )


def volume_price_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish how volume and close correlate once volume outliers are removed."""
    df = require_inliers(
        summaries.volume_price_correlation(read_clean_bars(spark, data_dir))
    )
    return publish_dataset(df, resolve_output_folder(spark, output_dir), CORRELATIONS)


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum, mean, standard deviation, median and total of volume."""
    return summaries.volume_profile(_build_volume_details(spark, data_dir, "all"))


def volatility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall volatility along with the mean and maximum yearly volatility."""
    return summaries.volatility_summary(
        _build_period_profile(spark, data_dir, "all", "year")
    )


def price_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time high and low, the latest year's mean, and best and worst month names."""
    df = summaries.price_highlights(
        _build_period_profile(spark, data_dir, "year", "month_of_year")
    )
    return with_derived_columns(
        df, best_month=month_name("best_month"), worst_month=month_name("worst_month")
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price, volatility and volume by day, month, year and total for drill-down."""
    return summaries.calendar_rollup(read_clean_bars(spark, data_dir))


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw bars by month and weekday, with English and Russian labels."""
    return summaries.labelled_bar_counts(read_table(spark, data_dir, "bars"))


def hour_weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each instrument's returns, range and volume by weekday and hour."""
    return summaries.hour_weekday_seasonality(read_valid_bars(spark, data_dir))


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each year's volume across 50 price bins."""
    return summaries.volume_at_price(read_valid_bars(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tail quantiles and median of bar returns per year, as a value-at-risk table."""
    return quantiles.return_quantiles(read_valid_bars(spark, data_dir))


def volume_quantile_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly volume sketches and estimate yearly and all-time quantiles from them alone."""
    sketches = quantiles.monthly_volume_sketches(read_valid_bars(spark, data_dir))
    saved_sketches = write_dataset(
        sketches, f"{resolve_output_folder(spark, output_dir)}/volume_sketches"
    )
    return quantiles.volume_quantiles(saved_sketches)
