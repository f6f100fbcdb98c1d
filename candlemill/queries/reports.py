"""Queries for reports, screeners, charts and the BI export."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import charts, drawing, reports
from candlemill.plans.analysis import Analysis
from candlemill.plans.export import export_feed
from candlemill.queries.inputs import resolve_output_folder, read_clean_bars
from candlemill.sources.tables import read_table


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trends, volatility, volume and the latest indicators per instrument."""
    return Analysis.of_feed(
        read_table(spark, data_dir, "bars"), medians=["all"]
    ).report()


def export_bi_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven BI datasets for all instruments and return the export audit."""
    return export_feed(
        read_table(spark, data_dir, "bars"), resolve_output_folder(spark, output_dir)
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest bar with its RSI, MACD and Bollinger Bands for screening."""
    return reports.latest_snapshot(read_clean_bars(spark, data_dir))


def latest_bars_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 fully enriched bars per instrument, newest first."""
    return reports.latest_enriched_bars(read_clean_bars(spark, data_dir))


def bollinger_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close and its Bollinger Bands for each instrument's latest year."""
    return charts.chart_series(
        read_clean_bars(spark, data_dir), charts.CHARTS["bollinger"]
    )


def macd_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MACD line, signal and histogram for each instrument's latest year."""
    return charts.chart_series(read_clean_bars(spark, data_dir), charts.CHARTS["macd"])


def rsi_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-period RSI and its zone for each instrument's latest year."""
    return charts.chart_series(read_clean_bars(spark, data_dir), charts.CHARTS["rsi"])


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each instrument's latest year for a chart 1,500 pixels wide."""
    return charts.downsample_latest_year(read_clean_bars(spark, data_dir))


def chart_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the Bollinger, MACD and RSI charts for each instrument's latest year as SVG."""
    bars = read_clean_bars(spark, data_dir)
    return drawing.render_charts(charts.chart_points(bars, *charts.CHARTS.values()))
