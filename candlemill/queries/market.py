"""Queries for risk metrics, daily prices and correlations between instruments."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import daily, indices, peers, quality, risk
from candlemill.queries.inputs import read_clean_bars, read_valid_bars
from candlemill.sources.tables import read_table

BENCHMARK_SYMBOL = "VELQOR-USD"


def daily_close_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous series of daily closes, forward-filling days without bars."""
    return daily.gap_filled_closes(read_valid_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instruments that advanced, declined or closed above their 20-day SMA each day."""
    return daily.market_breadth(read_valid_bars(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market and peer group indices, weighted by the previous month's turnover."""
    bars = quality.drop_price_spikes(read_valid_bars(spark, data_dir))
    return indices.turnover_indices(bars, read_table(spark, data_dir, "instruments"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return daily.top_movers(read_valid_bars(spark, data_dir))


def active_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct instruments traded each day and in the trailing 30 and 365 days."""
    return daily.active_symbol_counts(read_valid_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and its recovery timestamp."""
    return risk.max_drawdown(read_clean_bars(spark, data_dir))


def monthly_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's return and the annualised volatility of its daily returns."""
    return risk.monthly_return_volatility(read_valid_bars(spark, data_dir))


def yearly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend to each year's prices and report its slope and R-squared."""
    return risk.yearly_price_trend(read_clean_bars(spark, data_dir))


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute each instrument's rolling 90-day beta and correlation against the benchmark."""
    return risk.rolling_beta(read_valid_bars(spark, data_dir), benchmark)


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each peer group."""
    instruments = read_table(spark, data_dir, "instruments")
    return peers.peer_correlations(read_valid_bars(spark, data_dir), instruments)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each peer group into connected components linked by strongly correlated returns."""
    instruments = read_table(spark, data_dir, "instruments")
    return peers.correlation_clusters(read_valid_bars(spark, data_dir), instruments)
