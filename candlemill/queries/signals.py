"""Queries for trading signals and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import backtest, signals, swings, versions
from candlemill.queries.inputs import read_valid_bars


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the MACD line crosses its signal line."""
    return signals.macd_crossovers(read_valid_bars(spark, data_dir))


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the close breaks out of the Bollinger Bands."""
    return signals.bollinger_breakouts(read_valid_bars(spark, data_dir))


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive overbought or oversold bars per instrument."""
    return signals.rsi_zone_episodes(read_valid_bars(spark, data_dir))


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 1-, 5- and 20-bar forward returns by RSI zone."""
    return signals.rsi_forward_returns(read_valid_bars(spark, data_dir))


def sma_crossover_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a long/flat crossover strategy for every pair of the seven moving averages."""
    return signals.sma_crossover_sweep(read_valid_bars(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying oversold and selling overbought with a stop loss and fees; return trades."""
    return backtest.rsi_backtest(
        versions.current_bars(read_valid_bars(spark, data_dir))
    )


def volume_range_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate log volume and bar range at leads and lags of up to five bars."""
    return signals.volume_range_lead_lag(read_valid_bars(spark, data_dir))


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swing highs and lows between price reversals of about five percent."""
    return swings.swing_points(read_valid_bars(spark, data_dir))
