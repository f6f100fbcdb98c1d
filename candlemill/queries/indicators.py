"""Queries that add indicators and other derived columns to each bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import indicators
from candlemill.functions.calendar import calendar_fields
from candlemill.functions.rolling import Rolling
from candlemill.operators import daily, enrichment, smoothing, timeframes
from candlemill.operators.windows import with_rolling
from candlemill.queries.inputs import read_clean_bars, read_valid_bars
from candlemill.sources.tables import read_table

_BAR_KEY = ("bar_id", "symbol", "ts")


def _select_rolling_columns(bars: DataFrame, columns: Sequence[Rolling]) -> DataFrame:
    return with_rolling(bars, columns).selectExpr(
        *_BAR_KEY, *(column.name for column in columns)
    )


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean bars with seven moving averages, Bollinger Bands, MACD and two RSIs."""
    enriched_bars = enrichment.with_indicators(read_clean_bars(spark, data_dir))
    return enriched_bars.selectExpr(*_BAR_KEY, "close", *enrichment.INDICATOR_COLUMNS)


def price_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI inputs: bar-to-bar price changes, gains, losses and their rolling means."""
    columns = [
        indicators.PREV_CLOSE,
        indicators.PRICE_CHANGE,
        indicators.GAIN,
        indicators.LOSS,
    ]
    for period in indicators.RSI_PERIODS:
        columns += indicators.average_gain_loss(period)
    return _select_rolling_columns(read_valid_bars(spark, data_dir), columns)


def range_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average true range, the 20-bar price channel and the stochastic oscillator."""
    columns = [
        indicators.TRUE_RANGE,
        indicators.average_true_range(),
        *indicators.price_channel(),
        indicators.stochastic(),
    ]
    return _select_rolling_columns(read_valid_bars(spark, data_dir), columns)


def exponential_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD from exponential moving averages."""
    return smoothing.exponential_macd(read_valid_bars(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI from exponentially smoothed gains and losses."""
    return smoothing.smoothed_rsi(read_valid_bars(spark, data_dir))


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OBV, the cumulative volume signed by price direction, over each full series."""
    bars_with_obv = enrichment.with_on_balance_volume(read_valid_bars(spark, data_dir))
    return bars_with_obv.select(*_BAR_KEY, "signed_volume", "obv", "running_volume")


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) within each day."""
    bars_with_vwap = enrichment.with_intraday_vwap(read_valid_bars(spark, data_dir))
    return bars_with_vwap.select(*_BAR_KEY, "day_volume", "vwap")


def elapsed_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 30- and 90-day moving averages over time ranges, robust to gaps and bar length."""
    bars = read_valid_bars(spark, data_dir).select(*_BAR_KEY, "close")
    return timeframes.with_elapsed_averages(bars).drop("close")


def daily_trend_on_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the daily close, moving average and RSI as of the last completed day."""
    return daily.with_daily_trend(read_valid_bars(spark, data_dir)).select(
        *_BAR_KEY, "as_of_date", "daily_close", "daily_sma_20", "daily_rsi_14"
    )


def local_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's calendar fields in its venue's time zone."""
    instruments = read_table(spark, data_dir, "instruments")
    localised_bars = enrichment.with_local_calendar(
        read_valid_bars(spark, data_dir), instruments
    )
    return localised_bars.select(
        *_BAR_KEY, "time_zone", *calendar_fields(), "utc_offset_seconds"
    )
