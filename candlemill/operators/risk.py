"""Risk and trend metrics: drawdown, return volatility, beta and log-linear price trend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from candlemill.functions.calendar import SECONDS_PER_DAY
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.statistics import (
    correlation,
    sample_stddev,
    has_distinct_values,
)
from candlemill.operators.blocks import split_into_blocks
from candlemill.operators.daily import daily_closes, daily_returns, with_day_return
from candlemill.operators.enrichment import with_calendar
from candlemill.operators.lookup import join_lookup
from candlemill.operators.windows import running_max, with_running_aggregates

DAYS_PER_YEAR = 365


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery time.

    A series that never declines has a drawdown of 0 and a null peak, trough and recovery.
    """
    peaks = with_running_aggregates(split_into_blocks(bars), peak=running_max("close"))
    drawdowns = with_derived_columns(
        peaks.filter("close < peak"), drawdown="1 - close / peak"
    )
    max_drawdowns = aggregate_by(
        drawdowns, ["symbol"], worst="min(struct(-drawdown, ts, bar_id, close, peak))"
    )
    troughs = max_drawdowns.selectExpr(
        "symbol",
        "worst.ts AS trough_ts",
        "worst.bar_id AS trough_id",
        "worst.close AS trough_close",
        "worst.peak AS peak_close",
    )
    is_after_trough = "(ts > trough_ts OR ts = trough_ts AND bar_id > trough_id)"
    return aggregate_by(
        join_lookup(bars, troughs, how="left"),
        ["symbol"],
        max_drawdown="coalesce(max(1 - trough_close / peak_close), 0)",
        peak_ts="min(ts) FILTER (WHERE close = peak_close)",
        peak_close="max(peak_close)",
        trough_ts="max(trough_ts)",
        trough_close="max(trough_close)",
        recovery_ts=f"min(ts) FILTER (WHERE close >= peak_close AND {is_after_trough})",
    )


def monthly_return_volatility(bars: DataFrame) -> DataFrame:
    """Compute annualized daily-return volatility and the monthly return per series and month."""
    daily = with_derived_columns(
        with_day_return(daily_closes(bars)), month_start="trunc(bar_date, 'month')"
    )
    monthly = aggregate_by(
        daily,
        ["symbol", "month_start"],
        return_days="count(day_return)",
        annual_volatility=f"{sample_stddev('day_return')} * sqrt({DAYS_PER_YEAR})",
        close="max_by(close, bar_date)",
    )
    window = "OVER (PARTITION BY symbol ORDER BY month_start)"
    is_consecutive = f"lag(month_start) {window} = add_months(month_start, -1)"
    month_return = f"IF({is_consecutive}, close / lag(close) {window} - 1, NULL)"
    return with_derived_columns(monthly, month_return=month_return).drop("close")


def rolling_beta(
    bars: DataFrame, benchmark: str, window_days: int = 90, min_days: int = 20
) -> DataFrame:
    """Compute the rolling beta and correlation of each series' daily returns against a benchmark."""
    is_benchmark = col("symbol").eqNullSafe(benchmark)
    market_returns = daily_returns(bars.filter(is_benchmark)).selectExpr(
        "bar_date", "day_return AS market"
    )
    # Safe to broadcast: the benchmark is a single series with one row per day.
    paired_returns = daily_returns(bars.filter(~is_benchmark)).join(
        broadcast(market_returns), "bar_date"
    )
    window = f"OVER (PARTITION BY symbol ORDER BY bar_date RANGE {window_days - 1} PRECEDING)"
    moments = with_derived_columns(
        paired_returns,
        day_count=f"count(*) {window}",
        covariance=f"covar_samp(day_return, market) {window}",
        own_variance=f"variance(day_return) {window}",
        market_variance=f"variance(market) {window}",
    )
    # Each window frame is aggregated in a single pass, so constant returns have exactly zero variance.
    return moments.filter(f"day_count >= {min_days}").selectExpr(
        "symbol",
        "bar_date",
        "day_count",
        "try_divide(covariance, market_variance) AS beta",
        "try_divide(covariance, sqrt(own_variance * market_variance)) AS correlation",
    )


def yearly_price_trend(bars: DataFrame) -> DataFrame:
    """Regress log close on time for each series and year with at least two distinct timestamps."""
    # Offsets from the start of the year are small and exact, which keeps the least-squares fit
    # accurate for closely spaced bars.
    year_start = f"bigint(unix_date(make_date(year, 1, 1))) * {SECONDS_PER_DAY}"
    points = with_derived_columns(
        with_calendar(bars),
        elapsed=f"unix_seconds(ts) - {year_start}",
        log_price="ln(close)",
    )
    fits = aggregate_by(
        points,
        ["symbol", "year"],
        bar_count="count(*)",
        daily_slope=f"regr_slope(log_price, elapsed) * {SECONDS_PER_DAY}",
        mean_log_price="avg(log_price)",
        r_squared=f"pow({correlation('log_price', 'elapsed')}, 2)",
        has_line=has_distinct_values("elapsed"),
    )
    return fits.filter("has_line").drop("has_line")
