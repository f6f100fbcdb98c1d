"""DuckDB reference SQL for the report, chart and export queries."""

from candlemill.queries import inputs_sql as sql
from candlemill.queries import summaries_sql

_ENRICHED = f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, bar_id DESC)::INT AS recency,
        year(ts) = max(year(ts)) OVER (PARTITION BY symbol) AS in_latest_year
    FROM {sql.with_indicators(sql.CLEAN_BARS)})"""


def build_summary_report_sql(bars: str, latest_bars: str) -> str:
    """Build the summary report SQL from clean bars and each series' latest bar with indicators."""
    return f"""
SELECT v.symbol, bar_count, latest_year_avg_price, max_price, min_price, best_month,
    best_month_price, worst_month, worst_month_price, avg_volatility, max_volatility, min_volume,
    max_volume, avg_volume, median_volume, total_volume, correlation, ts AS last_ts,
    close AS last_close, {sql.SNAPSHOT}
FROM ({summaries_sql.volume_profile(bars)}) v
JOIN ({summaries_sql.price_highlights(bars)}) p ON v.symbol IS NOT DISTINCT FROM p.symbol
JOIN ({summaries_sql.volatility_summary(bars)}) y ON v.symbol IS NOT DISTINCT FROM y.symbol
JOIN ({summaries_sql.volume_price_correlation(bars)}) c ON v.symbol IS NOT DISTINCT FROM c.symbol
JOIN ({latest_bars}) l ON v.symbol IS NOT DISTINCT FROM l.symbol"""


LATEST_SNAPSHOT = f"""
SELECT symbol, bar_id, ts, close, {sql.SNAPSHOT} FROM {_ENRICHED} WHERE recency = 1"""

SUMMARY_REPORT = build_summary_report_sql(sql.CLEAN_BARS, LATEST_SNAPSHOT)

LATEST_BARS = f"""
SELECT bar_id, symbol, recency, ts, {sql.VALUES}, {sql.CALENDAR}, {sql.METRICS}, {sql.INDICATORS}
FROM {_ENRICHED} WHERE recency <= 1000"""

BOLLINGER_CHART = f"""
SELECT bar_id, symbol, ts, close, bb_upper, sma_20, bb_lower
FROM {_ENRICHED} WHERE in_latest_year"""

MACD_CHART = f"""
SELECT bar_id, symbol, ts, macd, macd_signal, macd_hist FROM {_ENRICHED} WHERE in_latest_year"""

RSI_CHART = (
    f"SELECT bar_id, symbol, ts, rsi_14, zone FROM {_ENRICHED} WHERE in_latest_year"
)

DOWNSAMPLED_CHART = f"""
SELECT * FROM (
    SELECT bar_id, symbol, ts,
        (1500 * date_diff('second', min(ts) OVER s, ts)
            // (date_diff('second', min(ts) OVER s, max(ts) OVER s) + 1))::INT AS pixel,
        close
    FROM {_ENRICHED} WHERE in_latest_year WINDOW s AS (PARTITION BY symbol))
WINDOW p AS (PARTITION BY symbol, pixel)
QUALIFY 1 IN (
    row_number() OVER (p ORDER BY ts, bar_id), row_number() OVER (p ORDER BY ts DESC, bar_id DESC),
    row_number() OVER (p ORDER BY close, ts, bar_id),
    row_number() OVER (p ORDER BY close DESC, ts, bar_id))"""

BI_DATASETS = {
    "yearly_stats": summaries_sql.YEARLY_STATS,
    "monthly_stats": summaries_sql.MONTHLY_STATS,
    "daily_stats": summaries_sql.WEEKDAY_STATS,
    "yearly_volatility": summaries_sql.YEARLY_VOLATILITY,
    "volume_by_day": summaries_sql.WEEKDAY_VOLUMES,
    "volume_price_correlation": summaries_sql.VOLUME_PRICE_CORRELATION,
    "latest_data_with_indicators": LATEST_BARS,
}

EXPORT_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count, if(count(*) > 0, 'ok', 'empty') AS status
        FROM ({query})"""
    for name, query in BI_DATASETS.items()
)
