"""DuckDB reference SQL for the CSV history queries."""

from candlemill.queries import inputs_sql as sql
from candlemill.queries.reports_sql import build_summary_report_sql

_ORDER = f"ts, {sql.VALUES}, file_name, line_no"
_NEWEST_FIRST = ", ".join(f"{column} DESC" for column in _ORDER.split(", "))
_CLEAN = sql.without_low_outliers(sql.VALID_CSV_BARS)
_ENRICHED = sql.with_indicators(_CLEAN, f"ORDER BY {_ORDER}")

CSV_BARS = f"SELECT epoch, {sql.VALUES} FROM {sql.CSV_ROWS}"

PREPARED_BARS = (
    f"SELECT ts, {sql.VALUES}, {sql.CALENDAR}, {sql.METRICS} FROM {sql.VALID_CSV_BARS}"
)

SERIES_INDICATORS = f"SELECT ts, {sql.VALUES}, {sql.INDICATORS} FROM {_ENRICHED}"

LATEST_ENRICHED_BARS = f"""
SELECT ts, {sql.VALUES}, {sql.CALENDAR}, {sql.METRICS}, {sql.INDICATORS}
FROM {_ENRICHED} ORDER BY {_NEWEST_FIRST} LIMIT 1000"""

HISTORY_REPORT = f"""
SELECT * EXCLUDE (symbol)
FROM ({build_summary_report_sql(_CLEAN, f"SELECT * FROM {_ENRICHED} ORDER BY {_NEWEST_FIRST} LIMIT 1")})"""

SERIES_PROFILE = f"""
SELECT count(*) AS bar_count, avg(close) AS avg_price,
    100 * stddev_samp(close) / avg(close) AS overall_volatility, stddev_samp(volume) AS std_volume,
    CASE WHEN bar_count > 1 THEN greatest(avg(volume) - 3 * std_volume, 0) END AS lower_bound,
    avg(volume) + 3 * std_volume AS upper_bound
FROM {_CLEAN}"""

FILE_QUALITY = f"""
WITH lines AS (
    SELECT file_name, count(*) AS data_lines,
        count(*) FILTER (epoch + open + high + low + close + volume IS NULL) AS unreadable
    FROM {sql.CSV_ROWS} GROUP BY ALL),
valid AS (
    SELECT file_name, count(*) AS valid, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) FILTER (files > 1) AS shared
    FROM (SELECT *, count(DISTINCT file_name) OVER (PARTITION BY ts) AS files
          FROM {sql.VALID_CSV_BARS})
    GROUP BY ALL)
SELECT file_name, coalesce(data_lines, 0) AS data_lines,
    coalesce(unreadable, 0) AS unreadable_lines,
    coalesce(data_lines - unreadable, 0) - coalesce(valid, 0) AS invalid_lines,
    coalesce(valid, 0) AS valid_lines, first_ts, last_ts, coalesce(shared, 0) AS overlap_lines
FROM (SELECT DISTINCT file_name FROM bar_csv_lines)
LEFT JOIN lines USING (file_name) LEFT JOIN valid USING (file_name)"""
