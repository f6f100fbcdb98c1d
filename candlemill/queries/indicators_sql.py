"""DuckDB reference SQL for the indicator queries."""

from candlemill.queries import inputs_sql as sql

_ENRICHED = sql.with_indicators(sql.VALID_BARS)
_WINDOW_CLAUSE = f"WINDOW w AS ({sql.BAR_ORDER})"

TECHNICAL_INDICATORS = f"""
SELECT bar_id, symbol, ts, close, {sql.INDICATORS} FROM {sql.with_indicators(sql.CLEAN_BARS)}"""

GAINS_AND_LOSSES = f"""
SELECT bar_id, symbol, ts, prev_close, close - prev_close AS price_change, gain, loss,
    avg(gain) {sql.trailing_frame(14)} AS avg_gain_14, avg(loss) {sql.trailing_frame(14)} AS avg_loss_14,
    avg(gain) {sql.trailing_frame(30)} AS avg_gain_30, avg(loss) {sql.trailing_frame(30)} AS avg_loss_30
FROM {_ENRICHED} {_WINDOW_CLAUSE}"""

RANGE_INDICATORS = f"""
SELECT bar_id, symbol, ts, true_range, avg(true_range) {sql.trailing_frame(14)} AS atr_14,
    max(high) {sql.trailing_frame(20)} AS channel_high, min(low) {sql.trailing_frame(20)} AS channel_low,
    CASE WHEN hi > lo THEN 100 * (close - lo) / (hi - lo) END AS stochastic_14
FROM (
    SELECT *, greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range,
        max(high) {sql.trailing_frame(14)} AS hi, min(low) {sql.trailing_frame(14)} AS lo
    FROM {_ENRICHED} {_WINDOW_CLAUSE})
{_WINDOW_CLAUSE}"""

ON_BALANCE_VOLUME = f"""
SELECT bar_id, symbol, ts, signed_volume, sum(signed_volume) OVER w AS obv,
    sum(volume) OVER w AS running_volume
FROM (
    SELECT *, CASE WHEN gain > 0 THEN volume WHEN loss > 0 THEN -volume ELSE 0 END AS signed_volume
    FROM {_ENRICHED})
{_WINDOW_CLAUSE}"""

INTRADAY_VWAP = f"""
SELECT bar_id, symbol, ts, sum(volume) OVER w AS day_volume,
    sum((high + low + close) / 3 * volume) OVER w / day_volume AS vwap
FROM {sql.VALID_BARS} WINDOW w AS (PARTITION BY symbol, ts::DATE ORDER BY ts, bar_id)"""

_ELAPSED_AGGREGATES = ", ".join(
    f"""avg(close) OVER (w RANGE {days * 86400 - 1} PRECEDING) AS avg_{days}d,
        count(*) OVER (w RANGE {days * 86400 - 1} PRECEDING) AS bars_{days}d"""
    for days in (7, 30, 90)
)

ELAPSED_TIME_AVERAGES = f"""
SELECT bar_id, symbol, ts, {_ELAPSED_AGGREGATES}
FROM {sql.VALID_BARS} WINDOW w AS (PARTITION BY symbol ORDER BY epoch(ts)::BIGINT)"""

DAILY_TREND_ON_BARS = f"""
WITH days AS (
    SELECT *, lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS next_date
    FROM {sql.with_indicators(sql.DAILY_CLOSES, "PARTITION BY symbol ORDER BY bar_date")})
SELECT bar_id, b.symbol, ts, bar_date AS as_of_date, d.close AS daily_close,
    sma_20 AS daily_sma_20, rsi_14 AS daily_rsi_14
FROM {sql.VALID_BARS} b
LEFT JOIN days d ON b.symbol IS NOT DISTINCT FROM d.symbol AND ts::DATE = next_date"""

# Exclude the legacy abbreviations and System V names that DuckDB accepts but IANA doesn't define.
_IANA_ZONES = """(
    SELECT name FROM pg_timezone_names()
    WHERE NOT regexp_matches(name, '^[A-Z]{3}$|^SystemV/')
       OR regexp_matches(name, '^(CET|EET|EST|GMT|HST|MET|MST|PRC|ROC|ROK|UCT|UTC|WET)$'))"""

LOCAL_CALENDAR_FIELDS = f"""
WITH zoned AS (
    SELECT bar_id, b.symbol, ts AS instant, coalesce(time_zone, 'UTC') AS time_zone
    FROM {sql.VALID_BARS} b LEFT JOIN (
        SELECT * FROM instruments WHERE time_zone IN {_IANA_ZONES}
    ) USING (symbol))
SELECT bar_id, symbol, instant AS ts, time_zone, year, month, day, hour, day_of_week,
    utc_offset_seconds
FROM (
    SELECT *, {sql.CALENDAR}, date_diff('second', instant, ts)::INT AS utc_offset_seconds
    FROM (SELECT *, timezone(time_zone, timezone('UTC', instant)) AS ts FROM zoned))"""
