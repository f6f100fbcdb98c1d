"""DuckDB reference SQL for the final tables of the streaming queries."""

from candlemill.queries import inputs_sql as sql

_INDICATORS = "ts, close, sma_20, bb_upper, bb_lower, macd, macd_signal, rsi_14"
_ON_TIME_BARS = f"(FROM {sql.VALID_BARS} WHERE received_at <= ts + INTERVAL 48 HOURS)"
_ON_TIME_TRADES = (
    f"(FROM {sql.VALID_TRADES} WHERE reported_at <= traded_at + INTERVAL 48 HOURS)"
)

_ACCEPTED_BARS = f"""(
    SELECT * FROM {sql.VALID_BARS}
    QUALIFY (ts > max(ts) OVER (PARTITION BY symbol ORDER BY received_at, bar_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE)"""

INGESTED_BARS = f"""
SELECT file_name, ts, {sql.VALUES}, year(ts)::INT AS year, {sql.METRICS}
FROM {sql.VALID_CSV_BARS}"""

LIVE_INDICATORS = (
    f"SELECT bar_id, symbol, {_INDICATORS} FROM {sql.with_indicators(_ACCEPTED_BARS)}"
)

LIVE_SNAPSHOT = f"""
SELECT symbol, bar_id, {_INDICATORS} FROM {sql.with_indicators(sql.VALID_BARS)}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, bar_id DESC) = 1"""

LIVE_YEARLY_STATS = f"""
SELECT symbol, year(ts)::INT AS year, count(*) AS bar_count, avg(close) AS avg_price,
    max(close) AS max_price, min(close) AS min_price, avg(volume) AS avg_volume,
    100 * stddev_samp(close) / avg(close) AS volatility
FROM {sql.VALID_BARS} GROUP BY ALL"""

CURRENT_CORRECTIONS = f"SELECT * FROM {sql.LATEST_REVISIONS}"

DAY_TICKER = f"""
SELECT symbol, time_bucket(INTERVAL 6 HOURS, ts) + to_hours(hours_ahead) AS window_end,
    max(high) AS high, min(low) AS low, sum(volume) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([6, 12, 18, 24]) AS hours_ahead FROM {_ON_TIME_BARS}) GROUP BY ALL"""

VOLUME_ALERTS = f"""
WITH bounds AS (
    SELECT symbol, greatest(0, avg(volume) - 3 * stddev_samp(volume)) AS lower_bound,
        avg(volume) + 3 * stddev_samp(volume) AS upper_bound
    FROM {sql.VALID_BARS} WHERE received_at < '2024-01-01'
    GROUP BY symbol HAVING min(volume) < max(volume))
SELECT bar_id, b.symbol, ts, volume, lower_bound, upper_bound,
    if(volume > upper_bound, 'high', 'low') AS side
FROM {sql.VALID_BARS} b JOIN bounds ON b.symbol IS NOT DISTINCT FROM bounds.symbol
WHERE received_at >= '2024-01-01' AND volume NOT BETWEEN lower_bound AND upper_bound"""

FIVE_MINUTE_BARS = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, traded_at) AS ts, {sql.TRADE_BAR_AGGREGATES},
    count(*) AS trade_count
FROM {sql.VALID_TRADES} WHERE reported_at <= traded_at + INTERVAL 10 MINUTES GROUP BY ALL"""

TRADING_BURSTS = f"""
SELECT symbol, min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at,
    max(price) AS high, min(price) AS low, sum(quantity) AS volume, count(*) AS trade_count
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY symbol ORDER BY traded_at) AS burst
    FROM (
        SELECT *, traded_at > lag(traded_at) OVER (PARTITION BY symbol ORDER BY traded_at)
                              + INTERVAL 5 MINUTES AS follows_pause
        FROM {_ON_TIME_TRADES}))
GROUP BY symbol, burst"""

OFF_RANGE_TRADES = f"""
SELECT trade_id, bar_id, symbol, traded_at, price, high, low,
    if(price > high, 'above', 'below') AS side
FROM {_ON_TIME_TRADES} JOIN instruments USING (symbol) JOIN {_ON_TIME_BARS} USING (symbol)
WHERE bar_seconds BETWEEN 1 AND 86400
  AND ts <= traded_at AND traded_at < ts + to_seconds(bar_seconds)
  AND (price > high OR price < low)"""
