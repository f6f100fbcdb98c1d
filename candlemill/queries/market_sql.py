"""DuckDB reference SQL for the risk and market queries."""

from candlemill.queries import inputs_sql as sql

GAP_FILLED_CLOSES = f"""
WITH days AS {sql.DAILY_CLOSES},
calendar AS (
    SELECT symbol,
        unnest(generate_series(min(bar_date), max(bar_date), INTERVAL 1 DAY))::DATE AS bar_date
    FROM days GROUP BY symbol)
SELECT c.symbol, c.bar_date, last_value(close IGNORE NULLS) OVER w AS close,
    coalesce(volume, 0) AS volume, (c.bar_date - max(d.bar_date) OVER w)::INT AS stale_days
FROM calendar c
LEFT JOIN days d ON c.symbol IS NOT DISTINCT FROM d.symbol AND c.bar_date = d.bar_date
WINDOW w AS (PARTITION BY c.symbol ORDER BY c.bar_date)"""

MARKET_BREADTH = f"""
SELECT *, (sum(advancing - declining) OVER (ORDER BY bar_date))::BIGINT AS advance_decline_line
FROM (
    SELECT bar_date, count(*) AS series_count, count(*) FILTER (close > prev_close) AS advancing,
        count(*) FILTER (close < prev_close) AS declining,
        count(*) FILTER (close - sma_20 > 1e-9 * close) AS above_sma_20
    FROM {sql.with_indicators(sql.DAILY_CLOSES, "PARTITION BY symbol ORDER BY bar_date")}
    GROUP BY bar_date)"""

TOP_MOVERS = f"""
SELECT bar_date, if(day_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY bar_date, day_return > 0 ORDER BY abs(round(day_return, 10)) DESC, symbol
    )::INT AS place,
    symbol, close, day_return
FROM {sql.DAILY_RETURNS} WHERE symbol IS NOT NULL AND day_return != 0 QUALIFY place <= 10"""

ACTIVE_SYMBOL_COUNTS = f"""
SELECT DISTINCT bar_date, count(*) OVER (PARTITION BY bar_date) AS bar_count,
    count(DISTINCT symbol) OVER (PARTITION BY bar_date) AS symbols_1d,
    count(DISTINCT symbol) OVER (w RANGE INTERVAL 29 DAYS PRECEDING) AS symbols_30d,
    count(DISTINCT symbol) OVER (w RANGE INTERVAL 364 DAYS PRECEDING) AS symbols_365d
FROM (SELECT symbol, ts::DATE AS bar_date FROM {sql.VALID_BARS} WHERE symbol IS NOT NULL)
WINDOW w AS (ORDER BY bar_date)"""

MAX_DRAWDOWN = f"""
WITH peaks AS (
    SELECT *, max(close) OVER w AS peak, row_number() OVER w AS row_no
    FROM {sql.CLEAN_BARS} WINDOW w AS ({sql.BAR_ORDER})),
troughs AS (
    SELECT * FROM peaks WHERE close < peak
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - close / peak DESC, row_no) = 1)
SELECT p.symbol, coalesce(1 - t.close / t.peak, 0) AS max_drawdown,
    min(p.ts) FILTER (p.close = t.peak) AS peak_ts, t.peak AS peak_close, t.ts AS trough_ts,
    t.close AS trough_close,
    min(p.ts) FILTER (p.row_no > t.row_no AND p.close >= t.peak) AS recovery_ts
FROM peaks p LEFT JOIN troughs t ON p.symbol IS NOT DISTINCT FROM t.symbol GROUP BY ALL"""

MONTHLY_RETURN_VOLATILITY = f"""
WITH months AS (
    SELECT symbol, date_trunc('month', bar_date)::DATE AS month_start,
        arg_max(close, bar_date) AS close
    FROM {sql.DAILY_CLOSES} GROUP BY ALL),
spreads AS (
    SELECT symbol, date_trunc('month', bar_date)::DATE AS month_start, count(*) AS return_days,
        stddev_samp(day_return) * sqrt(365) AS annual_volatility
    FROM {sql.DAILY_RETURNS} GROUP BY ALL)
SELECT m.symbol, m.month_start, coalesce(return_days, 0) AS return_days, annual_volatility,
    m.close / before.close - 1 AS month_return
FROM months m
LEFT JOIN spreads s ON m.symbol IS NOT DISTINCT FROM s.symbol AND m.month_start = s.month_start
LEFT JOIN months before ON m.symbol IS NOT DISTINCT FROM before.symbol
    AND m.month_start = before.month_start + INTERVAL 1 MONTH"""

YEARLY_PRICE_TREND = f"""
SELECT symbol, year, count(*) AS bar_count, regr_slope(ln(close), elapsed_days) AS daily_slope,
    avg(ln(close)) AS mean_log_price,
    CASE WHEN min(close) < max(close) THEN regr_r2(ln(close), elapsed_days) END AS r_squared
FROM (
    SELECT *, year(ts)::INT AS year,
        date_diff('second', min(ts) OVER (PARTITION BY symbol, year(ts)), ts) / 86400
            AS elapsed_days
    FROM {sql.CLEAN_BARS})
GROUP BY symbol, year HAVING min(ts) < max(ts)"""

ROLLING_BETA = f"""
WITH returns AS {sql.DAILY_RETURNS}
SELECT own.symbol, bar_date, count(*) OVER w AS day_count,
    CASE WHEN min(market.day_return) OVER w < max(market.day_return) OVER w
         THEN regr_slope(own.day_return, market.day_return) OVER w END AS beta,
    {sql.pearson("own.day_return", "market.day_return", "OVER w")} AS correlation
FROM returns own JOIN returns market USING (bar_date)
WHERE market.symbol = 'VELQOR-USD' AND own.symbol IS DISTINCT FROM 'VELQOR-USD'
WINDOW w AS (PARTITION BY own.symbol ORDER BY bar_date RANGE INTERVAL 89 DAYS PRECEDING)
QUALIFY day_count >= 20"""

PEER_CORRELATIONS = f"""
WITH returns AS (SELECT * FROM {sql.DAILY_RETURNS} JOIN instruments USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, peer_group_id, count(*) AS day_count,
    {sql.pearson("a.day_return", "b.day_return")} AS correlation
FROM returns a JOIN returns b USING (peer_group_id, bar_date)
WHERE a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 30"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT symbol_a, symbol_b FROM ({PEER_CORRELATIONS}) WHERE correlation > 0.5),
links AS (FROM strong UNION SELECT symbol_b, symbol_a FROM strong),
reached AS (
    SELECT symbol, symbol AS member FROM instruments
    UNION
    SELECT symbol, symbol_b FROM reached JOIN links ON member = symbol_a)
SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size
FROM reached GROUP BY symbol"""
