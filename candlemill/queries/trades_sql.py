"""DuckDB reference SQL for the trade queries."""

from candlemill.queries import inputs_sql as sql

MINUTE_BARS = f"""
SELECT symbol, date_trunc('minute', traded_at) AS ts, {sql.TRADE_BAR_AGGREGATES},
    coalesce(sum(quantity) FILTER (taker_side = 'buy'), 0) AS buy_volume,
    sum(price * quantity) / sum(quantity) AS vwap, count(*) AS trade_count
FROM {sql.VALID_TRADES} GROUP BY ALL"""

TRADES_WITH_BANDS = f"""
WITH finished AS (
    SELECT *, ts + to_seconds(bar_seconds) AS ended_at
    FROM {sql.with_indicators(sql.VALID_BARS)} JOIN instruments USING (symbol)
    WHERE bar_seconds > 0 QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, ts))
SELECT trade_id, t.symbol, traded_at, price, bar_id, bb_upper, sma_20, bb_lower
FROM {sql.VALID_TRADES} t
ASOF LEFT JOIN finished f ON t.symbol = f.symbol AND traded_at >= ended_at"""
