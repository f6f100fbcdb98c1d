"""DuckDB reference SQL for the signal queries."""

from itertools import combinations

from candlemill.queries import inputs_sql as sql

_ENRICHED = sql.with_indicators(sql.VALID_BARS)
_NUMBERED = (
    f"(SELECT *, row_number() OVER ({sql.BAR_ORDER}) AS row_no FROM {_ENRICHED})"
)
_WINDOW_CLAUSE = f"WINDOW w AS ({sql.BAR_ORDER})"

MACD_CROSSOVERS = f"""
SELECT bar_id, symbol, ts, if(macd_hist > 0, 'bullish', 'bearish') AS direction, close, macd,
    macd_signal
FROM {_ENRICHED} WHERE abs(macd_hist) > 1e-9 * close {_WINDOW_CLAUSE}
QUALIFY sign(macd_hist) != lag(sign(macd_hist)) OVER w"""

BOLLINGER_BREAKOUTS = f"""
SELECT * FROM (
    SELECT bar_id, symbol, ts,
        CASE WHEN close - bb_upper > 1e-9 * close THEN 'above'
             WHEN bb_lower - close > 1e-9 * close THEN 'below' ELSE 'inside' END AS side,
        close, (bb_upper - bb_lower) / sma_20 AS band_width,
        volume / avg(volume) {sql.trailing_frame(20)} AS volume_ratio
    FROM {_ENRICHED} {_WINDOW_CLAUSE})
{_WINDOW_CLAUSE} QUALIFY side != 'inside' AND side != lag(side) OVER w"""

RSI_ZONE_EPISODES = f"""
SELECT arg_min(bar_id, row_no) AS start_bar_id, symbol, zone, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS bar_count,
    if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi
FROM (
    SELECT *, row_no - row_number() OVER (PARTITION BY symbol, zone ORDER BY row_no) AS run
    FROM {_NUMBERED})
WHERE zone != 'neutral' GROUP BY symbol, zone, run"""

RSI_FORWARD_RETURNS = f"""
WITH numbered AS {_NUMBERED}
SELECT now.symbol, now.zone, horizon, count(*) AS bar_count,
    avg(later.close / now.close - 1) AS avg_return, avg((later.close > now.close)::INT) AS up_share
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM numbered) now
JOIN numbered later
  ON now.symbol IS NOT DISTINCT FROM later.symbol AND later.row_no = now.row_no + horizon
GROUP BY ALL"""

_RULES = ", ".join(
    f"{{'fast_period': {fast}, 'slow_period': {slow}, 'margin': sma_{fast} - sma_{slow}}}"
    for fast, slow in combinations((7, 12, 14, 20, 26, 30, 90), 2)
)

SMA_CROSSOVER_SWEEP = f"""
WITH positions AS (
    SELECT *, next_close IS NOT NULL AND margin > 1e-9 * close AS held
    FROM (
        SELECT *, unnest([{_RULES}], recursive := true)
        FROM (SELECT *, lead(close) OVER w AS next_close FROM {_ENRICHED} {_WINDOW_CLAUSE})))
SELECT symbol, fast_period, slow_period, count(*) FILTER (held) AS bars_held,
    count(*) FILTER (held AND was_held IS NOT TRUE) AS entries,
    sum(if(held, ln(next_close / close), 0)) AS log_return
FROM (
    SELECT *,
        lag(held) OVER (PARTITION BY symbol, fast_period, slow_period ORDER BY ts, bar_id)
            AS was_held
    FROM positions)
GROUP BY ALL"""

VOLUME_RANGE_LEAD_LAG = f"""
WITH numbered AS (SELECT symbol, row_no, {sql.METRICS} FROM {_NUMBERED})
SELECT now.symbol, row_shift::INT AS row_shift, count(*) AS pair_count,
    {sql.pearson("now.log_volume", "other.bar_range")} AS correlation
FROM (SELECT *, unnest(range(-5, 6)) AS row_shift FROM numbered) now
JOIN numbered other
  ON now.symbol IS NOT DISTINCT FROM other.symbol AND other.row_no = now.row_no + row_shift
GROUP BY ALL HAVING count(*) >= 30"""
