"""DuckDB reference SQL for the table maintenance queries."""

from candlemill.queries import inputs_sql as sql

DEDUPLICATED_BARS = f"""
SELECT symbol, ts, year(ts)::INT AS year, bar_id, {sql.VALUES}, count(*) OVER k AS version_count,
    count(DISTINCT [{sql.VALUES}]) OVER k > 1 AS conflicting
FROM {sql.VALID_BARS} WINDOW k AS (PARTITION BY symbol, ts)
QUALIFY row_number() OVER (k ORDER BY received_at DESC, bar_id DESC) = 1"""

RESAMPLED_BARS = f"""
SELECT symbol, grain, date_trunc(grain, ts)::TIMESTAMP AS period_start,
    first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY ts) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM {sql.CURRENT_BARS})
GROUP BY ALL"""

REVISED_BARS = f"""
WITH stored AS {sql.CURRENT_BARS}, decided AS {sql.LATEST_REVISIONS}
SELECT symbol, ts, {sql.VALUES}, 'kept' AS origin, NULL::BIGINT AS revision_id
FROM stored s ANTI JOIN decided d ON s.symbol IS NOT DISTINCT FROM d.symbol AND s.ts = d.ts
UNION ALL
SELECT symbol, ts, {sql.VALUES},
    if(EXISTS (FROM stored s WHERE s.symbol IS NOT DISTINCT FROM d.symbol AND s.ts = d.ts),
       'updated', 'inserted'),
    revision_id
FROM decided d WHERE NOT deleted"""

VERSION_HISTORY = f"""
WITH events AS (
    SELECT symbol, ts, received_at AS moment, 0 AS source, bar_id AS id, {sql.VALUES}
    FROM {sql.VALID_BARS}
    UNION ALL
    SELECT symbol, ts, issued_at, 1, revision_id, {sql.VALUES} FROM {sql.VALID_REVISIONS}),
changes AS (
    SELECT * FROM events WINDOW w AS (PARTITION BY symbol, ts ORDER BY moment, source, id)
    QUALIFY [{sql.VALUES}] IS DISTINCT FROM lag([{sql.VALUES}]) OVER w)
SELECT symbol, ts, (count(close) OVER w)::INT AS version, {sql.VALUES}, moment AS valid_from,
    lead(moment) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY symbol, ts ORDER BY moment, source, id)
QUALIFY close IS NOT NULL"""

REFRESHED_INDICATORS = f"""
SELECT bar_id, symbol, ts, if(received_at >= '2024-07-01', 'insert', 'update') AS change_kind,
    sma_90, macd_signal, rsi_14
FROM {sql.with_indicators(sql.VALID_BARS)} WINDOW w AS ({sql.BAR_ORDER})
QUALIFY max(received_at) {sql.trailing_frame(90)} >= '2024-07-01'"""
