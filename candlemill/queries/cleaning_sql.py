"""DuckDB reference SQL for the validation and data quality queries."""

from candlemill.queries import inputs_sql as sql

_TRADED_BARS = "(SELECT * FROM bars WHERE isfinite(volume) AND volume > 0)"

POSITIVE_BARS = f"""
SELECT bar_id, symbol, epoch, {sql.VALUES} FROM bars
WHERE open + high + low + close + volume IS NOT NULL AND least({sql.VALUES}) > 0"""

CLEAN_BARS = f"SELECT bar_id, symbol, ts, {sql.VALUES} FROM {sql.CLEAN_BARS}"

PRICE_VALIDATION_REPORT = f"""
WITH bounds AS (
    SELECT symbol, count(*) AS bar_count, min(close) AS min_price, max(close) AS max_price,
        avg(close) AS avg_price, {sql.sample_stddev("close")} AS std_price,
        avg_price - 5 * std_price AS lower_bound, avg_price + 5 * std_price AS upper_bound,
        0.95::DOUBLE * max_price AS near_max
    FROM {sql.VALID_BARS} GROUP BY symbol),
kept AS (
    SELECT b.symbol, count(*) AS kept_count,
        count(*) FILTER (std_price > 0 AND close > upper_bound) AS above_count,
        min(close) AS clean_min, max(close) AS clean_max, avg(close) AS clean_avg
    FROM {sql.CLEAN_BARS} c JOIN bounds b ON c.symbol IS NOT DISTINCT FROM b.symbol GROUP BY ALL)
SELECT b.*, bar_count - kept_count AS dropped_count, above_count, clean_min, clean_max, clean_avg
FROM bounds b JOIN kept k ON b.symbol IS NOT DISTINCT FROM k.symbol"""

VOLUME_INLIERS = f"""
SELECT bar_id, symbol, epoch, volume,
    CASE WHEN sd IS NOT NULL THEN greatest(0, mean - 3 * sd) END AS lower_bound,
    mean + 3 * sd AS upper_bound
FROM (
    SELECT *, avg(volume) OVER s AS mean, stddev_samp(volume) OVER s AS sd,
        min(volume) OVER s = max(volume) OVER s AS is_flat
    FROM {_TRADED_BARS} WINDOW s AS (PARTITION BY symbol))
WHERE is_flat OR volume BETWEEN lower_bound AND upper_bound"""

CLIPPED_VOLUMES = f"""
WITH RECURSIVE passes AS (
    SELECT symbol, volume, 0 AS pass FROM {_TRADED_BARS}
    UNION ALL
    SELECT symbol, volume, pass + 1 FROM (
        SELECT *, min(volume) OVER s = max(volume) OVER s
            OR abs(volume - avg(volume) OVER s) <= 3 * stddev_samp(volume) OVER s AS stays
        FROM passes WHERE pass < 20 WINDOW s AS (PARTITION BY symbol))
    QUALIFY stays AND NOT bool_and(stays) OVER (PARTITION BY symbol))
SELECT symbol, pass AS rounds, count(*) AS kept_count,
    max(count(*)) OVER (PARTITION BY symbol) - count(*) AS removed_count,
    avg(volume) AS avg_volume, {sql.sample_stddev("volume")} AS std_volume,
    max(volume) AS max_volume
FROM passes GROUP BY symbol, pass QUALIFY pass = max(pass) OVER (PARTITION BY symbol)"""

REJECTED_BARS = f"""
SELECT bar_id, symbol, epoch,
    CASE WHEN {sql.VALID_EPOCH} IS NOT TRUE THEN 'bad_time'
         WHEN open + high + low + close + volume IS NULL THEN 'missing_value'
         WHEN isnan(0 * open + 0 * high + 0 * low + 0 * close + 0 * volume) THEN 'not_finite'
         WHEN least(open, high, low, close) <= 0 THEN 'bad_price'
         WHEN volume <= 0 THEN 'no_volume'
         ELSE 'low_outlier' END AS reason
FROM bars ANTI JOIN {sql.CLEAN_BARS} USING (bar_id)"""

FEED_GAPS = f"""
SELECT symbol, gap_from, gap_to, date_diff('second', gap_from, gap_to) AS gap_seconds,
    ceil(gap_seconds / bar_seconds)::BIGINT - 1 AS missing_bars
FROM (
    SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_from, ts AS gap_to
    FROM (SELECT DISTINCT symbol, ts FROM {sql.VALID_BARS}))
JOIN instruments USING (symbol)
WHERE bar_seconds > 0 AND gap_seconds > bar_seconds"""

PRICE_SPIKES = f"""
SELECT *, ln(close / local_median) AS log_deviation,
    if(close > local_median, 'high', 'low') AS direction
FROM (
    SELECT bar_id, symbol, ts, close,
        median(close) OVER ({sql.BAR_ORDER} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            AS local_median
    FROM {sql.VALID_BARS})
WHERE abs(log_deviation) > 0.1"""
