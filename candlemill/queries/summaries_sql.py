"""DuckDB reference SQL for the summary queries. Medians here are exact."""

from candlemill.queries import inputs_sql as sql

_VOLATILITY = f"100 * {sql.sample_stddev('close')} / avg(close)"
_AVERAGES = "avg(close) AS avg_price, avg(volume) AS avg_volume"
_CLEAN_BARS = f"(SELECT *, {sql.CALENDAR} FROM {sql.CLEAN_BARS})"
_VALID_BARS = f"(SELECT *, {sql.CALENDAR}, {sql.METRICS} FROM {sql.VALID_BARS})"


def volume_profile(bars: str) -> str:
    """Build SQL for volume statistics per series."""
    return f"""
SELECT symbol, count(*) AS bar_count, min(volume) AS min_volume, max(volume) AS max_volume,
    avg(volume) AS avg_volume, {sql.sample_stddev("volume")} AS std_volume,
    quantile_disc(volume, 0.5) AS median_volume, sum(volume) AS total_volume
FROM {bars} GROUP BY symbol"""


def volume_price_correlation(bars: str) -> str:
    """Build SQL for the correlation of volume and close per series, excluding volume outliers."""
    return f"""
SELECT symbol, any_value(lower_bound) AS lower_bound, any_value(upper_bound) AS upper_bound,
    count(*) AS inlier_count, {sql.pearson("volume", "close")} AS correlation
FROM (
    SELECT *, CASE WHEN sd IS NOT NULL THEN greatest(0, mean - 3 * sd) END AS lower_bound,
        mean + 3 * sd AS upper_bound
    FROM (
        SELECT *, avg(volume) OVER s AS mean, stddev_samp(volume) OVER s AS sd,
            min(volume) OVER s = max(volume) OVER s AS is_flat
        FROM {bars} WINDOW s AS (PARTITION BY symbol))
    WHERE is_flat OR volume BETWEEN lower_bound AND upper_bound)
GROUP BY symbol"""


def volatility_summary(bars: str) -> str:
    """Build SQL for overall and yearly volatility per series."""
    return f"""
SELECT whole.symbol, overall_volatility, avg(volatility) AS avg_volatility,
    max(volatility) AS max_volatility
FROM (SELECT symbol, {_VOLATILITY} AS overall_volatility FROM {bars} GROUP BY symbol) whole
JOIN (SELECT symbol, {_VOLATILITY} AS volatility FROM {bars} GROUP BY symbol, year(ts)) yearly
  ON whole.symbol IS NOT DISTINCT FROM yearly.symbol
GROUP BY ALL"""


def price_highlights(bars: str) -> str:
    """Build SQL for key price statistics per series, with months as numbers."""
    return f"""
WITH yearly AS (
    SELECT symbol, max(high) AS max_price, min(low) AS min_price, max(year) AS latest_year,
        arg_max(mean, year) AS latest_year_avg_price
    FROM (SELECT symbol, year(ts)::INT AS year, avg(close) AS mean, max(close) AS high,
              min(close) AS low
          FROM {bars} GROUP BY ALL)
    GROUP BY symbol),
monthly AS (
    SELECT *, mean >= max(mean) OVER s * (1 - 1e-12) AS is_best,
        mean <= min(mean) OVER s * (1 + 1e-12) AS is_worst
    FROM (SELECT symbol, month(ts)::INT AS month, avg(close) AS mean FROM {bars} GROUP BY ALL)
    WINDOW s AS (PARTITION BY symbol))
SELECT yearly.*,
    min(month) FILTER (is_best) AS best_month,
    arg_min(mean, month) FILTER (is_best) AS best_month_price,
    min(month) FILTER (is_worst) AS worst_month,
    arg_min(mean, month) FILTER (is_worst) AS worst_month_price
FROM yearly JOIN monthly ON yearly.symbol IS NOT DISTINCT FROM monthly.symbol GROUP BY ALL"""


YEARLY_STATS = f"""
SELECT symbol, year, avg(close) AS avg_price, max(close) AS max_price, min(close) AS min_price,
    avg(volume) AS avg_volume
FROM {_CLEAN_BARS} GROUP BY ALL"""

MONTHLY_STATS = f"SELECT symbol, month, {_AVERAGES} FROM {_CLEAN_BARS} GROUP BY ALL"

WEEKDAY_STATS = (
    f"SELECT symbol, day_of_week, {_AVERAGES} FROM {_CLEAN_BARS} GROUP BY ALL"
)

YEARLY_VOLATILITY = (
    f"SELECT symbol, year, {_VOLATILITY} AS volatility FROM {_CLEAN_BARS} GROUP BY ALL"
)

WEEKDAY_VOLUMES = f"""
SELECT symbol, day_of_week, quantile_disc(volume, 0.5) AS median_volume,
    sum(volume) AS total_volume, avg(volume) AS avg_volume, count(*) AS bar_count
FROM {_CLEAN_BARS} GROUP BY ALL"""

VOLUME_PROFILE = volume_profile(sql.CLEAN_BARS)

VOLUME_PRICE_CORRELATION = volume_price_correlation(sql.CLEAN_BARS)

VOLATILITY_SUMMARY = volatility_summary(sql.CLEAN_BARS)

PRICE_HIGHLIGHTS = f"""
SELECT * REPLACE (monthname(make_date(2000, best_month, 1)) AS best_month,
                  monthname(make_date(2000, worst_month, 1)) AS worst_month)
FROM ({price_highlights(sql.CLEAN_BARS)})"""

CALENDAR_ROLLUP = f"""
SELECT symbol,
    CASE grouping(year, month, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
    year, month, day, count(*) AS bar_count, avg(close) AS avg_price, min(close) AS min_price,
    max(close) AS max_price, {_VOLATILITY} AS volatility, sum(volume) AS total_volume
FROM {_CLEAN_BARS} GROUP BY symbol, ROLLUP (year, month, day)"""

# The lists hold the Russian month names (starting with January) and weekday names (with Sunday).
LABELLED_BAR_COUNTS = f"""
WITH dated AS (
    SELECT *, {sql.CALENDAR}
    FROM (SELECT CASE WHEN {sql.VALID_EPOCH} THEN {sql.TS} END AS ts FROM bars))
SELECT 'en' AS locale, month, day_of_week, coalesce(monthname(ts), 'N/A') AS month_name,
    coalesce(dayname(ts), 'N/A') AS day_name, count(*) AS bar_count
FROM dated GROUP BY ALL
UNION ALL
SELECT 'ru', month, day_of_week,
    coalesce(['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь',
              'Октябрь', 'Ноябрь', 'Декабрь'][month], 'N/A'),
    coalesce(['Воскресенье', 'Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница',
              'Суббота'][day_of_week], 'N/A'),
    count(*)
FROM dated GROUP BY ALL"""

HOUR_WEEKDAY_SEASONALITY = f"""
SELECT symbol, day_of_week, hour, count(*) AS bar_count, avg(bar_return) AS avg_return,
    avg(bar_range) AS avg_range, avg(log_volume) AS avg_log_volume,
    sum(volume) / sum(sum(volume)) OVER (PARTITION BY symbol) AS volume_share
FROM {_VALID_BARS} GROUP BY symbol, day_of_week, hour"""

VOLUME_AT_PRICE = f"""
SELECT symbol, year, price_bin, any_value(lo + price_bin * (hi - lo) / 50) AS bin_start,
    count(*) AS bar_count, sum(volume) AS total_volume,
    sum(volume) / any_value(year_volume) AS volume_share
FROM (
    SELECT *, CASE WHEN hi = lo THEN 0
        ELSE least(floor(50 * (close - lo) / (hi - lo) + 1e-9), 49) END::INT AS price_bin
    FROM (
        SELECT *, min(close) OVER y AS lo, max(close) OVER y AS hi,
            sum(volume) OVER y AS year_volume
        FROM {_VALID_BARS} WINDOW y AS (PARTITION BY symbol, year)))
GROUP BY symbol, year, price_bin"""
