"""DuckDB SQL fragments shared by the reference queries. Timestamps are timezone-naive UTC."""

VALUES = "open, high, low, close, volume"
VALID_EPOCH = "(epoch >= 0 AND epoch < 4e9)"
VALID_VALUES = " AND ".join(
    f"isfinite({column}) AND {column} > 0" for column in VALUES.split(", ")
)
TS = "make_timestamp(try_cast(floor(epoch) AS BIGINT) * 1000000)"

BAR_ORDER = "PARTITION BY symbol ORDER BY ts, bar_id"

CALENDAR = """
    year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour,
    (dayofweek(ts) + 1)::INT AS day_of_week"""

METRICS = """
    (close - open) / open AS bar_return, (high - low) / open AS bar_range,
    ln(volume + 1) AS log_volume"""

INDICATORS = """
    sma_7, sma_12, sma_14, sma_20, sma_26, sma_30, sma_90, stddev_20, bb_upper, bb_lower,
    macd, macd_signal, macd_hist, rsi_14, rsi_30"""

SNAPSHOT = "rsi_14, macd, macd_signal, bb_upper, sma_20, bb_lower"


def utc(column: str) -> str:
    """Return SQL that converts a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def trailing_frame(row_count: int) -> str:
    """Return an OVER clause for the ``row_count`` rows of window ``w`` ending at the current row."""
    return f"OVER (w ROWS {row_count - 1} PRECEDING)"


def sample_stddev(column: str) -> str:
    """Return SQL for the sample standard deviation, forced to exactly 0 for constant values."""
    return f"stddev_samp({column}) * (min({column}) < max({column}))::INT"


def pearson(x: str, y: str, over_clause: str = "") -> str:
    """Return SQL for the Pearson correlation, which is null if either column is constant."""
    both_vary = " AND ".join(
        f"min({column}) {over_clause} < max({column}) {over_clause}"
        for column in (x, y)
    )
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) {over_clause} END"


def without_low_outliers(bars: str) -> str:
    """Return a subquery that filters low price outliers out of ``bars``."""
    return f"""(
    SELECT * FROM {bars} WINDOW s AS (PARTITION BY symbol)
    QUALIFY close >= avg(close) OVER s - 5 * stddev_samp(close) OVER s
         OR close >= 0.95::DOUBLE * max(close) OVER s)"""


def with_indicators(bars: str, window_spec: str = BAR_ORDER) -> str:
    """Return a subquery adding the standard indicators, intermediate columns and the RSI zone."""
    sma_exprs = (
        f"avg(close) {trailing_frame(n)} AS sma_{n}"
        for n in (7, 12, 14, 20, 26, 30, 90)
    )
    rsi_exprs = (
        f"""CASE WHEN sum(loss) {trailing_frame(n)} = 0 THEN 100
            ELSE 100 * sum(gain) {trailing_frame(n)} / sum(gain + loss) {trailing_frame(n)} END AS rsi_{n}"""
        for n in (14, 30)
    )
    return f"""(
    SELECT *, macd - macd_signal AS macd_hist,
        CASE WHEN round(rsi_14, 6) > 70 THEN 'overbought'
             WHEN round(rsi_14, 6) < 30 THEN 'oversold' ELSE 'neutral' END AS zone
    FROM (
        SELECT *, sma_20 + 2 * stddev_20 AS bb_upper, sma_20 - 2 * stddev_20 AS bb_lower,
            sma_12 - sma_26 AS macd, avg(sma_12 - sma_26) {trailing_frame(9)} AS macd_signal,
            {", ".join(rsi_exprs)}
        FROM (
            SELECT *, {", ".join(sma_exprs)}, stddev_samp(close) {trailing_frame(20)} AS stddev_20,
                lag(close) OVER w AS prev_close,
                greatest(close - lag(close) OVER w, 0) AS gain,
                greatest(lag(close) OVER w - close, 0) AS loss
            FROM {bars} WINDOW w AS ({window_spec}))
        WINDOW w AS ({window_spec})))"""


VALID_BARS = f"""(
    SELECT bar_id, symbol, {TS} AS ts, {VALUES}, {utc("received_at")} AS received_at
    FROM bars WHERE {VALID_EPOCH} AND {VALID_VALUES})"""

CLEAN_BARS = without_low_outliers(VALID_BARS)

CURRENT_BARS = f"""(
    SELECT * FROM {VALID_BARS}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ts ORDER BY received_at DESC, bar_id DESC) = 1)"""

DAILY_CLOSES = f"""(
    SELECT symbol, ts::DATE AS bar_date, last(close ORDER BY ts, bar_id) AS close,
        sum(volume) AS volume
    FROM {VALID_BARS} GROUP BY ALL)"""

DAILY_RETURNS = f"""(
    SELECT today.symbol, today.bar_date, today.close, today.close / before.close - 1 AS day_return
    FROM {DAILY_CLOSES} today JOIN {DAILY_CLOSES} before
      ON today.symbol IS NOT DISTINCT FROM before.symbol
     AND today.bar_date = before.bar_date + 1)"""

VALID_TRADES = f"""(
    SELECT DISTINCT trade_id, symbol, {utc("traded_at")} AS traded_at, price, quantity, taker_side,
        {utc("reported_at")} AS reported_at
    FROM trades
    WHERE traded_at IS NOT NULL AND isfinite(price) AND price > 0
      AND isfinite(quantity) AND quantity > 0)"""

TRADE_BAR_AGGREGATES = """
    first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, trade_id) AS close, sum(quantity) AS volume"""

VALID_REVISIONS = f"""(
    SELECT DISTINCT symbol, {TS} AS ts, revision_id, {utc("issued_at")} AS issued_at,
        change_kind = 'delete' AS deleted,
        {", ".join(f"if(deleted, NULL, {column}) AS {column}" for column in VALUES.split(", "))}
    FROM bar_revisions
    WHERE {VALID_EPOCH}
      AND (change_kind = 'delete' OR change_kind = 'upsert' AND {VALID_VALUES}))"""

LATEST_REVISIONS = f"""(
    SELECT * FROM {VALID_REVISIONS}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ts ORDER BY issued_at DESC, revision_id DESC) = 1)"""

_CSV_FIELDS = ", ".join(
    f"""try_cast(trim(fields[{position}], ' "') AS DOUBLE) AS {name}"""
    for position, name in enumerate(["epoch", *VALUES.split(", ")], start=1)
)

CSV_ROWS = f"""(
    SELECT file_name, line_no, {_CSV_FIELDS}
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '( *"[^"]*" *|[^,]*),', 1) AS fields
        FROM bar_csv_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
            AND trim(line_text, ' ') != ''))"""

VALID_CSV_BARS = f"""(
    SELECT file_name, line_no, '' AS symbol, {TS} AS ts, {VALUES}
    FROM {CSV_ROWS} WHERE {VALID_EPOCH} AND {VALID_VALUES})"""
