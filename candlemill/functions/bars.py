"""OHLCV bar columns, sort order, validation rules and per-bar metrics."""

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

BAR_ORDER = ("ts", "bar_id")

# Epochs at or above this limit (the year 2096) are treated as invalid, e.g. millisecond values.
# This also caps a series at 46,297 days, so its daily aggregates always fit in one task.
EPOCH_LIMIT = 4_000_000_000

# Price differences within this fraction of the close are floating-point error, not signals.
PRICE_TOLERANCE = 1e-9


def finite_and_positive(*columns: str) -> str:
    """Return a predicate that checks that every column is finite and positive.

    Spark orders NaN above infinity, so NaN fails the check.
    """
    return " AND ".join(
        f"{column} > 0 AND {column} < double('inf')" for column in columns
    )


HAS_VALID_EPOCH = f"(epoch >= 0 AND epoch < {EPOCH_LIMIT})"
HAS_VALID_VALUES = f"({finite_and_positive(*OHLCV_COLUMNS)})"
IS_VALID_BAR = f"({HAS_VALID_EPOCH} AND {HAS_VALID_VALUES})"

EPOCH_AS_TIMESTAMP = "timestamp_seconds(try_cast(epoch AS BIGINT))"

# The first validation rule that a raw bar fails, or null if the bar is valid.
REJECTION_REASON = f"""CASE
    WHEN {HAS_VALID_EPOCH} IS NOT TRUE THEN 'bad_time'
    WHEN {" OR ".join(f"{value} IS NULL" for value in OHLCV_COLUMNS)} THEN 'missing_value'
    WHEN {" OR ".join(f"abs({value}) >= double('inf')" for value in OHLCV_COLUMNS)} THEN 'not_finite'
    WHEN least({", ".join(PRICE_COLUMNS)}) <= 0 THEN 'bad_price'
    WHEN volume <= 0 THEN 'no_volume'
END"""

BAR_METRICS = {
    "bar_return": "try_divide(close - open, open)",
    "bar_range": "try_divide(high - low, open)",
    "log_volume": "log1p(volume)",
}
