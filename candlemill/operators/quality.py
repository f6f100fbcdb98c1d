"""Data quality checks for a feed: malformed CSV files, gaps in a series, and price spikes."""

from pyspark.sql import DataFrame

from candlemill.functions.bars import EPOCH_AS_TIMESTAMP, IS_VALID_BAR, OHLCV_COLUMNS
from candlemill.functions.formulas import (
    with_derived_columns,
    to_aliased_columns,
    aggregate_by,
)
from candlemill.functions.rolling import Rolling, window_agg, derive_rolling, lag
from candlemill.operators.trades import with_bar_length
from candlemill.operators.windows import with_rolling


def csv_file_quality(lines: DataFrame) -> DataFrame:
    """Report each file's time range and its unreadable, invalid, valid and overlapping line counts.

    ``lines`` holds all parsed lines, with an ``is_data`` flag. A valid line overlaps if another file
    has a valid line for the same second. Overlaps are counted as the valid lines minus those whose
    second appears in only one file, which avoids a self-join.
    """
    has_null_field = " OR ".join(
        f"{field} IS NULL" for field in ("epoch", *OHLCV_COLUMNS)
    )
    flagged_lines = lines.selectExpr(
        "file_name",
        "file_name AS source",
        "is_data",
        f"is_data AND ({has_null_field}) AS is_unreadable",
        f"IF(is_data AND {IS_VALID_BAR}, {EPOCH_AS_TIMESTAMP}, NULL) AS ts",
        "ts AS second",
    )
    group_stats = flagged_lines.groupingSets(
        [["file_name"], ["second"]], "file_name", "second"
    ).agg(
        *to_aliased_columns(
            only_file="IF(min(source) = max(source), min(source), NULL)",
            data="count_if(is_data)",
            unreadable="count_if(is_unreadable)",
            valid="count(ts)",
            first_ts="min(ts)",
            last_ts="max(ts)",
        )
    )
    file_level_filter = "FILTER (WHERE file_name IS NOT NULL)"
    return aggregate_by(
        group_stats.filter("only_file IS NOT NULL"),
        ["only_file"],
        data_lines=f"sum(data) {file_level_filter}",
        unreadable_lines=f"sum(unreadable) {file_level_filter}",
        invalid_lines=f"sum(data - unreadable - valid) {file_level_filter}",
        valid_lines=f"sum(valid) {file_level_filter}",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        overlap_lines="sum(IF(file_name IS NULL, -valid, valid))",
    ).withColumnRenamed("only_file", "file_name")


def feed_gaps(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find gaps where consecutive bars are further apart than the instrument's bar length."""
    bars_with_length = with_bar_length(bars, instruments, "bar_id")
    intervals = with_rolling(bars_with_length, [lag("ts").called("gap_from")])
    intervals = with_derived_columns(
        intervals, gap_seconds="unix_seconds(ts) - unix_seconds(gap_from)"
    )
    return intervals.filter("gap_seconds > bar_seconds").selectExpr(
        "symbol",
        "gap_from",
        "ts AS gap_to",
        "gap_seconds",
        "(gap_seconds - 1) DIV bar_seconds AS missing_bars",
    )


def local_median(radius: int = 5) -> Rolling:
    """Define ``local_median``: the exact median close over a bar and up to ``radius`` on each side."""
    closes = window_agg("collect_list", "close", radius, radius)
    ranked = derive_rolling("ranked_closes", f"sort_array({closes})", closes)
    median_expr = (
        f"({ranked}[(size({ranked}) - 1) DIV 2] + {ranked}[size({ranked}) DIV 2]) / 2"
    )
    return derive_rolling("local_median", median_expr, ranked)


def drop_price_spikes(
    bars: DataFrame, radius: int = 5, threshold: float = 0.1
) -> DataFrame:
    """Filter out the bars flagged by ``local_price_spikes``."""
    bars_with_median = with_rolling(bars, [local_median(radius)])
    return bars_with_median.filter(
        f"abs(ln(close / local_median)) <= {threshold}"
    ).drop("local_median")


def local_price_spikes(
    bars: DataFrame, radius: int = 5, threshold: float = 0.1
) -> DataFrame:
    """Find bars whose log close differs from the log local median by more than ``threshold``."""
    deviations = with_derived_columns(
        with_rolling(bars, [local_median(radius)]),
        log_deviation="ln(close / local_median)",
    )
    return deviations.filter(f"abs(log_deviation) > {threshold}").selectExpr(
        "bar_id",
        "symbol",
        "ts",
        "close",
        "local_median",
        "log_deviation",
        "IF(log_deviation > 0, 'high', 'low') AS direction",
    )
