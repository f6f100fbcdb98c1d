"""Compute the indicator rows to upsert after an incremental load of new and late-arriving bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.calendar import utc_date
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.rolling import Rolling, trailing_sum
from candlemill.operators.lookup import join_lookup
from candlemill.operators.windows import lookback, with_rolling
from candlemill.sources.workspace import stage_as_parquet

INPUT_COLUMNS = ("bar_id", "symbol", "ts", "close")
DAY_KEYS = ("symbol", "bar_date")


def count_bars_per_day(bars: DataFrame) -> DataFrame:
    """Count the bars per series and UTC day, as ``size``."""
    return aggregate_by(
        with_derived_columns(bars, bar_date=utc_date()), DAY_KEYS, size="count(*)"
    )


def find_affected_days(
    stored_days: DataFrame, incoming_bars: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return days with incoming bars, plus enough on each side to cover ``lookback_rows`` stored rows.

    Every excluded row is more than ``lookback_rows`` rows from any new bar, so the windows of the
    changed rows are complete and none of them spans a gap between selected date ranges.
    """
    asc_window = "OVER (PARTITION BY symbol ORDER BY bar_date)"
    desc_window = "OVER (PARTITION BY symbol ORDER BY bar_date DESC)"
    combined = stored_days.select(*DAY_KEYS, "size").union(
        incoming_bars.selectExpr("symbol", utc_date(), "0L")
    )
    days = aggregate_by(combined, DAY_KEYS, has_new="min(size) = 0", size="sum(size)")
    days = with_derived_columns(
        days, end_row=f"sum(size) {asc_window}", start_row="end_row - size"
    )
    days = with_derived_columns(
        days,
        rows_since_new=f"start_row - max(IF(has_new, end_row, NULL)) {asc_window}",
        rows_until_new=f"min(IF(has_new, start_row, NULL)) {desc_window} - end_row",
    )
    return days.filter(
        f"has_new OR least(rows_since_new, rows_until_new) < {lookback_rows}"
    ).select(*DAY_KEYS)


def compute_indicator_changes(
    stored_bars: DataFrame,
    incoming_bars: DataFrame,
    affected_days: DataFrame,
    columns: Sequence[Rolling],
) -> DataFrame:
    """Compute close-based indicators for new bars (``insert``) and bars they affect (``update``).

    Incoming bars that are already stored don't count as new. Only the days returned by
    ``find_affected_days`` are sorted.
    """
    nearby_bars = join_lookup(
        stored_bars.selectExpr(*INPUT_COLUMNS, f"{utc_date()} AS bar_date"),
        affected_days,
        DAY_KEYS,
    )
    combined = nearby_bars.selectExpr(*INPUT_COLUMNS, "0D AS is_new").union(
        incoming_bars.selectExpr(*INPUT_COLUMNS, "1D")
    )
    deduplicated = stage_as_parquet(
        aggregate_by(combined, INPUT_COLUMNS, is_new="min(is_new)")
    )

    new_bar_count = trailing_sum("is_new", lookback(columns) + 1)
    changed = with_rolling(deduplicated, [*columns, new_bar_count]).filter(
        f"{new_bar_count} > 0"
    )
    return changed.selectExpr(
        *INPUT_COLUMNS,
        "IF(is_new = 1, 'insert', 'update') AS change_kind",
        *(column.name for column in columns),
    )
