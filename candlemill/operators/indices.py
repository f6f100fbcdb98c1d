"""Daily turnover-weighted price indices for the market and for peer groups.

Within a month, an index moves by the sum of its members' weighted price changes. Only days with
bars contribute a change, so member prices do not need to be forward-filled.
"""

from pyspark.sql import DataFrame

from candlemill.functions.calendar import utc_date
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.operators.lookup import join_lookup, null_safe_join
from candlemill.sources.workspace import checkpoint_result

_MONTH = "12 * year(bar_date) + month(bar_date)"
_PREVIOUS_MONTH_WINDOW = "ORDER BY month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
_INDEX_DAY_KEYS = ["peer_group_id", "bar_date"]


def turnover_indices(
    bars: DataFrame, instruments: DataFrame, base_level: float = 100
) -> DataFrame:
    """Compute each peer group's daily index ``level``; the null group covers all listed instruments.

    A month's members are the instruments with bars in the previous month, weighted by that month's
    turnover. The level is unchanged in a month with no members.
    """
    peer_groups = instruments.select("symbol", "peer_group_id")
    memberships = with_derived_columns(
        join_lookup(_member_daily_gains(bars), peer_groups, spread_by="bar_date"),
        peer_group_id="explode(array_distinct(array(peer_group_id, NULL)))",
    )
    daily_aggs = {
        "turnover": "sum(turnover)",
        "gain": "sum(gain)",
        "entrants": "count_if(opens_month)",
    }
    index_days = with_derived_columns(
        _fill_missing_days(
            checkpoint_result(aggregate_by(memberships, _INDEX_DAY_KEYS, **daily_aggs))
        ),
        month=_MONTH,
    )
    prev_month_window = f"OVER (PARTITION BY peer_group_id {_PREVIOUS_MONTH_WINDOW})"
    month_to_date_window = "OVER (PARTITION BY peer_group_id, month ORDER BY bar_date)"
    index_days = with_derived_columns(
        index_days,
        member_count=f"coalesce(sum(entrants) {prev_month_window}, 0)",
        growth=f"1 + coalesce(try_divide(sum(gain) {month_to_date_window}, sum(turnover) {prev_month_window}), 0)",
    )
    prior_log_growth = """sum(IF(bar_date = last_day(bar_date), ln(growth), 0)) OVER (PARTITION BY
        peer_group_id ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    level_expr = (
        f"{base_level} * exp(coalesce({prior_log_growth}, 0)) * growth AS level"
    )
    return index_days.selectExpr(*_INDEX_DAY_KEYS, "member_count", level_expr)


def _member_daily_gains(bars: DataFrame) -> DataFrame:
    """Compute each series' daily gain on a position worth the previous month's turnover.

    The position is sized at the previous month's last close.
    """
    daily_bars = aggregate_by(
        with_derived_columns(bars, bar_date=utc_date()),
        ["symbol", "bar_date"],
        turnover="sum(close * volume)",
        close="max(struct(ts, bar_id, close)).close",
    )
    prev_month_window = f"OVER (PARTITION BY symbol {_PREVIOUS_MONTH_WINDOW})"
    daily_window = "OVER (PARTITION BY symbol ORDER BY bar_date)"
    units_held = f"sum(turnover) {prev_month_window} / max_by(close, bar_date) {prev_month_window}"
    return with_derived_columns(
        with_derived_columns(daily_bars, month=_MONTH),
        gain=f"{units_held} * (close - lag(close) {daily_window})",
        opens_month=f"month IS DISTINCT FROM lag(month) {daily_window}",
    )


def _fill_missing_days(index_days: DataFrame) -> DataFrame:
    date_ranges = aggregate_by(
        index_days, ["peer_group_id"], first="min(bar_date)", last="max(bar_date)"
    )
    date_spine = date_ranges.selectExpr(
        "peer_group_id", "explode(sequence(first, last)) AS bar_date"
    )
    return null_safe_join(date_spine, index_days, _INDEX_DAY_KEYS, "left")
