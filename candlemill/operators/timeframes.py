"""Time-based aggregation: resampling to coarser bars, and moving averages over elapsed days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_start,
    second_of_day,
    utc_date,
    utc_midnight,
)
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.operators.lookup import salted_join
from candlemill.sources.workspace import stage_as_parquet

# Expressions that truncate a bar's timestamp to each grain. Weeks start on Monday.
PERIOD_STARTS = {
    "hour": period_start("ts", SECONDS_PER_HOUR),
    "day": period_start("ts", SECONDS_PER_DAY),
    "week": utc_midnight(f"trunc({utc_date()}, 'week')"),
    "month": utc_midnight(f"trunc({utc_date()}, 'month')"),
}


def resample(
    bars: DataFrame, grains: Sequence[str] = tuple(PERIOD_STARTS)
) -> DataFrame:
    """Resample to OHLCV bars of each grain. Input must be unique per series and timestamp."""
    stack_args = ", ".join(f"'{grain}', {PERIOD_STARTS[grain]}" for grain in grains)
    return aggregate_by(
        bars.selectExpr(
            "*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start)"
        ),
        ["symbol", "grain", "period_start"],
        open="min_by(open, ts)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, ts)",
        volume="sum(volume)",
        bar_count="count(*)",
    )


def with_elapsed_averages(
    bars: DataFrame, spans: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Add ``avg_<n>d`` and ``bars_<n>d``: the mean close and count over the last n elapsed days.

    A range frame would re-aggregate months of a dense series for every bar. Instead, each span is
    split into the rest of its first day, the whole days in between, and the current day up to the
    bar. The two partial days are running sums over the 86,400 seconds of a day. Nothing is
    subtracted, so an extreme close causes no precision loss once it leaves the window.
    """
    per_second = stage_as_parquet(
        aggregate_by(bars, ["symbol", "ts"], total="sum(close)", size="count(*)")
    )
    day_expr = f"unix_seconds(ts) DIV {SECONDS_PER_DAY}"
    per_second = with_derived_columns(
        per_second, day=day_expr, second=second_of_day()
    ).drop("ts")
    # Span 0 is the original row. Its copy, shifted n days forward, counts towards the n-day window
    # of bars before that time of day, so rows at midnight need no copies.
    exploded = with_derived_columns(
        per_second, span=f"explode(array(0, {', '.join(map(str, spans))}))"
    )
    exploded = exploded.filter("span = 0 OR second > 0")
    partials = with_derived_columns(exploded, day="day + span").unionByName(
        _whole_day_totals(per_second, spans)
    )

    asc_window = (
        "OVER (PARTITION BY symbol, day ORDER BY second ROWS UNBOUNDED PRECEDING)"
    )
    desc_window = "OVER (PARTITION BY symbol, day ORDER BY second DESC, span ROWS UNBOUNDED PRECEDING)"
    prior_day_sums = {
        f"{measure}_{span}": f"sum(IF(span = {span}, {measure}, 0)) {desc_window}"
        for span in spans
        for measure in ("total", "size")
    }
    totals = with_derived_columns(partials, **prior_day_sums).filter("span = 0")
    totals = with_derived_columns(
        totals, total=f"sum(total) {asc_window}", size=f"sum(size) {asc_window}"
    )
    columns = ["symbol", f"timestamp_seconds(day * {SECONDS_PER_DAY} + second) AS ts"]
    for span in spans:
        columns.append(f"(total + total_{span}) / (size + size_{span}) AS avg_{span}d")
        columns.append(f"size + size_{span} AS bars_{span}d")
    return salted_join(bars, totals.selectExpr(*columns), ["symbol", "ts"])


def _whole_day_totals(per_second: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Sum the whole days within each span, as an end-of-day row that applies to all of that day."""
    per_day = aggregate_by(
        per_second, ["symbol", "day"], total="sum(total)", size="sum(size)"
    )
    spans = [span for span in spans if span > 1]
    frame = "OVER (PARTITION BY symbol ORDER BY day RANGE BETWEEN {} PRECEDING AND 1 PRECEDING)"
    span_structs = ", ".join(
        f"struct({span}, sum(total) {frame.format(span - 1)}, sum(size) {frame.format(span - 1)})"
        for span in spans
    )
    array_type = "array<struct<span: int, total: double, size: bigint>>"
    per_day = with_derived_columns(
        per_day, pieces=f"CAST(array({span_structs}) AS {array_type})"
    )
    span_totals = per_day.selectExpr(
        "symbol", "day", f"{SECONDS_PER_DAY}L AS second", "inline(pieces)"
    )
    return span_totals.filter("size > 0")
