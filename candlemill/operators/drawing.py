"""Render charts as SVG documents for any number of series at once.

Each line is first downsampled to its minimum and maximum per pixel column. This bounds the SVG
size regardless of the number of bars while preserving spikes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    format_string,
    inline,
    lit,
    struct,
)

from candlemill.functions.calendar import utc_date
from candlemill.functions.formulas import aggregate_by
from candlemill.operators.charts import CHARTS, WIDTH, Chart

HEIGHT = 600

_COLOURS = ("#2a6fdb", "#d1495b", "#b8860b", "#1b8a5a")
_LEGEND_STEP = 120

# Placeholders, in order: title, maximum value, minimum value, first date, last date, plot elements.
_SVG_TEMPLATE = (
    f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="-110 -40 {WIDTH + 130} {HEIGHT + 80}" '
    'font-family="sans-serif" font-size="16" style="background:white">'
    f'<rect width="{WIDTH}" height="{HEIGHT}" fill="none" stroke="silver"/>'
    '<text y="-12" font-weight="bold">%s</text>'
    '<text x="-8" y="12" text-anchor="end">%.5g</text>'
    f'<text x="-8" y="{HEIGHT}" text-anchor="end">%.5g</text>'
    f'<text y="{HEIGHT + 24}">%s</text>'
    f'<text x="{WIDTH}" y="{HEIGHT + 24}" text-anchor="end">%s</text>'
    "%s</svg>"
)


def render_charts(points: DataFrame, charts: Mapping[str, Chart] = CHARTS) -> DataFrame:
    """Render one ``svg`` per series and ``chart`` from points that have a ``pixel`` column."""
    line_names = dict.fromkeys(
        str(line) for chart in charts.values() for line in chart.lines
    )
    min_max_aggs = {line: _pixel_extremes_expr(line) for line in line_names}
    pixel_stats = aggregate_by(
        points,
        ["symbol", "pixel"],
        first_ts="min(ts)",
        last_ts="max(ts)",
        **min_max_aggs,
    )
    series = aggregate_by(
        pixel_stats,
        ["symbol"],
        first_date=f"string({utc_date('min(first_ts)')})",
        last_date=f"string({utc_date('max(last_ts)')})",
        pixels=f"sort_array(collect_list(struct(pixel, {', '.join(line_names)})))",
        **{f"{name}_axis": _value_axis_expr(chart) for name, chart in charts.items()},
    )
    svg_structs = (
        struct(
            lit(name).alias("chart"), _render_svg(chart, f"{name}_axis").alias("svg")
        )
        for name, chart in charts.items()
    )
    return series.select("symbol", inline(array(*svg_structs)))


def _pixel_extremes_expr(line: str) -> str:
    """Build SQL for a pixel column's minimum and maximum, ordered to follow the line's slope."""
    is_decreasing = f"covar_pop({line}, unix_seconds(ts)) < 0"
    min_max = f"array(min({line}), max({line}))"
    return f"array_distinct(array_compact(IF({is_decreasing}, reverse({min_max}), {min_max})))"


def _value_axis_expr(chart: Chart) -> str:
    guides = [f"{guide}D" for guide in chart.guides]
    min_exprs = ", ".join(
        [*(f"min(array_min({line}))" for line in chart.lines), *guides]
    )
    max_exprs = ", ".join(
        [*(f"max(array_max({line}))" for line in chart.lines), *guides]
    )
    return f"struct(array_min(array({min_exprs})) AS bottom, array_max(array({max_exprs})) AS top)"


def _render_svg(chart: Chart, axis: str) -> Column:
    escaped_symbol = expr(
        "replace(replace(nullif(symbol, ''), '&', '&amp;'), '<', '&lt;')"
    )
    title = concat_ws(": ", escaped_symbol, lit(chart.title))
    guides = [_render_guide(value, axis) for value in chart.guides]
    lines = [
        _render_line(chart, index, axis) for index in reversed(range(len(chart.lines)))
    ]
    axis_labels = (f"{axis}.top", f"{axis}.bottom", "first_date", "last_date")
    return format_string(_SVG_TEMPLATE, title, *axis_labels, concat(*guides, *lines))


def _render_line(chart: Chart, index: int, axis: str) -> Column:
    name = chart.lines[index]
    colour = _COLOURS[index % len(_COLOURS)]
    tag_and_attr = "polyline points"
    vertex_prefix = "p.pixel, ','"
    if str(name) in chart.as_bars:
        tag_and_attr = "path d"
        vertex_prefix = f"'M', p.pixel, ',', {_pixel_y_expr('0D', axis)}, 'V'"
    vertices = (
        f"transform(p.{name}, y -> concat({vertex_prefix}, {_pixel_y_expr('y', axis)}))"
    )
    legend_x = WIDTH - _LEGEND_STEP * (len(chart.lines) - index)
    return format_string(
        f'<{tag_and_attr}="%s" fill="none" stroke="{colour}"/>'
        f'<text x="{legend_x}" y="-12" fill="{colour}">{name}</text>',
        expr(f"array_join(flatten(transform(pixels, p -> {vertices})), ' ')"),
    )


def _render_guide(value: float, axis: str) -> Column:
    return format_string(
        f'<path d="M0 %1$d H{WIDTH}" stroke="gray" stroke-dasharray="6"/>'
        f'<text x="4" y="%1$d" dy="-4" fill="gray">{value}</text>',
        expr(_pixel_y_expr(f"{value}D", axis)),
    )


def _pixel_y_expr(value: str, axis: str) -> str:
    """Build SQL for a value's y position from the top, or the midpoint if the axis range is zero."""
    y_fraction = (
        f"coalesce(try_divide({axis}.top - {value}, {axis}.top - {axis}.bottom), 0.5)"
    )
    return f"floor({HEIGHT} * {y_fraction} + 0.5)"
