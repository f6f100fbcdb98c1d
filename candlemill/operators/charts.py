"""Chart data for each series' latest calendar year, at full resolution or downsampled."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.rolling import Rolling, SourceColumn
from candlemill.operators.blocks import Blocks, split_into_blocks
from candlemill.operators.enrichment import with_calendar
from candlemill.operators.lookup import join_lookup
from candlemill.operators.windows import lookback, apply_rolling
from candlemill.sources.workspace import stage_as_parquet

WIDTH = 1_500


@dataclass(frozen=True)
class Chart:
    """A chart definition: ``lines`` plotted over time, extra ``labels`` and constant ``guides``.

    Lines named in ``as_bars`` are rendered as bars from a zero baseline.
    """

    title: str
    lines: tuple[SourceColumn, ...]
    labels: tuple[Rolling, ...] = ()
    guides: tuple[float, ...] = ()
    as_bars: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the chart's value columns."""
        return [str(column) for column in (*self.lines, *self.labels)]

    @property
    def indicators(self) -> list[Rolling]:
        """The rolling columns that must be computed for the chart."""
        return [
            column
            for column in (*self.lines, *self.labels)
            if isinstance(column, Rolling)
        ]


CHARTS = {
    "bollinger": Chart("Bollinger Bands", ("close", *indicators.bollinger_bands())),
    "macd": Chart("MACD", indicators.macd(), guides=(0,), as_bars=("macd_hist",)),
    "rsi": Chart(
        "RSI",
        (indicators.rsi(),),
        labels=(indicators.rsi_zone(),),
        guides=(indicators.OVERBOUGHT, indicators.OVERSOLD),
    ),
}


def latest_year_with_history(bars: DataFrame, lookback_rows: int = 0) -> DataFrame:
    """Return each series' latest calendar year plus enough prior months to cover ``lookback_rows``.

    Rows in the latest year are flagged by ``in_latest_year`` and have their x position in ``pixel``.
    """
    month_aggs = {"size": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"}
    months = aggregate_by(
        with_calendar(bars), ["symbol", "year", "month"], **month_aggs
    )
    months = with_derived_columns(
        months, is_earlier="year < max(year) OVER (PARTITION BY symbol)"
    )
    desc_window = "OVER (PARTITION BY symbol ORDER BY first_ts DESC)"
    months = with_derived_columns(
        months, rows_between=f"sum(IF(is_earlier, size, 0)) {desc_window} - size"
    )
    time_ranges = aggregate_by(
        months.filter(f"rows_between < {lookback_rows}"),
        ["symbol"],
        history_from="min(first_ts)",
        origin="unix_seconds(min(first_ts) FILTER (WHERE NOT is_earlier))",
        end="unix_seconds(max(last_ts))",
    )
    recent_bars = (
        join_lookup(bars, time_ranges).filter("ts >= history_from").drop("history_from")
    )
    return _map_time_to_pixel(
        with_derived_columns(recent_bars, in_latest_year="unix_seconds(ts) >= origin"),
        WIDTH,
    )


def chart_series(bars: DataFrame, chart: Chart) -> DataFrame:
    """Return a chart's values for each series' latest year, sorted by symbol and time."""
    blocks = _latest_year_blocks(bars, chart.indicators).gathered_in_order()
    points = (
        apply_rolling(blocks, chart.indicators).unblocked().filter("in_latest_year")
    )
    return points.select("bar_id", "symbol", "ts", *chart.columns)


def chart_points(bars: DataFrame, *charts: Chart) -> DataFrame:
    """Return the unsorted values of several charts, with each row's x position in ``pixel``."""
    rolling_columns = [column for chart in charts for column in chart.indicators]
    return (
        apply_rolling(_latest_year_blocks(bars, rolling_columns), rolling_columns)
        .unblocked()
        .filter("in_latest_year")
    )


def _latest_year_blocks(bars: DataFrame, rolling_columns: list[Rolling]) -> Blocks:
    """Split the latest year, plus the lookback rows its windows need, into blocks."""
    recent_bars = latest_year_with_history(bars, lookback(rolling_columns))
    recent_bars = stage_as_parquet(
        recent_bars.select("bar_id", "symbol", "ts", "close", "in_latest_year", "pixel")
    )
    return split_into_blocks(recent_bars, before=lookback(rolling_columns))


def with_pixel_column(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """Filter to each series' latest year and add each row's x position as ``pixel``."""
    epoch_seconds = "unix_seconds(ts)"
    years = aggregate_by(
        with_calendar(df),
        ["symbol", "year"],
        first=f"min({epoch_seconds})",
        last=f"max({epoch_seconds})",
    )
    time_ranges = aggregate_by(years, ["symbol"], origin="max(first)", end="max(last)")
    return _map_time_to_pixel(
        join_lookup(df, time_ranges).filter(f"{epoch_seconds} >= origin"), width
    )


def _map_time_to_pixel(df: DataFrame, width: int) -> DataFrame:
    pixel_expr = (
        f"int({width} * greatest(unix_seconds(ts) - origin, 0) DIV (end - origin + 1))"
    )
    return with_derived_columns(df, pixel=pixel_expr).drop("origin", "end")


def downsample_latest_year(bars: DataFrame, width: int = WIDTH) -> DataFrame:
    """Downsample the latest year to the first, last, lowest and highest bar per pixel column.

    The result renders the same line as the full data (M4; Jugel et al., 2014).
    """
    points = with_derived_columns(
        with_pixel_column(bars, width), point="struct(ts, bar_id, close)"
    )
    m4_expr = """array(
        min(point), max(point), min(struct(close, point)).point, min(struct(-close, point)).point
    )"""
    downsampled = aggregate_by(points, ["symbol", "pixel"], picks=m4_expr)
    downsampled = downsampled.selectExpr(
        "symbol", "pixel", "inline(array_distinct(picks))"
    )
    return downsampled.select("bar_id", "symbol", "ts", "pixel", "close")
