"""Tests for chart data ordering and SVG rendering."""

from xml.etree import ElementTree

import numpy as np
import pytest

from candlemill.operators.charts import CHARTS, WIDTH, Chart, with_pixel_column
from candlemill.operators.drawing import HEIGHT, render_charts
from candlemill.queries import reports, reports_sql
from tests.comparison import to_pandas, run_sql


def parse_polylines(svg: str) -> list[np.ndarray]:
    """Return the (x, y) coordinates of each polyline in the SVG."""
    lines = ElementTree.fromstring(svg).findall("{*}polyline")
    return [
        np.array([p.split(",") for p in line.get("points").split()], float)
        for line in lines
    ]


def test_points_are_sorted_regardless_of_partitioning(spark, awkward_market, any_size):
    points = to_pandas(reports.rsi_chart_series(spark, awkward_market))
    assert points.equals(
        points.sort_values(["symbol", "ts", "bar_id"], na_position="first")
    )


def test_macd_histogram_renders_as_bars_from_zero(spark):
    points = spark.range(2).selectExpr(
        "'A' symbol",
        "timestamp(id) ts",
        "0D macd",
        "0D macd_signal",
        "2D - 3 * id macd_hist",
    )
    (image,) = render_charts(
        with_pixel_column(points), {"macd": CHARTS["macd"]}
    ).collect()
    paths = [
        path.get("d") for path in ElementTree.fromstring(image.svg).findall("{*}path")
    ]
    assert len(parse_polylines(image.svg)) == 2 and "M0,400V0 M750,400V600" in paths


def test_renders_all_charts_per_symbol_and_rsi_line_matches_data(spark, awkward_market):
    images = to_pandas(reports.chart_images(spark, awkward_market)).itertuples()
    lines = {
        (image.symbol, image.chart): parse_polylines(image.svg) for image in images
    }
    points = to_pandas(run_sql(awkward_market, reports_sql.RSI_CHART))
    assert set(lines) == {
        (symbol, chart) for symbol in points.symbol for chart in CHARTS
    }
    for symbol in set(points.symbol):
        symbol_points = points[points.symbol.isin([symbol])]
        seconds = (symbol_points.ts - symbol_points.ts.min()).dt.total_seconds()
        axis_max = max(symbol_points.rsi_14.max(), 70)
        axis_min = min(symbol_points.rsi_14.min(), 30)
        y_coords = HEIGHT * (axis_max - symbol_points.rsi_14) / (axis_max - axis_min)
        (rsi_line,) = lines[symbol, "rsi"]
        for pixel, expected in y_coords.groupby(WIDTH * seconds // (seconds.max() + 1)):
            endpoints = rsi_line[rsi_line[:, 0] == pixel, 1][[0, -1]]
            assert sorted(endpoints) == pytest.approx(
                [expected.min(), expected.max()], abs=0.501
            )


def test_line_preserves_direction_within_pixel_columns(spark):
    points = spark.range(30_000).selectExpr(
        "'V' AS symbol",
        "id AS bar_id",
        "timestamp_seconds(id) AS ts",
        "abs(id - 15e3) AS close",
    )
    (image,) = render_charts(
        with_pixel_column(points), {"price": Chart("Close", ("close",))}
    ).collect()
    falling, rising = np.split(parse_polylines(image.svg)[0][:, 1], 2)
    assert np.diff(falling).min() >= 0 and np.diff(rising).max() <= 0


def test_downsampling_dense_series_preserves_spike(spark):
    points = spark.range(200_000).selectExpr(
        "'<A&B>' AS symbol",
        "id AS bar_id",
        "timestamp_seconds(id) AS ts",
        "IF(id = 100000, 50, 10 + sin(id)) AS close",
    )
    (image,) = render_charts(
        with_pixel_column(points), {"price": Chart("Close", ("close",))}
    ).collect()
    (line,) = parse_polylines(image.svg)
    assert len(line) == 2 * WIDTH
    assert line[line[:, 1].argmin()].tolist() == [WIDTH / 2, 0]
    assert ElementTree.fromstring(image.svg).find("{*}text").text == "<A&B>: Close"
