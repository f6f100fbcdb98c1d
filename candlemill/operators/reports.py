"""Latest bars and the summary report for each series.

Indicators match those computed over the full history, but only the requested bars and their
lookback are shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.bars import BAR_ORDER
from candlemill.functions.rolling import Rolling
from candlemill.operators import summaries
from candlemill.operators.blocks import newest_rows, newest_rows_of_short_series
from candlemill.operators.enrichment import ENRICHED_COLUMNS, prepare_bars
from candlemill.operators.lookup import null_safe_join
from candlemill.operators.windows import lookback, with_rolling_on_short_series

LATEST_BAR_COUNT = 1_000

SNAPSHOT_COLUMNS = tuple(column.name for column in indicators.SNAPSHOT_INDICATORS)

_REPORT_COLUMNS = (
    "symbol",
    "bar_count",
    "latest_year_avg_price",
    "max_price",
    "min_price",
    "best_month",
    "best_month_price",
    "worst_month",
    "worst_month_price",
    "avg_volatility",
    "max_volatility",
    "min_volume",
    "max_volume",
    "avg_volume",
    "median_volume",
    "total_volume",
    "correlation",
    "ts AS last_ts",
    "close AS last_close",
    *SNAPSHOT_COLUMNS,
)


def latest_with_indicators(
    bars: DataFrame,
    count: int,
    columns: Sequence[Rolling],
    order_by: Sequence[str] = BAR_ORDER,
    all_short: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return the latest ``count`` bars per series, with ``recency`` and the given indicators.

    Set ``all_short`` when every series is known to be short, to skip the scan for long ones.
    See ``newest_rows`` for ``tasks``.
    """
    select_latest = newest_rows_of_short_series if all_short else newest_rows
    recent_bars = select_latest(bars, count + lookback(columns), order_by, tasks)
    return with_rolling_on_short_series(recent_bars, columns, order_by).filter(
        f"recency <= {count}"
    )


def latest_enriched_bars(
    bars: DataFrame,
    count: int = LATEST_BAR_COUNT,
    all_short: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return the latest ``count`` bars per series, newest first, with all enriched columns."""
    columns = indicators.STANDARD_INDICATORS
    latest = latest_with_indicators(
        bars, count, columns, all_short=all_short, tasks=tasks
    )
    # Add row-level derived columns last to keep the sorted rows narrow.
    latest = prepare_bars(latest.sortWithinPartitions("symbol", "recency"))
    return latest.selectExpr("bar_id", "symbol", "recency", *ENRICHED_COLUMNS)


def latest_snapshot(bars: DataFrame, all_short: bool = False) -> DataFrame:
    """Return the latest bar per series with its RSI, MACD and Bollinger Bands."""
    latest = latest_with_indicators(
        bars, 1, indicators.SNAPSHOT_INDICATORS, all_short=all_short
    )
    return latest.select("symbol", "bar_id", "ts", "close", *SNAPSHOT_COLUMNS)


def summary_report(
    profile: DataFrame, volumes: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Build one row per series with trends, volatility, volume, correlation and latest indicators.

    ``profile`` must include the ``year`` and ``month_of_year`` grains; ``volumes`` holds its
    volume details.
    """
    sections = (
        volumes.filter("grain = 'all'"),
        summaries.price_highlights(profile),
        summaries.volatility_summary(profile),
        snapshot.select("symbol", "ts", "close", *SNAPSHOT_COLUMNS),
    )
    report = reduce(
        lambda left, right: null_safe_join(left, right, ["symbol"]), sections
    )
    return report.selectExpr(*_REPORT_COLUMNS)
