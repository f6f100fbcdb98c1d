"""Analysis pipeline for a single instrument's price history, which has no symbol or ID columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.bars import OHLCV_COLUMNS
from candlemill.functions.formulas import with_derived_columns
from candlemill.functions.indicators import STANDARD_INDICATORS, rsi_zone
from candlemill.operators import charts, drawing, reports
from candlemill.operators.blocks import split_into_blocks, newest_rows
from candlemill.operators.cleaning import drop_low_outliers, filter_valid_bars
from candlemill.operators.enrichment import ENRICHED_COLUMNS, prepare_bars
from candlemill.operators.windows import lookback, apply_rolling
from candlemill.plans.analysis import CORRELATIONS, DATASETS, LATEST_BARS, Analysis
from candlemill.plans.export import audit_export
from candlemill.session import run_concurrently
from candlemill.sources.csv_history import read_history
from candlemill.sources.datasets import to_single_partition, write_dataset
from candlemill.sources.filesystem import write_text
from candlemill.sources.workspace import checkpoint_result, stage_as_parquet

# Break timestamp ties by OHLCV values so that results don't depend on file or line order.
# bar_id then only breaks ties between identical bars, which are interchangeable.
HISTORY_ORDER = ("ts", *OHLCV_COLUMNS, "bar_id")


@dataclass(frozen=True)
class HistoryResults:
    """Outputs of ``analyse_series`` read back from storage, plus the latest year's indicators."""

    report: DataFrame
    profile: DataFrame
    audit: DataFrame
    datasets: dict[str, DataFrame]
    charts: dict[str, DataFrame]
    latest_year: DataFrame


def to_single_series(raw_bars: DataFrame) -> DataFrame:
    """Filter to valid bars and add the ``symbol`` and ``bar_id`` columns that operators expect.

    ``raw_bars`` must have the OHLCV columns and either ``epoch`` or a timestamp ``ts``. It is
    scanned once. Pass ``HISTORY_ORDER`` to operators that take a sort order, so that tie-breaking
    is independent of the input row order.
    """
    bars_with_epoch = (
        raw_bars
        if "epoch" in raw_bars.columns
        else with_derived_columns(raw_bars, epoch="unix_seconds(timestamp(ts))")
    )
    key_exprs = ("'' AS symbol", "monotonically_increasing_id() AS bar_id")
    ohlcv_exprs = (f"double({column}) AS {column}" for column in OHLCV_COLUMNS)
    return stage_as_parquet(
        filter_valid_bars(bars_with_epoch.drop("ts")).selectExpr(
            *key_exprs, "ts", *ohlcv_exprs
        )
    )


def clean_series(raw_bars: DataFrame) -> DataFrame:
    """Apply ``to_single_series`` and drop low price outliers."""
    return drop_low_outliers(to_single_series(raw_bars))


def read_clean_history(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a CSV history and clean it with ``clean_series``."""
    return clean_series(read_history(spark, input_path))


def profile_series(raw_bars: DataFrame, output_dir: str) -> DataFrame:
    """Write only the ``profile`` table of ``analyse_series`` and read it back."""
    return _write_profile(Analysis(clean_series(raw_bars)).require_bars(), output_dir)


def export_latest_bars(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write only the dataset of the latest enriched bars and read it back."""
    bars = read_clean_history(spark, input_path)
    bar_count = reports.LATEST_BAR_COUNT
    latest_bars = reports.latest_with_indicators(
        bars, bar_count, STANDARD_INDICATORS, HISTORY_ORDER
    )
    return _write_latest_bars(latest_bars, output_dir)


def analyse_history(
    spark: SparkSession, input_path: str, output_dir: str
) -> HistoryResults:
    """Run ``analyse_series`` on a CSV file, a folder of CSV files, or an archive of CSV lines."""
    return analyse_series(read_history(spark, input_path), output_dir)


def analyse_series(raw_bars: DataFrame, output_dir: str) -> HistoryResults:
    """Run the full analysis on a table of bars with no symbol or ID columns.

    Writes the seven BI datasets (one file each), three chart tables under ``charts``, and the
    single-row ``report`` and ``profile`` tables to ``output_dir``. Every output is overwritten, so
    the job is safe to rerun at any point. If there are no valid bars, ``NoValidBarsError`` is
    raised before anything is written.
    """
    spark = raw_bars.sparkSession
    analysis = Analysis(clean_series(raw_bars)).require_bars()
    upstream_tasks = [
        partial(analysis.dataset, CORRELATIONS),
        partial(_compute_recent_bars, analysis.bars),
    ]
    correlations, (latest_year, latest_bars) = run_concurrently(spark, upstream_tasks)

    def write_bi_dataset(name: str) -> DataFrame:
        if name == LATEST_BARS:
            return _write_latest_bars(latest_bars, output_dir)
        df = correlations if name == CORRELATIONS else analysis.dataset(name)
        return _write_summary(df, f"{output_dir}/{name}", DATASETS[name])

    def write_chart(name: str) -> DataFrame:
        chart_data = latest_year.select("ts", *charts.CHARTS[name].columns)
        return write_dataset(chart_data, f"{output_dir}/charts/{name}")

    def write_report() -> DataFrame:
        report = analysis.report(latest_bars.filter("recency = 1"))
        return _write_summary(report, f"{output_dir}/report")

    write_tasks = {name: partial(write_bi_dataset, name) for name in DATASETS}
    write_tasks |= {name: partial(write_chart, name) for name in charts.CHARTS}
    write_tasks |= {
        "report": write_report,
        "profile": partial(_write_profile, analysis, output_dir),
    }
    outputs = dict(zip(write_tasks, run_concurrently(spark, write_tasks.values())))
    return HistoryResults(
        outputs["report"],
        outputs["profile"],
        audit_export(spark, output_dir),
        datasets={name: outputs[name] for name in DATASETS},
        charts={name: outputs[name] for name in charts.CHARTS},
        latest_year=latest_year,
    )


def draw_charts(results: HistoryResults, output_dir: str) -> None:
    """Write the three charts as SVG files next to their tables."""
    spark = results.latest_year.sparkSession
    for image in drawing.render_charts(results.latest_year).take(len(charts.CHARTS)):
        write_text(spark, f"{output_dir}/charts/{image.chart}.svg", image.svg)


def _compute_recent_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sorted latest year and the latest bars, using one sort and one indicator pass."""
    columns = (*STANDARD_INDICATORS, rsi_zone())
    bars_with_lookback = charts.latest_year_with_history(
        bars, reports.LATEST_BAR_COUNT + lookback(columns)
    )
    blocks = split_into_blocks(
        bars_with_lookback, HISTORY_ORDER, lookback(columns)
    ).gathered_in_order()
    recent_bars = checkpoint_result(apply_rolling(blocks, columns).unblocked())
    latest_bars = checkpoint_result(
        newest_rows(recent_bars, reports.LATEST_BAR_COUNT, HISTORY_ORDER)
    )
    return recent_bars.filter("in_latest_year"), latest_bars


def _write_summary(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    return write_dataset(to_single_partition(df, sort_by).drop("symbol"), path)


def _write_profile(analysis: Analysis, output_dir: str) -> DataFrame:
    return _write_summary(analysis.overview(), f"{output_dir}/profile")


def _write_latest_bars(latest_bars: DataFrame, output_dir: str) -> DataFrame:
    enriched_bars = prepare_bars(
        to_single_partition(latest_bars, ["recency"])
    ).selectExpr(*ENRICHED_COLUMNS)
    return write_dataset(enriched_bars, f"{output_dir}/{LATEST_BARS}")
