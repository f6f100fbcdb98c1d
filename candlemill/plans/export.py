"""Export the analysis of a multi-instrument feed as BI datasets, and resume interrupted exports."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.analysis import DATASETS, Analysis
from candlemill.session import run_concurrently
from candlemill.sources.datasets import audit_datasets, write_dataset
from candlemill.sources.filesystem import is_committed


def publish_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite one BI dataset in its configured sort order, then read it back and return it."""
    return write_dataset(df, f"{folder}/{name}", sort_by=DATASETS[name])


def write_datasets(
    raw: DataFrame, folder: str, names: Iterable[str] = DATASETS
) -> None:
    """Clean a raw feed and overwrite the named datasets; raise before writing if no bars remain."""
    analysis = Analysis.of_feed(raw, medians=["weekday"]).require_bars()

    def write(name: str) -> None:
        publish_dataset(analysis.dataset(name), folder, name)

    run_concurrently(raw.sparkSession, (partial(write, name) for name in names))


def audit_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read back each BI dataset and return its ``row_count`` and ``status``."""
    return audit_datasets(spark, folder, DATASETS)


def export_feed(raw: DataFrame, folder: str) -> DataFrame:
    """Write all BI datasets for a raw feed, replacing an earlier export, and return their audit."""
    write_datasets(raw, folder)
    return audit_export(raw.sparkSession, folder)


def resume_export(raw: DataFrame, folder: str) -> DataFrame:
    """Resume an interrupted export of the same feed, and return the audits before and after.

    A dataset is skipped only if it is non-empty and its write was committed.
    """
    spark = raw.sparkSession
    audit_before = audit_export(spark, folder)
    pending = [
        name
        for name, status in audit_before.select("dataset", "status").take(len(DATASETS))
        if status != "ok" or not is_committed(spark, f"{folder}/{name}")
    ]
    if pending:
        write_datasets(raw, folder, pending)
    audit_after = audit_export(spark, folder)
    return audit_before.selectExpr(
        "dataset", "status AS status_before", "row_count AS rows_before"
    ).join(
        audit_after.selectExpr(
            "dataset", "status AS status_after", "row_count AS rows_after"
        ),
        "dataset",
    )
