"""Spark session creation, configuration accessors, task sizing and concurrent job submission."""

import math
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

BLOCK_ROWS_SETTING = "spark.candlemill.blockRows"
DEFAULT_BLOCK_ROWS = 12_000

_MAX_ROWS_PER_TASK = 1_000_000
_TASKS_PER_CORE = 8
_MAX_BLOCKS_PER_UNSPLIT_GROUP = 32

# At roughly 500 bytes per row across all sorted copies, each task holds about 50 MB.
_ROWS_PER_SORT_TASK = 100_000

# These settings do not affect results. They suit this library's jobs better than Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def start_session(app_name: str = "candlemill", **overrides: str) -> SparkSession:
    """Start a session with the recommended settings; the deployment sets master and memory."""
    config = RECOMMENDED_SETTINGS | overrides
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def block_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per task when splitting a large group."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def get_rows_per_task(spark: SparkSession, total_rows: float) -> int:
    """Return the rows per task for a large group: several tasks per core, within size limits."""
    target_rows = total_rows / (_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return max(int(min(target_rows, _MAX_ROWS_PER_TASK)), block_rows(spark))


def get_sort_task_count(spark: SparkSession, total_rows: int) -> int:
    """Return the number of tasks needed to sort several copies of the rows in memory.

    Spark sizes partitions by compressed shuffle bytes, which greatly understate such a task's
    memory usage.
    """
    target_rows = max(
        total_rows / spark.sparkContext.defaultParallelism, block_rows(spark)
    )
    return max(math.ceil(total_rows / min(target_rows, _ROWS_PER_SORT_TASK)), 1)


def get_sort_fallback_threshold(spark: SparkSession) -> int:
    """Return the group count per task at which object hash aggregation falls back to sorting."""
    return int(
        spark.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")
    )


def whole_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task handles in a top-N selection."""
    return _MAX_BLOCKS_PER_UNSPLIT_GROUP * block_rows(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * _BYTE_UNITS[unit]


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
