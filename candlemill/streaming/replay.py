"""Replay stored tables through a streaming job, to backfill its tables or to test it."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from candlemill.sources.csv_history import stream_csv_files, unpack_archive
from candlemill.sources.datasets import compute_fingerprint, write_dataset
from candlemill.sources.filesystem import (
    mark_committed,
    is_committed,
    make_folder,
    make_transient_folder,
)
from candlemill.sources.workspace import new_scratch_path
from candlemill.streaming.job import StreamJob


@dataclass(frozen=True)
class Feed:
    """A stored table, a stream over the ``inbox`` folder, and a function to ``write`` chunks there.

    ``position`` is an integer SQL expression; a row is never delivered after one with a higher
    position.
    """

    rows: DataFrame
    position: str
    stream: DataFrame
    inbox: str
    write: Callable[[DataFrame, str], object]

    def deliver(self, chunk_df: DataFrame, name: str | None = None) -> None:
        """Write a chunk to the inbox, unless one with that name is already committed."""
        folder = f"{self.inbox}/{name or uuid.uuid4().hex}"
        if not is_committed(chunk_df.sparkSession, folder):
            self.write(chunk_df, folder)
            mark_committed(chunk_df.sparkSession, folder)


def create_table_feed(df: DataFrame, order_by: str, inbox: str | None = None) -> Feed:
    """Create a feed of Parquet files, ordered by a non-null timestamp or integer column."""
    inbox = _prepare_inbox(df, inbox)
    reader = df.sparkSession.readStream.schema(df.schema)
    stream_df = reader.parquet(inbox, recursiveFileLookup=True)
    return Feed(df, f"bigint({order_by})", stream_df, inbox, write_dataset)


def create_csv_feed(lines_df: DataFrame, inbox: str | None = None) -> Feed:
    """Create a feed of the CSV files in a line archive, never splitting a file across chunks."""
    inbox = _prepare_inbox(lines_df, inbox)
    stream_df = stream_csv_files(lines_df.sparkSession, inbox)
    return Feed(lines_df, "hash(file_name)", stream_df, inbox, unpack_archive)


def replay(job: StreamJob, feeds: Sequence[Feed], deliveries: int = 2) -> StreamJob:
    """Deliver the feeds in chunks of roughly equal size, signaling end of input with the last.

    The job restarts from its checkpoints for each chunk, as a scheduled job would.
    With persistent inboxes, a second replay into the same folder resumes where the first stopped.
    It must use the same input rows.
    """
    boundaries = [None, *_get_split_points(job, feeds, deliveries), None]
    for index, (start, end) in enumerate(pairwise(boundaries)):
        chunk_name = f"part-{index}"
        if is_committed(job.spark, job.path(f"replayed/{chunk_name}")):
            continue
        for feed in feeds:
            start_filter = "true" if start is None else f"{feed.position} > {start}"
            end_filter = "true" if end is None else f"{feed.position} <= {end}"
            feed.deliver(
                feed.rows.filter(f"{start_filter} AND {end_filter}"), chunk_name
            )
        if end is None:
            job.end_feed()
        with _local_state_store_defaults(job.spark):
            job.catch_up()
        mark_committed(job.spark, job.path(f"replayed/{chunk_name}"))
    return job


def _get_split_points(
    job: StreamJob, feeds: Sequence[Feed], num_chunks: int
) -> list[int]:
    """Return the chunk boundaries, as persisted by the first replay into the job's folder."""
    input_fingerprint = " ".join(compute_fingerprint(feed.rows) for feed in feeds)
    quantiles = ", ".join(str(index / num_chunks) for index in range(num_chunks))
    split_points_col = expr(
        f"percentile_approx({feeds[0].position}, array({quantiles}), 100) AS cuts"
    )
    plan = job.pinned(
        "replay_plan",
        feeds[0].rows.select(split_points_col, lit(input_fingerprint).alias("of")),
    ).first()
    if plan.of != input_fingerprint:
        raise ValueError(
            f"{job.folder} holds a replay of other rows; use a new folder for these"
        )
    return sorted(set((plan.cuts or [])[1:]))


@contextmanager
def _local_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """In local mode, default to one state store partition per core instead of Spark's 200."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    with ExitStack() as stack:
        if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, sc.defaultParallelism)
            stack.callback(spark.conf.unset, conf_key)
        yield


def _prepare_inbox(df: DataFrame, inbox: str | None) -> str:
    """Create and return the given inbox, or else a temporary one deleted on application exit."""
    create_folder = make_folder if inbox else make_transient_folder
    inbox = inbox or new_scratch_path(df.sparkSession, "inbox")
    create_folder(df.sparkSession, inbox)
    return inbox
