"""Shared infrastructure for streaming jobs: checkpoints, output tables and watermarks."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from candlemill.functions.formulas import with_derived_columns
from candlemill.sources.batch_tables import AppendTable, UpsertTable
from candlemill.sources.datasets import write_dataset
from candlemill.sources.filesystem import (
    is_committed,
    make_folder,
    read_parquet_folders,
)

# Event time of the end-of-feed marker. It is later than any real event, so every window closes.
_END_OF_FEED_TIMESTAMP = "timestamp_seconds(400000000000)"
_END_MARKERS_FOLDER = "end_of_feed"

# Always true but nondeterministic, so it blocks predicate pushdown. A filter pushed below a
# watermark could remove the rows that advance the watermark.
_PUSHDOWN_BARRIER = "spark_partition_id() >= 0"


def is_late(
    event_time_col: str, arrival_time_col: str, allowed_lateness: timedelta
) -> str:
    """Return a SQL predicate for rows whose arrival delay exceeds ``allowed_lateness``."""
    max_delay_micros = allowed_lateness // timedelta(microseconds=1)
    return f"(unix_micros({arrival_time_col}) - unix_micros({event_time_col}) > {max_delay_micros})"


class StreamJob:
    """A group of streaming queries that store their checkpoints and tables in one folder.

    A job recreated on the same folder resumes from its checkpoints without losing or duplicating
    rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._writers: list[DataStreamWriter] = []
        self._tables: dict[str, Callable[[], DataFrame]] = {}
        self._has_clock = False

    def start(self, **trigger_options) -> list[StreamingQuery]:
        """Start the queries, passing keyword arguments to ``DataStreamWriter.trigger``."""
        trigger_options = trigger_options or {"processingTime": "0 seconds"}
        return [writer.trigger(**trigger_options).start() for writer in self._writers]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def end_feed(self) -> None:
        """Signal the end of input, so that subsequent micro-batches close all open windows."""
        if self._has_clock:
            marker_df = self.spark.sql(f"SELECT {_END_OF_FEED_TIMESTAMP} AS moment")
            marker_df.write.parquet(self.path(_END_MARKERS_FOLDER), mode="append")

    def table(self, name: str) -> DataFrame:
        """Read the current contents of one of the job's tables."""
        return self._tables[name]()

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{name}"

    def append(self, name: str, stream_df: DataFrame) -> "StreamJob":
        """Append a stream to a Parquet table with exactly-once semantics."""
        self._tables[name] = lambda: self._read(name, stream_df.schema)
        return self._add(
            name,
            stream_df.writeStream.format("parquet").option("path", self.path(name)),
        )

    def upsert(
        self, name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> "StreamJob":
        """Upsert a streaming aggregation into a table, writing only each batch's updated rows."""
        table = UpsertTable(self.spark, self.path(name), aggregated_df.schema, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # Spark commits the aggregation state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("overwrite").save()
            table.write(batch_df, batch_id)

        self._tables[name] = table.read
        return self._add(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        **tables: AppendTable,
    ) -> "StreamJob":
        """Call ``process_batch`` on each micro-batch to write ``tables`` under its batch ID."""
        self._tables |= {name: table.read for name, table in tables.items()}
        return self._add(
            "_".join(tables), stream_df.writeStream.foreachBatch(process_batch)
        )

    def pinned(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot a static table on the first run and reuse it, so restarts are consistent."""
        if is_committed(self.spark, self.path(name)):
            return self._read(name, df.schema)
        return write_dataset(df, self.path(name))

    def on_time(
        self,
        stream_df: DataFrame,
        event_time_col: str,
        arrival_time_col: str,
        allowed_lateness: timedelta,
    ) -> DataFrame:
        """Filter out late rows and apply a watermark that never drops an on-time row.

        Input must be in arrival order. One misdated row could advance an event-time watermark too
        far. Spark uses the minimum of a query's watermarks, so a second branch, which is
        watermarked on arrival time and emits no rows, caps it.
        """
        end_markers_df = self._end_marks(stream_df.schema, event_time_col)
        # Spark drops a row that is exactly at the watermark, so add one second to the delay.
        watermark_delay = f"{int(allowed_lateness.total_seconds()) + 1} seconds"

        def watermark_and_filter(branch_df: DataFrame, predicate: str) -> DataFrame:
            branch_df = branch_df.union(end_markers_df).withWatermark(
                event_time_col, watermark_delay
            )
            return branch_df.filter(f"{predicate} AND {_PUSHDOWN_BARRIER}")

        events_df = stream_df.filter(
            f"NOT {is_late(event_time_col, arrival_time_col, allowed_lateness)}"
        )
        arrivals_df = with_derived_columns(
            stream_df, **{event_time_col: arrival_time_col}
        )
        return watermark_and_filter(
            events_df, f"{event_time_col} < {_END_OF_FEED_TIMESTAMP}"
        ).union(
            watermark_and_filter(
                arrivals_df, f"{event_time_col} > {_END_OF_FEED_TIMESTAMP}"
            )
        )

    def _end_marks(self, schema: StructType, event_time_col: str) -> DataFrame:
        """Return the stream of end-of-feed markers with the given schema.

        The other columns are read as nulls rather than added as literals. From literals, Spark
        would infer filters that drop the rows on the other side of a join.
        """
        self._has_clock = True
        make_folder(self.spark, self.path(_END_MARKERS_FOLDER))
        reader = self.spark.readStream.schema(
            StructType(list(schema)).add("moment", "timestamp")
        )
        markers_df = reader.parquet(self.path(_END_MARKERS_FOLDER))
        return with_derived_columns(markers_df, **{event_time_col: "moment"}).drop(
            "moment"
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet_folders(self.spark.read.schema(schema), self.path(name))

    def _add(self, name: str, writer: DataStreamWriter) -> "StreamJob":
        self._writers.append(
            writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
        )
        return self
