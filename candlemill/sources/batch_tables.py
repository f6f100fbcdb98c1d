"""Parquet tables written in numbered batches, so that interrupted or retried writes are safe.

Each batch has its own folder and becomes visible only once committed. Committed folders are
immutable, so the cost of a write depends on the size of the batch rather than of the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.functions.formulas import struct_expr, aggregate_by
from candlemill.operators.lookup import null_safe_join
from candlemill.sources.filesystem import (
    mark_committed,
    list_committed_folders,
    is_committed,
    read_parquet_folders,
)


class AppendTable:
    """An append-only table of batches, optionally partitioned by ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.partition_by = partition_by
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return is_committed(self.spark, self._folder("batches", batch))

    def write(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Write a batch (by default the next) unless already committed; return its stored rows."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        if not self.has(batch):
            self._store(df, "batches", batch)
        return self._load("batches", [batch]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self.read_batches(self.batches(before)).drop("batch")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._numbers("batches", before)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column."""
        return self._load("batches", batch_ids)

    def _folder(self, subfolder: str, batch: int) -> str:
        return f"{self.path}/{subfolder}/batch={batch}"

    def _numbers(self, subfolder: str, before: int | None = None) -> list[int]:
        folders = list_committed_folders(self.spark, f"{self.path}/{subfolder}")
        batch_ids = sorted(int(folder.removeprefix("batch=")) for folder in folders)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _store(self, df: DataFrame, subfolder: str, batch: int) -> None:
        df = df.select(*self.schema.names)
        folder = self._folder(subfolder, batch)
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(folder, mode="overwrite", partitionBy=self.partition_by)
        mark_committed(self.spark, folder)

    def _load(self, subfolder: str, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subfolder}"
        )
        folders = (self._folder(subfolder, batch) for batch in batch_ids)
        return read_parquet_folders(reader, *folders).select(*schema.names)


class UpsertTable(AppendTable):
    """A merge-on-read table in which each row replaces earlier rows with the same key.

    Keys must be unique within a batch. A full snapshot is written every ``snapshot_every``
    batches, which limits the number of batches that a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = tuple(keys)
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert a batch (by default the next) unless already committed; return its stored rows."""
        written_df = super().write(df, batch)
        _, batch_ids = self._live_parts()
        if len(batch_ids) >= self.snapshot_every:
            self._store(self.read(), "snapshots", batch_ids[-1])
        return written_df

    def read(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Read the latest row per key, now or before a batch; ``where`` can prune partitions.

        The base (the latest snapshot, or else the first batch) is usually most of the table. It is
        only anti-joined with the keys of later batches, so it isn't shuffled while those are few.
        """
        snapshot_ids, batch_ids = self._live_parts(before)
        if snapshot_ids:
            base_df = self._load("snapshots", snapshot_ids)
            delta_ids = batch_ids
        else:
            base_df = self._load("batches", batch_ids[:1])
            delta_ids = batch_ids[1:]
        base_df = base_df.filter(where)
        if not delta_ids:
            return base_df.drop("batch")

        changes_df = self._load("batches", delta_ids).filter(where)
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "anti"
        )
        if len(delta_ids) > 1:
            value_struct = struct_expr(
                *(name for name in changes_df.columns if name not in self.keys)
            )
            latest_df = aggregate_by(
                changes_df, self.keys, newest=f"max_by({value_struct}, batch)"
            )
            changes_df = latest_df.select(*self.keys, "newest.*")
        return unchanged_df.unionByName(changes_df).drop("batch")

    def _live_parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the batches after it."""
        snapshot_ids = self._numbers("snapshots", before)[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch
            for batch in self._numbers("batches", before)
            if batch > last_snapshot_id
        ]
