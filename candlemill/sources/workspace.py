"""Checkpoint and staging storage in the cluster's shared folder, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.filesystem import make_transient_folder, read_parquet_folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may omit the setting; it then uses a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        if folder is None:
            folder = f"{tempfile.gettempdir()}/candlemill-{uuid.uuid4().hex}"
            make_transient_folder(spark, folder)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a result, so that it is computed once and every use sees the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so that later scans read only what they need."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    make_transient_folder(spark, folder)
    df.write.mode("append").parquet(folder)
    return read_parquet_folders(spark.read.schema(df.schema), folder)
