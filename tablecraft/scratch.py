"""Checkpoints and scratch tables, written to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablecraft.files import Location, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors; it must be set outside local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tablecraft-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return a DataFrame backed by the checkpoint."""
    get_shared_folder(df.sparkSession)
    # Without fresh aliases, Spark can fail to join the checkpoint back to its source DataFrame.
    return df.toDF(*df.columns).checkpoint()


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path in the shared folder, valid for the session's lifetime."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/tablecraft-{uuid.uuid4().hex}"
    Location(spark, folder).make_temporary_folder()
    return f"{folder}/{name}"


def write_scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet; use instead of ``checkpoint`` when readers need a subset."""
    return write_table(df, make_scratch_path(df.sparkSession, name))
