"""File-based streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession

from tablecraft.files import Location
from tablecraft.scratch import make_scratch_path
from tablecraft.sources.tables import Source, require_columns

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession, source: Source, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the source's declared schema."""
    if _count_files(spark, folder):
        require_columns(spark.read.parquet(folder), source.schema)
    reader = spark.readStream.schema(source.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(df: DataFrame, source: Source, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame unchanged as a stream of micro-batches; used for backfills."""
    spark = df.sparkSession
    folder = make_scratch_path(df.sparkSession, source.name)
    rows_per_file = math.ceil(
        df.count() / (n_batches * max(df.rdd.getNumPartitions(), 1))
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return read_feed(
        spark, source, folder, math.ceil(_count_files(spark, folder) / n_batches)
    )


def _count_files(spark: SparkSession, folder: str) -> int:
    return sum(name.endswith(".parquet") for name in Location(spark, folder).names())
