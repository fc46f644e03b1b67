"""Helpers to union DataFrames, explode ranges and build rows from literals."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from tablecraft.operators.joins import get_shuffle_partitions

RANGE_CHUNK_SIZE = 100_000


def create_single_row_df(
    spark: SparkSession, schema: str, *values: object
) -> DataFrame:
    """Create a one-row DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    fields = zip(StructType.fromDDL(schema), values, strict=True)
    return spark.range(1, numPartitions=1).select(
        [lit(value).cast(field.dataType).alias(field.name) for field, value in fields]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    chunk: int = RANGE_CHUNK_SIZE,
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive.

    Requires ``end >= start``. Long ranges are split into chunks that are exploded in separate tasks.
    """
    chunks = df.withColumn("_from", explode(sequence(start, end, lit(chunk))))
    chunk_values = sequence("_from", least(col("_from") + (chunk - 1), end))
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn(output_col, explode(chunk_values))
        .drop("_from")
    )
