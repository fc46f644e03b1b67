"""Join helpers that handle skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tablecraft.scratch import checkpoint

# Size of one field in a broadcast hash table, excluding any variable-length data.
_FIELD_BYTES = 16

# A salted join splits each key into tiles of about this many rows from each side.
TILE_ROWS = 512

# Tiles are hash-partitioned. This many per partition balance the load; more would only
# replicate more rows.
_TILES_PER_PARTITION = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that are expensive relative to their input size.

    Adaptive execution sizes partitions by input bytes and would coalesce such a stage to one task.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in a broadcast table."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    variable_sizes = (
        zeroifnull(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    )
    return sum(variable_sizes, start=lit(_FIELD_BYTES * len(df.columns)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """True within the session's ``autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return size_bytes <= int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size is within the threshold, otherwise a sort-merge hint."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialised DataFrame and broadcast it only if it fits the session's threshold.

    Without a hint, Spark detects that a computed join side is small only after shuffling the
    large side, and it may underestimate the size of a side that has been exploded.
    """
    return with_join_hint(df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    Adaptive execution splits a skewed key across tasks only if both sides come directly from a
    shuffle and the next step does not reuse the join's partitioning. Null-safe keys are
    partitioned differently from grouping keys, so this join can be split even if ``lookup`` is an
    aggregate on the same keys, or such an aggregate follows the join.
    """
    aliases = {key: f"_lookup_{i}" for i, key in enumerate(keys)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys. Both inputs are read twice.

    A key can produce most of the output while being too small in bytes for adaptive execution to
    detect the skew. Such a key is split into a grid of tiles: each left row is replicated across
    one grid row and each right row across one grid column, so every pair joins in exactly one tile.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left_keys = left.select(*keys, lit("_left").alias("_side"))
    tagged_keys = left_keys.union(right.select(*keys, lit("_right")))
    max_salts = lit(_TILES_PER_PARTITION * n_partitions)

    def count_salts(side: str) -> Column:
        n_salts = ceil(count_if(col("_side") == side) / tile_rows)
        return least(n_salts, max_salts).alias(side)

    salt_counts = tagged_keys.groupBy(*keys).agg(
        count_salts("_left"), count_salts("_right")
    )
    hot_keys = broadcast_if_small(
        checkpoint(salt_counts.filter(greatest("_left", "_right") > 1))
    )
    salted_keys = [*keys, "_left", "_right"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(df, hot_keys, keys)
            .fillna({side: 1, other_side: 1})
            .filter(col(other_side) > 0)
            .withColumn(side, pmod(xxhash64(*df.columns), col(side)))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .repartition(n_partitions, *salted_keys)
        )

    salted_right = add_salt(right, "_right", "_left").hint("merge")
    return (
        add_salt(left, "_left", "_right")
        .join(salted_right, salted_keys)
        .drop("_left", "_right")
    )
