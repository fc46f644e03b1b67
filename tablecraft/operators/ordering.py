"""Distributed row positions, ranks and quantiles that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tablecraft.functions.columns import ColumnOrName
from tablecraft.functions.numbers import interpolate
from tablecraft.operators.joins import lookup_join
from tablecraft.scratch import checkpoint

# The median, the quartiles and the bounds of the central 95% interval, keyed by column name.
SUMMARY_QUANTILES = {
    "q025": 0.025,
    "q250": 0.25,
    "q500": 0.5,
    "q750": 0.75,
    "q975": 0.975,
}


def sort_rows(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort globally, spreading ties (such as many nulls) across tasks to avoid skew."""
    return df.orderBy(*order, spark_partition_id())


def with_positions(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``rows_before`` (zero-based position within the group) and ``rows_total`` (group size).

    With a ``weight`` column, ``weight_before`` and ``weight_total`` sum it over the same rows.
    ``order`` must uniquely identify the rows within a group.

    Rows are range-partitioned and each partition is numbered independently. A group that spans
    partitions, however large, is then adjusted by its totals from the other partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    partition_keys = ["_slice", *by]
    amounts = (
        {"rows": lit(1)} if weight is None else {"rows": lit(1), "weight": col(weight)}
    )

    n_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    local_positions = _with_running_totals(
        partitioned.repartitionById(n_partitions, "_slice"),
        partition_keys,
        order,
        amounts,
    )
    if n_partitions == 1:
        return local_positions.drop("_slice")

    partition_totals = partitioned.groupBy(partition_keys).agg(
        *(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items())
    )
    offsets = _with_running_totals(
        partition_totals,
        by,
        ["_slice"],
        {f"_{name}": col(f"_{name}") for name in amounts},
    ).filter(col("_rows_total") > col("_rows"))

    # Safe to broadcast: only the first and last groups of a partition can span partitions, so
    # there are at most two rows per partition.
    with_offsets = lookup_join(local_positions, broadcast(offsets), partition_keys)
    positions = {}
    for name in amounts:
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        positions[before_col] = col(before_col) + zeroifnull(f"_{before_col}")
        positions[total_col] = coalesce(f"_{total_col}", total_col)
    return with_offsets.withColumns(positions).select(*df.columns, *positions)


def _with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's exclusive running sum and group total. Groups must be of bounded size."""
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, amount in amounts.items():
        sums[f"{name}_before"] = F.sum(amount).over(running_window) - amount
        sums[f"{name}_total"] = F.sum(amount).over(full_window)
    return df.withColumns(sums)


def with_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a rank column per named measure: 1 plus the number of rows with a larger value.

    Nulls rank last, and ties share a rank. Only the distinct values are sorted.
    """
    ranked = checkpointed = checkpoint(df)
    for name, measure in measures.items():
        counts = checkpointed.groupBy(measure.alias("_measure")).count()
        ranks = with_positions(
            counts, [desc_nulls_last("_measure")], weight="count"
        ).select("_measure", (col("weight_before") + 1).alias(name))
        ranked = lookup_join(
            ranked.withColumn("_measure", measure), ranks, ["_measure"]
        )
    return ranked.drop("_measure")


def rank_by(df: DataFrame, measure_col: str) -> DataFrame:
    """Add a ``rank`` by descending ``measure_col`` and sort the rows by it."""
    return sort_rows(with_ranks(df, {"rank": col(measure_col)}), "rank")


def top_n_rows(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based ``rank``. Each task keeps at most ``n`` rows."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute each group's non-null count ``n`` and one named quantile column per probability.

    Quantile p lies at position ``p * (n - 1)`` of the sorted values, interpolated linearly.
    ``copies`` names an optional frequency column. Spark's ``percentile`` gives the same results,
    but holds all values of a group in one task's memory.
    """
    freq = count("*") if copies is None else F.sum(copies)
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(freq.alias("_copies"))
    )
    cumulative_counts = with_positions(counts, [value_col], by, weight="_copies")

    def value_at(position: Column) -> Column:
        return F.max(when(col("weight_before") <= position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("weight_total") - 1) * float(probability)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return interpolate(low, high, F.max(position) % 1)

    return cumulative_counts.groupBy(*by).agg(
        zeroifnull(F.sum("_copies")).alias("n"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
