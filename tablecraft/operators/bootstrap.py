"""Exact stratified bootstrap: each stratum is resampled with replacement to its original size.

A stratum's rows are assigned positions in sorted order and split into blocks of bounded size. The
number of draws per block comes from binomial splits of the position range, seeded by the range
itself. Each block therefore computes its draw count independently, and the counts still sum to the
stratum size. Draws depend on the seed and the values, never on row order or partitioning.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tablecraft.functions.numbers import sorted_array_quantile, integer_divide
from tablecraft.operators.joins import lookup_join, get_shuffle_partitions
from tablecraft.operators.ordering import with_positions
from tablecraft.operators.reshaping import explode_range

DISTINCT_ROWS_PER_BLOCK = 1024

# Limit how many draws, and how many blocks of replicates, a task holds in memory at once.
_DRAWS_PER_STEP = 1 << 17
_BLOCKS_PER_BATCH = 128

# One binomial variate costs about as much as this many individual draws.
_BINOMIAL_COPIES_THRESHOLD = 16


def resample(df: DataFrame, strata: Sequence[str], seed: int) -> DataFrame:
    """Add ``times_drawn``, each row's frequency in one bootstrap sample of its stratum."""
    value_cols = [name for name in df.columns if name not in strata]
    start = col("weight_before")
    indexed = explode_range(
        _run_length_encode(df, value_cols, strata),
        start,
        start + col("copies") - 1,
        "position",
    )

    # One draw per row makes each stratum's sample size equal to its row count.
    drawn_position = pmod(xxhash64(lit(seed), *strata, "position"), col("weight_total"))
    draw_counts = indexed.groupBy(*strata, drawn_position.alias("position")).agg(
        count("*").alias("times_drawn")
    )
    return lookup_join(
        indexed, draw_counts.hint("merge"), [*strata, "position"]
    ).select(*df.columns, zeroifnull("times_drawn").alias("times_drawn"))


def bootstrap_means(
    df: DataFrame,
    value_cols: Sequence[str],
    n_replicates: int,
    seed: int,
    by: Sequence[str] = (),
    strata: Sequence[str] = (),
    block_rows: int = DISTINCT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Return one row per group, with an array of bootstrap replicates for each value column.

    Values must be non-null. A replicate is the mean of the resampled rows, summed over the group's
    ``n_strata`` strata. Negating the values in one of two strata therefore gives replicates of the
    difference in means.
    """
    run = struct(
        xxhash64(lit(seed), *by, *strata).alias("stream"),
        col("weight_before").alias("start"),
        col("weight_total").alias("size"),
        "copies",
        array(*(col(name).cast("double") for name in value_cols)).alias("row"),
    )
    blocks = (
        _run_length_encode(df, value_cols, [*by, *strata])
        .withColumn("block", integer_divide("rows_before", block_rows))
        .repartition(get_shuffle_partitions(df.sparkSession), *by, "block")
        .groupBy(*by, "block")
        .agg(
            sort_array(collect_list(run)).alias("runs"),
            (F.max("rows_total") <= block_rows).alias("alone"),
            count_if(col("rows_before") == 0).alias("n_strata"),
        )
    )
    contribution = _block_contribution(col("runs"), n_replicates)

    # Single-block groups need no further aggregation, so their replicates are never shuffled.
    single_block_means = blocks.where("alone").select(
        *by, "n_strata", contribution.alias("means")
    )
    multi_block_means = (
        blocks.where(~col("alone"))
        .select(*by, "n_strata", posexplode(contribution).alias("cell", "mean"))
        .groupBy(*by, "cell")
        .agg(F.sum("n_strata").alias("n_strata"), F.sum("mean").alias("mean"))
        .groupBy(*by)
        .agg(
            F.max("n_strata").alias("n_strata"),
            sort_array(collect_list(struct("cell", "mean")))["mean"].alias("means"),
        )
        .where(F.size("means") > 0)
    )
    return single_block_means.unionByName(multi_block_means).select(
        *by,
        "n_strata",
        *(
            F.slice("means", index * n_replicates + 1, n_replicates).alias(name)
            for index, name in enumerate(value_cols)
        ),
    )


def with_percentile_interval(
    df: DataFrame, replicates_col: str, confidence: float
) -> DataFrame:
    """Replace an array of replicates with its percentile interval, ``ci_low`` and ``ci_high``."""
    tail_prob = (1 - confidence) / 2
    bounds = {
        "ci_low": sorted_array_quantile(replicates_col, tail_prob),
        "ci_high": sorted_array_quantile(replicates_col, 1 - tail_prob),
    }
    return (
        df.withColumn(replicates_col, sort_array(replicates_col))
        .withColumns(bounds)
        .drop(replicates_col)
    )


def _run_length_encode(
    df: DataFrame, value_cols: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Return each stratum's distinct rows with their counts (``copies``) and position ranges."""
    value_counts = df.groupBy(*strata, *value_cols).agg(count("*").alias("copies"))
    return with_positions(value_counts, value_cols, by=strata, weight="copies")


def _block_contribution(runs: Column, n_replicates: int) -> Column:
    """Compute a block's contribution to the means, ordered by value column and then replicate."""

    def compute_partial_means(streams, starts, sizes, counts, flat_rows) -> np.ndarray:
        rows = flat_rows.reshape(len(counts), -1)
        means = np.zeros((rows.shape[1], n_replicates))
        for stream, first_index in zip(
            *np.unique(streams, return_index=True), strict=True
        ):
            mask, size = streams == stream, int(sizes[first_index])
            seed = int(stream) % 2**64
            start, stop = int(starts[first_index]), int(
                starts[first_index] + counts[mask].sum()
            )
            below_start, below_stop = (
                count_draws_below(boundary, size, seed, n_replicates)
                for boundary in (start, stop)
            )
            rng = np.random.default_rng([seed, start, stop, 1])
            means += (
                _sum_draws(rng, rows[mask], counts[mask], below_stop - below_start)
                / size
            )
        return means.ravel()

    @pandas_udf("array<double>")
    def partial_means_udf(
        batches: Iterator[tuple[pd.Series, ...]],
    ) -> Iterator[pd.Series]:
        for fields in batches:
            contributions = map(compute_partial_means, *fields)
            while output_batch := list(
                itertools.islice(contributions, _BLOCKS_PER_BATCH)
            ):
                yield pd.Series(output_batch)

    fields = (runs[name] for name in ("stream", "start", "size", "copies"))
    return partial_means_udf(*fields, flatten(runs["row"]))


def count_draws_below(
    boundary: int, size: int, seed: int, n_replicates: int
) -> np.ndarray:
    """Count, per replicate, how many of a stratum's ``size`` draws fall below ``boundary``."""
    low, high = 0, size
    n_below = np.zeros(n_replicates, dtype=np.int64)
    n_in_range = np.full(n_replicates, size, dtype=np.int64)
    while low < boundary < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        n_left = rng.binomial(n_in_range, (middle - low) / (high - low))
        if boundary < middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_below = n_below + n_left
            n_in_range = n_in_range - n_left
    return n_below if boundary == low else n_below + n_in_range


def _sum_draws(
    rng: np.random.Generator, rows: np.ndarray, counts: np.ndarray, n_draws: np.ndarray
) -> np.ndarray:
    """Sample ``n_draws`` rows from a block for each replicate and sum each value column."""
    size = int(counts.sum())
    if size > _BINOMIAL_COPIES_THRESHOLD * len(counts):
        return np.einsum("rk,kv->vr", rng.multinomial(n_draws, counts / size), rows)

    columns = np.repeat(rows.T, counts, axis=1)
    sums = np.zeros((len(columns), len(n_draws)))
    active_replicates = np.flatnonzero(n_draws)
    batch_size = max(1, _DRAWS_PER_STEP // size)
    for offset in range(0, len(active_replicates), batch_size):
        batch = active_replicates[offset : offset + batch_size]
        ends = np.cumsum(n_draws[batch])
        sample_indices = rng.integers(size, size=ends[-1])
        for index, column in enumerate(columns):
            sums[index, batch] = np.add.reduceat(
                column.take(sample_indices), ends - n_draws[batch]
            )
    return sums
