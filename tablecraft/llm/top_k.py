"""Exact top-k integer inner product search using the three-phase uniform threshold algorithm.

Follows Cao and Wang, "Efficient top-k query calculation in distributed networks" (2004). The
dimensions are split into m slices, so a score is the sum of m partial scores. Each task processes
a block of queries and a block of rows, producing one local score list per query and slice.

1. Gather the top entries of all local lists with their scores. Each query's k-th highest score is
   a safe cutoff, since k rows are known to reach it.
2. Send the cutoff to every task for that query. A row that reaches it scores at least cutoff / m
   in some slice, so only entries at or above that threshold need to be collected.
3. Prune rows that cannot reach the cutoff even if their missing entries are just below the
   threshold. Compute exact scores for the remaining rows and return the top k.

Neither queries nor rows are collected on a single node, so both inputs can be arbitrarily large.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from tablecraft.functions.columns import ColumnOrName
from tablecraft.llm.vectors import (
    SCORE_SCHEMA_TEMPLATE,
    as_matrix,
    local_top_k,
    prune_duplicate_vectors,
    rank_top_k,
    select_valid_vectors,
)
from tablecraft.operators.joins import get_shuffle_partitions
from tablecraft.scratch import checkpoint

# Approximate number of vector components per block, and of partial scores in memory per task.
BLOCK_CELLS = 1 << 21

_INT64_INFO = np.iinfo(np.int64)

# Maps partial scores of shape (slice, query, row) and their queries to selected query-row pairs.
_Phase = Callable[[np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray]]


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Quantise each component x to floor(scale * x); null and non-finite values become null."""

    def quantise_component(component: Column) -> Column:
        x = component.cast("double")
        return when(F.abs(x) < np.inf, floor(x * scale))

    return transform(vector, quantise_component)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_slices: int = 2,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to k top matches per query.

    Both inputs must contain integer vectors. Self-matches (same id) are excluded, and ties are
    broken by lowest id. Rows with a null id, vector or component are dropped, and duplicate ids
    keep the lowest vector. Short vectors are zero-padded, scores are clamped to the 64-bit range,
    and other columns are ignored.
    """
    if k < 1 or n_slices < 1:
        raise ValueError("k and n_slices must be at least 1")
    spark = queries.sparkSession
    queries = checkpoint(select_valid_vectors(queries, id_column, vector_column))
    rows = checkpoint(
        prune_duplicate_vectors(
            select_valid_vectors(candidates, id_column, vector_column), k
        )
    )
    shape_aggs = [F.count("*"), greatest(F.max(size("vector")), lit(1))]
    (n_queries, query_dim), (n_rows, row_dim) = (
        df.agg(*shape_aggs).first() for df in (queries, rows)
    )
    dim = max(query_dim, row_dim)

    n_blocks = {"query_block": max(math.ceil(n_queries * dim / block_cells), 1)}
    min_row_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / n_blocks["query_block"]
    )
    n_blocks["row_block"] = max(math.ceil(n_rows * dim / block_cells), min_row_blocks)

    def group_by_tile(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> GroupedData:
        blocks = df.withColumn(
            block_column, pmod(F.hash("id"), lit(n_blocks[block_column]))
        )
        other_block_ids = sequence(lit(0), lit(n_blocks[other_block_column] - 1))
        tiles = blocks.withColumn(other_block_column, explode(other_block_ids))
        return tiles.repartition(get_shuffle_partitions(spark), *n_blocks).groupBy(
            *n_blocks
        )

    def run_phase(phase: _Phase, phase_queries: DataFrame) -> DataFrame:
        tiles = group_by_tile(rows, "row_block", "query_block").cogroup(
            group_by_tile(phase_queries, "query_block", "row_block")
        )
        scores = tiles.applyInArrow(
            lambda row_block, query_block: _scan_tile(
                row_block, query_block, phase, k, dim, n_slices
            ),
            SCORE_SCHEMA_TEMPLATE.format("long"),
        )
        return rank_top_k(scores, k)

    initial_top_k = run_phase(
        lambda partials, _: _select_local_top_rows(partials, k + 1), queries
    )
    cutoffs = (
        initial_top_k.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("id", "cutoff")
    )
    return run_phase(
        _select_threshold_candidates, checkpoint(queries.join(cutoffs, "id", "left"))
    )


def _select_local_top_rows(
    partials: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: select the top ``count`` rows of each local list; k + 1 allows for a self-match."""
    count = min(count, partials.shape[2])
    is_top = np.zeros(partials.shape[1:], bool)
    for scores in partials:
        np.put_along_axis(
            is_top, np.argpartition(scores, -count)[:, -count:], True, axis=1
        )
    return is_top.nonzero()


def _select_threshold_candidates(
    partials: np.ndarray, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Phases 2 and 3: select rows that meet the threshold in any slice and may reach the cutoff."""
    cutoffs = queries["cutoff"].fill_null(_INT64_INFO.min).to_numpy()
    no_cutoff = cutoffs == _INT64_INFO.min
    cutoffs = np.where(no_cutoff, 0, cutoffs)
    thresholds = -(-cutoffs // len(partials))
    query_idx, row_idx = (
        (partials >= thresholds[:, None]).any(axis=0) | no_cutoff[:, None]
    ).nonzero()

    upper_bounds = np.maximum(
        partials[:, query_idx, row_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    is_candidate = (upper_bounds >= cutoffs[query_idx]) | no_cutoff[query_idx]
    return query_idx[is_candidate], row_idx[is_candidate]


def _scan_tile(
    rows: pa.Table, queries: pa.Table, phase: _Phase, k: int, dim: int, n_slices: int
) -> pa.Table:
    """Score one tile and return each query's top k among the rows selected by ``phase``."""
    results = [local_top_k(*np.empty((3, 0), np.int64), k)]
    if not len(rows) or not len(queries):
        return results[0]
    query_vectors, row_vectors = (
        as_matrix(table["vector"], dim, np.int64) for table in (queries, rows)
    )
    # Doubles multiply fastest and are exact below 2^53; Python's integers are exact at any size.
    score_bound = dim * math.prod(
        max(int(m.max()), -int(m.min()), 1) for m in (query_vectors, row_vectors)
    )
    exact_dtype = (
        float if score_bound < 2**53 else np.int64 if score_bound < 2**62 else object
    )
    query_vectors, row_vectors = (
        np.array_split(m.astype(exact_dtype), n_slices, axis=1)
        for m in (query_vectors, row_vectors)
    )

    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    batch_size = max(BLOCK_CELLS // (n_slices * len(rows)), 1)
    for start in range(0, len(queries), batch_size):
        partials = np.stack(
            [
                q[start : start + batch_size] @ x.T
                for q, x in zip(query_vectors, row_vectors, strict=True)
            ]
        )
        query_idx, row_idx = phase(partials, queries.slice(start, batch_size))
        scores = (
            partials[:, query_idx, row_idx]
            .sum(axis=0)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        results.append(
            local_top_k(query_ids[start + query_idx], row_ids[row_idx], scores, k)
        )
    return pa.concat_tables(results)
