"""Shared input filtering and result ranking helpers for vector search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, forall, isnotnull, lit

from tablecraft.llm.batches import flatten_list_array

SCORE_SCHEMA_TEMPLATE = "query_id long, vec_id long, score {}"


def select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` where both are non-null and all components are finite.

    Valid rows are deduplicated by id, keeping the lowest vector.
    """
    all_finite = forall(
        "vector", lambda x: coalesce(F.abs(x.cast("double")) < np.inf, lit(False))
    )
    df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    return (
        df.filter(isnotnull("id") & all_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def prune_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top k.

    Ties are broken by lowest id, so only the first k + 1 copies of a vector can be returned (one
    may be the query itself). Spark also applies this limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return df.withColumn("copy", row_number).filter(col("copy") <= k + 1).drop("copy")


def rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's top k scores with a 1-based ``rank``, breaking ties by lowest id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def local_top_k(
    query_ids: np.ndarray, row_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Drop self-matches and select a task's top k per query by the same rule as ``rank_top_k``."""
    order = np.lexsort((-row_ids, scores, query_ids))[::-1]
    order = order[query_ids[order] != row_ids[order]]
    is_top_k = np.ones(len(order), bool)
    is_top_k[k:] = query_ids[order[k:]] != query_ids[order[:-k]]
    order = order[is_top_k]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": row_ids[order], "score": scores[order]}
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = float
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding vectors shorter than ``dim``."""
    components, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = components
    return matrix
