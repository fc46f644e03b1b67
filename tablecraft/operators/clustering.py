"""K-means that runs to convergence and is deterministic for a given seed, regardless of row order.

Spark's built-in k-means uses a single initialization, sampled per partition. This implementation
runs multiple k-means++ initializations in parallel over all points, with one aggregation per
iteration. Only centroids are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    expr,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tablecraft.scratch import checkpoint

NUM_STARTS = 32

_ASSIGNMENT_SCHEMA = "start long, cluster long, square double"
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-9

# Any start but the best is dropped once an iteration reduces its cost by less than this fraction.
_IMPROVEMENT_THRESHOLD = 0.005


def with_clusters(
    df: DataFrame, vector_col: str, k: int, seed: int, starts: int = NUM_STARTS
) -> DataFrame:
    """Cluster an array column, adding ``cluster`` and the Euclidean ``distance`` to its centroid.

    Produces ``k`` non-empty clusters unless there are fewer than ``k`` distinct vectors.
    """
    input_df = checkpoint(df)
    points = checkpoint(
        input_df.groupBy(col(vector_col).alias("vector"))
        .agg(count("*").alias("weight"))
        .withColumn("ticket", xxhash64(lit(seed), "vector"))
    )
    first_point = points.select("vector").first()
    if first_point is None:
        return input_df.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    # NaN marks a centroid that is not yet initialized or whose cluster has become empty.
    centroids = np.full(
        (starts, points.limit(k).count(), len(first_point.vector)), np.nan
    )
    costs = np.full(starts, np.inf)
    for iteration in range(_MAX_ITERATIONS):
        if np.isnan(centroids).any():
            centroids = _sample_centroids(points, centroids, iteration)
            continue
        (means, new_costs), old_costs = _update_centroids(points, centroids), costs
        best = new_costs.argmin()
        is_active = (new_costs < (1 - _IMPROVEMENT_THRESHOLD) * old_costs) | (
            np.arange(len(means)) == best
        )
        if (
            is_active.sum() == 1
            and np.abs(means[best] - centroids[best]).max() <= _TOLERANCE
        ):
            assigned = input_df.withColumn(
                "_nearest", _nearest_centroid(vector_col, means[best])
            )
            return assigned.select(
                *input_df.columns, "_nearest.cluster", "_nearest.distance"
            )
        centroids = means[is_active]
        costs = new_costs[is_active]
    raise RuntimeError(f"k-means did not converge in {_MAX_ITERATIONS} passes")


def _nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), index.alias("cluster"))

    return array_min(transform(array(*map(lit, centroids)), build_candidate))


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each point's nearest ``cluster`` and squared distance (``square``) per ``start``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), 1, -1)
            for start, start_centroids in enumerate(centroids):
                sq_dists = np.nan_to_num(
                    ((vectors - start_centroids) ** 2).sum(axis=2), nan=np.inf
                )
                new_cols = [
                    np.full(len(batch), start),
                    sq_dists.argmin(axis=1),
                    sq_dists.min(axis=1),
                ]
                names = [*batch.column_names, "start", "cluster", "square"]
                yield pa.record_batch([*batch.columns, *new_cols], names)

    return points.mapInArrow(
        assign_batches, f"{points.schema.toDDL()}, {_ASSIGNMENT_SCHEMA}"
    )


def _sample_centroids(
    points: DataFrame, centroids: np.ndarray, iteration: int
) -> np.ndarray:
    """Initialize one missing centroid per start by sampling a point weighted by squared distance.

    Taking the smallest exponential variate gives a weighted sample independent of row order.
    """
    uniform = (pmod(xxhash64("ticket", "start", lit(iteration)), 2**30) + 0.5) / 2**30
    sample_weight = col("weight") * when(
        col("square") < np.inf, col("square")
    ).otherwise(1)
    candidates = _assign_clusters(points, centroids).filter(col("square") > 0)
    samples = (
        candidates.groupBy("start")
        .agg(min_by("vector", -log(uniform) / sample_weight))
        .collect()
    )
    new_centroids = centroids.copy()
    for start, point in samples:
        new_centroids[start, np.flatnonzero(np.isnan(centroids[start, :, 0]))[:1]] = (
            point
        )
    return new_centroids


def _update_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each start's updated centroids and its cost before the update."""
    mean_exprs = (
        f"sum(weight * vector[{axis}]) / sum(weight)"
        for axis in range(centroids.shape[2])
    )
    clusters = _assign_clusters(points, centroids).groupBy("start", "cluster")
    cluster_stats = clusters.agg(
        expr("sum(weight * square)"), array(*map(expr, mean_exprs))
    )
    means = np.full_like(centroids, np.nan)
    costs = np.zeros(len(centroids))
    for start, cluster, cost, mean in sorted(cluster_stats.collect()):
        means[start, cluster] = mean
        costs[start] += cost
    return means, costs
