"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
The algorithm needs a logarithmic number of iterations even for long chains. High-degree nodes only
appear as keys in partial aggregations or in joins whose skewed partitions can be split.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tablecraft.operators.joins import broadcast_if_small, lookup_join
from tablecraft.scratch import checkpoint

# The partition count shrinks with the graph on each iteration, down to one partition per core.
_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list.

    Each component is labelled by an arbitrary member. Nodes with only self-loops are excluded.
    """
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    edges = checkpoint(_normalize_edges(edges.toDF("a", "b")))
    contractions = []
    while n_edges := edges.count():
        n_partitions = max(math.ceil(n_edges / _EDGES_PER_TASK), n_cores)
        edges = edges.coalesce(n_partitions)
        contraction = checkpoint(
            _label_by_min_neighbour(edges, seed=len(contractions)).coalesce(
                n_partitions
            )
        )
        contractions.append(contraction)
        label_lookup = broadcast_if_small(contraction)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", label_lookup), "b", label_lookup
        )
        edges = checkpoint(_normalize_edges(relabelled).coalesce(n_partitions))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = checkpoint(
            _relabel_nodes(contraction, "component", broadcast_if_small(labels))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges, ignoring direction."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest hash among itself and its neighbours.

    The first iteration uses the lowest node ID instead. Edges often form a star around a group's
    lowest ID, and such stars then contract to a single node in one step.
    """
    endpoints = explode(array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    min_by_hash = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
    label = min_by_hash if seed else F.min("neighbour")
    return neighbours.groupBy("node").agg(label.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, keeping unmatched nodes."""
    joined = lookup_join(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
