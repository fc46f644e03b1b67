"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

The method follows Liao, Lopez and Leutenegger, "High dimensional similarity search with space
filling curves" (2001). Each curve projects the vectors onto a few random axes, shifts them, and
sorts them by Hilbert key. Spark range-partitions the keys, which gives every row its position on
every curve. Each query is scored against the corpus rows in a window around its own position,
and the top candidates from all curves are merged and ranked by exact score.

The required window size depends on the data, so it is calibrated against brute-force search on a
bounded sample of the queries. Clustered vectors need small windows, unstructured ones large ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exists,
    explode,
    floor,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    struct,
    xxhash64,
)

from tablecraft.llm.batches import from_byte_buffer, map_in_slices, build_list_array
from tablecraft.llm.vectors import (
    SCORE_SCHEMA_TEMPLATE,
    as_matrix,
    local_top_k,
    prune_duplicate_vectors,
    rank_top_k,
    select_valid_vectors,
)
from tablecraft.operators.joins import get_shuffle_partitions
from tablecraft.operators.ordering import with_positions
from tablecraft.scratch import checkpoint

# Maximum random shift per axis, as a fraction of the axis range.
_MAX_SHIFT = 0.5
_QUERY_BATCH_SIZE = 32
_KEY_SLICE_BYTES = 1 << 20
_TILE_KEYS = ["curve", "page", "turn"]


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ranked neighbours, the window size in rows per side, and the recall on sampled queries."""

    found: DataFrame
    window: int
    sample_recall: float


@dataclass(frozen=True)
class HilbertCurveSearch:
    """Configurable approximate nearest neighbour search over Hilbert curves.

    Axis scaling is fitted on at most ``sample_rows`` rows. The search uses the smallest window that
    reaches the target ``recall`` on at most ``sample_queries`` queries. Each task holds at most
    ``page_rows`` corpus rows and ``page_rows`` queries.
    """

    curves: int = 16
    axes: int = 16
    recall: float = 0.95
    sample_rows: int = 2048
    sample_queries: int = 256
    page_rows: int = 4096
    seed: int = 0

    def nearest(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> NeighbourSearchResult:
        """Find up to k neighbours per query: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        A query never matches the row with its own id, and ties are broken by lowest id. Rows are
        dropped if the id is null, or the vector is null, zero or has a null or non-finite component.
        Duplicate ids are resolved by keeping the lowest vector. Short vectors are zero-padded, and
        other columns are ignored.
        """
        if k < 1 or not 0 < self.recall <= 1:
            raise ValueError("k must be at least 1, and the recall a share above 0")
        non_zero = exists(vector_column, lambda x: x != 0)
        queries, corpus = (
            select_valid_vectors(df.filter(non_zero), id_column, vector_column)
            for df in (queries, candidates)
        )
        queries, corpus = checkpoint(queries), checkpoint(
            prune_duplicate_vectors(corpus, k)
        )
        if queries.isEmpty() or corpus.isEmpty():
            empty_scores = queries.sparkSession.createDataFrame(
                [], SCORE_SCHEMA_TEMPLATE.format("double")
            )
            return NeighbourSearchResult(rank_top_k(empty_scores, k), 0, 1.0)

        curves = self._fit(queries, corpus)
        query_positions, corpus_positions = _compute_curve_positions(
            queries, corpus, curves
        )
        ground_truth = _brute_force_neighbours(
            _sample(queries, self.sample_queries), corpus, k, curves.width
        )
        min_windows = _compute_min_windows(
            ground_truth, query_positions, corpus_positions
        )
        window = max([k + 1, *min_windows[: math.ceil(self.recall * len(min_windows))]])

        query_tiles = self._visits(query_positions, window)
        pages = corpus_positions.withColumn(
            "page", floor(col("position") / self.page_rows)
        )
        corpus_tiles = pages.join(
            query_tiles.select(_TILE_KEYS).distinct().toDF(*_TILE_KEYS),
            ["curve", "page"],
        )

        def group_by_tile(positions: DataFrame, vectors: DataFrame) -> GroupedData:
            tiles = positions.select(*_TILE_KEYS, "id", "position").join(vectors, "id")
            return tiles.repartition(
                get_shuffle_partitions(corpus.sparkSession), *_TILE_KEYS
            ).groupBy(_TILE_KEYS)

        scores = (
            group_by_tile(query_tiles, queries)
            .cogroup(group_by_tile(corpus_tiles, corpus))
            .applyInArrow(
                lambda tile_queries, page: _search_page(
                    tile_queries, page, k, curves.width, window
                ),
                SCORE_SCHEMA_TEMPLATE.format("double"),
            )
        )
        sample_recall = (
            sum(size <= window for size in min_windows) / len(min_windows)
            if min_windows
            else 1.0
        )
        return NeighbourSearchResult(
            rank_top_k(scores.distinct(), k), window, sample_recall
        )

    def _fit(self, queries: DataFrame, corpus: DataFrame) -> "_Curves":
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        n_dims = queries.union(corpus).agg(F.max(F.size("vector"))).first()[0]
        max_norm = math.sqrt(corpus.agg(F.max(squared_norm)).first()[0])

        rng = np.random.default_rng(self.seed)
        gaussian_matrices = rng.normal(
            size=(self.curves, n_dims + 1, min(self.axes, n_dims + 1))
        )
        directions = np.linalg.qr(gaussian_matrices).Q
        sample = as_matrix(_sample(corpus, self.sample_rows)["vector"], n_dims)
        projected = _augment_to_unit_norm(sample / max_norm) @ directions
        means = projected.mean(1, keepdims=True)
        stds = projected.std(1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, means.shape)
        return _Curves(
            n_dims, max_norm, directions, means, np.maximum(stds, 1e-12), shifts
        )

    def _visits(self, query_positions: DataFrame, window: int) -> DataFrame:
        """Explode queries to the pages their windows overlap, batched by ``turn`` to cap tile size."""
        bounds = (
            greatest(col("position") - window, lit(0)),
            col("position") + window - 1,
        )
        pages = sequence(*(floor(bound / self.page_rows) for bound in bounds))
        batch_index = floor(col("queries_before") / self.page_rows)
        return checkpoint(
            query_positions.withColumns({"turn": batch_index, "page": explode(pages)})
        )


@dataclass(frozen=True)
class _Curves:
    """Fitted parameters per curve and axis: direction, mean, standard deviation and shift."""

    width: int
    longest: float
    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    def keys(self, points: pa.StructArray) -> pa.ListArray:
        """Compute each point's Hilbert key on every curve, normalising queries to unit length."""
        vectors = as_matrix(points.field("vector"), self.width)
        is_corpus_row = points.field("is_row")
        scales = np.where(is_corpus_row, self.longest, np.linalg.norm(vectors, axis=1))
        projected = _augment_to_unit_norm(vectors / scales[:, None]) @ self.directions
        # Approximate the normal CDF so that the coordinates are roughly uniform on [0, 1].
        uniform_coords = (
            1 + np.tanh(0.85 * (projected - self.centres) / self.spreads)
        ) / 2
        cells = (255.999 * (uniform_coords + self.shifts) / (1 + _MAX_SHIFT)).astype(
            np.uint8
        )
        n_curves, n_points, n_axes = cells.shape
        keys = hilbert_keys(cells.swapaxes(0, 1).reshape(-1, n_axes))
        offsets = np.arange(len(keys) + 1) * n_axes
        binary_keys = from_byte_buffer(keys.ravel(), offsets, pa.large_binary())
        return build_list_array(
            binary_keys.cast(pa.binary()), np.arange(n_points + 1) * n_curves
        )


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each row of 8-bit coordinates, as big-endian bytes.

    This is a vectorised form of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.copy()
    bit_masks = [np.uint8(1 << level) for level in range(7, 0, -1)]
    for bit in bit_masks:
        for axis in axes:
            reflect = ((axis & bit) > 0) * (bit - 1)
            swap = (axes[0] ^ axis) & (bit - 1) & ~reflect
            axes[0] ^= reflect | swap
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [((axes[-1] & bit) > 0) * (bit - 1) for bit in bit_masks]
    )
    return np.packbits(
        np.unpackbits(axes.T[:, None], axis=1).reshape(len(cells), -1), axis=1
    )


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives unit norm, so a larger inner product is a smaller distance."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))]
    )


def _sample(vectors: DataFrame, max_rows: int) -> pa.Table:
    return vectors.orderBy(xxhash64("id"), "id").limit(max_rows).toArrow()


def _compute_curve_positions(
    queries: DataFrame, corpus: DataFrame, curves: _Curves
) -> tuple[DataFrame, DataFrame]:
    """Return query and corpus positions per curve; ``position`` counts the preceding corpus rows."""
    points = queries.withColumn("is_row", lit(0)).union(
        corpus.withColumn("is_row", lit(1))
    )
    keys = map_in_slices(
        struct("vector", "is_row"),
        lambda: curves.keys,
        "array<binary>",
        _KEY_SLICE_BYTES,
    )
    keyed_points = points.select(
        "id", "is_row", posexplode_outer(keys).alias("curve", "key")
    )
    positions = checkpoint(
        with_positions(
            keyed_points, ["key", "is_row", "id"], ["curve"], weight="is_row"
        ).select(
            "curve",
            "id",
            "is_row",
            col("weight_before").alias("position"),
            (col("rows_before") - col("weight_before")).alias("queries_before"),
        )
    )
    return positions.filter(col("is_row") == 0), positions.filter(col("is_row") == 1)


def _brute_force_neighbours(
    query_sample: pa.Table, corpus: DataFrame, k: int, n_dims: int
) -> DataFrame:
    """Return the exact top-k neighbours for a query sample small enough to broadcast."""
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(query_sample)

    def with_zero_position(table: pa.Table) -> pa.Table:
        return table.append_column("position", pa.repeat(0, len(table)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = with_zero_position(broadcast_queries.value)
            page = with_zero_position(pa.table(batch))
            yield from _search_page(queries, page, k, n_dims, window=1).to_batches()

    return rank_top_k(
        corpus.mapInArrow(search_partition, SCORE_SCHEMA_TEMPLATE.format("double")), k
    )


def _compute_min_windows(
    ground_truth: DataFrame, query_positions: DataFrame, corpus_positions: DataFrame
) -> list[int]:
    """Return the minimum window needed to find each ground-truth neighbour, sorted ascending."""
    corpus_positions = corpus_positions.select("curve", "id", "position").toDF(
        "curve", "vec_id", "row"
    )
    # Both broadcasts have at most k rows per sampled query and curve.
    neighbour_positions = corpus_positions.join(
        broadcast(ground_truth.withColumnRenamed("query_id", "id")), "vec_id"
    )
    offset = col("row") - col("position")
    min_windows = (
        query_positions.join(broadcast(neighbour_positions), ["curve", "id"])
        .groupBy("id", "vec_id")
        .agg(F.min(greatest(offset + 1, -offset)).alias("window"))
    )
    return sorted(row.window for row in min_windows.select("window").collect())


def _search_page(
    queries: pa.Table, page: pa.Table, k: int, n_dims: int, window: int
) -> pa.Table:
    """Return each query's top k among the page rows that fall within its window."""
    queries = queries.sort_by("position")
    page = page.sort_by("position")
    query_vectors = as_matrix(queries["vector"], n_dims)
    page_vectors = as_matrix(page["vector"], n_dims)
    query_ids = queries["id"].to_numpy()
    row_ids = page["id"].to_numpy()
    query_positions = queries["position"].to_numpy()
    row_positions = page["position"].to_numpy()
    starts, ends = np.searchsorted(
        row_positions, [query_positions - window, query_positions + window]
    )
    max_norm = np.linalg.norm(page_vectors, axis=1).max(initial=0)
    tolerances = 1e-15 * n_dims * max_norm * np.linalg.norm(query_vectors, axis=1)

    results = [local_top_k(query_ids[:0], row_ids[:0], np.empty(0), k)]
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        low, high = starts[batch][0], ends[batch][-1]
        if low == high:
            continue
        candidate_idx = np.arange(low, high)
        in_window = (starts[batch, None] <= candidate_idx) & (
            candidate_idx < ends[batch, None]
        )
        scores = np.where(
            in_window, query_vectors[batch] @ page_vectors[low:high].T, -np.inf
        )
        cutoff_idx = -min(k + 1, len(candidate_idx))
        thresholds = np.partition(scores, cutoff_idx)[:, cutoff_idx] - tolerances[batch]
        query_idx, row_idx = (in_window & (scores >= thresholds[:, None])).nonzero()
        # Matmul rounding depends on matrix shape. Sum sequentially so a pair always scores the same.
        exact_scores = np.cumsum(
            query_vectors[batch_start + query_idx] * page_vectors[low + row_idx], axis=1
        )[:, -1]
        results.append(
            local_top_k(
                query_ids[batch_start + query_idx],
                row_ids[low + row_idx],
                exact_scores,
                k,
            )
        )
    return pa.concat_tables(results)
