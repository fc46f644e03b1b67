"""Test exact top-k and Hilbert curve search against brute-force results."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablecraft.llm import queries, sql
from tablecraft.llm.inputs import EMBEDDINGS
from tablecraft.llm.neighbours import HilbertCurveSearch, hilbert_keys
from tablecraft.llm.top_k import exact_top_k, quantise
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

EDGE_CASE_ROWS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [2.0]),
    (2, [9.0, 9.0]),
    (3, [-1.0, 5.0]),
    (4, [2.0, 7.0]),
    (5, [0.0, 0.0]),
    (6, None),
    (7, [1.0, None]),
    (8, [float("nan"), 1.0]),
    (9, [float("inf"), 1.0]),
    (None, [3.0, 3.0]),
]


def create_embeddings_df(spark, vectors, element_type):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    )


def create_edge_case_df(spark):
    df = spark.createDataFrame(EDGE_CASE_ROWS, "vec_id long, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(["id", "vector", "score", "rank"], lit("clash"))
    )


def brute_force_knn(vectors, query_stride, k):
    results = []
    for query_id in range(0, len(vectors), query_stride):
        scores = enumerate((vectors @ vectors[query_id]).tolist())
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def compute_recall(actual, expected):
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_sample_highest_inner_products_match_sql(spark, sample_dir):
    actual = queries.highest_inner_products(spark, sample_dir)
    assert_matches_sql(actual, sql.HIGHEST_INNER_PRODUCTS, sample_dir)


@pytest.mark.parametrize("n_slices, scale", [(3, 1), (2, 2**27 + 1), (8, 2**28 + 1)])
def test_top_k_is_exact_with_ties_duplicates_and_large_scores(spark, n_slices, scale):
    vectors = np.random.default_rng(5).integers(-3, 4, (600, 6)) * scale
    vectors[::3], vectors[1, 0] = vectors[0], 4 * scale
    df = create_embeddings_df(spark, vectors.tolist(), "long")
    actual = exact_top_k(
        df.filter("vec_id % 5 = 0"), df, 7, n_slices=n_slices, block_cells=300
    )
    assert_same_rows(actual, brute_force_knn(vectors, 5, 7))


def test_top_k_handles_edge_case_rows(spark):
    df = create_edge_case_df(spark).withColumn("embedding", quantise("embedding", 2))
    actual = exact_top_k(df.filter("vec_id IN (1, 6, 7, 8) OR vec_id IS NULL"), df, 10)
    assert_same_rows(actual, [(1, 1, 2, 8), (1, 2, 4, 8), (1, 3, 5, 0), (1, 4, 3, -4)])
    assert exact_top_k(df.limit(0), df.limit(0), 3).collect() == []


def test_overflowing_scores_are_clamped_to_int64(spark):
    df = create_embeddings_df(spark, [[2**40], [2**41], [-(2**41)], [3]], "long")
    actual = exact_top_k(df.filter("vec_id = 0"), df, 3)
    assert_same_rows(
        actual, [(0, 1, 1, 2**63 - 1), (0, 2, 3, 3 * 2**40), (0, 3, 2, -(2**63))]
    )


@pytest.mark.parametrize("axes, side", [(2, 256), (3, 16), (6, 4)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, side):
    cells = np.uint8(list(itertools.product(range(side), repeat=axes)))
    sorted_cells = cells[np.lexsort(hilbert_keys(cells).T[::-1])].astype(int)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_sample_neighbours_have_exact_scores_and_high_recall(spark, sample_dir):
    embedding_rows = EMBEDDINGS.load(spark, sample_dir).orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in embedding_rows])
    actual = collect_rows(queries.nearest_neighbours(spark, sample_dir))
    expected = brute_force_knn(vectors, 20, 20)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(vectors[a] @ vectors[b], abs=1e-14)
        for a, _, b, score in actual
    )
    assert compute_recall(actual, expected) >= 0.9


def test_small_window_gives_high_recall_on_clustered_vectors_with_duplicates(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(100, 24)).repeat(60, axis=0) + 0.3 * rng.normal(
        size=(6000, 24)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) * rng.uniform(
        1, 1.1, (6000, 1)
    )
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, vectors.tolist(), "double")
    search = HilbertCurveSearch(curves=6, sample_queries=150, page_rows=128)
    result = search.nearest(df.filter("vec_id % 10 = 0"), df, 5)
    assert result.window < 40 and result.sample_recall >= 0.95
    assert (
        compute_recall(collect_rows(result.found), brute_force_knn(vectors, 10, 5))
        >= 0.9
    )


def test_hilbert_search_handles_edge_case_rows(spark):
    df = create_edge_case_df(spark)
    actual = (
        HilbertCurveSearch().nearest(df.filter("NOT vec_id IN (2, 3, 4)"), df, 20).found
    )
    assert_same_rows(actual, [(1, 1, 2, 2.0), (1, 2, 4, 2.0), (1, 3, 3, -1.0)])
    assert (
        HilbertCurveSearch().nearest(df.limit(0), df.limit(0), 3).found.collect() == []
    )
