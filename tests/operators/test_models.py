"""Test clustering against an exhaustive search and check recommendation invariants."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, md5, pmod, xxhash64

from tablecraft.operators import recommendation
from tablecraft.operators.clustering import with_clusters
from tablecraft.operators.recommendation import Purchases
from tests.support import (
    LARGE_SCALE_CONF,
    BROADCAST_THRESHOLD_KEY,
    measure_shuffle_bytes,
    collect_rows,
    settings,
)


def run_clustering(spark, vectors, **options):
    df = spark.createDataFrame(
        [(vector,) for vector in np.asarray(vectors).tolist()], "v array<double>"
    )
    return map(
        np.array,
        zip(*collect_rows(with_clusters(df, "v", 3, seed=1, **options)), strict=True),
    )


def test_clustering_cost_matches_exhaustive_search(spark):
    vectors, _, distances = run_clustering(
        spark, np.random.default_rng(10).uniform(size=(8, 3))
    )

    def compute_cost(labels):
        clusters = (vectors[np.equal(labels, label)] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert (distances**2).sum() == pytest.approx(
        min(map(compute_cost, itertools.product(range(3), repeat=8)))
    )


def test_single_start_assigns_points_to_nearest_centroid(spark):
    points = np.random.default_rng(11).normal(size=(90, 2)) + np.tile(
        [[0, 0], [4, 0], [0, 4]], (30, 1)
    )
    vectors, labels, distances = run_clustering(spark, points, starts=1)
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(3)])
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (centroid_distances.argmin(axis=1) == labels).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1))


def test_distant_outliers_form_singleton_clusters(spark):
    inliers = np.random.default_rng(13).normal(size=(6000, 2))
    *_, distances = run_clustering(spark, [*inliers, [500, 0], [0, 500]])
    assert (distances**2).sum() == pytest.approx(
        ((inliers - inliers.mean(axis=0)) ** 2).sum()
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    _, labels, distances = run_clustering(spark, [[0.0], [0.0], [1.0], [1.0]])
    assert len(set(labels)) == 2
    assert not distances.any()


@pytest.fixture(scope="module")
def histories() -> dict[str, set[str]]:
    """Return purchases for three disjoint segments, plus buyers of all and nearly all items."""
    rng = random.Random(12)
    items_by_segment = {
        segment: [f"{segment}{i:02}" for i in range(70)] for segment in "abc"
    }
    items_by_buyer = {
        f"{segment} buyer {i}": set(rng.sample(items, 6))
        for segment, items in items_by_segment.items()
        for i in range(150)
    }
    all_items = set().union(*items_by_buyer.values())
    return items_by_buyer | {
        "all": all_items,
        "most": set(rng.sample(sorted(all_items), len(all_items) - 7)),
    }


@pytest.fixture(scope="module")
def pairs(spark, histories):
    rows = [
        (buyer, item) for buyer, items in histories.items() for item in sorted(items)
    ]
    return spark.createDataFrame(rows, "buyer string, item string")


def group_by_buyer(offers) -> dict[str, list[tuple]]:
    grouped = defaultdict(list)
    for buyer, *offer in sorted(collect_rows(offers)):
        grouped[buyer].append(offer)
    return grouped


def test_baseline_recommends_most_popular_unseen_items(pairs, histories):
    purchases = Purchases.of(pairs)
    offers = group_by_buyer(purchases.offers(purchases.most_popular(), 10))
    ranked_items = sorted(
        histories["all"],
        key=lambda item: (
            -sum(item in history for history in histories.values()),
            item,
        ),
    )
    for buyer, history in histories.items():
        expected = [item for item in ranked_items if item not in history][:10]
        assert [(rank, item) for rank, item, _ in offers[buyer]] == list(
            enumerate(expected, start=1)
        )


def test_recommendations_are_unseen_ranked_deterministic_and_relevant(pairs, histories):
    def fit_and_recommend(df):
        purchases = Purchases.of(df)
        return group_by_buyer(purchases.offers(purchases.fit(seed=1), 10))

    offers = fit_and_recommend(pairs)
    assert offers == fit_and_recommend(pairs.repartition(3))
    matches_segment = [
        item[0] == buyer[0] for buyer in offers for _, item, _ in offers[buyer]
    ]
    assert np.mean(matches_segment) > 0.9
    for buyer, history in histories.items():
        unseen_items = {item for _, item, _ in offers[buyer]} - history
        scores = [score for *_, score in offers[buyer]]
        assert len(unseen_items) == min(10, len(histories["all"] - history))
        assert [rank for rank, *_ in offers[buyer]] == list(
            range(1, len(unseen_items) + 1)
        )
        assert scores == sorted(scores, reverse=True)


def test_training_uses_all_purchases_with_large_catalogue(spark):
    n_items = 30_000
    regular_pairs = spark.range(2 * n_items).select(
        floor(col("id") / 4), col("id") % n_items
    )
    heavy_buyer_pairs = (
        spark.range(n_items).filter("id % 4000 > 0").select(lit(-1), "id")
    )
    pairs = regular_pairs.union(heavy_buyer_pairs).toDF("buyer", "item")
    purchases = Purchases.of(pairs)
    model = purchases.fit(seed=1, groups=2, passes=1)
    assert model.n_items == n_items
    assert sum(model.sizes.values()) == pytest.approx(pairs.count(), rel=0.01)
    offers = purchases.offers(model, 10).filter("buyer = -1").collect()
    assert sorted(row.item for row in offers if row.score > 0) == list(
        range(0, n_items, 4000)
    )
    assert sorted(row["rank"] for row in offers) == list(range(1, 9))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_training_shuffle_bytes_per_purchase_are_bounded(spark, broadcast_limit):
    raw_pairs = spark.range(100_000).select(
        md5((col("id") % 20_000).cast("string")).alias("buyer"),
        pmod(xxhash64("id"), 300).alias("item"),
    )
    pairs = raw_pairs.distinct()
    with settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_limit}):
        purchases = Purchases.of(pairs)
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: purchases.fit(seed=1, passes=1)
        )
    assert 0 < shuffle_bytes / pairs.count() < 12


def test_recommendations_are_independent_of_history_storage_layout(
    spark, pairs, monkeypatch
):
    def fit_and_recommend(short_history, purchases_per_shard):
        monkeypatch.setattr(recommendation, "_SHORT_HISTORY", short_history)
        monkeypatch.setattr(recommendation, "_PURCHASES_PER_SHARD", purchases_per_shard)
        purchases = Purchases.of(pairs)
        return group_by_buyer(purchases.offers(purchases.fit(seed=1, passes=2), 10))

    long_history_offers = fit_and_recommend(0, 10_000)
    assert fit_and_recommend(500, 10_000) == long_history_offers
    with settings(spark, LARGE_SCALE_CONF):
        assert fit_and_recommend(6, 100) == long_history_offers


def test_empty_purchases_produce_no_recommendations(pairs):
    purchases = Purchases.of(pairs.limit(0))
    for model in (purchases.fit(seed=1), purchases.most_popular()):
        assert collect_rows(purchases.offers(model, 10)) == []
