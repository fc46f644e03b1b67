"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tablecraft.llm import queries
from tablecraft.llm.inputs import DOCUMENTS
from tablecraft.llm.simhash import SimHash
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_rows, settings

# Synthetic text, long enough that appending a word flips few bits of its fingerprint.
LONG_TEXT = " ".join(f"word{i}" for i in range(3000))


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_distance(values, max_distance=3):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def propagate_min_labels(labels, edges):
    labels = dict(labels)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def to_sorted_int64(values):
    return np.array(sorted(values), np.uint64).view(np.int64).tolist()


def assert_components_match_brute_force(spark, simhash, values):
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    initial_labels = {value: value for value in values}
    expected = propagate_min_labels(
        initial_labels, pairs_within_distance(values, simhash.max_distance)
    )
    assert 1 < len(set(expected.values())) < len(values)
    assert (
        propagate_min_labels(initial_labels, collect_rows(simhash.links(df)))
        == expected
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = collect_rows(DOCUMENTS.load(spark, sample_dir).select("doc_id", "text"))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    labels = propagate_min_labels(min_doc_ids, pairs_within_distance(list(min_doc_ids)))
    expected = [
        (doc_id, f"{value:016x}", labels[value])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("segments, distance", [(2, 3), (3, 6), (4, 3)])
def test_components_match_brute_force_for_random_bit_flips(spark, segments, distance):
    rng, values = random.Random(1), set()
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(-1, 1))
            )
    simhash = SimHash(max_distance=distance, segments=segments)
    assert_components_match_brute_force(spark, simhash, to_sorted_int64(values))


def test_splitting_oversized_buckets_preserves_components(spark):
    rng, values = random.Random(2), set()
    for _ in range(150):
        value = 0xFFFF0000 << 32 | rng.getrandbits(24)
        values |= {value, value ^ sum(1 << bit for bit in rng.sample(range(64), 3))}
    with settings(spark, LARGE_SCALE_CONF):
        assert_components_match_brute_force(
            spark, SimHash(bucket_size=16), to_sorted_int64(values)
        )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    rows = [
        (4, None, "a"),
        (2, " \t\n", "b"),
        (7, "One TWO", "c"),
        (7, "One TWO", "c"),
        (9, "one\x0btwo", "d"),
        (None, "one two", "e"),
        (None, "É\xa0alone", "f"),
        (9, LONG_TEXT, "g"),
        (12, LONG_TEXT + " more", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    docs = docs.withColumns({"member": lit(1), "first": lit(2), "count": lit(3)})
    actual = SimHash().groups(docs)
    components = [2, 2, 7, 7, 7, 7, None, 9, 9]
    expected = [
        (doc_id, *to_sorted_int64([reference_fingerprint(text)]), component)
        for (doc_id, text, _), component in zip(rows, components, strict=True)
    ]
    assert_same_rows(actual, expected)

    deduplicated = SimHash().drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.fingerprint for row in deduplicated.collect()) == [
        "b",
        "c",
        "f",
        "g",
    ]


def test_fingerprint_does_not_truncate_long_text(spark):
    text = "a b c " * 30_000 + "z " * 100_000
    docs = spark.createDataFrame([(text,)], "text string")
    (actual,) = docs.select(SimHash().fingerprint("text")).first()
    assert actual % 2**64 == reference_fingerprint("z z z")


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert (
        SimHash().groups(docs).collect()
        == SimHash().drop_near_duplicates(docs).collect()
        == []
    )
