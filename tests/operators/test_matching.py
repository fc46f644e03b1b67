"""Test fuzzy string matching and connected components against brute-force results."""

import itertools
import random

import pytest
from pyspark.sql.functions import collect_list, levenshtein, sort_array

from tablecraft.operators.components import connected_components
from tablecraft.operators.similarity import find_similar_pairs
from tests.support import assert_same_rows


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for row, char_a in enumerate(a, start=1):
        current = [row]
        for column, char_b in enumerate(b):
            current.append(
                min(
                    previous[column] + (char_a != char_b),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def misspell(rng: random.Random, text: str) -> str:
    """Simulate typos with up to three random insertions, deletions or substitutions."""
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "A", "É", "🏠"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_distance", "small_block_rows"), [(0, 1), (1, 1), (2, 1), (3, 1), (2, 1000)]
)
def test_similar_pairs_match_brute_force(spark, max_distance, small_block_rows):
    rng = random.Random(5)
    originals = ["", "AB", "1OAK", "AAAAAAAA", "1760LISUYETHRD,WITERV", "XY" * 40]
    rows = [
        (
            rng.choice(["p", "q", None]),
            row_id,
            misspell(rng, rng.choice(originals)),
        )
        for row_id in range(240)
    ]
    pairs = [
        (a[0], a[1], b[1], edit_distance(a[2], b[2]))
        for a, b in itertools.combinations(rows, 2)
        if a[0] is not None
        and a[0] == b[0]
        and abs(len(a[2]) - len(b[2])) <= max_distance
    ]
    df = spark.createDataFrame(
        [*rows, ("p", 999, None)], "block string, id int, text string"
    )
    actual = find_similar_pairs(
        df, ["block"], "id", "text", max_distance, small_block_rows
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[3] <= max_distance])


def test_similar_pairs_match_brute_force_with_long_common_suffix(spark):
    codes = [f"{code:06x}" for code in random.Random(14).sample(range(16**6), 2100)]
    rows = [
        (1, row_id, f"{code}LONGSTREET,BIGCITY") for row_id, code in enumerate(codes)
    ]
    df = spark.createDataFrame(rows, "block int, id int, text string")
    all_pairs = df.join(df.toDF("block", "other_id", "other_text"), "block").filter(
        "id < other_id"
    )
    distances = all_pairs.withColumn("distance", levenshtein("text", "other_text"))
    expected = distances.filter("distance <= 2").drop("text", "other_text")
    assert_same_rows(find_similar_pairs(df, ["block"], "id", "text", 2), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(6).sample(range(100), 100)
    edges = [*itertools.pairwise(chain), *((100, leaf) for leaf in range(101, 200))]
    edges += [(200, 201), (201, 200), (201, 202), (202, 200), (300, 300)]
    labels = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members = (
        labels.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        members, [(list(range(100)),), (list(range(100, 200)),), ([200, 201, 202],)]
    )
