import random

import numpy as np
import pandas as pd
import pytest

from tablecraft.operators.categories import encode_categories
from tablecraft.operators.correlation import (
    matrix_to_pairs,
    correlation_pairs,
    variance_explained,
)
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    executed_plan,
    settings,
)


def test_correlations_exclude_missing_values_pairwise(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(200):
        x = rng.gauss(0, 1)
        row = [x, 1e5 - 3 * x + rng.gauss(0, 1), rng.random()]
        rows.append([rng.choice([value] * 4 + [None, float("nan")]) for value in row])
    pandas_df = pd.DataFrame(rows, columns=["x", "y", "z"])
    expected = [
        (a, b, len(pandas_df[[a, b]].dropna()), float(r))
        for (a, b), r in pandas_df.corr().unstack().items()
    ]
    assert_same_rows(
        correlation_pairs(spark.createDataFrame(rows, "x double, y double, z double")),
        expected,
    )


def test_undefined_correlations_are_null(spark):
    rows = [(float(i), 0.1, None, "text") for i in range(97)]
    df = spark.createDataFrame(
        rows, "x double, constant double, absent double, note string"
    )
    pairs = correlation_pairs(df.repartition(7))
    assert pairs.count() == 9
    assert_same_rows(pairs.dropna(), [("x", "x", 97, 1.0)])


def test_explained_variance_adjusts_for_cardinality(spark):
    rows = [
        (1, 2, "a", "p"),
        (3, 6, "a", "q"),
        (5, 10, "b", "r"),
        (7, 14, "b", "s"),
        (None, 0, "c", "t"),
    ]
    df = spark.createDataFrame(rows, "target int, twice int, half string, own string")
    assert_same_rows(
        variance_explained(df, "target", ["twice"], ["half", "own"]),
        [("twice", 4, 2, 1.0, 1.0), ("half", 4, 2, 0.8, 0.7), ("own", 4, 4, 1.0, None)],
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [("-1", False), ("1m", True)])
def test_category_codes_follow_code_point_order_with_or_without_broadcast(
    spark, limit, broadcasts
):
    values = sorted(
        ["", " a", "10", "9", "B", "a", "é", "ｚ", "🎬", *(f"v{i}" for i in range(300))]
    )
    rows = [(value, "same", code) for code, value in enumerate(values)] + [
        (None, None, -1)
    ]
    df = spark.createDataFrame(rows[::-1] * 2, "name string, kind string, expected int")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        encoded = encode_categories(df)
        assert ("Broadcast" in executed_plan(encoded)) == broadcasts
    assert_same_rows(encoded, [(code, min(code, 0), code) for *_, code in rows] * 2)


def test_columns_reuse_broadcast_but_are_encoded_independently(spark):
    df = spark.createDataFrame([("b", "b", "1:b"), ("c", "a", None)], ["x", "y", "z"])
    encoded = encode_categories(df)
    assert executed_plan(encoded).count("ReusedExchange") == 2
    assert_same_rows(encoded, [(0, 1, 0), (1, 0, -1)])


def test_matrix_to_pairs_unpivots_all_cells(spark):
    matrix = spark.createDataFrame(
        [("a", 1.0, None), ("b", 0.5, 1.0)], ["feature", "a", "b"]
    )
    expected = [("a", "a", 1.0), ("a", "b", None), ("b", "a", 0.5), ("b", "b", 1.0)]
    assert [tuple(row) for row in matrix_to_pairs(matrix).collect()] == expected


def test_correlation_is_numerically_stable_across_batches_and_partitions(spark):
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "id + 1e12 AS x", "id % 40000 AS y"
    )
    actual = correlation_pairs(df).where("feature_a < feature_b").first()
    ids = np.arange(90_000)
    assert (actual.n, actual["corr"]) == (
        90_000,
        pytest.approx(np.corrcoef(ids, ids % 40_000)[0, 1]),
    )
