import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from tablecraft.operators.ordering import (
    exact_quantiles,
    rank_by,
    sort_rows,
    top_n_rows,
    with_positions,
)
from tablecraft.operators.reshaping import explode_range
from tests.support import assert_same_rows, largest_partition_share, collect_rows


def test_sort_distributes_ties_across_partitions(spark):
    mostly_null = when(col("id") % 10 == 0, col("id")).alias("x")
    sorted_df = sort_rows(
        spark.range(8000, numPartitions=8).select(mostly_null), desc("x")
    )
    assert [row["x"] for row in sorted_df.collect()] == [*range(7990, -1, -10)] + [
        None
    ] * 7200
    assert largest_partition_share(sorted_df) < 0.3


def test_positions_continue_across_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [(rng.choice(groups), key, rng.randint(0, 5)) for key in range(600)]
    df = spark.createDataFrame(rows, "group string, key int, size bigint")

    expected = []
    for group, key, size in rows:
        group_rows = [
            (other_key, weight) for name, other_key, weight in rows if name == group
        ]
        preceding = [weight for other_key, weight in group_rows if other_key > key]
        total = sum(weight for _, weight in group_rows)
        expected.append(
            (group, key, size, len(preceding), len(group_rows), sum(preceding), total)
        )
    assert_same_rows(
        with_positions(df, [desc("key")], by=["group"], weight="size"), expected
    )


def test_row_numbering_distributes_large_group_across_partitions(spark):
    numbered_df = with_positions(spark.range(20_000), ["id"])
    assert numbered_df.filter("id <> rows_before OR rows_total <> 20000").isEmpty()
    assert largest_partition_share(numbered_df.filter("rows_before >= 0")) < 0.6


def test_ties_share_a_rank_and_null_ranks_last(spark):
    df = spark.createDataFrame(
        [(value,) for value in (3.0, None, 0.0, 7.0, -0.0, 7.0, None)], "x double"
    )
    expected = [(7.0, 1), (7.0, 1), (3.0, 3), (0.0, 4), (0.0, 4), (None, 6), (None, 6)]
    assert collect_rows(rank_by(df, "x")) == expected


def test_top_n_rows_are_numbered_in_order(spark):
    assert collect_rows(top_n_rows(spark.range(100), [desc("id")], 2)) == [
        (99, 1),
        (98, 2),
    ]


@pytest.mark.parametrize("copies", [None, "copies"])
def test_exact_quantiles_match_numpy(spark, copies):
    rng = random.Random(2)
    rows = [
        ("hot", rng.choice([0.0, rng.gauss(0, 9)]), rng.randint(1, 4))
        for _ in range(500)
    ]
    rows += [
        ("single", 5.0, 1),
        ("pair", 1.0, 1),
        ("pair", 2.0, 3),
        ("pair", None, 1),
        ("none", None, 1),
    ]
    df = spark.createDataFrame(rows, "group string, x double, copies int")
    probabilities = {"least": 0, "low": 0.025, "median": 0.5, "most": 1}

    expected = []
    for group in ("hot", "single", "pair"):
        counts = [
            (x, n if copies else 1)
            for name, x, n in rows
            if name == group and x is not None
        ]
        values = np.repeat(*zip(*counts, strict=True))
        expected.append(
            (
                group,
                len(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
        )
    assert_same_rows(
        exact_quantiles(df, "x", probabilities, ["group"], copies), expected
    )


def test_explode_range_distributes_long_range_across_partitions(spark):
    df = spark.createDataFrame([(3, 3), (10, 1009)], "low bigint, high bigint")
    exploded_df = explode_range(df, col("low"), col("high"), "number", chunk=64)
    assert_same_rows(
        exploded_df.select("number"), [(n,) for n in [3, *range(10, 1010)]]
    )
    assert largest_partition_share(exploded_df) < 0.5
