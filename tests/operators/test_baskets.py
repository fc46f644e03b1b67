"""Test combination and itemset counts against brute-force results for short and long baskets."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tablecraft.operators.baskets import Baskets
from tablecraft.operators.itemsets import ItemSets
from tests.support import assert_same_rows, collect_rows

SHORT_LINES = 6


@pytest.fixture(scope="module")
def contents() -> list[list[str]]:
    rng = random.Random(3)
    items = ["", "a,b", "É", *(f"item {i}" for i in range(45))]
    weights = [1 / rank for rank in range(1, len(items) + 1)]
    lengths = [rng.randint(1, SHORT_LINES) for _ in range(120)] + [7, 8, 9, 20, 33, 60]
    return [rng.choices(items, weights, k=length) for length in lengths]


@pytest.fixture(scope="module")
def baskets(spark, contents) -> Baskets:
    rng = random.Random(4)
    rows = [
        (basket_id, position, item)
        for basket_id, items in enumerate(contents)
        for position, item in zip(
            sorted(rng.sample(range(-(10**5), 10**5), len(items))), items, strict=True
        )
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "basket int, position bigint, item string"
    )
    return Baskets.from_lines(df, "basket", "position", "item", SHORT_LINES)


def count_itemsets(contents, size: int) -> Counter:
    return Counter(
        itertools.chain.from_iterable(
            itertools.combinations(items, size) for items in contents
        )
    )


def test_listings_preserve_line_order_and_duplicates(baskets, contents):
    multi_line_baskets = {
        key: items for key, items in enumerate(contents) if len(items) > 1
    }
    assert_same_rows(
        baskets.listings(),
        [
            (key, ",".join(items), len(items))
            for key, items in multi_line_baskets.items()
        ],
    )
    assert_same_rows(
        baskets.lines_with_listing().drop("position"),
        [
            (key, item, ",".join(items))
            for key, items in multi_line_baskets.items()
            for item in items
        ],
    )


@pytest.mark.parametrize("size", [2, 3])
def test_combination_counts_match_brute_force(baskets, contents, size):
    counts = count_itemsets(contents, size)
    assert baskets.combination_total(size) == counts.total()
    assert_same_rows(
        baskets.combination_counts(size), [(*items, n) for items, n in counts.items()]
    )


@pytest.mark.parametrize("size", [2, 3])
def test_item_pruning_preserves_top_combinations(baskets, contents, size):
    ranked = sorted(
        count_itemsets(contents, size).items(), key=lambda entry: (-entry[1], entry[0])
    )
    expected = [
        (*items, n, rank) for rank, (items, n) in enumerate(ranked[:10], start=1)
    ]
    assert collect_rows(baskets.top_combinations(size, 10)) == expected


def test_pairs_involving_target_items_are_counted_once(baskets, contents):
    target_items = {"", "item 3"}
    pair_counts = count_itemsets(contents, 2)
    expected = [
        (*items, n)
        for items, n in pair_counts.items()
        if target_items.intersection(items)
    ]
    assert_same_rows(
        baskets.pair_counts_involving(lambda item: item.isin(target_items)), expected
    )


def test_frequent_combinations_match_brute_force(baskets, contents):
    expected = [
        (*items, n) for items, n in count_itemsets(contents, 2).items() if n >= 25
    ]
    assert_same_rows(baskets.frequent_combinations(2, 25), expected)


def test_baskets_near_short_lines_threshold_keep_all_lines(spark):
    rows = [
        (length, line, str(line)) for length in range(1, 7) for line in range(length)
    ]
    lines = spark.createDataFrame(rows, "basket int, position bigint, item string")
    baskets = Baskets.from_lines(lines, "basket", "position", "item", short_lines=3)
    assert (baskets.gathered_by_length, baskets.n_long_baskets) == ({2: 1, 3: 1}, 3)
    assert_same_rows(baskets.listings(""), [(n, "012345"[:n], n) for n in range(2, 7)])


def test_short_baskets_are_read_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = (
        spark.range(600)
        .mapInArrow(count_rows, "id long")
        .withColumn("basket", col("id") % 20)
    )
    baskets = Baskets.from_lines(lines, "basket", "id", col("id") % 2)
    assert collect_rows(baskets.top_combinations(3, 1)) == [
        (0, 0, 0, 10 * math.comb(30, 3), 1)
    ]
    assert rows_read.value == 600


def test_combination_counts_scale_to_trillions_of_triples(spark):
    lines = spark.range(30_000).select(
        lit(1).alias("basket"), "id", (col("id") >= 20_000).alias("late")
    )
    counts = Baskets.from_lines(lines, "basket", "id", "late").combination_counts(3)
    expected = [
        (
            *[False] * (3 - n_late),
            *[True] * n_late,
            math.comb(20_000, 3 - n_late) * math.comb(10_000, n_late),
        )
        for n_late in range(4)
    ]
    assert_same_rows(counts, expected)


@pytest.mark.parametrize(("min_count", "max_size"), [(1, 2), (4, None), (9, None)])
def test_frequent_itemsets_match_brute_force_across_support_thresholds(
    baskets, contents, min_count, max_size
):
    basket_sets = [set(items) for items in contents]
    all_items = sorted(set().union(*basket_sets))
    expected, level = [], [[item] for item in all_items]
    while level and len(level[0]) != max_size:
        candidates = [
            [*items, item] for items in level for item in all_items if item > items[-1]
        ]
        supports = [
            (items, sum(basket.issuperset(items) for basket in basket_sets))
            for items in candidates
        ]
        expected += [(items, n) for items, n in supports if n >= min_count]
        level = [items for items, n in supports if n >= min_count]

    item_sets = ItemSets.of(baskets)
    assert item_sets.count(min_items=2) == sum(
        len(basket) > 1 for basket in basket_sets
    )
    assert_same_rows(item_sets.frequent(min_count, max_size), expected)
