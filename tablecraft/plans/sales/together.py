"""Market basket analysis of products bought in the same order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, size

from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import safe_divide
from tablecraft.operators.baskets import Baskets
from tablecraft.operators.itemsets import ItemSets
from tablecraft.operators.joins import broadcast_if_small
from tablecraft.scratch import checkpoint

TOP_COMBINATIONS = 10

# Minimum share of all pair occurrences for a pair to count as frequent.
FREQUENT_PAIR_SHARE = 0.0005

# Minimum itemset support: an absolute order count, and 1 in N of the multi-product orders.
MIN_SHARED_ORDERS = 5
MIN_SUPPORT_DIVISOR = 5000


def build_order_baskets(lines: DataFrame) -> Baskets:
    """Build one basket per order, in file order, skipping lines with a null order ID or product."""
    valid_df = lines.filter(all_present("order_id", "product"))
    return Baskets.from_lines(valid_df, "order_id", "line_pos", "product")


def product_lists(baskets: Baskets) -> DataFrame:
    """Return a comma-separated product list for each order with two or more lines."""
    return baskets.listings().toDF("order_id", "products", "n_lines")


def lines_with_product_list(baskets: Baskets) -> DataFrame:
    """Return the lines of multi-line orders, each with its order's full product list."""
    lines = baskets.lines_with_listing().select("position", "basket", "item", "listing")
    return lines.toDF("line_pos", "order_id", "product", "products")


def find_frequent_pairs(
    baskets: Baskets, min_share: float = FREQUENT_PAIR_SHARE
) -> DataFrame:
    """Find pairs with at least ``min_share`` of all pair occurrences, without counting every pair.

    At most ``2 / min_share`` products can appear in a frequent pair, regardless of catalog size.
    Only pairs of these candidates are counted, so memory is bounded and ``n_estimate`` is exact.
    """
    min_count = min_share * baskets.combination_total(2)
    return baskets.frequent_combinations(2, min_count).withColumnRenamed(
        "n", "n_estimate"
    )


def compute_pair_affinity(
    baskets: Baskets, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least ``min_orders`` orders.

    A lift above 1 means the products co-occur more often than expected under independence.
    """
    itemsets = ItemSets.of(baskets)
    total_orders = lit(itemsets.count())
    item_counts_df = broadcast_if_small(checkpoint(itemsets.item_counts()))
    pairs_df = itemsets.frequent(min_orders, max_size=2).select(
        get("items", 0).alias("item_1"),
        get("items", 1).alias("item_2"),
        col("n").alias("n_orders"),
    )
    return (
        pairs_df.join(item_counts_df.toDF("item_1", "n_1"), "item_1")
        .join(item_counts_df.toDF("item_2", "n_2"), "item_2")
        .select(
            *pairs_df.columns,
            safe_divide("n_orders", total_orders).alias("support"),
            safe_divide("n_orders", "n_1").alias("confidence_1"),
            safe_divide("n_orders", "n_2").alias("confidence_2"),
            (safe_divide("n_orders", "n_1") * safe_divide(total_orders, "n_2")).alias(
                "lift"
            ),
        )
    )


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int | None = None
) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least ``min_orders`` orders.

    The default minimum support scales with the number of multi-product orders.
    """
    itemsets = ItemSets.of(baskets, min_lines=2)
    if min_orders is None:
        scaled_min_orders = math.ceil(itemsets.count(min_items=2) / MIN_SUPPORT_DIVISOR)
        min_orders = max(scaled_min_orders, MIN_SHARED_ORDERS)
    return itemsets.frequent(min_orders).select(
        col("items").alias("products"),
        size("items").alias("n_products"),
        col("n").alias("n_orders"),
    )
