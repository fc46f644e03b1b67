"""Frequent itemset mining that ignores line order and duplicate lines within a basket."""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    sort_array,
    zeroifnull,
)

from tablecraft.operators.baskets import Baskets, item_columns, explode_next_item
from tablecraft.operators.joins import broadcast_if_small, lookup_join, salted_join
from tablecraft.operators.ordering import top_n_rows
from tablecraft.operators.reshaping import union_by_name
from tablecraft.scratch import checkpoint

# Maximum number of baskets counted by bitmask lookup instead of expansion (one bigint bit each).
_MAX_PROBED_BASKETS = 63


@dataclass(frozen=True)
class ItemSets:
    """Baskets with deduplicated items: short ones as sorted arrays, long ones as a row per item."""

    short: DataFrame
    long: DataFrame | None
    n_long_baskets: int

    @classmethod
    def of(cls, baskets: Baskets, min_lines: int = 1) -> "ItemSets":
        """Build itemsets from the baskets that have at least ``min_lines`` lines."""
        distinct_items = sort_array(array_distinct("items")).alias("items")
        short = checkpoint(baskets.short_arrays(min_lines).select(distinct_items))
        long = None
        if baskets.long is not None:
            long = checkpoint(baskets.long.select("basket", "item").distinct())
        return cls(short, long, baskets.n_long_baskets)

    def count(self, min_items: int = 1) -> int:
        """Count the baskets with at least ``min_items`` distinct items."""
        basket_sizes = self.short.select(F.size("items").alias("count"))
        if self.long is not None:
            basket_sizes = union_by_name(
                [basket_sizes, self.long.groupBy("basket").count()]
            )
        return basket_sizes.filter(col("count") >= min_items).count()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number ``n`` of baskets that contain it."""
        basket_items = self.short.select(explode("items").alias("item"))
        if self.long is not None:
            basket_items = union_by_name([basket_items, self.long])
        return basket_items.groupBy("item").agg(F.count("*").alias("n"))

    def frequent(self, min_count: int, max_size: int | None = None) -> DataFrame:
        """Return the sorted itemsets ``items`` of size two or more with support ``n >= min_count``.

        Itemsets are extended one item at a time, and infrequent ones are pruned at each level.
        The largest baskets are excluded from expansion. Fewer than ``min_count`` are excluded, so
        every frequent itemset is still generated from another basket, and their contribution to
        its support is then added by a bitmask lookup.
        """
        n_probed = min(self.n_long_baskets, min_count - 1, _MAX_PROBED_BASKETS)
        bitmasks, long_items = self._set_aside(n_probed, min_count)
        short_sets = explode_next_item(self.short, "item_1")
        long_sets = (
            None
            if long_items is None
            else long_items.withColumnRenamed("item", "item_1")
        )

        levels = []
        for size in itertools.count(2):
            item_cols = item_columns(size)
            occurrences = short_sets = explode_next_item(short_sets, item_cols[-1])
            if long_items is not None:
                long_sets = _extend_itemsets(long_sets, long_items, item_cols)
                occurrences = union_by_name([short_sets, long_sets])

            counts = occurrences.groupBy(item_cols).agg(F.count("*").alias("n"))
            if n_probed:
                candidates = counts.filter(col("n") >= min_count - n_probed)
                counts = _add_probed_counts(candidates, bitmasks, item_cols)
            level = checkpoint(counts.filter(col("n") >= min_count))
            levels.append(level.select(array(*item_cols).alias("items"), "n"))

            # A larger frequent itemset would need size + 1 frequent subsets at this level.
            if size == max_size or level.count() <= size:
                return union_by_name(levels)
            frequent_sets = broadcast_if_small(level)
            short_sets = checkpoint(
                short_sets.filter(F.size("items") > 0).join(
                    frequent_sets, item_cols, "left_semi"
                )
            )
            if long_items is not None:
                long_sets = checkpoint(
                    long_sets.join(frequent_sets, item_cols, "left_semi")
                )

    def _set_aside(
        self, n_probed: int, min_count: int
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Split the long baskets into the ``n_probed`` largest and the rest, keeping frequent items.

        Returns a ``holders`` bitmask per ``item`` for the largest baskets, and the rows of the rest.
        """
        if self.long is None:
            return None, None
        frequent_items = self.item_counts().filter(col("n") >= min_count)
        long_items = checkpoint(
            lookup_join(self.long, frequent_items, ["item"], "left_semi")
        )
        basket_sizes = long_items.groupBy("basket").count()
        largest = broadcast(
            top_n_rows(basket_sizes, [desc("count"), "basket"], n_probed)
        )

        bit = call_function("shiftleft", lit(1).cast("bigint"), col("rank") - 1)
        masks = (
            long_items.join(largest, "basket")
            .groupBy("item")
            .agg(bit_or(bit).alias("holders"))
        )
        bitmasks = broadcast_if_small(checkpoint(masks))
        if n_probed == self.n_long_baskets:
            return bitmasks, None
        return bitmasks, checkpoint(long_items.join(largest, "basket", "left_anti"))


def _extend_itemsets(
    itemsets: DataFrame, long_items: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Extend each long-basket itemset with every item of the same basket that sorts after it."""
    extended = salted_join(
        itemsets, long_items.withColumnRenamed("item", item_cols[-1]), ["basket"]
    )
    return extended.filter(col(item_cols[-1]) > col(item_cols[-2]))


def _add_probed_counts(
    counts: DataFrame, bitmasks: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Add to each itemset's count the number of probed baskets that contain all of its items."""
    counts = counts.withColumn("common", lit(-1).cast("bigint"))
    for item_col in item_cols:
        counts = (
            counts.join(bitmasks.withColumnRenamed("item", item_col), item_col, "left")
            .withColumn("common", col("common").bitwiseAND(zeroifnull("holders")))
            .drop("holders")
        )
    return counts.select(*item_cols, (col("n") + bit_count("common")).alias("n"))
