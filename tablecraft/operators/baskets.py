"""Market basket analysis: count item combinations in ordered groups of lines.

Combinations preserve line order, so (A, B) and (B, A) are distinct and (A, A) is valid.
Short baskets are collected into bounded arrays. Long baskets are never fully collected or
enumerated: ``halving`` computes their exact combination counts.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from tablecraft.functions.columns import ColumnOrName
from tablecraft.functions.numbers import integer_divide
from tablecraft.operators import halving
from tablecraft.operators.joins import broadcast_if_small, lookup_join, salted_join
from tablecraft.operators.ordering import top_n_rows
from tablecraft.operators.reshaping import union_by_name
from tablecraft.scratch import checkpoint

SHORT_BASKET_LINES = 256

# Up to this many combinations per collected line, counting them all is cheaper than pruning.
_CHEAP_COMBINATIONS_PER_LINE = 4

# Number of items with the highest upper bounds whose combinations set the pruning threshold.
_TRIAL_ITEMS = 16

_POSITIONS_PER_TEXT_CHUNK = 1 << 16

# Each line of a long basket carries the full listing, so limit the lines per salt bucket.
_LINES_PER_LISTING_COPY = 32


def item_columns(size: int) -> list[str]:
    """Return the item column names for a combination of ``size`` items."""
    return [f"item_{index}" for index in range(1, size + 1)]


def explode_next_item(df: DataFrame, output_col: str) -> DataFrame:
    """Explode ``items`` into ``output_col``, keeping only the subsequent elements in ``items``."""
    remaining_items = F.slice("items", col("_index") + 2, F.size("items"))
    exploded = df.select("*", posexplode("items").alias("_index", output_col))
    return exploded.withColumn("items", remaining_items).drop("_index")


def _unpack_items(counts: DataFrame, size: int) -> DataFrame:
    """Split the ``items`` array in the counts from ``halving`` into one column per item."""
    item_cols = [
        get("items", index).alias(name) for index, name in enumerate(item_columns(size))
    ]
    return counts.select("basket", *item_cols, "n")


def _collect_sorted(position_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(position_col, value_col)))


def _collect_baskets(lines: DataFrame, max_lines: int) -> DataFrame:
    """Collect each basket's first ``max_lines`` lines into ``items`` and ``positions`` arrays.

    Spark also applies window limits of up to 1,000 before the shuffle, so a very large basket
    does not cause skew.
    """
    # A window sorts once, which is faster here than aggregating and then sorting each array.
    window = Window.partitionBy("basket").orderBy("position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrays = {
        f"{name}s": collect_list(name).over(full_window)
        for name in ("item", "position")
    }
    return (
        lines.withColumn("number", row_number().over(window))
        .filter(col("number") <= max_lines)
        .withColumns(arrays)
        .filter(col("number") == 1)
        .select("basket", *arrays)
    )


def _explode_basket() -> Column:
    """Explode the arrays from ``_collect_baskets`` back into ``position`` and ``item`` rows."""
    return inline(arrays_zip("positions", "items")).alias("position", "item")


@dataclass(frozen=True)
class Baskets:
    """Basket lines (``basket``, ``position``, ``item``), split into short and long baskets.

    ``gathered`` also holds the short baskets with at least two lines as checkpointed arrays.
    """

    short: DataFrame
    gathered: DataFrame
    long: DataFrame | None
    gathered_by_length: Mapping[int, int]
    n_long_baskets: int

    @classmethod
    def from_lines(
        cls,
        df: DataFrame,
        basket_col: str,
        position_col: str,
        item_col: ColumnOrName,
        short_lines: int = SHORT_BASKET_LINES,
    ) -> "Baskets":
        """Build baskets from non-null lines with integer positions that are unique per basket.

        A single pass collects up to ``short_lines + 1`` lines per basket; the extra line marks a
        basket as long. The input is only read again if there are long baskets to fetch in full.
        """
        lines = df.select(basket_col, position_col, item_col).toDF(
            "basket", "position", "item"
        )
        length = F.size("items")
        prefixes = checkpoint(
            _collect_baskets(lines, short_lines + 1).filter(length > 1)
        )
        counts_by_length = dict(prefixes.groupBy(length).count().collect())
        n_long = counts_by_length.pop(short_lines + 1, 0)
        if n_long == 0:
            return cls(lines, prefixes, None, counts_by_length, n_long)

        long_ids = broadcast_if_small(
            prefixes.filter(length > short_lines).select("basket")
        )
        long_stats = (
            lookup_join(lines, long_ids, ["basket"], "left_semi")
            .groupBy("basket")
            .agg(
                count("*").alias("length"),
                F.min("position").alias("origin"),
                F.length(F.bin(F.max("position") - F.min("position"))).alias("depth"),
            )
        )
        long_stats = broadcast_if_small(checkpoint(long_stats))
        short, long = (
            lookup_join(lines, long_stats, ["basket"], how)
            for how in ("left_anti", "inner")
        )
        return cls(
            short,
            prefixes.filter(length <= short_lines),
            long,
            counts_by_length,
            n_long,
        )

    def short_arrays(self, min_lines: int) -> DataFrame:
        """Return ``items`` and ``positions`` per short basket with at least ``min_lines`` lines."""
        arrays = self.gathered if min_lines > 1 else self._regathered(self.short)
        return arrays.filter(F.size("items") >= min_lines)

    def listings(self, separator: str = ",") -> DataFrame:
        """Return ``basket``, ``listing`` and ``length`` for baskets with at least two lines.

        ``listing`` is the basket's items concatenated with ``separator``.
        """
        short = self.short_arrays(2).select(
            "basket",
            array_join("items", separator).alias("listing"),
            F.size("items").cast("bigint").alias("length"),
        )
        return (
            short
            if self.long is None
            else union_by_name([short, self._long_listings(separator)])
        )

    def lines_with_listing(self, separator: str = ",") -> DataFrame:
        """Return each line with its basket's ``listing``, excluding single-line baskets."""
        short = (
            self.short_arrays(2)
            .withColumn("listing", array_join("items", separator))
            .select("basket", _explode_basket(), "listing")
        )
        if self.long is None:
            return short
        lines = self.long.select("basket", "position", "item")
        listings = checkpoint(self._long_listings(separator))
        long = salted_join(lines, listings, ["basket"], _LINES_PER_LISTING_COPY)
        return union_by_name([short, long.select(short.columns)])

    def combination_total(self, size: int) -> float:
        """Return the total number of combinations of ``size`` items across all baskets."""
        total = self._short_combinations(size)
        if self.long is not None:
            n_permutations = math.prod(col("length") - float(i) for i in range(size))
            lengths = self.long.select("basket", "length").distinct()
            total += lengths.agg(F.sum(n_permutations)).first()[0] / math.factorial(
                size
            )
        return total

    def combination_counts(self, size: int) -> DataFrame:
        """Return the count ``n`` of each observed combination (``item_1``, ``item_2``, ...)."""
        item_cols = item_columns(size)
        return (
            self._occurrences(size, size).groupBy(item_cols).agg(F.sum("n").alias("n"))
        )

    def pair_counts_involving(self, predicate: Callable[[Column], Column]) -> DataFrame:
        """Count the pairs in which at least one item satisfies ``predicate``."""
        first, second = item_cols = item_columns(2)
        occurrences = replace(self, long=None)._occurrences(2, 2)
        occurrences = occurrences.filter(predicate(col(first)) | predicate(col(second)))
        if self.long is not None:
            long_counts = halving.count_pairs_involving(
                self.long, predicate(col("item"))
            )
            occurrences = union_by_name([occurrences, _unpack_items(long_counts, 2)])
        return occurrences.groupBy(item_cols).agg(F.sum("n").alias("n"))

    def frequent_combinations(self, size: int, min_count: float) -> DataFrame:
        """Return exact counts for the combinations that occur at least ``min_count`` times.

        Items whose upper bound is below ``min_count`` are pruned before counting.
        """
        candidates = self._count_bounds(size).filter(col("bound") >= min_count)
        return (
            self._only(candidates)
            .combination_counts(size)
            .filter(col("n") >= min_count)
        )

    def top_combinations(self, size: int, top_n: int) -> DataFrame:
        """Return the ``top_n`` most frequent combinations with ``rank``, breaking ties by item."""
        order_by = [desc("n"), *item_columns(size)]
        max_unpruned = _CHEAP_COMBINATIONS_PER_LINE * self._short_combinations(1)
        if self.long is None and self._short_combinations(size) <= max_unpruned:
            return top_n_rows(self.combination_counts(size), order_by, top_n)

        bounds = self._count_bounds(size)
        trial_baskets = self._only(
            bounds.orderBy(desc("bound"), "item").limit(_TRIAL_ITEMS)
        )
        top_rows = trial_baskets.combination_counts(size).orderBy(desc("n")).head(top_n)
        min_count = top_rows[-1]["n"] if len(top_rows) == top_n else 1
        candidates = self._only(bounds.filter(col("bound") >= min_count))
        if self.long is not None:
            # Each item left in a long basket is expensive, so tighter bounds justify extra passes.
            for subset_size in range(2, size):
                bounds = candidates._count_bounds(size, subset_size)
                candidates = self._only(bounds.filter(col("bound") >= min_count))
        return top_n_rows(candidates.combination_counts(size), order_by, top_n)

    def _short_combinations(self, size: int) -> int:
        return sum(
            math.comb(length, size) * n for length, n in self.gathered_by_length.items()
        )

    def _regathered(self, short_lines: DataFrame) -> DataFrame:
        return _collect_baskets(short_lines, max(self.gathered_by_length, default=1))

    def _only(self, items: DataFrame) -> "Baskets":
        """Filter the baskets to ``items``, preserving the combination counts among those items."""
        item_keys = broadcast_if_small(items.select("item"))
        short, exploded, long = (
            (
                None
                if lines is None
                else lookup_join(lines, item_keys, ["item"], "left_semi")
            )
            for lines in (
                self.short,
                self.gathered.select("basket", _explode_basket()),
                self.long,
            )
        )
        return replace(
            self, short=short, gathered=self._regathered(exploded), long=long
        )

    def _occurrences(self, size: int, min_lines: int) -> DataFrame:
        """Return partial combination counts ``n`` by basket, with ``repeats`` for short baskets."""
        item_cols = item_columns(size)
        length = F.size("items")
        item_counts = transform(
            array_distinct("items"),
            lambda item: length - F.size(array_remove("items", item)),
        )
        occurrences = self.short_arrays(min_lines).select(
            "basket",
            "items",
            least(array_max(item_counts), length - 1).alias("repeats"),
        )
        for name in item_cols:
            occurrences = explode_next_item(occurrences, name)
        occurrences = occurrences.select(
            "basket", *item_cols, lit(1).alias("n"), "repeats"
        )
        if self.long is None:
            return occurrences
        return union_by_name(
            [
                occurrences,
                _unpack_items(halving.count_combinations(self.long, size), size),
            ]
        )

    def _count_bounds(self, size: int, subset_size: int = 1) -> DataFrame:
        """Compute an upper ``bound`` per ``item`` on the count of any combination containing it.

        With ``subset_size`` lines of a combination fixed, each remaining slot has at most
        ``repeats`` choices: the basket's highest item frequency, capped at its length minus one.
        """
        counts = self._occurrences(subset_size, min_lines=size)
        if self.long is not None:
            item_counts = self.long.groupBy("basket", "length", "item").count()
            max_repeats = item_counts.groupBy("basket").agg(
                F.max(least("count", col("length") - 1)).alias("most")
            )
            counts = counts.join(
                broadcast_if_small(checkpoint(max_repeats)), "basket", "left"
            )
            counts = counts.withColumn("repeats", coalesce("repeats", "most"))
        item_cols = item_columns(subset_size)
        bound = F.sum(col("n") * F.pow("repeats", size - subset_size))
        return checkpoint(
            counts.groupBy(item_cols)
            .agg(bound.alias("reach"))
            .select(explode(array(*item_cols)).alias("item"), "reach")
            .groupBy("item")
            .agg(F.max("reach").alias("bound"))
        )

    def _long_listings(self, separator: str) -> DataFrame:
        """Build long basket listings in sorted chunks, so the final task only concatenates them."""
        chunks = self.long.groupBy(
            "basket",
            "length",
            integer_divide("position", _POSITIONS_PER_TEXT_CHUNK).alias("chunk"),
        ).agg(
            array_join(_collect_sorted("position", "item")["item"], separator).alias(
                "text"
            )
        )
        return chunks.groupBy("basket", "length").agg(
            array_join(_collect_sorted("chunk", "text")["text"], separator).alias(
                "listing"
            )
        )
