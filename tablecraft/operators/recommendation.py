"""Recommendations from preference groups: a multinomial mixture fitted by expectation maximisation.

Items purchased by the same buyers get high probabilities in the same group, and each buyer is
recommended the top items of their most likely group. The model is a table with one row per item,
so training uses every purchase. Each iteration is linear in the number of purchases, since no item
pairs are generated, and only one total per group is collected to the driver.

Short purchase histories are aggregated once and hashed into shards of bounded size. In each
iteration, a shard receives the model row for each of its items and returns one partial aggregate
for each, so per-group values are shuffled per item and shard rather than per purchase. Long
histories stay as one row per purchase, which joins distribute across tasks.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tablecraft.functions.numbers import integer_divide
from tablecraft.operators.joins import broadcast_if_small, lookup_join, with_join_hint
from tablecraft.operators.ordering import with_positions
from tablecraft.operators.reshaping import union_by_name
from tablecraft.scratch import checkpoint

NUM_PREFERENCE_GROUPS = 12
TRAINING_ITERATIONS = 6

# Pseudo-count per group, distributed by overall popularity so that no item has zero probability.
_PRIOR_PURCHASES = 200.0

# Values are rounded to a multiple of this step before summing. The sums are then exact in any
# order, so the recommendations do not depend on how the purchases are partitioned.
_QUANTISATION_STEP = 2.0**-12

# Maximum number of items in a short history, which is stored as one array. Spark pushes a per-key
# limit below the shuffle only if it is under 1,000.
_SHORT_HISTORY = 960

_PURCHASES_PER_SHARD = 500_000

# Long histories are aggregated in blocks of this many ranking positions, never all at once.
_POSITIONS_PER_BLOCK = 1024

_FIELD_BYTES = 16


@dataclass(frozen=True)
class TasteModel:
    """Purchase weights per ``item_no``, one column per group, with group totals in ``sizes``."""

    purchases: DataFrame
    sizes: dict[str, float]
    n_items: int

    @classmethod
    def of(cls, purchases: DataFrame) -> "TasteModel":
        """Checkpoint a table of ``item_no`` and one column per group, and compute group totals."""
        df = checkpoint(purchases)
        groups = purchases.drop("item_no").columns
        n_items, *sizes = df.agg(F.count("*"), *map(F.sum, groups)).first()
        return cls(
            df, {g: size or 1.0 for g, size in zip(groups, sizes, strict=True)}, n_items
        )

    def with_logs(self, items: DataFrame) -> DataFrame:
        """Add one column per group with the log probability of each row's ``item_no``."""
        log_probs = [
            _quantise(log(col(g) / size)).alias(g) for g, size in self.sizes.items()
        ]
        lookup = self.purchases.select("item_no", *log_probs)
        lookup = with_join_hint(
            lookup, self.n_items * len(lookup.columns) * _FIELD_BYTES
        )
        return items.join(lookup, "item_no")

    def evidence(self, buyer_items: DataFrame) -> DataFrame:
        """Return each ``buyer`` with ``n_bought`` and the log odds of belonging to each group."""
        log_odds = [
            (F.sum(g) + math.log(size)).alias(g) for g, size in self.sizes.items()
        ]
        histories = self.with_logs(buyer_items).groupBy("buyer")
        return histories.agg(F.count("*").alias("n_bought"), *log_odds)

    def rankings(self) -> DataFrame:
        """Rank each ``item_no`` per ``group`` by probability (``score``), with ``place`` from 0."""
        scores = array(*(col(g) / size for g, size in self.sizes.items()))
        scored = self.purchases.select(
            "item_no", posexplode(scores).alias("group", "score")
        )
        ranked = with_positions(scored, [desc("score"), "item_no"], by=["group"])
        return ranked.select(*scored.columns, col("rows_before").alias("place"))


@dataclass(frozen=True)
class Purchases:
    """Purchase histories, with the ``catalogue`` items indexed by descending popularity.

    A history is either one row of ``short`` (``shard``, ``buyer``, ``items``) or a row per item of
    ``long`` (``buyer``, ``item_no``). ``shard_items`` lists each ``item_no`` of a ``shard`` once.
    """

    catalogue: DataFrame
    short: DataFrame
    long: DataFrame
    shard_items: DataFrame

    @classmethod
    def of(cls, pairs: DataFrame) -> "Purchases":
        """Build histories from materialised, distinct, non-null ``buyer`` and ``item`` pairs."""
        buyers_per_item = pairs.groupBy("item").count()
        catalogue = checkpoint(
            with_positions(
                buyers_per_item, [desc("count"), "item"], weight="count"
            ).select(
                "item",
                col("rows_before").alias("item_no"),
                (col("count") / col("weight_total")).alias("share"),
            )
        )
        catalogue = broadcast_if_small(catalogue)
        buyer_items = pairs.join(catalogue, "item").select("buyer", "item_no")

        # Keep one item beyond the limit to detect long histories, which are then re-read in full.
        row_number = F.row_number().over(Window.partitionBy("buyer").orderBy("item_no"))
        histories = checkpoint(
            buyer_items.withColumn("number", row_number)
            .filter(col("number") <= _SHORT_HISTORY + 1)
            .groupBy("buyer")
            .agg(collect_list("item_no").alias("items"))
        )
        is_short = F.size("items") <= _SHORT_HISTORY
        heavy_buyers = broadcast_if_small(
            checkpoint(histories.filter(~is_short).select("buyer"))
        )
        long = (
            pairs.join(heavy_buyers, "buyer")
            .join(catalogue, "item")
            .select(buyer_items.columns)
        )

        short = histories.filter(is_short)
        n_shards = (
            short.agg(F.sum(F.size("items"))).first()[0] or 0
        ) // _PURCHASES_PER_SHARD + 1
        short = short.select(pmod(xxhash64("buyer"), n_shards).alias("shard"), "*")
        shard_items = short.select(
            "shard", explode("items").alias("item_no")
        ).distinct()
        return cls(catalogue, short, checkpoint(long), checkpoint(shard_items))

    def most_popular(self) -> TasteModel:
        """Build a single-group baseline model that recommends the items with the most buyers."""
        return TasteModel.of(self.catalogue.select("item_no", "share"))

    def fit(
        self,
        seed: int,
        groups: int = NUM_PREFERENCE_GROUPS,
        passes: int = TRAINING_ITERATIONS,
    ) -> TasteModel:
        """Fit the mixture, initialising each group with randomly perturbed item popularities."""
        group_cols = [f"group_{i}" for i in range(groups)]
        prior = _PRIOR_PURCHASES * col("share")

        def init_weight(group: str) -> Column:
            uniform = (
                pmod(xxhash64(lit(f"{seed} {group}"), "item"), 2**30) + 0.5
            ) / 2**30
            return _quantise(-prior * log(uniform)).alias(group)

        odds = {g: exp(col(g) - greatest(*group_cols)) for g in group_cols}
        total_odds = sum(map(col, group_cols))
        memberships = [_quantise(col(g) / total_odds).alias(g) for g in group_cols]
        smoothed = [_quantise(col(g) + prior).alias(g) for g in group_cols]
        counts_schema = ", ".join(
            ["item_no bigint", *(f"{g} double" for g in group_cols)]
        )

        model = TasteModel.of(
            self.catalogue.select("item_no", *map(init_weight, group_cols))
        )
        for _ in range(passes if model.n_items else 0):
            short_counts = self._per_shard(
                _sum_item_memberships, ["items"], model, counts_schema
            )
            buyers = (
                model.evidence(self.long)
                .withColumns(odds)
                .select("buyer", *memberships)
            )
            long_counts = lookup_join(self.long, buyers, ["buyer"], "inner").drop(
                "buyer"
            )
            expected_counts = (
                union_by_name([short_counts, long_counts])
                .groupBy("item_no")
                .agg(*(F.sum(g).alias(g) for g in group_cols))
            )
            model = TasteModel.of(
                expected_counts.join(self.catalogue, "item_no").select(
                    "item_no", *smoothed
                )
            )
        return model

    def offers(self, model: TasteModel, count: int) -> DataFrame:
        """Recommend the top ``count`` items that each buyer has not yet purchased.

        Returns ``buyer``, ``rank``, ``item`` and ``score``.
        """
        rankings = checkpoint(model.rankings())
        short_offers = self._offers_to_short(model, rankings, count)
        long_offers = self._offers_to_long(model, broadcast_if_small(rankings), count)
        return union_by_name([short_offers, long_offers])

    def _offers_to_short(
        self, model: TasteModel, rankings: DataFrame, count: int
    ) -> DataFrame:
        buyers = self.short.withColumn("group", lit(0))
        if len(model.sizes) > 1:
            assignments = self._per_shard(
                _assign_group, ["buyer", "items"], model, buyers.schema
            )
            buyers = checkpoint(assignments)

        # Short histories never need items ranked beyond this cutoff, whatever the catalogue size.
        candidates = rankings.filter(col("place") < _SHORT_HISTORY + count)
        ranked_items = sort_array(collect_list(struct("place", "item_no")))["item_no"]
        top_items = candidates.groupBy("group").agg(ranked_items.alias("favourites"))
        unpurchased = array_except(
            F.slice("favourites", 1, F.size("items") + count), "items"
        )
        recommended = posexplode(F.slice(unpurchased, 1, count)).alias(
            "number", "item_no"
        )
        return (
            buyers.join(broadcast(top_items), "group")
            .select("buyer", "group", recommended)
            .join(
                broadcast(candidates.join(self.catalogue, "item_no")),
                ["group", "item_no"],
            )
            .select("buyer", (col("number") + 1).alias("rank"), "item", "score")
        )

    def _offers_to_long(
        self, model: TasteModel, rankings: DataFrame, count: int
    ) -> DataFrame:
        log_odds = array(*model.sizes)
        group = (
            (array_position(log_odds, array_max(log_odds)) - 1)
            .cast("int")
            .alias("group")
        )
        buyers = checkpoint(
            model.evidence(self.long).select("buyer", group, "n_bought")
        )

        # The first n_bought + count positions contain at least count unpurchased items.
        last_position = least(col("n_bought") + count, lit(model.n_items)) - 1
        last_block = integer_divide(last_position, _POSITIONS_PER_BLOCK)
        block = explode(sequence(lit(0), last_block)).alias("block")
        block_keys = buyers.select("buyer", "group", block)
        purchased = (
            lookup_join(self.long, buyers, ["buyer"], "inner")
            .join(rankings, ["group", "item_no"])
            .withColumn("block", integer_divide("place", _POSITIONS_PER_BLOCK))
            .filter(col("block") <= last_block)
        )
        positions = collect_list("place").alias("taken")
        blocks = (
            union_by_name([block_keys, purchased])
            .groupBy(block_keys.columns)
            .agg(positions)
        )

        start = col("block") * _POSITIONS_PER_BLOCK
        depth = least(
            F.size("taken") + count, lit(_POSITIONS_PER_BLOCK), model.n_items - start
        )
        window = Window.partitionBy("buyer").orderBy("block")
        preceding_blocks = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            blocks.withColumn(
                "free", array_except(sequence(start, start + depth - 1), "taken")
            )
            .withColumn(
                "offered", zeroifnull(F.sum(F.size("free")).over(preceding_blocks))
            )
            .select(
                "buyer", "group", "offered", posexplode("free").alias("number", "place")
            )
            .withColumn("rank", col("offered") + col("number") + 1)
            .filter(col("rank") <= count)
            .join(rankings, ["group", "place"])
            .join(self.catalogue, "item_no")
            .select("buyer", col("rank").cast("int"), "item", "score")
        )

    def _per_shard(
        self,
        func: Callable,
        columns: list[str],
        model: TasteModel,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each shard's histories and item log probabilities, with group sizes."""
        sizes = model.sizes
        shards = self.short.select("shard", *columns).groupBy("shard")
        log_probs = model.with_logs(self.shard_items).select("shard", "item_no", *sizes)
        return shards.cogroup(log_probs.groupBy("shard")).applyInArrow(
            lambda histories, logs: func(histories, logs, sizes), schema
        )


def _log_odds(
    histories: pa.Table, logs: pa.Table, sizes: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log odds by group and history, and each purchase's row index in both input tables."""
    item_lists = histories["items"].combine_chunks()
    buyer_idx = pc.list_parent_indices(item_lists).to_numpy()
    item_idx = pc.index_in(
        item_lists.flatten(), logs["item_no"].combine_chunks()
    ).to_numpy()
    log_odds = [
        np.bincount(buyer_idx, logs[g].to_numpy()[item_idx]) + math.log(sizes[g])
        for g in sizes
    ]
    return np.array(log_odds), buyer_idx, item_idx


def _sum_item_memberships(
    histories: pa.Table, logs: pa.Table, sizes: Mapping[str, float]
) -> pa.Table:
    """Sum the buyers' membership probabilities for each ``item_no`` and group."""
    log_odds, buyer_idx, item_idx = _log_odds(histories, logs, sizes)
    odds = np.exp(log_odds - log_odds.max(axis=0))
    memberships = np.ceil(odds / sum(odds) / _QUANTISATION_STEP) * _QUANTISATION_STEP
    expected_counts = [
        np.bincount(item_idx, weights[buyer_idx]) for weights in memberships
    ]
    return pa.table([logs["item_no"], *expected_counts], names=["item_no", *sizes])


def _assign_group(
    histories: pa.Table, logs: pa.Table, sizes: Mapping[str, float]
) -> pa.Table:
    """Add each history's most likely ``group``, breaking ties by lowest index."""
    log_odds, _, _ = _log_odds(histories, logs, sizes)
    return histories.append_column(
        "group", pa.array(log_odds.argmax(axis=0), pa.int32())
    )


def _quantise(number: Column) -> Column:
    return ceil(number / _QUANTISATION_STEP) * _QUANTISATION_STEP
