"""Near-duplicate document detection using SimHash and multi-index hashing.

Fingerprints follow Charikar, "Similarity estimation techniques from rounding algorithms" (2002).
The search follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012): if two fingerprints differ in at most d bits, one of their m segments differs in
at most d // m. Each distinct fingerprint probes the Hamming ball of that radius around each of its
segments, and candidates are verified on all 64 bits. The search has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)

from tablecraft.functions.columns import ColumnOrName
from tablecraft.llm.batches import map_in_slices, to_utf8_bytes, flatten_list_array
from tablecraft.llm.documents import deduplicate_documents, filter_by_keys
from tablecraft.operators.components import connected_components
from tablecraft.operators.joins import broadcast_if_small, lookup_join
from tablecraft.scratch import checkpoint

FINGERPRINT_BITS = 64

# A bucket contains the fingerprints for which ``fingerprint & mask == key``.
_BUCKET_KEYS = ["mask", "key"]


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and matching within a Hamming distance of ``max_distance``.

    ``segments`` and ``bucket_size`` affect performance only. Index buckets with more than
    ``bucket_size`` fingerprints are split further.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    segments: int = 2
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.segments <= FINGERPRINT_BITS
        ):
            raise ValueError(f"invalid settings: {self}")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute a long fingerprint by strict bitwise majority of the shingles' XXH64 hashes.

        Text is split on ASCII whitespace, and A-Z is lowercased. Every shingle occurrence counts.
        A text shorter than a shingle forms one shingle. Null or blank text returns 0.
        """
        return map_in_slices(text, lambda: self._fingerprints, "long")

    def groups(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id`` (its component's lowest id).

        Duplicate rows are preserved, and other columns are ignored. Rows with a null id are
        matched normally; their ``component_id`` is null only if every id in the component is null.
        """
        labeled = self._with_first_member(docs, col(id_column), text_column)
        return labeled.select("member", "fingerprint", "first").toDF(
            id_column, "fingerprint", "component_id"
        )

    def drop_near_duplicates(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep exactly one unmodified row per group: the one with the lowest id, nulls last.

        Ties between different texts with the same id are broken by text hash. Null and blank
        texts all have fingerprint 0, so one of them is kept.
        """
        docs = deduplicate_documents(docs, id_column, text_column)
        row_key = struct(
            isnull(id_column).alias("unnumbered"),
            col(id_column).alias("id"),
            xxhash64(text_column).alias("content"),
        )
        labeled = self._with_first_member(docs, row_key, text_column)
        duplicate_keys = checkpoint(
            labeled.filter(col("member") != col("first")).select("member")
        )
        return filter_by_keys(docs, row_key, duplicate_keys, listed=False)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` that give the same connected components as all matching pairs.

        ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column.
        """
        probes = self._in_small_buckets(self._probes(fingerprints))
        index = (
            probes.filter(col("flips") == 0)
            .groupBy(_BUCKET_KEYS)
            .agg(collect_list("fingerprint").alias("entries"))
        )

        def is_within_distance(entry: Column) -> Column:
            return bit_count(entry.bitwiseXOR(col("fingerprint"))).between(
                1, self.max_distance
            )

        return (
            lookup_join(probes, index.hint("merge"), _BUCKET_KEYS, "inner")
            .select(
                "fingerprint", F.filter("entries", is_within_distance).alias("close")
            )
            .filter(size("close") > 0)
            .mapInArrow(_reduce_to_spanning_edges, "a long, b long")
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
        for row, text in enumerate(to_utf8_bytes(texts)):
            words = text.lower().split()
            shifted = [
                words[offset:] for offset in range(min(self.shingle_words, len(words)))
            ]
            shingles = map(b" ".join, zip(*shifted, strict=False))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            hash_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, FINGERPRINT_BITS
            )
            bits[row] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    def _with_first_member(
        self, docs: DataFrame, member: Column, text_column: str
    ) -> DataFrame:
        """Return each row's ``member``, ``fingerprint`` and ``first`` (its group's lowest member)."""
        fingerprinted = checkpoint(
            docs.select(
                member.alias("member"),
                self.fingerprint(text_column).alias("fingerprint"),
            )
        )
        distinct_fingerprints = checkpoint(
            fingerprinted.groupBy("fingerprint").agg(F.min("member").alias("first"))
        )
        components = connected_components(self.links(distinct_fingerprints)).toDF(
            "fingerprint", "component"
        )

        min_member = F.min("first").alias("first")
        representatives = (
            components.join(distinct_fingerprints, "fingerprint")
            .groupBy("component")
            .agg(min_member)
        )
        propagated = lookup_join(components, representatives, ["component"]).select(
            "fingerprint", "first"
        )
        resolved = (
            distinct_fingerprints.union(propagated)
            .groupBy("fingerprint")
            .agg(min_member)
        )
        return lookup_join(fingerprinted, resolved, ["fingerprint"])

    def _probes(self, fingerprints: DataFrame) -> DataFrame:
        """Pair each fingerprint with the buckets to probe; ``flips == 0`` marks its own buckets."""
        probe_masks = [
            struct(_bit_mask(segment).alias("mask"), _bit_mask(flipped).alias("flips"))
            for segment in np.array_split(range(FINGERPRINT_BITS), self.segments)
            for distance in range(self.max_distance // self.segments + 1)
            for flipped in combinations(segment, distance)
        ]
        segment_key = col("fingerprint").bitwiseAND(col("mask"))
        probes = fingerprints.select("fingerprint", inline(array(*probe_masks)))
        # Matching is symmetric, so only the higher key needs to probe the lower one.
        return probes.withColumn("key", segment_key.bitwiseXOR(col("flips"))).filter(
            col("key") <= segment_key
        )

    def _in_small_buckets(self, probes: DataFrame) -> DataFrame:
        """Recursively split oversized buckets without losing any matching pair.

        The bits outside a bucket's mask are split into d + 1 parts. A matching pair is identical
        in at least one of them, so the bucket is reindexed by each part.
        """
        max_bucket_size = max(
            self.bucket_size, 2 ** min(self.max_distance, FINGERPRINT_BITS - 2)
        )
        bucket_sizes = probes.filter(col("flips") == 0).groupBy(_BUCKET_KEYS).count()
        oversized_buckets = checkpoint(
            bucket_sizes.filter(col("count") > max_bucket_size).select(_BUCKET_KEYS)
        )
        if oversized_buckets.isEmpty():
            return probes

        parts_by_mask = []
        for (mask,) in oversized_buckets.select("mask").distinct().collect():
            unmasked_bits = [
                bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1
            ]
            parts = np.array_split(unmasked_bits, self.max_distance + 1)
            parts_by_mask += [lit(mask).cast("long"), array(*map(_bit_mask, parts))]

        oversized_buckets = broadcast_if_small(oversized_buckets)
        part_mask = col("part")
        split_probes = (
            lookup_join(probes, oversized_buckets, _BUCKET_KEYS, "left_semi")
            .withColumn("part", explode(create_map(*parts_by_mask)[col("mask")]))
            .withColumn(
                "key", col("key").bitwiseOR(col("fingerprint").bitwiseAND(part_mask))
            )
            .withColumn("mask", col("mask").bitwiseOR(part_mask))
            .drop("part")
        )
        unsplit_probes = lookup_join(
            probes, oversized_buckets, _BUCKET_KEYS, "left_anti"
        )
        return unsplit_probes.union(self._in_small_buckets(checkpoint(split_probes)))


def _bit_mask(positions: Sequence[int]) -> Column:
    """Return a long literal with only the given bit positions set."""
    value = sum(1 << int(position) for position in positions)
    return lit(
        value - (1 << FINGERPRINT_BITS) if value >> FINGERPRINT_BITS - 1 else value
    ).cast("long")


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of matches to one edge per fingerprint, to its component's minimum."""
    for batch in batches:
        targets, offsets = flatten_list_array(batch["close"])
        sources = np.repeat(batch["fingerprint"].to_numpy(), np.diff(offsets))
        nodes, edges = np.unique(
            np.concatenate([sources, targets]), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch({"a": nodes[root], "b": nodes}).filter(
            nodes[root] != nodes
        )
