"""Bin-pack documents into fixed-length sequences, splitting only those that are too long.

The goal follows Ding et al., "Fewer truncations improve language modeling" (2024). Pieces are
hash-partitioned into pools of bounded size, so each pool reflects the length distribution of the
corpus. Each pool is packed with best-fit decreasing and then refined by local search: underfull
bins swap pieces one for one or two for one, or move a single piece, whenever that increases the
sum of squared bin loads. This shifts tokens from lighter bins to fuller ones until some are empty.
"""

import bisect
import heapq
import math
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tablecraft.llm.batches import (
    Kernel,
    from_byte_buffer,
    map_in_slices,
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from tablecraft.llm.bpe import BytePairCodec
from tablecraft.llm.documents import unique_column_name
from tablecraft.operators.joins import get_shuffle_partitions, with_join_hint
from tablecraft.scratch import checkpoint

SEQUENCE_TOKENS = 2048

# One task packs about this many pieces, and leaves at most one bin under half full.
PIECES_PER_POOL = 32_768

_PLACEMENT_BYTES = 48
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def chunk_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``eos_token_id``, and split into pieces of up to ``capacity`` tokens.

    Each output row has the document id, the index ``piece``, ``start`` and ``length`` in tokens, and
    ``ids`` as little-endian uint32 values. Null or empty text yields one piece containing only
    ``eos_token_id``. Rows with null or duplicate ids are kept; other columns are ignored.
    """

    def make_kernel() -> Kernel:
        encode = codec.encoder()
        return lambda texts: _cut(encode(texts), capacity, eos_token_id)

    return docs.select(
        id_column, inline_outer(map_in_slices(text_column, make_kernel, _PIECES_SCHEMA))
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced; others pass through. Duplicate rows are placed independently.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_column = unique_column_name(pieces, "number")
    length = col("length")
    # Checkpoint the generated row ids so they stay stable across task retries.
    indexed = checkpoint(
        pieces.withColumn(row_id_column, monotonically_increasing_id())
    )
    has_valid_length = coalesce(length.between(1, capacity), lit(False))
    n_short, n_invalid = indexed.agg(
        count_if(length < capacity), count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")

    # A full-length piece forms its own sequence, so it skips the shuffle.
    full_pieces = indexed.filter(length == capacity).withColumns(
        {"sequence_id": col(row_id_column), "offset": lit(0).cast("long")}
    )
    short_pieces = indexed.filter(length < capacity)
    pool_id = pmod(
        xxhash64(row_id_column), lit(max(math.ceil(n_short / pool_pieces), 1))
    )
    placements = (
        short_pieces.select(
            pool_id.alias("pool"),
            col(row_id_column).alias("number"),
            length.cast("long"),
        )
        .repartition(get_shuffle_partitions(pieces.sparkSession), "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            "number long, sequence_id long, offset long",
        )
        .withColumnRenamed("number", row_id_column)
    )
    packed_pieces = short_pieces.join(
        with_join_hint(placements, n_short * _PLACEMENT_BYTES), row_id_column
    )
    return full_pieces.unionByName(packed_pieces).drop(row_id_column)


def assemble(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths in descending order, placing each in the fullest bin that has room for it."""
    bins: list[list[int]] = []
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_spaces, length)
        if idx < len(free_spaces):
            free_space = free_spaces.pop(idx)
            target_bin = bins_by_free_space[free_space].pop()
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        if free_space > length:
            bisect.insort(free_spaces, free_space - length)
            bins_by_free_space[free_space - length].append(target_bin)
    return bins


class SwapSearch:
    """Bin-packing local search that stops when no swap increases the sum of squared bin loads.

    A bundle is one or two pieces from the same bin. For each (piece count, total length), a min-heap
    orders the underfull donor bins by load, since the least loaded donor gives the largest gain.
    """

    def __init__(self, bins: list[list[int]], capacity: int) -> None:
        self._bins = [list(lengths) for lengths in bins]
        self._capacity = capacity
        self._fills = list(map(sum, bins))
        self._versions = [0] * len(bins)
        self._donors = defaultdict(list)
        self._no_donor = 2 * capacity
        self._lightest = np.full((3, 2 * capacity), self._no_donor)
        for bin_idx in range(len(bins)):
            self._offer(bin_idx)

    def run(self) -> list[list[int]]:
        """Search until a local optimum or the minimum bin count, and return the non-empty bins."""
        loads, improved = self._fills, True
        max_empty_bins = len(loads) - math.ceil(sum(loads) / self._capacity)
        while improved and loads.count(0) < max_empty_bins:
            improved = False
            for receiver in sorted(
                range(len(loads)), key=loads.__getitem__, reverse=True
            ):
                if 0 < loads[receiver] < self._capacity:
                    self._withdraw(receiver)
                    while loads[receiver] < self._capacity and self._exchange(receiver):
                        improved = True
                    self._offer(receiver)
        return [lengths for lengths in self._bins if lengths]

    def _exchange(self, receiver: int) -> bool:
        """Apply the best swap that increases the receiver's load, and return whether one exists."""
        load = self._fills[receiver]
        bundles = {(0, 0): ()} | self._bundles(receiver)
        sizes, total_lengths = np.array(list(bundles)).T
        deltas = np.arange(1, self._capacity - load + 1)
        # Moving g tokens from a bin of load d to one of load f adds 2g(f + g - d) to the objective.
        gains = deltas * (
            load + deltas - self._lightest[:, total_lengths[:, None] + deltas]
        )
        gains[2, sizes != 1] = 0
        size, bundle_idx, delta_idx = best_idx = np.unravel_index(
            gains.argmax(), gains.shape
        )
        if gains[best_idx] <= 0:
            return False

        bundle_key = int(size), int(total_lengths[bundle_idx] + deltas[delta_idx])
        donor = self._donors[bundle_key][0][1]
        outgoing = list(bundles.values())[bundle_idx]
        incoming = self._bundles(donor)[bundle_key]
        self._withdraw(donor)
        for source, target, bundle in (
            (receiver, donor, outgoing),
            (donor, receiver, incoming),
        ):
            for length in bundle:
                self._bins[source].remove(length)
                self._bins[target].append(length)
                self._fills[source] -= length
                self._fills[target] += length
        self._offer(donor)
        return True

    def _bundles(self, bin_idx: int) -> dict[tuple[int, int], tuple[int, ...]]:
        """Return one bundle from the bin for each distinct (piece count, total length)."""
        counts = Counter(self._bins[bin_idx])
        pairs = combinations_with_replacement(counts, 2)
        return {(1, length): (length,) for length in counts} | {
            (2, a + b): (a, b) for a, b in pairs if a != b or counts[a] > 1
        }

    def _offer(self, bin_idx: int) -> None:
        if self._fills[bin_idx] < self._capacity:
            entry = self._fills[bin_idx], bin_idx, self._versions[bin_idx]
            for key in self._bundles(bin_idx):
                heapq.heappush(self._donors[key], entry)
                self._lightest[key] = self._donors[key][0][0]

    def _withdraw(self, bin_idx: int) -> None:
        """Invalidate the bin's heap entries; stale entries are deleted lazily on reaching the top."""
        self._versions[bin_idx] += 1
        for key in self._bundles(bin_idx):
            heap = self._donors[key]
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heapq.heappop(heap)
            self._lightest[key] = heap[0][0] if heap else self._no_donor


def _cut(encoded: pa.ListArray, capacity: int, eos_token_id: int) -> pa.ListArray:
    ids, offsets = flatten_list_array(encoded)
    ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_idx = np.arange(piece_offsets[-1]) - np.repeat(
        piece_offsets[:-1], piece_counts
    )
    lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_idx * capacity, capacity
    )
    token_bytes = from_byte_buffer(
        ids, ids.itemsize * lengths_to_offsets(lengths), pa.large_binary()
    )
    columns = [
        piece_idx.astype(np.int32),
        piece_idx * capacity,
        lengths,
        token_bytes.cast(pa.binary()),
    ]
    return build_list_array(
        pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]),
        piece_offsets,
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, using the row id of each sequence's first piece as its ``sequence_id``."""
    pool = pool.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = SwapSearch(
        best_fit_decreasing(pool["length"].to_pylist(), capacity), capacity
    ).run()
    lengths = np.concatenate(bins)
    piece_counts = list(map(len, bins))
    row_ids = np.empty(len(lengths), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = pool["number"].to_numpy()
    first_idx = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "number": row_ids,
            "sequence_id": row_ids[first_idx],
            "offset": starts - starts[first_idx],
        }
    )
