"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

One shuffle hash-partitions the documents into blocks of bounded size, which are read three times:

1. Each block builds a count-min sketch (Cormode and Muthukrishnan, 2005) of its word windows. The
   sketch must grow with the corpus, so it is sharded by hash rather than broadcast. Each shard
   merges its part of all block sketches and flags the windows that may occur more than once.
2. Only those candidate windows are grouped, by a 128-bit digest of their words, to find the lowest
   document id for each. A count-min sketch never underestimates, so there are no false negatives.
3. Each block removes the words covered by windows that also occur in a document with a lower id.

A block emits each window for only one of its documents, so common passages do not create hot keys.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tablecraft.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
    flatten_list_array,
)
from tablecraft.llm.documents import named, deduplicate_documents

WINDOW_WORDS = 13

# A task needs about twenty times this much memory. Larger blocks produce fewer shuffle rows.
BLOCK_BYTES = 8 << 20
_BLOCKS_PER_SHARD = 2
_ROW_BYTES = 100

# One odd multiplier per row of the sketch. With four counters per window in each of three rows,
# the false positive rate for unique windows is about 1%.
_SKETCH_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_COUNTERS_PER_WINDOW = 4

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    report_column: str = "passages",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove words covered by a window that also occurs in a document with a lower integer id.

    Words are split on ASCII whitespace and compared exactly, always against the original input. Each
    word is removed with its trailing whitespace; text with no removals, including null, is unchanged.
    Other columns pass through. ``report_column`` is added or replaced with a struct of ``n_words``,
    ``n_removed`` and ``removed``, the removed spans as half-open ranges of word indices.

    Rows are deduplicated by id and text. Different texts with the same id are not deduplicated
    against each other. Rows with a null id are left unchanged and do not affect other rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    passthrough_columns = [name for name in docs.columns if name != text_column]
    unique_docs = deduplicate_documents(docs, id_column, text_column).select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
        struct(*map(named, passthrough_columns)).alias("others"),
    )
    total_bytes = (
        unique_docs.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0]
        or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = math.ceil(n_blocks / _BLOCKS_PER_SHARD)
    docs_with_block = unique_docs.withColumn(
        "block", pmod(xxhash64("id", "text"), lit(n_blocks))
    )
    blocks = docs_with_block.groupBy("block")

    sketches = blocks.applyInArrow(
        lambda block: _build_sketch(_BlockWindows(block, window_words, n_shards)),
        "block long, shard long, hashes array<int>",
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        _merge_sketches, "block long, shard long, repeated array<boolean>"
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, block_estimates: _list_candidates(
            _BlockWindows(block, window_words, n_shards), block_estimates
        ),
        "block long, shard long, digests array<long>, ids array<long>, starts array<int>, "
        "settled array<int>",
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_duplicate_windows, "block long, starts array<int>"
    )
    result = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda block, block_duplicates: _cut(block, block_duplicates, window_words),
        StructType([*StructType.fromDDL(_RESULT_SCHEMA), unique_docs.schema["others"]]),
    )

    columns = {name: col("others").getField(name) for name in docs.columns}
    columns[text_column] = col("text")
    columns[report_column] = struct("n_words", "n_removed", "removed")
    return result.select(*(column.alias(name) for name, column in columns.items()))


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort by id and text so that block-wide word indices are the same in every pass."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _has_lower_id(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag the elements whose group contains a lower document id. Group ids are zero-based."""
    min_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, doc_ids)
    return min_ids[group_ids] < doc_ids


def _group_digests(digests: np.ndarray) -> np.ndarray:
    """Dictionary-encode digests, each stored as two longs, into group ids."""
    buffers = [None, pa.py_buffer(digests.ravel())]
    values = pa.Array.from_buffers(pa.binary(16), digests.size // 2, buffers)
    return values.dictionary_encode().indices.to_numpy()


class _BlockWindows:
    """The sliding word windows of a block, and its sketch in sparse form.

    A window's key combines its shard with a 32-bit hash that selects its counters in that shard.
    The sketch stores the distinct ``keys`` and their document ``counts``, capped at two.
    """

    def __init__(self, block: pa.Table, window_words: int, n_shards: int) -> None:
        self.number = block["block"][0].as_py()
        self.width = window_words
        self.n_shards = n_shards
        block = _sort_block(block.select(["id", "text"])).drop_null()
        texts, word_hashes = [], [np.empty(0, np.uint64)]
        for text in to_utf8_bytes(block["text"]):
            words = text.split()
            texts.append(b" ".join([*words, b""]))
            word_hashes.append(
                np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            )
        self.text = b"".join([b" ", *texts])

        doc_idx = np.repeat(
            np.arange(len(block), dtype=np.int32), list(map(len, word_hashes[1:]))
        )
        n_windows = max(len(doc_idx) - window_words + 1, 0)
        self.starts = np.flatnonzero(
            doc_idx[:n_windows] == doc_idx[window_words - 1 :]
        ).astype(np.int32)
        self.ids = block["id"].to_numpy()[doc_idx[self.starts]]

        word_hashes = np.concatenate(word_hashes)
        window_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(window_words):
            window_hashes += word_hashes[offset : offset + n_windows]
            window_hashes *= _SKETCH_HASH_MULTIPLIERS[0]
        window_hashes = window_hashes[self.starts] % np.uint64(n_shards << 32)
        self.keys, self.key_numbers = np.unique(
            window_hashes.view(np.int64), return_inverse=True
        )
        self.counts = np.ones(len(self.keys), np.int8)
        self.counts[self.key_numbers[_has_lower_id(self.key_numbers, self.ids)]] = 2

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the 128-bit hash of the window at each start index, as two longs."""
        space_offsets = np.flatnonzero(np.frombuffer(self.text, np.uint8) == ord(" "))
        spans = map(
            slice,
            memoryview(space_offsets[starts]),
            memoryview(space_offsets[starts + self.width]),
        )
        digests = map(xxhash.xxh3_128_digest, map(self.text.__getitem__, spans))
        return np.fromiter(digests, "S16", len(starts)).view(np.int64).reshape(-1, 2)


def _build_sketch(windows: _BlockWindows) -> pa.Table:
    """Return the block's sketch as one row per shard, repeating each hash by its count."""
    keys = np.repeat(windows.keys, windows.counts)
    shards, sizes = np.unique(keys >> 32, return_counts=True)
    hashes = build_list_array(keys.astype(np.int32), lengths_to_offsets(sizes))
    block_ids = np.full(len(shards), windows.number)
    return pa.table({"block": block_ids, "shard": shards, "hashes": hashes})


def _list_candidates(windows: _BlockWindows, estimates: pa.Table) -> pa.Table:
    """Return candidate windows by shard; duplicates confirmed within the block go in ``settled``."""
    maybe_repeated, _ = flatten_list_array(estimates.sort_by("shard")["repeated"])
    candidate_idx = np.flatnonzero(
        maybe_repeated[lengths_to_offsets(windows.counts)[:-1]][windows.key_numbers]
    )
    starts = windows.starts[candidate_idx]
    doc_ids = windows.ids[candidate_idx]
    digests = windows.digests(starts)
    is_confirmed = _has_lower_id(_group_digests(digests), doc_ids)

    target_shards = (
        windows.keys[windows.key_numbers[candidate_idx[~is_confirmed]]] >> 32
    )
    unconfirmed_idx = np.flatnonzero(~is_confirmed)[
        np.argsort(target_shards, kind="stable")
    ]
    shards, sizes = np.unique(target_shards, return_counts=True)
    # Confirmed duplicates go in a separate final row, which the shard passes through unchanged.
    offsets = lengths_to_offsets(np.append(sizes, 0))
    return pa.table(
        {
            "block": np.full(len(shards) + 1, windows.number),
            "shard": np.append(shards, windows.number % windows.n_shards),
            "digests": build_list_array(digests[unconfirmed_idx].ravel(), 2 * offsets),
            "ids": build_list_array(doc_ids[unconfirmed_idx], offsets),
            "starts": build_list_array(starts[unconfirmed_idx], offsets),
            "settled": build_list_array(
                starts[is_confirmed],
                lengths_to_offsets(np.append(0 * sizes, is_confirmed.sum())),
            ),
        }
    )


def _cut(block: pa.Table, duplicates: pa.Table, window_words: int) -> pa.Table:
    """Remove the words covered by duplicate windows from the block's documents."""
    block = _sort_block(block)
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    n_words = np.array([len(text.split()) if text else 0 for text in texts], np.int64)
    doc_offsets = lengths_to_offsets(n_words)
    starts = np.sort(flatten_list_array(duplicates["starts"])[0])
    bounds = np.searchsorted(starts, doc_offsets)

    n_removed = np.zeros_like(n_words)
    removed = [[] for _ in texts]
    for row in np.flatnonzero(np.diff(bounds)):
        local_starts = starts[bounds[row] : bounds[row + 1]] - doc_offsets[row]
        breaks = np.flatnonzero(np.diff(local_starts) > window_words)
        span_starts = local_starts[np.append(0, breaks + 1)]
        span_ends = local_starts[np.append(breaks, -1)] + window_words
        texts[row] = _remove_word_ranges(texts[row], span_starts, span_ends)
        n_removed[row] = (span_ends - span_starts).sum()
        removed[row] = list(zip(span_starts.tolist(), span_ends.tolist(), strict=True))

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table(
        {
            "text": pa.array(texts, block["text"].type),
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": pa.array(removed, spans_type),
            "others": block["others"],
        }
    )


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge all block sketches for one shard, and flag hashes whose count-min estimate exceeds 1."""
    hashes, offsets = flatten_list_array(sketches["hashes"])
    n_bits = (_COUNTERS_PER_WINDOW * len(hashes)).bit_length()
    maybe_repeated = np.ones(len(hashes), bool)
    for multiplier in _SKETCH_HASH_MULTIPLIERS:
        buckets = (hashes.view(np.uint32) * multiplier >> np.uint64(64 - n_bits)).view(
            np.int64
        )
        counters = np.zeros(1 << n_bits, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        maybe_repeated &= counters[buckets] > 1
    return sketches.select(["block", "shard"]).append_column(
        "repeated", build_list_array(maybe_repeated, offsets)
    )


def _find_duplicate_windows(suspects: pa.Table) -> pa.Table:
    """Return, per block, the start indices of windows that also occur under a lower document id."""
    starts, offsets = flatten_list_array(suspects["starts"])
    group_ids = _group_digests(flatten_list_array(suspects["digests"])[0])
    is_duplicate = _has_lower_id(group_ids, flatten_list_array(suspects["ids"])[0])
    duplicate_starts = build_list_array(
        starts[is_duplicate], lengths_to_offsets(is_duplicate)[offsets]
    )
    return pa.concat_tables(
        pa.table({"block": suspects["block"], "starts": start_lists}).filter(
            np.diff(start_lists.offsets) > 0
        )
        for start_lists in (
            duplicate_starts,
            build_list_array(*flatten_list_array(suspects["settled"])),
        )
    )


def _remove_word_ranges(
    text: bytes, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    """Remove the given word ranges from the text, along with their trailing whitespace."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_spans = zip(
        [0, *word_starts[span_ends]],
        [*word_starts[span_starts], len(text)],
        strict=True,
    )
    return b"".join(text[start:end] for start, end in retained_spans).strip()
