"""Byte-pair encoding (BPE) using a pair occurrence index, and the matching decoder.

For each slice of its partition, a task concatenates the distinct pre-tokens into one linked list of
symbols and indexes the positions of every mergeable pair. It then processes the active ranks in
ascending order, merging all occurrences of a rank at once and indexing the resulting pairs. The
Python loop therefore runs once per active rank rather than once per word.
"""

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tablecraft.functions.columns import ColumnOrName
from tablecraft.llm.batches import (
    Kernel,
    byte_buffer,
    from_byte_buffer,
    map_in_slices,
    build_list_array,
    configure_arrow_batch_size,
    iter_slices,
    flatten_list_array,
)
from tablecraft.llm.tokens import (
    LATIN_LETTERS,
    encode_distinct,
    read_tokenizer,
    split_words,
)

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

# This byte never occurs in UTF-8, so it can safely mark added tokens among the pre-tokens.
_ADDED_TOKEN_MARKER = b"\xff"
_NO_SYMBOL = -1
_DECODE_SLICE_BYTES = 2 << 20
_PYTHON_SLICE_BYTES = 64 << 10


class BytePairCodec:
    """Encodes and decodes columns with the byte-level BPE model of a ``tokenizer.json`` file.

    The file is read on the driver and broadcast. Its normalizer and pre-tokenizer are applied, and
    text matching an added token, such as end-of-text, is encoded as that token. No tokens are
    inserted, and there is no truncation or padding. ``encode`` and ``decode`` are column
    expressions: they need no shuffle and preserve all rows (even duplicates) and other columns.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer_json = read_tokenizer(path)
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._decoder = config["decoder"] or {}
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token["single_word"] for token in config["added_tokens"]
        ]
        unsupported_options += [
            token["normalized"] and config["normalizer"]
            for token in config["added_tokens"]
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in str(config["pre_tokenizer"])
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        configure_arrow_batch_size(spark)

    def encoder(self) -> "Encoder":
        """Create the kernel used by ``encode``, for tasks that need intermediate token ids."""
        return Encoder(self._definition.value)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids without truncation; null or empty text yields an empty array."""
        return map_in_slices(text, self.encoder, "array<int>")

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to text, including added tokens; a null array yields an empty string.

        Null or unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        if self._decoder.get("type") != "ByteLevel":
            raise ValueError(
                "only a tokenizer with a byte-level decoder can restore its text"
            )
        return map_in_slices(
            token_ids,
            lambda: Decoder(self._definition.value),
            "string",
            _DECODE_SLICE_BYTES,
        )


class PreTokenizer:
    """Splits words into byte pre-tokens using the tokenizer's normalizer and pre-tokenizer."""

    def __init__(self, config: dict) -> None:
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._respell = self._rule_for_plain_words()

    def __call__(self, words: pa.Array) -> pa.ListArray:
        use_fast_path = np.array(
            pc.match_substring_regex(words, f"^ ?[{LATIN_LETTERS}]+$"), bool
        )
        use_fast_path &= self._respell is not None
        list_type = pa.list_(pa.large_binary())
        fallback_slices = iter_slices(words.filter(~use_fast_path), _PYTHON_SLICE_BYTES)
        chunks = [
            pa.array(map(self._cut, word_slice.to_pylist()), list_type)
            for word_slice in fallback_slices
        ]
        if use_fast_path.any():
            pre_tokens = self._respell(words.filter(use_fast_path)).cast(
                pa.large_binary()
            )
            chunks.append(build_list_array(pre_tokens, np.arange(len(pre_tokens) + 1)))
        inverse_indices = np.argsort(np.argsort(use_fast_path, kind="stable"))
        return (
            pa.chunked_array(chunks, list_type).combine_chunks().take(inverse_indices)
        )

    def _cut(self, word: str) -> list[bytes]:
        pre_tokens = []
        for i, part in enumerate(self._added.split(word)):
            if i % 2:
                pre_tokens.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                pre_tokens += [
                    _token_to_bytes(text)
                    for text, _ in self._split(self._normalize(part))
                ]
        return pre_tokens

    def _rule_for_plain_words(self) -> Kernel | None:
        """Probe the tokenizer for a kernel that maps a Latin-letter word to its single pre-token.

        Most words qualify and need at most lowercasing or left-trimming, which Arrow vectorizes.
        """

        def lower(words: pa.Array) -> pa.Array:
            return pc.utf8_lower(words)

        def trim(words: pa.Array) -> pa.Array:
            return pc.ascii_ltrim_whitespace(words)

        samples = [
            prefix + word
            for prefix in ("", " ")
            for word in (*LATIN_LETTERS, LATIN_LETTERS * 9)
        ]
        expected = list(map(self._cut, samples))
        for kernel in (
            lambda words: words,
            lower,
            trim,
            lambda words: lower(trim(words)),
        ):
            if [
                [word.encode()] for word in kernel(pa.array(samples)).to_pylist()
            ] == expected:
                return kernel
        return None


class Encoder:
    """Per-task kernel that encodes texts as lists of token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._pre_tokenize = PreTokenizer(config)
        self._merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )

        # Byte-to-id lookup tables for non-final and final positions in a pre-token.
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner_ids = np.int32([vocab[char] for char in alphabet])
        self._final_ids = np.int32([vocab[char + suffix] for char in alphabet])

        marked_tokens = [
            _ADDED_TOKEN_MARKER + token["content"].encode() for token in added_tokens
        ]
        self._added = pa.array(marked_tokens, pa.large_binary())
        self._added_ids = pa.array(
            [[token["id"]] for token in added_tokens], pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return encode_distinct(split_words(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return encode_distinct(self._pre_tokenize(words), self._merge)

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = byte_buffer(pre_tokens)
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        merged = PairIndex(self._merges, symbols, offsets).merge_all()
        return pc.coalesce(
            self._added_ids.take(pc.index_in(pre_tokens, self._added)), merged
        )


class MergeRules:
    """BPE merge rules in rank order, stored as (left, right, merged) symbol ids."""

    def __init__(self, rules: list[tuple[int, int, int]]) -> None:
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        keys = np.append(
            self.rules[:, 0] << 32 | self.rules[:, 1], np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(keys).astype(np.min_scalar_type(len(keys)))
        self._keys = keys[self._ranks]

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._keys.searchsorted(keys)
        has_rule = self._keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]


class PairIndex:
    """A doubly linked list of symbols, with an index from each active rank to its pair positions.

    Uses lazy deletion: pairs invalidated by a merge stay in the index, and are detected and
    skipped when their rank is processed.
    """

    def __init__(
        self, merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        sentinel = len(symbols)
        self._merges, self._offsets = merges, offsets
        self._symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = self._next[sentinel] = self._previous[offsets] = (
            sentinel
        )
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(sentinel, dtype=np.int32))

    def merge_all(self) -> pa.ListArray:
        """Apply merges in ascending rank order and return the token ids of each pre-token."""
        symbols = self._symbols
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges.rules[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[self._next[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = self._next[positions]
            symbols[positions], symbols[right_positions] = merged, _NO_SYMBOL
            self._next[positions] = next_positions = self._next[right_positions]
            self._previous[next_positions] = positions
            self._file(np.concatenate([self._previous[positions], positions]))
        remaining = np.flatnonzero(symbols != _NO_SYMBOL)
        return build_list_array(
            symbols[remaining], np.searchsorted(remaining, self._offsets)
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at these positions by rank."""
        has_rule, ranks = self._merges.find(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        positions = positions[has_rule][order]
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of a repeated symbol by keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


class Decoder:
    """Per-task kernel that decodes lists of token ids to text."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        # The last entry is an empty placeholder for unknown ids.
        token_bytes = [
            _token_to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 2)
        ]
        self._bytes = pa.array(token_bytes, pa.large_binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        unknown_id = len(self._bytes) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, byte_offsets = byte_buffer(self._bytes.take(ids))
        texts = from_byte_buffer(data, byte_offsets[offsets], pa.large_binary())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to bytes, using UTF-8 if any character is outside the byte-level alphabet."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
