"""Incremental token counting that avoids re-encoding whole documents after edits.

A counted document is a struct of ``text``, ``n_tokens`` and a segment ``tree``. Each leaf covers a
short chunk of whole pre-tokens, and each node stores the character and token counts of its subtree.
An edit locates the affected leaves by character offset, re-encodes only those, and updates their
ancestors. Persist the struct in a table and apply each subsequent batch of edits to it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import struct

from tablecraft.functions.columns import ColumnOrName, as_column
from tablecraft.llm.batches import (
    byte_buffer,
    from_byte_buffer,
    map_in_slices,
    lengths_to_offsets,
)
from tablecraft.llm.bpe import BytePairCodec, Encoder
from tablecraft.llm.tokens import split_words

# Larger leaves shrink the tree but increase the amount of text re-encoded per edit.
LEAF_WORDS = 8

COUNTED_TEXT_SCHEMA = (
    "struct<text: string, n_tokens: long, encoded_chars: long, tree: binary>"
)
_CHARS, _TOKENS = 0, 1


class TokenCounter:
    """Counts the tokens a codec produces for texts of any length.

    Both methods return column expressions, so they need no shuffle and preserve all rows (including
    duplicates) and other columns. ``encoded_chars`` reports how many characters that step encoded.
    """

    def __init__(self, codec: BytePairCodec, leaf_words: int = LEAF_WORDS) -> None:
        self._make_counter = lambda: BatchCounter(codec.encoder(), leaf_words)

    def count(self, text: ColumnOrName) -> Column:
        """Build a counted document from the full text, treating null as empty."""
        return map_in_slices(
            text, lambda: self._make_counter().count, COUNTED_TEXT_SCHEMA
        )

    def edit(self, counted: ColumnOrName, edits: ColumnOrName) -> Column:
        """Apply an array of edits in order and return the updated counted document.

        Each edit is a struct that replaces ``length`` characters at ``start`` with ``text``.
        ``start`` is a zero-based offset into the result of the preceding edits. Both numbers are
        clamped to the text bounds. A null array, edit or start is a no-op; a null length, text or
        document is treated as empty.
        """
        inputs = struct(
            as_column(counted).alias("counted"), as_column(edits).alias("edits")
        )
        return map_in_slices(
            inputs, lambda: self._make_counter().edit, COUNTED_TEXT_SCHEMA
        )


class SegmentTree:
    """Character and token sums stored in heap order: node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from rows of (characters, tokens), padded with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), "<i4"))
        tree.replace(0, width, leaves)
        return tree

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[len(self.sums) // 2 :]

    def find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character position.

        Out-of-range positions are clamped to the text bounds.
        """
        char_counts = self.sums[:, _CHARS]
        width = len(self.leaves)
        position = min(max(position, 0), char_counts.item(1) - 1)
        node, start = 1, 0
        while node < width:
            node *= 2
            if position >= start + char_counts.item(node):
                start += char_counts.item(node)
                node += 1
        return node - width, start

    def replace(self, start: int, end: int, leaves: np.ndarray) -> None:
        """Replace a range of leaves, rebuilding the tree only if the new leaves do not fit."""
        if len(leaves) > end - start:
            spliced = np.concatenate([self.leaves[:start], leaves, self.leaves[end:]])
            self.sums = self.over(spliced[spliced[:, _CHARS] > 0]).sums
            return
        self.leaves[start:end] = 0
        self.leaves[start : start + len(leaves)] = leaves
        sums = self.sums
        start = start + len(self.leaves)
        end = end + len(self.leaves)
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            sums[start:end] = (
                sums[2 * start : 2 * end : 2] + sums[2 * start + 1 : 2 * end : 2]
            )


class _Document:
    """Mutable state of a counted document during editing."""

    def __init__(self, text: str, tree: SegmentTree, encoded_chars: int = 0) -> None:
        self.text = text
        self.tree = tree
        self.encoded_chars = encoded_chars

    def rewrite(self, edit: dict) -> tuple[int, int, str]:
        """Apply an edit to the text and return the leaf range to recount, with its new text.

        A word boundary depends on the characters on both sides, so the range includes one
        unchanged character at each end. This keeps the leaves outside the range valid.
        """
        start = min(max(edit["start"], 0), len(self.text))
        end = min(start + max(edit["length"] or 0, 0), len(self.text))
        first_leaf, region_start = self.tree.find(start - 1)
        last_leaf, region_end = self.tree.find(end)
        region_end += self.tree.leaves.item(last_leaf, _CHARS)
        region = (
            self.text[region_start:start]
            + (edit["text"] or "")
            + self.text[end:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.encoded_chars += len(region)
        return first_leaf, last_leaf + 1, region


class BatchCounter:
    """Per-task Arrow kernels for counting tokens and applying edits."""

    def __init__(self, encoder: Encoder, leaf_words: int) -> None:
        self._encode = encoder
        self._leaf_words = leaf_words

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Encode whole texts and build their trees."""
        pairs = zip(texts.fill_null("").to_pylist(), self._leaves(texts), strict=True)
        return _to_arrow(
            [
                _Document(text, SegmentTree.over(leaves), len(text))
                for text, leaves in pairs
            ]
        )

    def edit(self, rows: pa.StructArray) -> pa.StructArray:
        """Apply edits in rounds of one per document, so each round needs a single encoder call."""
        documents, pending = [], []
        for row in rows.to_pylist():
            documents.append(_deserialize_document(row["counted"]))
            edits = [
                edit
                for edit in row["edits"] or []
                if edit and edit["start"] is not None
            ]
            pending.append((documents[-1], edits[::-1]))

        while pending := [(document, edits) for document, edits in pending if edits]:
            updates = [
                (document, *document.rewrite(edits.pop()))
                for document, edits in pending
            ]
            regions = pa.array([region for *_, region in updates], pa.large_string())
            new_leaves = self._leaves(regions)
            for (document, start, end, _), leaves in zip(
                updates, new_leaves, strict=True
            ):
                document.tree.replace(start, end, leaves)
        return _to_arrow(documents)

    def _leaves(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Count characters and tokens per leaf of each text; remaining words join the last leaf."""
        words = split_words(texts)
        n_words = words.value_lengths().to_numpy()
        n_leaves = np.maximum(n_words // self._leaf_words, n_words > 0)
        leaf_offsets = lengths_to_offsets(n_leaves)
        leaf_indices = np.arange(leaf_offsets[-1]) - np.repeat(
            leaf_offsets[:-1], n_leaves
        )
        first_word_indices = (
            np.repeat(lengths_to_offsets(n_words)[:-1], n_leaves)
            + leaf_indices * self._leaf_words
        )

        data, word_offsets = byte_buffer(words.flatten())
        byte_offsets = np.append(word_offsets[first_word_indices], len(data))
        chunks = from_byte_buffer(data, byte_offsets, pa.large_string())
        counts = np.column_stack(
            [pc.utf8_length(chunks), self._encode(chunks).value_lengths()]
        )
        return (
            counts[start:end]
            for start, end in zip(leaf_offsets[:-1], leaf_offsets[1:], strict=True)
        )


def _deserialize_document(counted: dict | None) -> _Document:
    if counted is None:
        return _Document("", SegmentTree.over(np.empty((0, 2))))
    sums = np.frombuffer(bytearray(counted["tree"]), "<i4").reshape(-1, 2)
    return _Document(counted["text"], SegmentTree(sums))


def _to_arrow(documents: list[_Document]) -> pa.StructArray:
    columns = {
        "text": pa.array([doc.text for doc in documents], pa.string()),
        "n_tokens": pa.array(
            [doc.tree.sums.item(1, _TOKENS) for doc in documents], pa.int64()
        ),
        "encoded_chars": pa.array([doc.encoded_chars for doc in documents], pa.int64()),
        "tree": pa.array([doc.tree.sums.tobytes() for doc in documents], pa.binary()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
