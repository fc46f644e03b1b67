"""Utilities for loading tokenizers and encoding each distinct word in a batch only once.

A word boundary occurs where whitespace follows non-whitespace, or where one of ``.,;:!?`` follows
a Latin letter. Common BPE tokenizers never merge across these boundaries and encode a word the
same way in any context. Tokenizer files that violate this assumption are rejected.
"""

import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablecraft.llm.batches import (
    Kernel,
    byte_buffer,
    from_byte_buffer,
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Tokenizer files are broadcast; the largest public ones are about half this size.
MAX_FILE_BYTES = 64 << 20

LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)

_PROBE_TEXT = "It's 12345,  twice\nÉté...\n\nThe \t(end), a.b  "


def _build_utf8_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end the given characters in UTF-8 text."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        table[(..., *character.encode()[-2:])] = True
    return table


_IS_SPACE = _build_utf8_suffix_table(" \t\n\v\f\r")[0]
_IS_PUNCTUATION = _build_utf8_suffix_table(".,;:!?")[0]
_IS_SPACE_SUFFIX = _build_utf8_suffix_table(
    filter(str.isspace, map(chr, range(0x3001)))
)
_IS_LETTER_SUFFIX = _build_utf8_suffix_table(LATIN_LETTERS)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"give the folder of the tokenizer files, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder, name))


def read_tokenizer(path: str) -> str:
    """Validate a local ``tokenizer.json`` and return its JSON with truncation and padding off."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is over {MAX_FILE_BYTES} bytes, too large to broadcast"
        )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    full_text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *split_words(pa.array([probe])).flatten().to_pylist()]
    )
    if full_text_ids != [token_id for ids in ids_per_word for token_id in ids]:
        raise ValueError(f"{path} does not encode words independently of one another")
    return tokenizer.to_str()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words that concatenate back to it; null returns an empty list."""
    data, offsets = byte_buffer(texts)
    space_positions, punct_positions = (
        np.flatnonzero(table[data[1:]]) + 1 for table in (_IS_SPACE, _IS_PUNCTUATION)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = ~_IS_SPACE_SUFFIX[
        data[space_positions - 2], data[space_positions - 1]
    ]
    is_boundary[punct_positions] = _IS_LETTER_SUFFIX[
        data[punct_positions - 2], data[punct_positions - 1]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_list_array(
        from_byte_buffer(data, boundaries, pa.large_string()),
        np.searchsorted(boundaries, offsets),
    )


def encode_distinct(parts: pa.ListArray, encode: Kernel) -> pa.ListArray:
    """Return the concatenated token ids per list of strings, encoding each distinct string once."""
    dict_array = parts.flatten().dictionary_encode()
    ids, offsets = flatten_list_array(
        encode(dict_array.dictionary).take(dict_array.indices)
    )
    return build_list_array(
        ids, offsets[lengths_to_offsets(parts.value_lengths().to_numpy())]
    )
