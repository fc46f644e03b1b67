"""Synthetic texts that cover tokenizer edge cases."""

import hashlib

from hypothesis import strategies as st

_FRAGMENTS = [
    *"aAbé×ß.,'!=0 \t\n\r\x0b\x00\x1c\x85\xa0\u2003\u3000\u0301İΣ中😀",
    *[
        "  ",
        "'s",
        "'ll",
        "the",
        " and",
        "aaaa",
        "abab",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ],
]

tricky_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
