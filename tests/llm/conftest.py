"""Fixtures that load tokenizer files from TOKENIZER_DIR."""

import pytest
from tokenizers import Tokenizer

from tablecraft.llm.bpe import Encoder
from tablecraft.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tablecraft.llm.tokens import read_tokenizer, tokenizer_path


class Vocabulary:
    """A tokenizer file loaded by both the tokenizers library and the encoding kernel."""

    def __init__(self, name: str) -> None:
        self.path = tokenizer_path(name)
        self.library = Tokenizer.from_file(self.path)
        self.encoder = Encoder(read_tokenizer(self.path))

    def ids(self, text: str | None) -> list[int]:
        return self.library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_vocabulary() -> Vocabulary:
    return Vocabulary(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte_vocabulary", "word_vocabulary"])
def vocabulary(request) -> Vocabulary:
    return request.getfixturevalue(request.param)
