"""Tests for token counting against the Hugging Face tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from eventlake.llm import rows
from eventlake.llm.queries import TOKENIZER_FILE
from eventlake.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, texts
from tests.support import records

TEXT_FRAGMENTS = [
    *"<|endoftext|> <|end 's 'LL aaa the 12 é".split(),
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None)
@given(
    parts=strategies.lists(
        strategies.sampled_from(TEXT_FRAGMENTS) | strategies.text(max_size=4)
    )
)
def test_count_matches_library_for_arbitrary_text(counter, library_count, parts):
    assert counter.count("".join(parts).encode()) == library_count("".join(parts))


def test_count_matches_library_across_unicode_versions(counter, library_count):
    code_points = random.Random(0).sample(
        [*range(0xD800), *range(0xE000, 0x34000)], 4000
    )
    for text in (
        f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points
    ):
        assert counter.count(text.encode()) == library_count(text)


def test_chunking_does_not_change_token_count(counter, library_count, monkeypatch):
    monkeypatch.setattr(rows, "_SECTION_BYTES", 1)
    text = "".join(random.Random(0).choices(TEXT_FRAGMENTS, k=5000))
    assert counter.count(text.encode()) == library_count(text)


def test_counts_every_row_without_truncation(spark, path, library_count):
    corpus = [
        generate_text(1, 50_000, "cc"),
        "ab" * 50_000,
        " " * 10_001,
        *EDGE_CASE_TEXTS,
    ] * 2
    actual = records(count_tokens(texts(spark, list(enumerate(corpus))), path))
    assert [row["n_tokens"] for row in actual] == [
        library_count(text) for text in corpus
    ]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text(
        '{"model": {"type": "WordPiece"}, "added_tokens": []}'
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(str(tmp_path / "other.json"))
