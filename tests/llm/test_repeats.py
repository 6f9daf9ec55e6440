"""Tests for the BWT index against suffix sorting, and repeat removal against window counting."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from eventlake.llm.bwt import START, build_index
from eventlake.llm.repeats import (
    strip_repeated_spans,
    find_repeated_words,
    find_repeats,
    remove_repeats,
)
from eventlake.sources.folders import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, texts
from tests.support import records


def repeated_spans(all_texts, length):
    """Return each text's maximal byte spans covered by windows that occur more than once."""
    encoded_texts = [(text or "").encode() for text in all_texts]
    windows = (
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    window_counts = Counter(map(hash, windows))
    result = []
    for data in encoded_texts:
        spans = []
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + length))
        result.append(spans)
    return result


def repeated_word_spans(all_texts, n_words):
    """Return, for each text, the byte span of every word n-gram that occurs more than once."""
    ngrams_by_text = []
    for text in all_texts:
        matches = list(re.finditer(rb"\S+", (text or "").encode()))
        bounds = (
            (first.start(), last.end())
            for first, last in zip(matches, matches[n_words - 1 :])
        )
        ngrams_by_text.append(
            {(a, b): tuple(matches[0].string[a:b].split()) for a, b in bounds}
        )
    ngram_counts = Counter(
        ngram for ngrams in ngrams_by_text for ngram in ngrams.values()
    )
    return [
        [bounds for bounds, ngram in ngrams.items() if ngram_counts[ngram] > 1]
        for ngrams in ngrams_by_text
    ]


def repeated_word_counts(all_texts, n_words):
    """Count the words in each text covered by word n-grams that occur more than once."""
    tokenized = [tuple((text or "").encode().split()) for text in all_texts]
    ngrams_by_text = [
        [tokens[i : i + n_words] for i in range(len(tokens) - n_words + 1)]
        for tokens in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    starts_by_text = (
        [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        for ngrams in ngrams_by_text
    )
    return [
        len({position for i in starts for position in range(i, i + n_words)})
        for starts in starts_by_text
    ]


def segments_outside_spans(text, spans):
    bounds = [0, *(bound for span in spans for bound in span), None]
    return [
        (text or "").encode()[start:stop]
        for start, stop in zip(bounds[::2], bounds[1::2])
    ]


def as_pairs(spans):
    return [(span["start"], span["stop"]) for span in spans]


@pytest.mark.parametrize("seed", range(30))
def test_index_matches_naive_suffix_sort(spark, tmp_path, seed):
    rng = random.Random(seed)
    strings = [
        "".join(rng.choices("ab\0", k=rng.randrange(20))) for _ in range(1 + seed)
    ]
    strings += ["".join(map(chr, range(300)))] * (seed % 10 == 0)
    max_lcp = rng.choice([3, 500])
    block_size = rng.choice([7, 64, 130, 10_000])
    index = build_index(
        strings, Folder.at(spark, f"file:{tmp_path}"), max_lcp, block_size
    )

    suffixes = sorted(
        (s[offset:], n, offset)
        for n, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    alphabet = sorted(set("".join(strings)))
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    suffix_ranks = {(n, offset): rank for rank, (_, n, offset) in enumerate(suffixes)}
    bwt = [
        alphabet.index(strings[n][offset - 1]) + 1 if offset else START
        for _, n, offset in suffixes
    ]
    assert index.bwt.tolist() == bwt
    assert index.lcp.tolist() == [0, *(min(length, max_lcp) for length in lcp_lengths)]
    assert index.ranks().tolist() == [
        suffix_ranks[n, offset]
        for n, string in enumerate(strings)
        for offset in range(len(string))
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("length", [1, 12, 400])
def test_remove_repeats_matches_reference(spark, length):
    rng = random.Random(length)
    passage = generate_text(0, 150, "cc")
    corpus = ["".join(rng.choices("abé", k=rng.randrange(150))) for _ in range(20)]
    corpus += [
        generate_text(n, 70) + passage[rng.randrange(400) :] + generate_text(-n, n)
        for n in range(1, 12)
    ]
    corpus += [
        "q" * length,
        "r" * (length + 1),
        "spam " * 60_000,
        generate_text(50, 40_000) + passage,
    ]
    corpus += [
        f"<{'0123456789' * 40}>"[: length + 1] + suffix for suffix in "AB"
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(corpus),
        (3, generate_text(60, 90)),
        (None, generate_text(61, 90)),
    ]
    rows += [(900, generate_text(62, 90))] * 2

    actual = records(remove_repeats(texts(spark, rows), length))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row, spans in zip(
        actual, repeated_spans([row["text"] for row in actual], length)
    ):
        assert as_pairs(row["removed_spans"]) == spans
        assert row["n_removed"] == sum(stop - start for start, stop in spans)
        assert row["kept_bytes"] == b"".join(segments_outside_spans(row["text"], spans))
        assert row["key"] == row["_fact"] == "own"


def test_splitting_oversized_groups_preserves_repeats(spark):
    passage = generate_text(0, 30)
    corpus = [
        f"{generate_text(n, 15)} {passage} {generate_text(-n - 99, 15)}"
        for n in range(1, 80)
    ]
    actual = records(
        find_repeats(
            texts(spark, list(enumerate(corpus + corpus[:5]))), 60, max_group=3
        )
    )
    expected = repeated_spans(corpus + corpus[:5], 60)
    assert sorted(as_pairs(row["spans"]) for row in actual) == sorted(expected)


@pytest.mark.parametrize("words", [1, 9, 51])
def test_repeated_word_counts_match_reference(spark, words):
    rng = random.Random(words)
    passage = generate_text(0, 150, "cc").split()
    corpus = [" ".join(rng.choices("abé", k=rng.randrange(150))) for _ in range(20)]
    corpus += [
        f"{generate_text(n, 70)} {'  '.join(passage[n * 5 : -n])} {n}"
        for n in range(1, 20)
    ]
    corpus += [
        "q " * words,
        "r " * (words + 1),
        generate_text(50, 140_000) + " " + "\n".join(passage),
    ]
    rows = [
        *enumerate(corpus + EDGE_CASE_TEXTS),
        (3, generate_text(60, 90)),
        (None, generate_text(61, 90)),
    ]
    rows += [(900, generate_text(62, 90))] * 2

    actual = records(remove_repeats(texts(spark, rows), words=words))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    all_texts = [row["text"] for row in actual]
    assert [row["n_repeated_words"] for row in actual] == repeated_word_counts(
        all_texts, words
    )
    assert [as_pairs(row["removed_spans"]) for row in actual] == repeated_spans(
        all_texts, 400
    )


def test_splitting_oversized_groups_preserves_word_repeats(spark):
    passage = generate_text(0, 60)
    prefixes = [f"{generate_text(n, 30)} <{n} " for n in range(1, 40)]
    corpus = [
        f"{prefix}{passage} {n}> {generate_text(n + 99, 30)}"
        for n, prefix in enumerate(prefixes)
    ]
    actual = records(
        find_repeated_words(texts(spark, list(enumerate(corpus))), 51, max_group=3)
    )
    expected = [[(len(prefix), len(prefix) + len(passage))] for prefix in prefixes]
    assert sorted(as_pairs(row["spans"]) for row in actual) == sorted(expected)


def test_stripping_keeps_valid_utf8_and_drops_emptied_documents(spark):
    corpus = [
        "aé shared middle 😀b",
        "cĩ shared middle 😁d",
        " a whole copy",
        "a whole copy",
        "",
        None,
    ]
    documents = texts(spark, list(enumerate(corpus))).withColumn("n_chars", lit(-1))
    stripped = strip_repeated_spans(documents, 10, size="n_chars")
    assert stripped.dtypes == documents.dtypes
    actual = {row["doc_id"]: (row["text"], row["n_chars"]) for row in records(stripped)}
    assert actual == {0: ("ab", 2), 1: ("cd", 2), 4: ("", -1), 5: (None, -1)}


def test_stripping_byte_and_word_repeats_matches_reference(spark):
    rng, length, n_words = random.Random(2), 40, 7
    vocabulary = ["a", "b", "cd", "longer-than-the-rest"]
    separators = [" ", " ", " ", "\n", " \t"]
    corpus = [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(60))
        )
        for _ in range(40)
    ]
    corpus += [
        "é1 1 2 3 4 5 6 7 x1",
        "é2 1\n2  3 4 5 6 7",
        "u1 q r s t u v w1",
        "u2 q r s t u v w2",
    ]
    corpus += [
        "<" + "z" * 50 + ">",
        "go " * 1000 + "stop",
        generate_text(5, 50_000) + " 1 2 3 4 5 6 7",
    ]
    rows = [
        *enumerate(corpus + EDGE_CASE_TEXTS),
        (None, "n 1 2 3 4 5 6 7"),
        *[(900, "h i j k l m n")] * 2,
    ]

    all_texts = [text for _, text in rows]
    expected = Counter()
    rows_with_spans = zip(
        rows, repeated_spans(all_texts, length), repeated_word_spans(all_texts, n_words)
    )
    for (doc_id, text), byte_spans, word_spans in rows_with_spans:
        removed_offsets = {
            i for start, stop in byte_spans + word_spans for i in range(start, stop)
        }
        kept_bytes = bytes(
            byte
            for i, byte in enumerate((text or "").encode())
            if i not in removed_offsets
        )
        if not removed_offsets or kept_bytes.strip():
            expected[doc_id, text and kept_bytes.decode()] += 1
    assert expected[40, "é1  x1"] == expected[42, corpus[42]] == expected[44, "<>"] == 1

    stripped = records(strip_repeated_spans(texts(spark, rows), length, words=n_words))
    assert Counter((row["doc_id"], row["text"]) for row in stripped) == expected
