"""Tests for the Kneser-Ney model against a pure-Python reference, plus its storage and shuffle."""

import math
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark import TaskContext

from eventlake.llm.hash_arrays import HashArrays
from eventlake.llm.kneser_ney import (
    fit_kneser_ney_model,
    estimate_discounts,
    score_documents,
)
from eventlake.llm.ngram_counts import NgramCounts, reduce_shard, shuffle_counts
from eventlake.sources.folders import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, texts
from tests.support import records, collect_tuples


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), " end"]


class ReferenceModel:
    def __init__(self, train_texts, order):
        self.order, self.occurrences = order, Counter()
        self.counts = {n: Counter() for n in range(1, order + 1)}
        for text in train_texts:
            self.occurrences.update(tokenize(text))
            for ngram in self.ngrams(text):
                self.counts[len(ngram)][ngram] += 1
        for n in range(order, 1, -1):
            self.counts[n - 1].update(ngram[1:] for ngram in self.counts[n])
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts(*(count_of_counts[k] for k in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def ngrams(self, text):
        padded = (" begin", *tokenize(text))
        return [
            padded[max(0, end - self.order) : end] for end in range(2, len(padded) + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.occurrences) + 1)
        backoff_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        total = self.totals[context]
        return (
            (discounted + self.freed[context] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, all_texts):
        smoothed_total = self.occurrences.total() + 0.5 * (len(self.occurrences) + 1)
        for text in all_texts:
            counts = [self.occurrences[token] for token in tokenize(text)]
            yield {
                "n_tokens": len(counts),
                "n_known": sum(map(bool, counts)),
                "base_score": sum(
                    math.log10((count + 0.5) / smoothed_total) for count in counts
                ),
                "score": sum(
                    math.log10(self.chance(ngram)) for ngram in self.ngrams(text)
                ),
            }


def assert_same_scores(actual_rows, expected_rows):
    for row, expected in zip(actual_rows, expected_rows, strict=True):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def zipf_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n_words))


@pytest.mark.parametrize(
    ("order", "shard_entries"), [(1, 10**6), (2, 10**6), (3, 2000), (4, 10**6)]
)
def test_scores_match_reference_model(spark, order, shard_entries):
    train_texts = (
        [zipf_text(n, n % 90) for n in range(200)]
        + EDGE_CASE_TEXTS
        + ["a a a a a a"] * 3
    )
    held_out_texts = [zipf_text(n, 50) for n in range(300, 310)] + [
        "unseen w1 words",
        "  W1\tw1 ",
    ]
    model = fit_kneser_ney_model(
        texts(spark, list(enumerate(train_texts))), order, shard_entries=shard_entries
    )
    actual = records(
        score_documents(
            texts(spark, list(enumerate(train_texts + held_out_texts))), model
        )
    )
    assert_same_scores(
        actual, ReferenceModel(train_texts, order).scores(train_texts + held_out_texts)
    )
    for row in actual:
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )


def test_model_too_large_to_memory_map_matches_reference(spark):
    train_texts = [zipf_text(n, 60) for n in range(50)] + EDGE_CASE_TEXTS * 2
    model = fit_kneser_ney_model(
        texts(spark, list(enumerate(train_texts))), shard_entries=1000
    )
    rows = list(enumerate([*train_texts, zipf_text(99, 500), "unseen words"]))
    actual = records(score_documents(texts(spark, rows), model, max_mapped_ngrams=10))
    actual.sort(key=lambda row: row["doc_id"])
    assert_same_scores(
        actual, ReferenceModel(train_texts, 3).scores(text for _, text in rows)
    )


def test_tasks_that_fail_after_shard_write_are_retried(spark, monkeypatch):
    original_write = Folder.write

    def write_and_fail_once(*args):
        original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    monkeypatch.setattr(Folder, "write", write_and_fail_once)
    train_texts = [zipf_text(n, 60) for n in range(30)]
    documents = texts(spark, list(enumerate(train_texts)))
    actual = records(
        score_documents(documents, fit_kneser_ney_model(documents, shard_entries=1500))
    )
    assert_same_scores(actual, ReferenceModel(train_texts, 3).scores(train_texts))


def test_arrays_on_remote_storage_are_copied_to_workers(spark, monkeypatch):
    def make_remote_folder(session, location):
        folder = original_at(session, location)
        return Folder(
            folder.uri, fs.SubTreeFileSystem("/", folder.filesystem), folder.path[1:]
        )

    original_at = Folder.at
    monkeypatch.setattr(
        "eventlake.llm.kneser_ney.Folder", SimpleNamespace(at=make_remote_folder)
    )
    train_texts = [zipf_text(n, 60) for n in range(10)]
    documents = texts(spark, list(enumerate(train_texts)))
    actual = records(
        score_documents(documents, fit_kneser_ney_model(documents, order=2))
    )
    assert_same_scores(actual, ReferenceModel(train_texts, 2).scores(train_texts))


def test_text_longer_than_one_chunk_is_fully_scored(spark):
    train_texts = ["a b c " * 200_000, "c b a"]
    documents = texts(spark, list(enumerate(train_texts)))
    actual = records(
        score_documents(
            documents, fit_kneser_ney_model(documents, shard_entries=100_000)
        )
    )
    assert_same_scores(actual, ReferenceModel(train_texts, 3).scores(train_texts))


def test_reference_probabilities_sum_to_one_with_estimated_discounts():
    model = ReferenceModel([zipf_text(n, 80) for n in range(100)], 3)
    assert estimate_discounts(100, 25, 10, 5) == pytest.approx((2 / 3, 1.2, 5 / 3))
    for context in [(" begin",), ("w1", "w1"), ("unseen", "w2"), ("w1", "unseen")]:
        probabilities = [
            model.chance((*context, word)) for word in [*model.occurrences, "unseen"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    (row,) = records(
        score_documents(
            texts(spark, [(1, "a b")]), fit_kneser_ney_model(texts(spark, []))
        )
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


@pytest.mark.parametrize("key_bits", [32, 64])
def test_hash_arrays_round_trip(spark, tmp_path, key_bits):
    rng = np.random.default_rng(0)
    hashes = np.union1d(
        rng.integers(0, 2**64, 5000, np.uint64), np.uint64([0, 2**64 - 1])
    )
    columns = np.array(
        [rng.integers(1, 4, len(hashes)), rng.integers(0, 2**40, len(hashes))]
    )
    table = HashArrays(Folder.at(spark, f"file:{tmp_path}"), 4, 2, key_bits)
    for shard in range(3):
        table.write_shard(
            shard, hashes[hashes % 4 == shard], columns[:, hashes % 4 == shard]
        )
    assert (table.lookup(hashes) == columns * (hashes % 4 < 3)).all()
    assert not table.lookup(rng.integers(0, 2**64, 5000, np.uint64)).any()


def test_multi_stage_shuffle_preserves_counts(spark):
    def map_counts(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().astype(np.uint32)
            yield NgramCounts([ids % 7, ids % 300], [np.ones(len(ids), np.uint8)])

    def reduce_counts(batches):
        for _, _, counts in reduce_shard(batches, 2, 11):
            columns = [column.astype(np.int64) for column in counts.words + counts.sums]
            yield pa.record_batch(columns, ["a", "b", "n"])

    blocks = shuffle_counts(
        spark.range(10_000), map_counts, order=2, shards=11, fan_out=3
    )
    actual = collect_tuples(blocks.mapInArrow(reduce_counts, "a long, b long, n long"))
    expected = Counter((n % 7, n % 300) for n in range(10_000))
    assert sorted(actual) == sorted((*pair, count) for pair, count in expected.items())
