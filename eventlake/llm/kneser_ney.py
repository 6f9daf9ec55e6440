"""An interpolated modified Kneser-Ney language model (Chen and Goodman, "An empirical study of
smoothing techniques for language modeling", 1998).

    p(w | context) = (count - discount(count) + backoff_mass * p(w | shorter context)) / total

Highest-order n-grams and n-grams at the start of a text use raw counts. Other n-grams use
continuation counts: the number of distinct preceding words. ``total`` is the sum of the counts for
the context, and ``backoff_mass`` is the sum of their discounts. Unigrams are interpolated with a
uniform distribution over the vocabulary plus one unknown token. No pruning is applied.

Counting takes one shuffle per order. Each reducer writes its shard of n-grams as a hash array and
emits partial suffix counts and context totals for the next lower order. Scoring needs no shuffle
because workers memory-map the arrays. Lookups are routed to the shards only when the arrays are too
large for a single worker.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    when,
)

from eventlake.llm.hash_arrays import HashArrays, downcast_unsigned, row_hashes
from eventlake.llm.ngram_counts import (
    NgramCounts,
    Producer,
    reduce_shard,
    shuffle_counts,
)
from eventlake.llm.routed_lookups import compute_with_lookups
from eventlake.llm.rows import (
    chunk_texts,
    content_key,
    text_bytes,
    enrich_by_key,
    with_text_columns,
)
from eventlake.session import Scratch, new_workspace
from eventlake.sources.folders import Folder

# Reserved IDs for start-of-text padding and out-of-vocabulary words. Word IDs start at 1.
_BEGIN, _UNKNOWN = 0, 2**53

# Per n-gram: its count, its total as a context, and its number of successors with count 1, 2 and 3+.
_NUM_STATISTICS = 5

_CHUNK_BYTES = 3 * 2**20
_TOKENS_PER_BATCH = 2**19
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORE_COLUMNS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}

# At about six bytes each, this many n-grams still fit into a worker's page cache.
MAX_MAPPED_NGRAMS = 2_000_000_000


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model, held as a lightweight reference to its arrays in shared storage.

    ``vocabulary`` maps each word to its ID and frequency. ``ngrams`` and ``discounts`` have one
    entry per order, starting at 1, and ``empty_context`` holds the context statistics for unigrams.
    ``tokens`` is the number of training tokens, ``words`` is the vocabulary size, and ``entries``
    is the number of stored n-grams.
    """

    vocabulary: HashArrays
    ngrams: Sequence[HashArrays]
    discounts: np.ndarray
    empty_context: np.ndarray
    tokens: int
    words: int
    entries: int

    def wanted_hashes(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the n-gram hashes that ``score`` looks up, one array per order."""
        stream = self._read(texts)[0]
        return [
            row_hashes(_ngram_columns(stream, n))
            for n in range(1, len(self.ngrams) + 1)
        ]

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """Compute the columns that ``score_documents`` adds."""
        stream, frequencies, lengths = self._read(texts)
        probs = [
            self._probabilities(chunk)
            for chunk in _overlapping_chunks(stream, len(self.ngrams))
        ]
        unigram_log_probs = np.log10(
            (frequencies + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(lengths) - lengths)

        n_known = sum_per_text((frequencies > 0).astype(np.int64))
        scores = sum_per_text(np.log10(np.concatenate(probs)))
        return [
            lengths,
            n_known,
            sum_per_text(unigram_log_probs),
            scores,
            10 ** (-scores / lengths),
        ]

    def _read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded word ID stream, each token's training frequency, and the text lengths."""
        hashes, codes, lengths = _tokenise(texts)
        word_ids, frequencies = self.vocabulary.lookup(hashes)
        word_ids = np.where(frequencies > 0, word_ids, _UNKNOWN).astype(np.uint64)
        return (
            _pad_sequences(word_ids[codes], lengths, len(self.ngrams)),
            frequencies[codes],
            lengths,
        )

    def _probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the probability of each token. ``stream`` must start with a full context."""
        context_size = len(self.ngrams) - 1
        probs = np.full(len(stream), 1 / (self.words + 1))
        context = self.empty_context[:, None]
        for order, (table, discounts) in enumerate(zip(self.ngrams, self.discounts), 1):
            statistics = table.lookup(row_hashes(_ngram_columns(stream, order)))
            count, total = statistics[0], context[0]
            mass = count - discounts[np.minimum(count, 3).astype(np.intp)]
            mass += (discounts[1:] @ context[1:]) * probs
            probs = np.where(total > 0, mass / np.maximum(total, 1), probs)
            if order <= context_size:
                probs, context = probs[1:], statistics[1:, :-1]
        return probs[stream[context_size:] != _BEGIN]


def fit_kneser_ney_model(
    documents: DataFrame,
    order: int = 3,
    *,
    text: str = "text",
    shard_entries: int = 1_000_000,
) -> KneserNeyModel:
    """Fit a model of the given order on all rows and write it to a new folder in shared storage.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended; a null
    text has only the end token. Duplicate rows are counted each time. Empty input yields a model
    that assigns probability 1 to the unknown token. ``shard_entries`` controls file size, and
    therefore memory per task; it does not affect the scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    workspace = new_workspace(spark)
    texts = documents.select(text_bytes(text).alias("text"))

    def create_table(name: str, entries: int, width: int, key_bits: int) -> HashArrays:
        folder = Folder.at(spark, f"{workspace}/{workspace.rpartition('/')[2]}-{name}")
        return HashArrays(folder, entries // shard_entries + 1, width, key_bits)

    with Scratch(spark) as scratch:
        word_counts = scratch.write(_count_words(texts))
        vocab_size, n_tokens = word_counts.agg(
            F.count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        vocabulary = create_table("words", 4 * vocab_size, 2, 64)
        _store_vocabulary(word_counts, vocabulary)

    sizes = [4 * vocab_size] + [n_tokens] * (order - 1)
    ngrams = [
        create_table(f"{n}-grams", size, _NUM_STATISTICS, 32)
        for n, size in enumerate(sizes, 1)
    ]
    df = texts
    producer = _highest_order_producer(vocabulary, order)
    for n in range(order, 0, -1):
        df = shuffle_counts(df, producer, n, ngrams[n - 1].shards)
        producer = _lower_order_producer(ngrams[n - 1], n)
    _run_shuffle_chain(df, producer)

    summaries = [_summarise_histogram(table.histogram(spark)) for table in ngrams]
    total, n1, n2, n3, n4, n5_plus = summaries[0]
    empty_context = np.array([total, n1, n2, n3 + n4 + n5_plus], np.float64)
    discounts = np.array(
        [(0, *estimate_discounts(*summary[1:5])) for summary in summaries]
    )
    entries = sum(sum(summary[1:]) for summary in summaries)
    return KneserNeyModel(
        vocabulary, ngrams, discounts, empty_context, n_tokens, vocab_size, entries
    )


def score_documents(
    documents: DataFrame,
    model: KneserNeyModel,
    text: str = "text",
    max_mapped_ngrams: int = MAX_MAPPED_NGRAMS,
) -> DataFrame:
    """Add language model scores to every row, replacing existing columns of the same name.

    - ``n_tokens``: the token count, including the end token; ``n_known``: tokens seen in training.
    - ``score``: the log10 probability of the whole text; ``perplexity``: its per-token perplexity.
    - ``base_score``: the log10 probability under a unigram baseline with add-0.5 smoothing.

    Null text is treated as empty, so it has one token. Duplicate rows are preserved. Every worker
    memory-maps the whole model if it has at most ``max_mapped_ngrams`` entries, and otherwise only
    the vocabulary. The scores are the same either way.
    """
    if model.entries <= max_mapped_ngrams:
        for table in model.ngrams:
            table.distribute(documents.sparkSession)
        schema = ", ".join(map(" ".join, _SCORE_COLUMNS.items()))
        return with_text_columns(documents, text, model.score, schema, _CHUNK_BYTES)
    key = content_key(text)
    scores = compute_with_lookups(
        documents.select(key.alias("key"), text_bytes(text).alias("text")).distinct(),
        model.ngrams,
        model.wanted_hashes,
        lambda texts, lookup_results: replace(model, ngrams=lookup_results).score(
            texts
        ),
        _SCORE_COLUMNS,
    )
    return enrich_by_key(
        documents, key, scores, lambda row: {name: row[name] for name in _SCORE_COLUMNS}
    )


def estimate_discounts(*counts_of_counts: int) -> tuple[float, float, float]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to fixed discounts if the estimate is undefined or out of range, which can happen on
    a small or atypical corpus.
    """
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, 1))
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _tokenise(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count per text."""
    # The end token is the empty string, which the splitter emits only at the end of a text.
    terminated = [
        text + b" " if text else text for text in (raw.lower().strip() for raw in texts)
    ]
    split = pc.ascii_split_whitespace(
        pa.array(terminated, pa.large_binary()).view(pa.large_string())
    )
    tokens = split.values.view(pa.large_binary()).dictionary_encode()
    distinct = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return (
        hashes,
        tokens.indices.to_numpy(),
        np.diff(split.offsets.to_numpy()).astype(np.int64),
    )


def _pad_sequences(word_ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Insert ``order - 1`` padding tokens before each text in a flat array of word IDs."""
    return np.insert(
        word_ids, np.repeat(np.cumsum(lengths) - lengths, order - 1), _BEGIN
    )


def _overlapping_chunks(stream: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Split a stream into bounded chunks that overlap by ``order - 1`` tokens."""
    for start in range(0, len(stream) - order + 1, _TOKENS_PER_BATCH):
        yield stream[start : start + _TOKENS_PER_BATCH + order - 1]


def _ngram_columns(stream: np.ndarray, order: int) -> list[np.ndarray]:
    return [
        stream[offset : len(stream) - order + 1 + offset] for offset in range(order)
    ]


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``hash`` and ``count`` of each distinct token."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                pa.table({"hash": hashes.view(np.int64), "count": np.bincount(codes)})
                for hashes, codes, _ in map(
                    _tokenise, chunk_texts(batch["text"], _CHUNK_BYTES)
                )
            ]
            by_word = pa.concat_tables(chunk_counts).group_by("hash", use_threads=False)
            batch_counts = by_word.aggregate([("count", "sum")])
            yield from batch_counts.rename_columns({"count_sum": "count"}).to_batches()

    partial_counts = texts.mapInArrow(count_batches, "hash bigint, count bigint")
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def _store_vocabulary(word_counts: DataFrame, vocabulary: HashArrays) -> None:
    """Write the vocabulary, assigning word IDs by descending frequency within each shard.

    IDs are interleaved across shards, so they are unique without any coordination.
    """

    def write_shard(key: tuple[pa.Scalar], words: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        hashes = words["hash"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(hashes)
        counts = words["count"].to_numpy()[sort_indices]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        word_ids = ranks * vocabulary.shards + shard + 1
        vocabulary.write_shard(shard, hashes[sort_indices], [word_ids, counts])
        return pa.table({"shard": [shard]})

    shard = pmod(shiftrightunsigned("hash", 1), lit(vocabulary.shards)) * 2
    shard = (shard + col("hash").bitwiseAND(1)) % vocabulary.shards
    by_shard = word_counts.withColumn("shard", shard).groupBy("shard")
    by_shard.applyInArrow(write_shard, "shard bigint").write.save(
        format="noop", mode="append"
    )
    vocabulary.distribute(word_counts.sparkSession)


def _highest_order_producer(vocabulary: HashArrays, order: int) -> Producer:
    def produce(batches: Iterable[pa.RecordBatch]) -> Iterator[NgramCounts]:
        for batch in batches:
            for hashes, codes, lengths in map(
                _tokenise, chunk_texts(batch["text"], _CHUNK_BYTES)
            ):
                word_ids = downcast_unsigned(vocabulary.lookup(hashes)[0])
                for chunk in _overlapping_chunks(
                    _pad_sequences(word_ids[codes], lengths, order), order
                ):
                    is_token = chunk[order - 1 :] != _BEGIN
                    words = [
                        column[is_token] for column in _ngram_columns(chunk, order)
                    ]
                    yield NgramCounts(words, [np.ones(len(words[0]), np.uint8)])

    return produce


def _lower_order_producer(table: HashArrays, order: int) -> Producer:
    def produce(batches: Iterable[pa.RecordBatch]) -> Iterator[NgramCounts]:
        for shard, hashes, (words, sums) in reduce_shard(batches, order, table.shards):
            count, zeros = sums[0], np.zeros(len(hashes), np.uint8)
            # An n-gram with two or more padding tokens is just a shorter start-of-text n-gram.
            is_valid = words[1] != _BEGIN if order > 1 else zeros == 0
            statistics = [*sums, *[zeros] * (_NUM_STATISTICS - len(sums))]
            table.write_shard(
                shard, hashes[is_valid], [column[is_valid] for column in statistics]
            )
            if order == 1:
                continue
            is_observed = count > 0
            suffix_stats = [
                np.where(is_valid, 1, count),
                *[zeros] * (_NUM_STATISTICS - 1),
            ]
            yield _filter_counts(words[1:], suffix_stats, is_observed)
            count_buckets = [
                mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)
            ]
            yield _filter_counts(
                words[:-1], [zeros, count, *count_buckets], is_observed & is_valid
            )

    return produce


def _filter_counts(
    words: list[np.ndarray], sums: list[np.ndarray], mask: np.ndarray
) -> NgramCounts:
    return NgramCounts(
        [column[mask] for column in words], [column[mask] for column in sums]
    )


def _run_shuffle_chain(df: DataFrame, final_stage: Producer) -> None:
    """Trigger the shuffles with a no-op write. The final stage writes its shard and emits no rows."""
    df.mapInArrow(final_stage, "nothing int").write.save(format="noop", mode="append")


def _summarise_histogram(histogram: DataFrame) -> list[int]:
    """Return the sum of all counts, followed by the number of n-grams with count 1, 2, 3, 4 and 5+."""
    value, entries = col("value"), col("entries")
    by_count = [
        F.sum(when(least(value, lit(5)) == count, entries)) for count in range(1, 6)
    ]
    return [
        total or 0 for total in histogram.agg(F.sum(value * entries), *by_count).first()
    ]
