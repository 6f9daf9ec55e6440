"""Queries that run the corpus operators with production settings on a folder of tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label), each as
``<name>.parquet``. Models are trained on 80% of the documents, and ``held_out`` flags the rest.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from eventlake.llm import quality, toxicity
from eventlake.llm.decontamination import contamination_report, find_contamination
from eventlake.llm.embedding_dedup import cluster_embeddings
from eventlake.llm.kneser_ney import fit_kneser_ney_model, score_documents
from eventlake.llm.language import fit_language_model, identify_language
from eventlake.llm.mixing import MixPlan, plan_mix, cyclic_weights
from eventlake.llm.repeats import remove_repeats
from eventlake.llm.rows import text_bytes
from eventlake.llm.sampling import labelled_documents
from eventlake.llm.simhash import cluster_near_duplicates
from eventlake.llm.token_counts import count_tokens
from eventlake.session import configure

TOXIC_FROM = 0.5
GOOD_FROM = 0.3
REPEAT_BYTES = 400
REPEAT_WORDS = 51
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.93
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Writers close a row group at about this size, so a smaller file is usually read by a single task.
_ONE_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents for CPU-heavy work, repartitioning a single small file to use all cores."""
    documents = read_table(spark, folder, "documents")
    if len(documents.inputFiles()) == 1:
        size_row = documents.select(
            documents.metadataColumn("_metadata")["file_size"]
        ).first()
        if size_row and 2**20 < size_row[0] < _ONE_ROW_GROUP_BYTES:
            return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    return toxicity.fit_toxicity_model(
        _load_examples(spark, folder, "toxic", toxicity.MAX_EXAMPLES)
    )


def plan_source_mix(documents: DataFrame) -> MixPlan:
    """Plan a corpus-sized source mix using the production weights and epoch limit."""
    return plan_mix(documents, cyclic_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language."""
    model = fit_language_model(
        read_table(spark, sf_dir, "documents").filter(_fold() != 0)
    )
    predictions = identify_language(read_documents(spark, sf_dir), model)
    return predictions.select("doc_id", _is_held_out(0), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = toxicity.score_toxicity(
        read_documents(spark, sf_dir), train_toxicity_model(spark, sf_dir)
    )
    return _to_predictions(scored, TOXIC_FROM)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplication statistics and a digest of its deduplicated text.

    Repeats of at least 400 bytes are removed. ``n_repeated_words`` counts the words in repeated
    passages of over 50 words, including passages below the byte threshold for removal.
    """
    return remove_repeats(
        read_documents(spark, sf_dir), REPEAT_BYTES, words=REPEAT_WORDS
    ).select(
        "doc_id",
        _n_bytes(),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    usage = plan_source_mix(read_documents(spark, sf_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    documents = read_documents(spark, sf_dir)
    hits = find_contamination(
        documents, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )
    return contamination_report(documents, hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# DuckDB equivalent of ``benchmark_overlap``, used as a reference in tests.
BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, words[start:start + {BENCHMARK_WINDOW - 1}] AS passage
    FROM (SELECT *, unnest(range(greatest(len(words) - {BENCHMARK_WINDOW - 1}, 1))) + 1 AS start
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0)),
places AS (
    SELECT doc_id, words, size, unnest(range(len(words) - size + 1)) + 1 AS start
    FROM texts, (SELECT DISTINCT len(passage) AS size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place
        FROM places JOIN windows ON passage = words[start:start + size - 1])
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    model = quality.fit_quality_model(
        _load_examples(spark, sf_dir, "quality", quality.MAX_EXAMPLES)
    )
    return _to_predictions(
        quality.score_quality(read_documents(spark, sf_dir), model), GOOD_FROM
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a Kneser-Ney trigram model trained on the corpus."""
    documents = read_documents(spark, sf_dir)
    model = fit_kneser_ney_model(documents.filter(_fold() != 1), order=3)
    return score_documents(documents, model).select(
        "doc_id",
        _is_held_out(1),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the representative to keep."""
    clusters = cluster_embeddings(read_table(spark, sf_dir, "embeddings"), MIN_COSINE)
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens using the vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_documents(spark, sf_dir), path).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _load_examples(
    spark: SparkSession, folder: str, label: str, max_rows: int
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(_fold() != 0)
    return labelled_documents(
        read_table(spark, folder, "documents"), labels, label, max_rows
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(0), "score", predicted)


def _fold() -> Column:
    """Hash each document into one of five folds. Null ids are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5


def _is_held_out(fold: int) -> Column:
    return _fold().eqNullSafe(fold).alias("held_out")


def _n_bytes() -> Column:
    return length(text_bytes("text")).cast("long").alias("n_bytes")
