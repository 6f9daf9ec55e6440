"""Build a training data mix from raw documents.

The pipeline removes toxic documents, near duplicates, remaining repeated passages and
benchmark-contaminated documents, in that order, then mixes the rest by target source weight.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and
``sf_dir`` contains the labels and the benchmark. All stages but the last return the columns of
``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import queries
from eventlake.llm.decontamination import drop_contaminated, find_contamination
from eventlake.llm.repeats import strip_repeated_spans
from eventlake.llm.simhash import drop_near_duplicates
from eventlake.llm.toxicity import drop_toxic
from eventlake.session import Scratch, configure, materialize_as_parquet


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXIC_FROM
    )


def keep_one_of_each_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near duplicates.

    Texts without words form a single cluster. Exact duplicate rows are also deduplicated.
    """
    configure(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage from the texts and update ``n_chars``.

    A passage qualifies at 400 bytes or over 50 words. A document is dropped if the removal leaves
    only whitespace. All others are kept, including null and empty texts.
    """
    configure(spark)
    return strip_repeated_spans(
        docs, queries.REPEAT_BYTES, words=queries.REPEAT_WORDS, size="n_chars"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a window of benchmark text. Null and empty texts are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, find_contamination(docs, benchmark, queries.BENCHMARK_WINDOW)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per block of words, with the ids of its documents.

    A null source is treated as a separate source. Texts without words are excluded.
    """
    configure(spark)
    return queries.plan_source_mix(docs).blocks(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", keep_one_of_each_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    *cleaning_stages, mixing_stage = (stage for _, stage in PIPELINE_STAGES)
    docs = queries.read_documents(spark, sf_dir)
    with Scratch(spark) as scratch:
        for stage in cleaning_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
        return materialize_as_parquet(mixing_stage(spark, docs, sf_dir))
