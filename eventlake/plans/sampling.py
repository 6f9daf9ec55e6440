"""Reduce storage by keeping all sessions with errors and a weighted sample of the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, some, when, xxhash64

from eventlake.functions.events import identifier, is_error
from eventlake.operators.joins import join_lookup
from eventlake.schemas import EVENT_SCHEMA
from eventlake.sources.file_table import FileTable

_SESSION_KEYS = ("application", "session")


def open_sampled_events(spark: SparkSession, path: str) -> FileTable:
    """Open a table of sampled events, each weighted by the number of events it represents."""
    return FileTable(spark, path, f"{EVENT_SCHEMA}, session string, weight int")


def sample_whole_sessions(
    events: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return the events of the sampled sessions, with their ``session`` and ``weight``.

    Sessions with an error and events without a session are always kept, with weight 1. One in
    ``sampling_factor`` of the other sessions is kept, with that weight, so weighted counts are
    unbiased. Sampling hashes the session key, so it is deterministic across runs and loads.
    """
    keyed = events.withColumn("session", identifier("session"))
    always_sampled = (
        keyed.groupBy(*_SESSION_KEYS)
        .agg(count("*").alias("events"), some(is_error()).alias("failed"))
        .filter("failed OR session IS NULL")
    )
    is_sampled = pmod(xxhash64(lit(seed), *_SESSION_KEYS), lit(sampling_factor)) == 0
    weight = when(col("events").isNotNull(), 1).when(is_sampled, sampling_factor)
    return (
        join_lookup(keyed, always_sampled, _SESSION_KEYS, "events", "left")
        .select(*keyed.columns, weight.alias("weight"))
        .filter("weight IS NOT NULL")
    )
