"""Data quality reports: event schema conformance and attribute profiling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    map_entries,
    sha2,
    sort_array,
    spark_partition_id,
    to_json,
    unhex,
    when,
    year,
)

from eventlake.functions.events import data_or_marker, lacks_data, normalized_type
from eventlake.functions.text import byte_length, parse_unsigned_int
from eventlake.operators.joins import join_on
from eventlake.schemas import CALENDAR_KEYS, SERVED_YEARS
from eventlake.session import shuffle_partitions
from eventlake.sources.lake import with_date_columns

_DIGEST_LENGTH = 64


def explode_attributes(events: DataFrame) -> DataFrame:
    """Return one row per event and attribute. Events without attributes get the marker entry."""
    entry = explode(data_or_marker()).alias("data_key", "data_value")
    return with_date_columns(events).select(
        "application", "timestamp", "type", *CALENDAR_KEYS, entry
    )


def type_variants(events: DataFrame) -> DataFrame:
    """Count events per application and raw ``type`` value, with the normalized type it maps to."""
    normalized = normalized_type(col("raw_type"))
    return (
        events.groupBy("application", col("type").alias("raw_type"))
        .agg(count("*").alias("events"))
        .withColumns({"type": normalized, "is_valid": normalized.isNotNull()})
        .select("application", "raw_type", "type", "is_valid", "events")
    )


def quality_report(
    events: DataFrame, years: tuple[int, int] = SERVED_YEARS
) -> DataFrame:
    """Count the events per application that fail each check, pass all checks, or are duplicates."""
    # Attributes can reach tens of kilobytes, so compare rows by a hash of them.
    attributes_hash = unhex(sha2(to_json(sort_array(map_entries("data"))), 256))
    event_counts = events.groupBy(
        "application",
        "timestamp",
        "type",
        lacks_data().alias("lacks_data"),
        attributes_hash,
    ).count()
    violations = {
        "no_time": col("timestamp").isNull(),
        "outside_years": coalesce(~year("timestamp").between(*years), lit(False)),
        "invalid_type": normalized_type().isNull(),
        "no_data": col("lacks_data"),
    }
    return (
        event_counts.withColumns(violations)
        .groupBy("application")
        .agg(
            F.sum("count").alias("events"),
            *(_weighted_count_if(col(name)).alias(name) for name in violations),
            _weighted_count_if(~greatest(*violations)).alias("clean"),
            F.sum(col("count") - 1).alias("possible_repeats"),
        )
    )


def profile_attribute_keys(events: DataFrame) -> DataFrame:
    """Report coverage, value statistics and size in bytes per application and attribute key."""
    value = col("value")
    # Hash long values before the shuffle. Unhashed values are shorter, so cannot equal a hash.
    value_or_hash = when(byte_length(value) < _DIGEST_LENGTH, value).otherwise(
        sha2(value, 256)
    )
    key_stats = (
        events.select("application", explode("data").alias("data_key", "value"))
        .groupBy("application", "data_key", value_or_hash.alias("short_form"))
        .agg(count("*").alias("count"), F.sum(byte_length(value)).alias("value_bytes"))
        .groupBy("application", "data_key")
        .agg(
            F.sum("count").alias("entries"),
            _weighted_count_if(col("short_form").isNull()).alias("null_values"),
            count("short_form").alias("distinct_values"),
            _weighted_count_if(parse_unsigned_int(col("short_form")).isNotNull()).alias(
                "integer_values"
            ),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    totals = events.groupBy("application").agg(count("*").alias("events"))
    return join_on(key_stats, totals, ["application"]).select(
        "application",
        "data_key",
        "entries",
        (col("entries") / col("events")).alias("coverage"),
        "null_values",
        "distinct_values",
        "integer_values",
        "value_bytes",
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find values that make up at least ``min_share`` of their key's entries, using top-k sketches.

    A sketch that tracks m values miscounts by at most 2.7/m of the entries, here about a quarter of
    ``min_share``. So no heavy hitter is missed, and no value below half that share is reported.
    """
    top_k, max_items_tracked = (
        lit(math.ceil(factor / min_share)) for factor in (2, 12)
    )
    sketch = call_function("approx_top_k_accumulate", col("value"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_values = call_function("approx_top_k_estimate", merged_sketch, top_k)
    # Every task produces a sketch for each hot key, so merge them in two stages using a salt.
    num_salt_buckets = math.isqrt(shuffle_partitions(events.sparkSession))
    return (
        events.select(explode("data").alias("data_key", "value"))
        .filter("value IS NOT NULL")
        .groupBy("data_key", spark_partition_id() % num_salt_buckets)
        .agg(count("*").alias("entries"), sketch.alias("sketch"))
        .groupBy("data_key")
        .agg(F.sum("entries").alias("key_entries"), top_values.alias("top"))
        .select(
            "data_key", "key_entries", inline("top").alias("data_value", "estimate")
        )
        .filter(col("estimate") >= 0.75 * min_share * col("key_entries"))
        .select("data_key", "data_value", "key_entries", "estimate")
    )


def _weighted_count_if(condition: Column) -> Column:
    """Like ``count_if``, but weight each row by its ``count`` column."""
    return F.sum(when(condition, col("count")).otherwise(0))
