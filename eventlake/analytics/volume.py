"""Volume analytics: event counts, partition statistics and gaps between events."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    format_string,
    grouping,
    lag,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from eventlake.functions.events import has_type
from eventlake.functions.text import null_if_empty
from eventlake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
)
from eventlake.operators.copies import repeat_rows
from eventlake.operators.groups import map_groups
from eventlake.operators.ordered import (
    RunningAggregate,
    exact_percentiles,
    with_preceding_aggregates,
)
from eventlake.schemas import CALENDAR_KEYS, PARTITION_KEYS
from eventlake.sources.lake import (
    partition_path,
    count_rows_per_partition,
    with_date_columns,
)

_EVENT_COLUMNS = ("application", "timestamp", "type", *CALENDAR_KEYS)
_TYPE_COUNTS = {"errors": "Error", "traces": "Trace", "performances": "Performance"}


def union_sources(lake_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Union lake rows with new events, tagging each with its ``source``. Duplicates are kept."""
    stored_events = lake_rows.select(lit("lake").alias("source"), *_EVENT_COLUMNS)
    new_events = with_date_columns(events).select(
        lit("new").alias("source"), *_EVENT_COLUMNS
    )
    return stored_events.unionByName(new_events)


def build_load_manifest(events: DataFrame, table: str) -> DataFrame:
    """List the events' target partitions with their logical paths and row counts.

    Names are reported verbatim, even those that the lake escapes or hashes in physical paths.
    """
    keyed_events = with_date_columns(events).withColumn(
        "application", null_if_empty(col("application"))
    )
    return count_rows_per_partition(keyed_events, "events").select(
        *PARTITION_KEYS, partition_path(table).alias("partition_path"), "events"
    )


def partition_rollup_counts(lake_rows: DataFrame) -> DataFrame:
    """Count events by type at each partition ``depth``, from 0 (grand total) to 4 (one day)."""
    # Pre-aggregate by day so the rollup does not expand every input row five times.
    daily_counts = lake_rows.groupBy(*PARTITION_KEYS, "type").count()
    depth = sum(1 - grouping(key) for key in PARTITION_KEYS)
    type_counts = [
        F.sum(when(has_type(name), col("count")).otherwise(0)).alias(column)
        for column, name in _TYPE_COUNTS.items()
    ]
    return (
        daily_counts.rollup(*PARTITION_KEYS)
        .agg(
            depth.cast("int").alias("depth"),
            F.sum("count").alias("events"),
            *type_counts,
        )
        .select("depth", *PARTITION_KEYS, "events", *_TYPE_COUNTS)
        .withColumn("others", col("events") - sum(map(col, _TYPE_COUNTS)))
    )


def partition_completion_delays(lake_rows: DataFrame) -> DataFrame:
    """Compute per-application percentiles of the delay from day end to a partition's last write.

    Compaction or reports that run before the last write have to be rerun.
    """
    date_text = format_string("%04d-%d-%d", *CALENDAR_KEYS)
    day_end = unix_seconds(date_text.try_cast("timestamp")) + DAY
    delay_seconds = (unix_seconds("last_written") - day_end).alias("seconds")
    histogram = (
        lake_rows.groupBy(*PARTITION_KEYS)
        .agg(F.max("written_at").alias("last_written"))
        .groupBy("application", delay_seconds)
        .count()
        .filter("seconds IS NOT NULL")
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return exact_percentiles(
        histogram, ["application"], "seconds", percentiles, F.sum("count").alias("days")
    ).select("application", "days", *percentiles)


def find_event_gaps(events: DataFrame, min_seconds: int = 6 * HOUR) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between an application's consecutive events.

    Such a gap cannot fit in a time bucket of that size, so only each bucket's min and max matter.
    """
    buckets = (
        events.filter("timestamp IS NOT NULL")
        .groupBy("application", time_bucket("timestamp", min_seconds).alias("period"))
        .agg(F.min("timestamp").alias("silent_until"), F.max("timestamp").alias("last"))
    )
    gap_start = lag("last").over(Window.partitionBy("application").orderBy("period"))
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        buckets.select("application", gap_start.alias("silent_from"), "silent_until")
        .withColumn(
            "silent_seconds", call_function("div", gap_micros, lit(MICROS_PER_SECOND))
        )
        .filter(col("silent_seconds") >= min_seconds)
    )


def map_application_days(
    events: DataFrame, function: Callable, schema: str, **options: Any
) -> DataFrame:
    """Apply ``function`` to the events grouped by application and UTC day; see ``map_groups``."""
    return map_groups(
        with_date_columns(events), PARTITION_KEYS, function, schema, **options
    )


def with_inter_event_times(events: DataFrame) -> DataFrame:
    """Add ``pause_us``, the time since the application's previous distinct timestamp that day.

    A grouped map streams each day in order, carrying only two timestamps between batches.
    """
    events = events.select("application", "timestamp", "type")
    schema = f"{with_date_columns(events).schema.toDDL()}, pause_us bigint"
    return map_application_days(
        events, _inter_event_times_for_day, schema, order=["timestamp"], use_arrow=True
    )


def _inter_event_times_for_day(
    day: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    distinct_timestamps = np.empty(0, np.int64)
    for batch in day:
        # Null timestamps form their own group, so filling them with 0 makes them all tie.
        timestamps = batch["timestamp"].cast(pa.int64()).fill_null(0).to_numpy()
        distinct_timestamps = np.union1d(distinct_timestamps[-2:], timestamps)
        indices = np.searchsorted(distinct_timestamps, timestamps)
        deltas = pa.array(
            timestamps - distinct_timestamps[indices - 1], mask=indices == 0
        )
        yield batch.append_column("pause_us", deltas)


def with_inter_event_times_bucketed(events: DataFrame) -> DataFrame:
    """Like ``with_inter_event_times``, but in 10-second buckets for days too large for one task."""
    events = with_date_columns(events.select("application", "timestamp", "type"))
    distinct_events = with_preceding_aggregates(
        events.groupBy(*events.columns).count(),
        PARTITION_KEYS,
        unix_micros("timestamp"),
        time_bucket("timestamp", 10),
        {"previous": RunningAggregate(F.max, col("timestamp"))},
    )
    with_deltas = distinct_events.withColumn(
        "pause_us", micros_between("previous", "timestamp")
    )
    return repeat_rows(with_deltas.drop("previous"), "count")
