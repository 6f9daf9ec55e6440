"""Event count tables, updated incrementally by each micro-batch.

Events may arrive arbitrarily late, so a streaming aggregation could never evict state, and clients
control the grouping keys. The stored counts serve as the state instead. They are bucketed by week,
and a micro-batch reads only the buckets its events fall into.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, to_date
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.events import is_error
from eventlake.functions.times import DAY, time_bucket
from eventlake.operators.joins import join_on, outer_join_counts
from eventlake.session import cached
from eventlake.sources.file_table import FileTable
from eventlake.streaming.runner import run_stream

DAILY_COUNT_SCHEMA = (
    "application string, event_day date, type string, events bigint, last_time timestamp,"
    " bucket int"
)
_WINDOW_COUNT_SCHEMA = (
    "application string, window_start timestamp, events bigint, errors bigint"
)
ERROR_ALERT_SCHEMA = f"{_WINDOW_COUNT_SCHEMA}, error_rate double"

# Week buckets wrap around to bound the partition count when client clocks are wrong.
_WEEK_BUCKETS = 32


def open_daily_counts(spark: SparkSession, path: str) -> FileTable:
    """Open the table of event counts per application, UTC day and type."""
    return FileTable(spark, path, DAILY_COUNT_SCHEMA, ["bucket"], keep_replaced=False)


def maintain_daily_counts(
    events: DataFrame, counts: FileTable, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily counts affected by each micro-batch, however late its events are."""
    keys = ["application", "event_day", "type", "bucket"]

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("events").alias("events"), F.max("last_time").alias("last_time")
        )

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        counts.upsert(
            aggregate_counts(batch),
            keys,
            lambda old, new: aggregate_counts(old.unionByName(new)),
            load_id,
        )

    increments = events.select(
        "application",
        to_date("timestamp").alias("event_day"),
        "type",
        lit(1).alias("events"),
        col("timestamp").alias("last_time"),
        _week_bucket("timestamp"),
    )
    return run_stream(increments, checkpoint, upsert_batch, every)


def open_error_alerts(spark: SparkSession, path: str) -> FileTable:
    """Open the table of windows in which an application reached the error thresholds."""
    return FileTable(spark, path, ERROR_ALERT_SCHEMA, keep_replaced=False)


def maintain_error_alerts(
    events: DataFrame,
    alerts: FileTable,
    checkpoint: str,
    *,
    window: str = "15 minutes",
    slide: str = "5 minutes",
    min_errors: int = 3,
    min_rate: float = 0.25,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each sliding window that reaches both thresholds.

    An alert is removed when late events bring its error rate below ``min_rate``.
    """
    keys = ["application", "window_start"]
    schema = f"{_WINDOW_COUNT_SCHEMA}, bucket int"
    bucketed_keys = [*keys, "bucket"]
    totals = FileTable(
        alerts.spark, f"{checkpoint}/sums", schema, ["bucket"], keep_replaced=False
    )
    should_alert = (col("errors") >= min_errors) & (col("error_rate") >= min_rate)

    def merge_alerts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = join_on(existing, updates.select(*keys), keys, "left_anti")
        with_rate = updates.drop("bucket").withColumn(
            "error_rate", col("errors") / col("events")
        )
        return unchanged.unionByName(with_rate.filter(should_alert))

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        batch_counts = (
            batch.groupBy("application", F.window("timestamp", window, slide))
            .agg(count("*").alias("events"), count_if("is_error").alias("errors"))
            .select(
                "application",
                col("window.start").alias("window_start"),
                "events",
                "errors",
            )
            .withColumn("bucket", _week_bucket("window_start"))
        )
        with cached(batch_counts):
            totals.upsert(
                batch_counts,
                bucketed_keys,
                lambda *dfs: outer_join_counts(bucketed_keys, *dfs),
                load_id,
            )
            bucket_totals = totals.read_files(totals.files_in(batch_counts))
            alerts.upsert(
                join_on(bucket_totals, batch_counts, keys, "left_semi"),
                keys,
                merge_alerts,
                load_id,
            )

    flagged_events = events.select(
        "application", "timestamp", is_error().alias("is_error")
    )
    return run_stream(flagged_events, checkpoint, upsert_batch, every)


def _week_bucket(time_column: str) -> Column:
    return (
        pmod(time_bucket(time_column, 7 * DAY), lit(_WEEK_BUCKETS))
        .cast("int")
        .alias("bucket")
    )
