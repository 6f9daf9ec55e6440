"""Gateway health metrics computed from the access log.

The log contains duplicate records, so every report deduplicates on all 16 fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
)

from eventlake.functions.text import full_match, parse_unsigned_int
from eventlake.functions.times import (
    DAY,
    MINUTE,
    parse_access_time,
    time_bucket,
    period_start,
)
from eventlake.operators.joins import outer_join_counts, with_group_total
from eventlake.operators.ordered import RunningAggregate, with_preceding_aggregates
from eventlake.sources.access_log import logged_value


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate requests and add a parsed ``time`` column, which is null if parsing fails."""
    return log.distinct().withColumn("time", parse_access_time(col("request_time")))


def in_status_class(status_col: str, first_digits: str) -> Column:
    """Check whether a status column is a three-digit code starting with one of ``first_digits``."""
    return full_match(col(status_col), f"[{first_digits}][0-9][0-9]")


def hourly_status(log: DataFrame) -> DataFrame:
    """Aggregate requests, status classes, distinct clients and response bytes by UTC hour."""
    response_bytes = F.sum(parse_unsigned_int(col("response_length")))
    return (
        deduplicate_requests(log)
        .withColumn("ip", logged_value("ip"))
        .groupBy(date_trunc("hour", "time").alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            count_if(in_status_class("status", "2")).alias("succeeded"),
            count_if(in_status_class("status", "4")).alias("client_errors"),
            count_if(in_status_class("status", "5")).alias("server_errors"),
            count_distinct("ip").alias("clients"),
            coalesce(response_bytes, lit(0)).alias("response_bytes"),
        )
    )


def failure_causes(log: DataFrame) -> DataFrame:
    """Count failed requests by cause. A failure is ``silent`` if the client received a 200."""
    cause_cols = ("status", "integration_status", "error_type", "integration_error")
    failed = log.filter(
        in_status_class("status", "45") | in_status_class("integration_status", "45")
    ).distinct()
    counts = (
        failed.select(*map(logged_value, (*cause_cols, "ip")))
        .groupBy(*cause_cols)
        .agg(count("*").alias("requests"), count_distinct("ip").alias("clients"))
    )
    return with_group_total(counts, [], "requests").select(
        *counts.columns,
        (col("requests") / col("total")).alias("share"),
        col("status").eqNullSafe("200").alias("silent"),
    )


def peak_load_by_client(log: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each client's request count, peak sliding-window load and earliest peak time."""
    requests = deduplicate_requests(log).select(logged_value("ip"), "time").dropna()
    return peak_load_from_counts(requests.groupBy("ip", "time").count(), window_seconds)


def peak_load_from_counts(
    counts_per_second: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Compute ``peak_load_by_client`` from a ``count`` per ``ip`` and whole-second ``time``.

    Each client's timeline is split into blocks that overlap the end of the previous block, so a
    high-volume client is spread across partitions instead of causing skew.
    """
    block_seconds = 60 * window_seconds
    second = col("second")
    primary_block = floor(second / block_seconds)
    last_overlapping_block = floor((second + window_seconds - 1) / block_seconds)
    window = (
        Window.partitionBy("ip", "block")
        .orderBy(second)
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        counts_per_second.withColumn("second", unix_seconds("time"))
        .withColumn("block", explode(sequence(primary_block, last_overlapping_block)))
        .withColumn("load", F.sum("count").over(window))
        .filter(col("block") == primary_block)
        .groupBy("ip")
        .agg(
            F.sum("count").alias("requests"),
            F.max("load").alias("peak_requests"),
            max_by("time", struct("load", -second)).alias("peak_time"),
        )
    )


def simulate_rate_limits(
    log: DataFrame, limits: Sequence[int] = (5, 20, 100), window_seconds: int = MINUTE
) -> DataFrame:
    """Count the requests that each per-client, fixed-window rate limit would reject per day."""
    window_counts = (
        deduplicate_requests(log)
        .select(logged_value("ip"), period_start("time", window_seconds).alias("start"))
        .dropna()
        .groupBy("ip", "start")
        .count()
    )
    excess = greatest(col("count") - col("max_requests"), lit(0))
    return (
        window_counts.withColumn("max_requests", explode(lit(sorted(set(limits)))))
        .groupBy("max_requests", to_date("start").alias("log_day"), "ip")
        .agg(F.sum("count").alias("requests"), F.sum(excess).alias("rejected"))
        .groupBy("max_requests", "log_day")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("rejected").alias("rejected"),
            count("*").alias("clients"),
            count_if(col("rejected") > 0).alias("limited_clients"),
        )
    )


def detect_outages(log: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Find runs of consecutive windows in which at least half of the requests returned a 5xx."""
    window_index = col("window")
    outage_windows = (
        deduplicate_requests(log)
        .groupBy(time_bucket("time", window_seconds).alias("window"))
        .agg(
            count("time").alias("requests"),
            count_if(in_status_class("status", "5")).alias("failed"),
        )
        .filter("requests > 0 AND 2 * failed >= requests")
    )
    day = floor(window_index * window_seconds / DAY)
    ranked = with_preceding_aggregates(
        outage_windows,
        [],
        ["window"],
        day,
        {"earlier": RunningAggregate(F.sum, lit(1))},
    )
    # Gaps and islands: the index minus the count of earlier outage windows is constant in a run.
    run_id = window_index - coalesce("earlier", lit(0))
    return (
        ranked.groupBy(run_id.alias("run"))
        .agg(
            timestamp_seconds(F.min(window_index) * window_seconds).alias(
                "outage_start"
            ),
            timestamp_seconds((F.max(window_index) + 1) * window_seconds).alias(
                "outage_end"
            ),
            F.sum("requests").alias("requests"),
            F.sum("failed").alias("failed"),
        )
        .drop("run")
    )


def reconcile_with_queue(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile hourly counts of enqueued requests against messages delivered by the queue."""
    hour_start = date_trunc("hour", "time").alias("hour_start")
    accepted = (
        deduplicate_requests(
            log.filter("status = '200' AND integration_status = '200'")
        )
        .groupBy(hour_start)
        .agg(count("time").alias("accepted"))
        .filter("accepted > 0")
    )
    delivered = (
        messages.groupBy("message_id")
        .agg(F.min("received_at").alias("time"))
        .groupBy(hour_start)
        .agg(count("*").alias("delivered"))
    )
    hourly_counts = outer_join_counts(["hour_start"], accepted, delivered).withColumn(
        "difference", col("accepted") - col("delivered")
    )
    aggregates = {"earlier": RunningAggregate(F.sum, col("difference"))}
    return (
        with_preceding_aggregates(
            hourly_counts,
            [],
            ["hour_start"],
            time_bucket("hour_start", DAY),
            aggregates,
        )
        .withColumn(
            "running_difference", col("difference") + coalesce("earlier", lit(0))
        )
        .drop("earlier")
    )
