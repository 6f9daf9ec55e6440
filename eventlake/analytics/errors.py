"""Error analytics: rates, spikes, grouping by fingerprint and root cause analysis."""

import string
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_filter,
    regexp_replace,
    sequence,
    sqrt,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from eventlake.functions.events import get_attribute, identifier, is_error
from eventlake.functions.times import HOUR, MINUTE, time_bucket, period_start
from eventlake.operators.copies import repeat_rows
from eventlake.operators.joins import join_on
from eventlake.operators.ordered import RunningAggregate, with_preceding_aggregates
from eventlake.session import materialize


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count ``events`` and ``errors`` for each application and UTC hour that has events."""
    return (
        events.filter("timestamp IS NOT NULL")
        .groupBy("application", period_start("timestamp", HOUR).alias("hour_start"))
        .agg(count("*").alias("events"), count_if(is_error()).alias("errors"))
    )


def hourly_rates(
    events: DataFrame,
    applications: DataFrame,
    first_hour: datetime,
    hours: int = 7 * 24,
) -> DataFrame:
    """Return hourly error rates per listed application from ``first_hour``, keeping empty hours."""
    end = first_hour + timedelta(hours=hours)
    hour_starts = sequence(
        lit(first_hour), lit(end - timedelta(hours=1)), lit(timedelta(hours=1))
    )
    time_spine = applications.select(
        "application", explode(hour_starts).alias("hour_start")
    )
    in_range = events.filter(
        (col("timestamp") >= first_hour) & (col("timestamp") < end)
    )
    return (
        time_spine.join(hourly_counts(in_range), ["application", "hour_start"], "left")
        .fillna(0, ["events", "errors"])
        .withColumn("error_rate", try_divide("errors", "events"))
    )


def detect_error_spikes(
    events: DataFrame, min_errors: int = 3, factor: int = 4, baseline_hours: int = 24
) -> DataFrame:
    """Return the hours whose error count exceeds ``factor`` times the trailing hourly mean."""
    # The window runs over hourly counts, so its size depends on the time range, not event volume.
    baseline_window = (
        Window.partitionBy("application")
        .orderBy(time_bucket("hour_start", HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    errors = col("errors")
    prior_errors = col("earlier")
    return (
        hourly_counts(events)
        .filter(errors > 0)
        .withColumn("earlier", coalesce(F.sum(errors).over(baseline_window), lit(0)))
        .filter(
            (errors >= min_errors) & (errors * baseline_hours > prior_errors * factor)
        )
        .withColumn("baseline", prior_errors / baseline_hours)
        .drop("earlier")
    )


def fingerprint(message: Column) -> Column:
    """Normalize a message by masking numbers, lowercasing ASCII and collapsing whitespace."""
    lower_case = translate(message, string.ascii_uppercase, string.ascii_lowercase)
    return trim(
        regexp_replace(regexp_replace(lower_case, "[0-9]+", "#"), r"[ \t\r\n]+", " ")
    )


def group_errors_by_fingerprint(events: DataFrame) -> DataFrame:
    """Count errors and devices per application and fingerprint, with first and last seen times."""
    return (
        events.filter(is_error())
        .withColumn("device", identifier("device"))
        .groupBy(
            "application", fingerprint(get_attribute("message")).alias("fingerprint")
        )
        .agg(
            count("*").alias("errors"),
            count_distinct("device").alias("devices"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def suspects(
    events: DataFrame,
    keys: Sequence[str] = ("release", "route", "device"),
    min_errors: int = 5,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Find attribute values with a higher error rate than the other values of the same key.

    ``z_score`` comes from a two-proportion z-test within the application. Testing many values
    produces false positives, so use it to rank candidates rather than as proof.
    """
    group_keys = ["application", "data_key"]
    entries = map_filter("data", lambda key, value: key.isin(*keys) & (value != ""))
    value_counts = materialize(
        events.withColumn("is_error", is_error())
        .select(
            "application", "is_error", explode(entries).alias("data_key", "data_value")
        )
        .groupBy(*group_keys, "data_value")
        .agg(count("*").alias("events"), count_if("is_error").alias("errors"))
    )
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum("events").alias("total"),
        (F.sum("errors") / F.sum("events")).alias("rate"),
    )
    expected = col("events") * col("rate")
    variance = expected * (1 - col("rate")) * (1 - col("events") / col("total"))
    z_score = try_divide(col("errors") - expected, sqrt(variance))
    return (
        join_on(value_counts.filter(col("errors") >= min_errors), totals, group_keys)
        .select(
            *value_counts.columns,
            expected.alias("expected_errors"),
            z_score.alias("z_score"),
        )
        .filter(col("z_score") >= min_z_score)
    )


def breadcrumbs(events: DataFrame) -> DataFrame:
    """For each error, count the earlier non-error events in its session and report the latest."""
    session_keys = ["application", "session"]
    session_events = events.select(
        "application",
        identifier("session"),
        "timestamp",
        get_attribute("route"),
        "type",
    ).dropna(subset=[*session_keys, "timestamp"])
    counts_by_timestamp = (
        session_events.withColumn("is_step", ~is_error())
        .groupBy(*session_keys, "timestamp")
        .agg(
            count_if("is_step").alias("steps"),
            count_if(~col("is_step")).alias("errors"),
            F.min(when(col("is_step"), col("route"))).alias("route"),
        )
    )
    step = when(col("steps") > 0, struct("timestamp", "route"))
    session_history = with_preceding_aggregates(
        counts_by_timestamp,
        session_keys,
        ["timestamp"],
        time_bucket("timestamp", MINUTE),
        {
            "steps_before": RunningAggregate(F.sum, col("steps")),
            "last_step": RunningAggregate(F.max, step),
        },
    )
    return repeat_rows(session_history.drop("steps", "route"), "errors").select(
        *session_keys,
        col("timestamp").alias("error_time"),
        coalesce("steps_before", lit(0)).alias("steps_before"),
        col("last_step.timestamp").alias("step_time"),
        col("last_step.route").alias("step_route"),
    )
