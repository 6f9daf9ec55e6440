"""Usage analytics: active users, retention, funnels, route transitions and devices."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substr,
    to_date,
    trunc,
    when,
)

from eventlake.functions.events import get_attribute, identifier
from eventlake.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket,
)
from eventlake.operators.components import connected_components
from eventlake.operators.joins import join_lookup, with_group_total
from eventlake.operators.ordered import RunningAggregate, with_preceding_aggregates
from eventlake.session import materialize
from eventlake.sources.file_table import FileTable

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

# Node ID prefixes, so that a device and a user with the same ID do not collide.
_DEVICE_TAG, _USER_TAG = "d", "u"


def user_activity(events: DataFrame, week_days: int = 7) -> DataFrame:
    """Compute exact daily active, trailing-week active and new user counts per application.

    Each active day counts toward the weekly total until the window ends or the user is active
    again. These intervals never overlap, so summing them avoids a second distinct count.
    """
    active_days = (
        events.select(
            "application", identifier("user"), to_date("timestamp").alias("day")
        )
        .dropna(subset=["user", "day"])
        .distinct()
    )
    user_window = Window.partitionBy("application", "user").orderBy("day")
    counted_until = least(
        date_add("day", week_days - 1), date_sub(lead("day").over(user_window), 1)
    )
    is_active = col("event_day") == col("day")
    return (
        active_days.withColumns(
            {"until": counted_until, "is_first": lag("day").over(user_window).isNull()}
        )
        .withColumn("event_day", explode(sequence("day", "until")))
        .groupBy("application", "event_day")
        .agg(
            count_if(is_active).alias("daily_users"),
            count("*").alias("weekly_users"),
            count_if(is_active & col("is_first")).alias("new_users"),
        )
        .filter("daily_users > 0")
    )


def weekly_retention(events: DataFrame, horizon_weeks: int = 12) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week they were first seen.

    Weeks start on Monday. Weeks with no returning users are zero-filled up to the horizon or the
    application's last active week, whichever comes first. The windows operate on weekly rows, so
    their size depends only on the date range.
    """
    week = trunc(to_date("timestamp"), "week").alias("week")
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_size = F.max("users").over(Window.partitionBy("application", "cohort_week"))
    last_week = F.max("week").over(Window.partitionBy("application"))
    max_offset = least(
        (datediff(last_week, "cohort_week") / 7).cast("int"), lit(horizon_weeks)
    )
    # Week 0 always exists for a cohort, so use it to generate zero-count rows for later weeks.
    offset = col("weeks_later")
    output_offsets = sequence(
        offset, when(offset == 0, col("observed")).otherwise(offset)
    )
    return (
        events.select("application", identifier("user"), week)
        .dropna(subset=["user", "week"])
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("application", "user"))
        )
        .groupBy("application", "cohort_week", "week")
        .count()
        .select("*", weeks_later, max_offset.alias("observed"))
        .withColumn("shown", explode(output_offsets))
        .groupBy("application", "cohort_week", "shown")
        .agg(
            F.sum(when(col("shown") == offset, col("count")).otherwise(0)).alias(
                "users"
            )
        )
        .withColumnRenamed("shown", "weeks_later")
        .withColumn("share", col("users") / cohort_size)
    )


def funnel(events: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Count the sessions per application that reach each step of the ordered ``routes`` funnel.

    Each step must be strictly later than the previous one, with other routes allowed in between.
    Choosing the earliest qualifying visit never rules out a later step, so each step needs only a
    join and a min, without collecting or sorting sessions. ``mean_seconds`` is measured from the
    first step. Applications with a first step get a row for every step, even unreached ones.
    """
    session_keys = ["application", "session"]
    timestamp = col("timestamp")
    route = col("route")
    visits = materialize(
        events.select(
            "application", identifier("session"), timestamp, get_attribute("route")
        )
        .filter(route.isin(*routes))
        .dropna(subset=["session", "timestamp"])
    )
    entered_at = F.min(when(route == routes[0], timestamp))
    steps = [
        visits.groupBy(*session_keys)
        .agg(
            count("*").alias("visits"),
            entered_at.alias("entered"),
            entered_at.alias("reached"),
        )
        .filter("entered IS NOT NULL")
    ]
    for next_route in routes[1:]:
        steps.append(
            join_lookup(
                visits.filter(route == next_route), steps[-1], session_keys, "visits"
            )
            .filter(timestamp > col("reached"))
            .groupBy(*session_keys, "visits", "entered")
            .agg(F.min(timestamp).alias("reached"))
        )
    labelled_steps = (
        step_df.withColumns({"step": lit(index + 1), "route": lit(routes[index])})
        for index, step_df in enumerate(steps)
    )
    all_steps = posexplode(lit(list(routes))).alias("index", "route")
    placeholders = (
        steps[0].select("application").distinct().select("application", all_steps)
    )
    session_count = count("session")
    share = session_count / F.max(session_count).over(Window.partitionBy("application"))
    mean_seconds = avg(micros_between("entered", "reached")) / MICROS_PER_SECOND
    return (
        reduce(DataFrame.unionByName, labelled_steps)
        .unionByName(
            placeholders.withColumn("step", col("index") + 1), allowMissingColumns=True
        )
        .groupBy("application", "step", "route")
        .agg(
            session_count.alias("sessions"),
            share.alias("share"),
            mean_seconds.alias("mean_seconds"),
        )
    )


def moves_between_routes(events: DataFrame) -> DataFrame:
    """Count in-session transitions between distinct routes. A null ``to_route`` marks an exit."""
    views = (
        events.select(
            "application", identifier("session"), "timestamp", identifier("route")
        )
        .dropna(subset=["session", "timestamp", "route"])
        .distinct()
    )
    views_with_next = with_preceding_aggregates(
        views,
        ["application", "session"],
        ["timestamp", "route"],
        time_bucket("timestamp", MINUTE),
        {"next": RunningAggregate(F.min, struct("timestamp", "route"))},
        descending=True,
    )
    transitions = (
        views_with_next.select(
            "application",
            col("route").alias("from_route"),
            col("next.route").alias("to_route"),
        )
        .filter("from_route IS DISTINCT FROM to_route")
        .groupBy("application", "from_route", "to_route")
        .agg(count("*").alias("moves"))
    )
    return (
        with_group_total(transitions, ["application", "from_route"], "moves")
        .withColumn("share", col("moves") / col("total"))
        .drop("total")
    )


def device_groups(events: DataFrame) -> DataFrame:
    """Group devices connected by shared users, using the smallest device ID as the group ID."""
    device_node = concat(lit(_DEVICE_TAG), identifier("device"))
    user_node = concat(lit(_USER_TAG), identifier("user"))
    # An event without a user becomes a self-loop on the device.
    edges = events.select(
        device_node.alias("source"), coalesce(user_node, device_node).alias("target")
    )
    nodes = materialize(connected_components(edges.dropna().distinct())).withColumn(
        "device", when(col("node").startswith(_DEVICE_TAG), substr("node", lit(2)))
    )
    groups = nodes.groupBy("component").agg(
        F.min("device").alias("group_id"),
        count("device").alias("devices"),
        count_if(col("device").isNull()).alias("users"),
    )
    devices = nodes.filter("device IS NOT NULL").select("device", "component")
    return join_lookup(devices, groups, ["component"], "devices").drop("component")


def open_device_sketches(spark: SparkSession, path: str) -> FileTable:
    """Open the table of HyperLogLog device sketches, one per application and UTC day."""
    return FileTable(spark, path, "application string, event_day date, sketch binary")


def update_device_sketches(events: DataFrame, sketches: FileTable) -> None:
    """Merge the events' devices into the stored sketches. The update is idempotent."""
    keys = ["event_day", "application"]
    new_sketches = (
        events.withColumns(
            {"device": identifier("device"), "event_day": to_date("timestamp")}
        )
        .dropna(subset=["device", "event_day"])
        .groupBy(*keys)
        .agg(hll_sketch_agg("device", _SKETCH_BITS).alias("sketch"))
    )

    def merge_sketches(existing: DataFrame, updates: DataFrame) -> DataFrame:
        merged_sketch = hll_union_agg("sketch").alias("sketch")
        return existing.unionByName(updates).groupBy(*keys).agg(merged_sketch)

    sketches.upsert(new_sketches, keys, merge_sketches)


def estimate_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and monthly distinct devices per application from the daily sketches."""
    periods = create_map(
        lit("day"), col("event_day"), lit("month"), trunc("event_day", "month")
    )
    return (
        sketches.select(
            "application", explode(periods).alias("period", "period_start"), "sketch"
        )
        .groupBy("application", "period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"))
    )
