"""Release analytics: adoption, and error and latency regressions against earlier releases."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    some,
    sqrt,
    struct,
    to_date,
    when,
)

from eventlake.analytics.errors import fingerprint
from eventlake.analytics.latency import duration_bucket, timings
from eventlake.functions.events import (
    get_attribute,
    identifier,
    is_error,
    release_sort_key,
)
from eventlake.operators.joins import join_on, with_group_total
from eventlake.operators.ordered import RunningAggregate, with_preceding_aggregates
from eventlake.session import materialize

_RELEASE_KEYS = ("application", "release")


def health_by_release(events: DataFrame) -> DataFrame:
    """Return each release's share of error-free sessions alongside the previous release's."""
    releases = (
        events.select(
            "application", get_attribute("release"), identifier("session"), "type"
        )
        .filter(col("session").isNotNull() & release_sort_key().isNotNull())
        .groupBy(*_RELEASE_KEYS, "session")
        .agg(some(is_error()).alias("failed"))
        .groupBy(*_RELEASE_KEYS)
        .agg(count("*").alias("sessions"), count_if("failed").alias("failed_sessions"))
    )
    error_free_share = (col("sessions") - col("failed_sessions")) / col("sessions")
    return releases.withColumn("error_free_share", error_free_share).withColumns(
        {
            "previous_release": lag("release").over(_release_window()),
            "previous_share": lag("error_free_share").over(_release_window()),
        }
    )


def new_errors(events: DataFrame) -> DataFrame:
    """Find each release's error fingerprints that occur in no earlier version of its application.

    ``expected_earlier`` is the expected error count in earlier versions at the same rate. A high
    value means the release introduced the error; below one, the error may just be rare.
    """
    error_fingerprint = when(is_error(), fingerprint(get_attribute("message"))).alias(
        "fingerprint"
    )
    counts = materialize(
        events.groupBy("application", get_attribute("release"), error_fingerprint)
        .count()
        .filter(release_sort_key().isNotNull())
    )
    prior_releases_window = _release_window().rowsBetween(Window.unboundedPreceding, -1)
    traffic = (
        counts.groupBy(*_RELEASE_KEYS)
        .agg(F.sum("count").alias("events"))
        .withColumn("earlier_events", F.sum("events").over(prior_releases_window))
        .filter("earlier_events > 0")
    )
    first_seen = (
        counts.filter("fingerprint IS NOT NULL")
        .groupBy("application", "fingerprint")
        .agg(min_by(struct("release", "count"), release_sort_key()).alias("first"))
        .select(
            "application",
            "first.release",
            "fingerprint",
            col("first.count").alias("errors"),
        )
    )
    expected = col("errors") / col("events") * col("earlier_events")
    return join_on(first_seen, traffic, _RELEASE_KEYS).withColumn(
        "expected_earlier", expected
    )


def adoption(events: DataFrame) -> DataFrame:
    """Return the count and share of devices on each release, per application and day.

    A device counts once a day, under the highest release that it reported, so shares add up to 1.
    """
    day_keys = ["application", "event_day"]
    event_day = to_date("timestamp").alias("event_day")
    devices = (
        events.select(
            "application", event_day, identifier("device"), get_attribute("release")
        )
        .dropna(subset=["event_day", "device"])
        .distinct()
        .filter(release_sort_key().isNotNull())
        .groupBy(*day_keys, "device")
        .agg(max_by("release", release_sort_key()).alias("release"))
        .groupBy(*day_keys, "release")
        .agg(count("*").alias("devices"))
    )
    share = col("devices") / col("total")
    return (
        with_group_total(devices, day_keys, "devices")
        .withColumn("share", share)
        .drop("total")
    )


def latency_shifts(events: DataFrame) -> DataFrame:
    """Compare each release's durations with the previous release's using a Mann-Whitney U test.

    ``slower_share`` is the probability that one of its timings exceeds one from the previous
    release, with ties counting half. A ``z_score`` above 3 is a statistically significant
    regression. U is computed from cumulative histogram counts, avoiding a pairwise join.
    """
    histogram = materialize(
        timings(events, get_attribute("release"))
        .groupBy(*_RELEASE_KEYS, "duration_ms")
        .count()
        .filter(release_sort_key().isNotNull())
    )
    releases = histogram.select(*_RELEASE_KEYS).distinct()
    successors = releases.withColumn("next", lead("release").over(_release_window()))
    previous_histogram = join_on(
        histogram, successors.filter("next IS NOT NULL"), _RELEASE_KEYS
    ).withColumnsRenamed(
        {"release": "previous_release", "next": "release", "count": "old"}
    )
    combined = (
        histogram.withColumnRenamed("count", "new")
        .unionByName(previous_histogram, allowMissingColumns=True)
        .groupBy(*_RELEASE_KEYS, "duration_ms")
        .agg(*(F.max(name).alias(name) for name in ("new", "old", "previous_release")))
    )
    aggregates = {"faster": RunningAggregate(F.sum, col("old"))}
    ranked = with_preceding_aggregates(
        combined, _RELEASE_KEYS, ["duration_ms"], duration_bucket(), aggregates
    )
    u_contribution = col("new") * (col("faster") + col("old") / 2)
    n_new, n_old = (
        col(name).cast("double") for name in ("timings", "previous_timings")
    )
    standard_error = sqrt((n_new + n_old + 1) / (12 * n_new * n_old))
    return (
        ranked.fillna(0, ["new", "old", "faster"])
        .groupBy(*_RELEASE_KEYS)
        .agg(
            F.max("previous_release").alias("previous_release"),
            F.sum("new").alias("timings"),
            F.sum("old").alias("previous_timings"),
            F.sum(u_contribution).alias("wins"),
        )
        .filter("previous_timings > 0")
        .withColumn("slower_share", col("wins") / (n_new * n_old))
        .withColumn("z_score", (col("slower_share") - 0.5) / standard_error)
        .drop("wins")
    )


def _release_window() -> WindowSpec:
    """Return a per-application window ordered by release. Assumes one row per release."""
    return Window.partitionBy("application").orderBy(release_sort_key())
