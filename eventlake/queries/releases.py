"""Reports that compare the releases of an application."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import releases
from eventlake.queries import sql_parts as sql
from eventlake.sources.inputs import read_input

_HAS_RELEASE = r"data['release'] SIMILAR TO '\d{1,9}\.\d{1,9}\.\d{1,9}'"
_ORDER_BY_RELEASE = "ORDER BY split(release, '.')::INTEGER[], release"


def release_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each release's error-free session rate with that of the previous release.

    Counting sessions prevents a single device in a crash loop from skewing the result.
    """
    return releases.health_by_release(read_input(spark, sf_dir, "app_events"))


RELEASE_HEALTH_SQL = f"""
WITH releases AS (
    SELECT application, data['release'] AS release, count(DISTINCT data['session']) AS sessions,
        count(DISTINCT data['session']) FILTER ({sql.IS_ERROR}) AS failed_sessions,
        (sessions - failed_sessions) / sessions AS error_free_share
    FROM app_events
    WHERE data['session'] <> '' AND {_HAS_RELEASE}
    GROUP BY application, release)
SELECT *, lag(release) OVER in_order AS previous_release,
    lag(error_free_share) OVER in_order AS previous_share
FROM releases
WINDOW in_order AS (PARTITION BY application {_ORDER_BY_RELEASE})
"""


def release_new_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the error fingerprints first seen in each release.

    A stable error rate can mask a new bug, and knowing the release narrows down the root cause.
    """
    return releases.new_errors(read_input(spark, sf_dir, "app_events"))


RELEASE_NEW_ERRORS_SQL = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY application, release) AS events,
        rank() OVER (PARTITION BY application {_ORDER_BY_RELEASE}) - 1 AS earlier_events
    FROM (SELECT *, data['release'] AS release FROM app_events WHERE {_HAS_RELEASE})),
kinds AS (
    SELECT application, release, {sql.FINGERPRINT} AS fingerprint, count(*) AS errors, events,
        earlier_events
    FROM placed WHERE {sql.IS_ERROR} AND data['message'] IS NOT NULL GROUP BY ALL)
SELECT *, errors / events * earlier_events AS expected_earlier FROM kinds
QUALIFY earlier_events = min(earlier_events) OVER (PARTITION BY application, fingerprint)
    AND earlier_events > 0
"""


def release_adoption(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the devices running each release, per application and day.

    This tracks rollout progress and shows when an old release can be retired.
    """
    return releases.adoption(read_input(spark, sf_dir, "app_events"))


RELEASE_ADOPTION_SQL = f"""
WITH devices AS (
    SELECT application, event_day, device, last(release {_ORDER_BY_RELEASE}) AS highest
    FROM (SELECT application, timestamp::DATE AS event_day, data['device'] AS device,
            data['release'] AS release
        FROM app_events WHERE timestamp IS NOT NULL AND device <> '' AND {_HAS_RELEASE})
    GROUP BY ALL)
SELECT application, event_day, highest AS release, count(*) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY application, event_day) AS share
FROM devices GROUP BY application, event_day, highest
"""


def release_latency_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each release's latency with the previous release's using a Mann-Whitney U test.

    Durations are long-tailed, so a rank test is more robust than a comparison of means.
    """
    return releases.latency_shifts(read_input(spark, sf_dir, "app_events"))


RELEASE_LATENCY_SHIFTS_SQL = f"""
WITH timed AS (
    SELECT application, data['release'] AS release, duration_ms FROM {sql.TIMINGS}
    WHERE {_HAS_RELEASE}),
steps AS (
    SELECT application, release, lag(release) OVER in_order AS previous_release, timings,
        lag(timings) OVER in_order AS previous_timings
    FROM (SELECT application, release, count(*) AS timings FROM timed GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY application {_ORDER_BY_RELEASE})),
ranked AS (
    SELECT steps.*, timed.release = steps.release AS is_new,
        (rank() OVER pooled + count(*) OVER pooled) / 2 AS mean_rank
    FROM steps JOIN timed ON timed.application IS NOT DISTINCT FROM steps.application
        AND timed.release IN (steps.release, previous_release)
    WHERE previous_release IS NOT NULL
    WINDOW pooled AS (PARTITION BY steps.application, steps.release ORDER BY duration_ms))
SELECT application, release, previous_release, timings, previous_timings,
    (avg(mean_rank) - (timings + 1) / 2) / previous_timings AS slower_share,
    (slower_share - 0.5) * sqrt(12 * timings * previous_timings / (timings + previous_timings + 1))
        AS z_score
FROM ranked WHERE is_new GROUP BY application, release, previous_release, timings, previous_timings
"""
