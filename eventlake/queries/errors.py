"""Reports on errors and trace call trees."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import errors, traces
from eventlake.queries import sql_parts as sql
from eventlake.sources.inputs import read_input

DASHBOARD_START = datetime(2024, 12, 28, tzinfo=timezone.utc)


def hourly_error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one week of hourly event counts and error rates for each served application.

    Hours without events are included with zero counts, so that charts show them instead of skipping
    them.
    """
    served_apps = read_input(spark, sf_dir, "served_apps")
    return errors.hourly_rates(
        read_input(spark, sf_dir, "lake_rows"), served_apps, DASHBOARD_START
    )


HOURLY_ERROR_RATES_SQL = f"""
WITH grid AS (
    SELECT application, TIMESTAMPTZ '{DASHBOARD_START}' + to_hours(unnest(range(168))) AS hour_start
    FROM served_apps)
SELECT application, hour_start, count(timestamp) AS events,
    count(*) FILTER ({sql.IS_ERROR}) AS errors, errors / nullif(events, 0) AS error_rate
FROM grid LEFT JOIN (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM lake_rows)
    USING (application, hour_start)
GROUP BY application, hour_start
"""


def error_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hours in which an application's error count spikes above its trailing baseline.

    A spike requires at least 3 errors and more than four times the mean of the preceding 24 hours.
    """
    return errors.detect_error_spikes(read_input(spark, sf_dir, "app_events"))


ERROR_SPIKES_SQL = f"""
WITH hours AS (
    SELECT application, date_trunc('hour', timestamp) AS hour_start, count(*) AS events,
        count(*) FILTER ({sql.IS_ERROR}) AS errors
    FROM app_events WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT *, (SELECT coalesce(sum(errors), 0) / 24 FROM hours AS earlier
        WHERE earlier.application IS NOT DISTINCT FROM hours.application
            AND epoch(hours.hour_start) - epoch(earlier.hour_start) BETWEEN 1 AND 86400) AS baseline
    FROM hours WHERE errors >= 3)
WHERE errors > 4 * baseline
"""


def error_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group errors by message fingerprint, ignoring differences in numbers, case and whitespace.

    This reduces thousands of errors to a short list of issues, each with its affected device count.
    """
    return errors.group_errors_by_fingerprint(read_input(spark, sf_dir, "app_events"))


ERROR_GROUPS_SQL = f"""
SELECT application, {sql.FINGERPRINT} AS fingerprint,
    count(*) AS errors, count(DISTINCT nullif(data['device'], '')) AS devices,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM app_events WHERE {sql.IS_ERROR} GROUP BY ALL
"""


def error_suspects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find releases, routes and devices with significantly more errors than expected.

    Expected counts are adjusted for traffic, since raw counts would always flag the busiest route.
    """
    return errors.suspects(read_input(spark, sf_dir, "app_events"))


ERROR_SUSPECTS_SQL = f"""
WITH counts AS (
    SELECT application, data_key, data[data_key] AS data_value, count(*) AS events,
        count(*) FILTER ({sql.IS_ERROR}) AS errors
    FROM (SELECT *, unnest(['release', 'route', 'device']) AS data_key FROM app_events)
    WHERE data[data_key] <> '' GROUP BY ALL),
rates AS (
    SELECT *, sum(errors) OVER whole / sum(events) OVER whole AS rate,
        events / sum(events) OVER whole AS share
    FROM counts WINDOW whole AS (PARTITION BY application, data_key))
SELECT * EXCLUDE (rate, share), events * rate AS expected_errors,
    (errors - expected_errors) / nullif(sqrt(expected_errors * (1 - rate) * (1 - share)), 0)
        AS z_score
FROM rates WHERE errors >= 5 AND z_score >= 3
"""


def error_breadcrumbs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each error with the latest preceding non-error event in the same session.

    That event's route is usually the best hint for reproducing the error.
    """
    return errors.breadcrumbs(read_input(spark, sf_dir, "app_events"))


ERROR_BREADCRUMBS_SQL = f"""
WITH events AS (
    SELECT row_number() OVER () AS id, application, data['session'] AS session, timestamp,
        data['route'] AS route, {sql.IS_ERROR} AS is_error
    FROM app_events WHERE application IS NOT NULL AND timestamp IS NOT NULL AND session <> '')
SELECT error.application, error.session, error.timestamp AS error_time,
    count(step.id) AS steps_before, max(step.timestamp) AS step_time,
    first(step.route ORDER BY step.timestamp DESC, step.route NULLS LAST) AS step_route
FROM (FROM events WHERE is_error) AS error LEFT JOIN (FROM events WHERE NOT is_error) AS step
    ON step.application = error.application AND step.session = error.session
    AND step.timestamp < error.timestamp
GROUP BY error.id, error.application, error.session, error.timestamp
"""


def trace_span_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each span's root and depth, flagging orphaned and cyclic spans.

    Orphans suggest dropped events, and cycles suggest a client that reuses span IDs.
    """
    return traces.resolve_span_roots(read_input(spark, sf_dir, "app_events"))


TRACE_SPAN_ROOTS_SQL = """
WITH RECURSIVE spans AS (
    SELECT application, data['span'] AS span, min(nullif(data['parent'], '')) AS parent
    FROM app_events WHERE data['span'] <> '' GROUP BY ALL),
trees AS (
    SELECT application, span, CASE WHEN parent IS NULL THEN 'rooted' ELSE 'orphaned' END AS status,
        span AS root_span, 0 AS depth
    FROM spans WHERE NOT EXISTS (FROM spans AS above
        WHERE above.application IS NOT DISTINCT FROM spans.application
            AND above.span = spans.parent)
    UNION ALL
    SELECT spans.application, spans.span, status, root_span, depth + 1 FROM trees JOIN spans
        ON spans.application IS NOT DISTINCT FROM trees.application AND spans.parent = trees.span)
SELECT spans.application, spans.span, coalesce(status, 'cyclic') AS status, root_span, depth
FROM spans LEFT JOIN trees
    ON spans.application IS NOT DISTINCT FROM trees.application AND spans.span = trees.span
"""


def trace_call_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return call counts, failures, maximum fan-out and mean duration per caller-callee pair.

    This is an application's dependency graph. A high fan-out suggests calls made in a loop.
    """
    return traces.call_graph(read_input(spark, sf_dir, "app_events"))


TRACE_CALL_GRAPH_SQL = f"""
WITH spans AS (
    SELECT application, data['span'] AS span, min(nullif(data['parent'], '')) AS parent,
        min(nullif(data['op'], '')) AS op, bool_or({sql.IS_ERROR}) AS has_failed,
        max({sql.number("data['duration_ms']")}) AS duration_ms
    FROM app_events WHERE data['span'] <> '' GROUP BY ALL),
edges AS (
    SELECT child.*, above.op AS caller,
        count(*) OVER (PARTITION BY child.application, child.parent, child.op) AS siblings
    FROM spans AS child JOIN spans AS above
        ON above.application IS NOT DISTINCT FROM child.application AND above.span = child.parent)
SELECT application, caller, op AS callee, count(*) AS calls, count(*) FILTER (has_failed) AS failed,
    max(siblings) AS max_fan_out, avg(duration_ms) AS mean_ms
FROM edges GROUP BY ALL
"""
