"""Reports on event volume and data quality."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import quality, volume
from eventlake.queries import sql_parts as sql
from eventlake.sources.inputs import read_input
from eventlake.sources.lake import DEFAULT_TABLE


def default_event_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each event's attributes into key-value rows with its date partition keys.

    Events without attributes get a placeholder entry so that the explode does not drop them.
    """
    return quality.explode_attributes(read_input(spark, sf_dir, "app_events"))


DEFAULT_EVENT_DATA_SQL = f"""
SELECT application, timestamp, type, {sql.CALENDAR_COLUMNS},
    unnest(map_keys(filled)) AS data_key, unnest(map_values(filled)) AS data_value
FROM (SELECT *, CASE WHEN cardinality(data) > 0 THEN data ELSE MAP {{'__empty': 'true'}} END
    AS filled FROM app_events)
"""


def normalize_event_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each application's raw event types and map them to their normalized types.

    The type is free text, so this identifies which applications send invalid values.
    """
    return quality.type_variants(read_input(spark, sf_dir, "app_events"))


NORMALIZE_EVENT_TYPES_SQL = f"""
SELECT application, raw_type, type, type IS NOT NULL AS is_valid, count(*) AS events
FROM (SELECT application, type AS raw_type, {sql.NORMALIZED_TYPE} AS type FROM app_events)
GROUP BY ALL
"""


def event_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each application's events with a null timestamp, an invalid type or no attributes.

    Also counts timestamps outside the served years and exact duplicate rows.
    """
    return quality.quality_report(read_input(spark, sf_dir, "app_events"))


EVENT_QUALITY_REPORT_SQL = f"""
SELECT application, count(*) AS events, count(*) FILTER (timestamp IS NULL) AS no_time,
    count(*) FILTER (year(timestamp) NOT BETWEEN 2024 AND 2099) AS outside_years,
    count(*) FILTER (({sql.NORMALIZED_TYPE}) IS NULL) AS invalid_type,
    count(*) FILTER (coalesce(cardinality(data), 0) = 0) AS no_data,
    count({sql.NORMALIZED_TYPE})
        FILTER (year(timestamp) BETWEEN 2024 AND 2099 AND cardinality(data) > 0) AS clean,
    count(*) - count(DISTINCT (timestamp, type, list_sort(map_entries(data)))) AS possible_repeats
FROM app_events GROUP BY application
"""


def data_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each application's attribute keys by coverage, cardinality and size in bytes.

    Common, low-cardinality keys are worth promoting to columns; rare, large ones may be dropped.
    """
    return quality.profile_attribute_keys(read_input(spark, sf_dir, "app_events"))


DATA_KEY_PROFILE_SQL = f"""
SELECT application, data_key, count(*) AS entries, count(*) / any_value(events) AS coverage,
    count(*) - count(value) AS null_values, count(DISTINCT value) AS distinct_values,
    count({sql.number("value")}) AS integer_values,
    coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM (SELECT application, events, unnest(map_keys(data)) AS data_key,
        unnest(map_values(data)) AS value
    FROM (SELECT *, count(*) OVER (PARTITION BY application) AS events FROM app_events))
GROUP BY ALL
"""


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use sketches to estimate which values make up at least 1% of an attribute key's entries.

    This finds noisy devices and common error codes without shuffling every distinct value.
    """
    return quality.find_heavy_hitters(read_input(spark, sf_dir, "app_events"))


def union_event_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the lake's historical events with newly parsed events, keeping duplicates.

    This lets reports include events that have not been loaded into the lake yet.
    """
    return volume.union_sources(
        read_input(spark, sf_dir, "lake_rows"), read_input(spark, sf_dir, "app_events")
    )


UNION_EVENT_SOURCES_SQL = f"""
SELECT 'lake' AS source, application, timestamp, type,
    timestamp_year, timestamp_month, timestamp_day
FROM lake_rows
UNION ALL SELECT 'new', application, timestamp, type, {sql.CALENDAR_COLUMNS} FROM app_events
"""


def partition_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the target partitions for the new events, with their paths and row counts.

    Use this as a dry run to see how many partitions a load touches and to spot unexpected ones.
    """
    return volume.build_load_manifest(
        read_input(spark, sf_dir, "app_events"), DEFAULT_TABLE
    )


PARTITION_MANIFEST_SQL = f"""
SELECT {sql.PARTITION_COLUMNS},
    '{DEFAULT_TABLE}/application=' || application || '/timestamp_year=' || timestamp_year
        || '/timestamp_month=' || timestamp_month || '/timestamp_day=' || timestamp_day
        AS partition_path,
    count(*) AS events
FROM {sql.NEW_ROWS} GROUP BY ALL
"""


def map_partition_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event with the time since the previous timestamp in its application and day.

    This demonstrates how to apply a custom function per partition with ``map_application_days``.
    """
    return volume.with_inter_event_times(read_input(spark, sf_dir, "app_events"))


MAP_PARTITION_GROUPS_SQL = f"""
SELECT application, timestamp, type, {sql.CALENDAR_COLUMNS},
    epoch_us(timestamp) - max(epoch_us(timestamp)) OVER (
        PARTITION BY application, timestamp::DATE ORDER BY epoch_us(timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pause_us
FROM app_events
"""


def volume_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up event counts by type at every level of the lake's partition hierarchy.

    The result has subtotals per day, month, year and application, plus a grand total.
    """
    return volume.partition_rollup_counts(read_input(spark, sf_dir, "lake_rows"))


VOLUME_ROLLUP_SQL = f"""
SELECT (4 - bit_count(grouping({sql.PARTITION_COLUMNS})))::INTEGER AS depth, {sql.PARTITION_COLUMNS}, count(*) AS events,
    count(*) FILTER (kind = 'Error') AS errors, count(*) FILTER (kind = 'Trace') AS traces,
    count(*) FILTER (kind = 'Performance') AS performances, count(*) - count(kind) AS others
FROM (SELECT *, {sql.NORMALIZED_TYPE} AS kind FROM lake_rows)
GROUP BY ROLLUP ({sql.PARTITION_COLUMNS}) HAVING count(*) > 0
"""


def lake_settling_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize, per application, the delay from the end of a partition's day to its last write.

    This shows how long to wait for late-arriving data before a partition's final compaction.
    """
    return volume.partition_completion_delays(read_input(spark, sf_dir, "lake_rows"))


LAKE_SETTLING_TIMES_SQL = f"""
SELECT application, count(*) AS days,
    list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds
FROM (SELECT application, (floor(epoch(max(written_at))) - 86400
        - epoch(try(make_date(timestamp_year, timestamp_month, timestamp_day))))::BIGINT AS seconds
    FROM lake_rows GROUP BY {sql.PARTITION_COLUMNS})
WHERE seconds IS NOT NULL GROUP BY application
"""


def application_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of six hours or more between an application's consecutive events.

    Missing events raise no errors, so these gaps are the only sign of a broken client.
    """
    return volume.find_event_gaps(read_input(spark, sf_dir, "app_events"))


APPLICATION_SILENCES_SQL = """
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (SELECT application,
        lag(timestamp) OVER (PARTITION BY application ORDER BY timestamp) AS silent_from,
        timestamp AS silent_until
    FROM app_events WHERE timestamp IS NOT NULL)
WHERE silent_seconds >= 6 * 3600
"""
