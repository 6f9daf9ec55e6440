"""Serving layer: the external table, range scans, saved queries, exports and application registry."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from eventlake.plans.end_to_end import load_and_serve
from eventlake.plans.registry import ApplicationRegistry
from eventlake.plans.serving import (
    Domain,
    ServedTable,
    export_result,
    find_hidden_partitions,
    read_export,
)
from eventlake.queries import sql_parts as sql
from eventlake.queries.lake import load_history
from eventlake.schemas import SERVED_COLUMNS
from eventlake.session import configure, new_workspace
from eventlake.sources.inputs import input_pattern, read_input
from eventlake.sources.lake import (
    DEFAULT_TABLE,
    open_lake,
    read_date_range,
    normalize_empty_application,
)

SCANNED_DAYS = (date(2024, 12, 28), date(2025, 1, 3))

# Spark SQL queries that run against the served table.
PREVIEW_QUERY = f"SELECT * FROM {DEFAULT_TABLE} LIMIT 10"
DAILY_REPORT_QUERY = f"""
SELECT application, timestamp_year, timestamp_month, timestamp_day, type,
    count(*) AS events, max(timestamp) AS last_time
FROM {DEFAULT_TABLE} GROUP BY ALL
"""
_COVERAGE_QUERY_TEMPLATE = f"""
SELECT application, count(*) AS events,
    count(DISTINCT timestamp_year, timestamp_month, timestamp_day) AS partitions,
    max(timestamp) AS last_time
FROM {DEFAULT_TABLE} WHERE {{days}} GROUP BY application
"""
_YEAR_END_FILTER = (
    "10000 * timestamp_year::BIGINT + 100 * timestamp_month::BIGINT + timestamp_day"
    f" BETWEEN {SCANNED_DAYS[0]:%Y%m%d} AND {SCANNED_DAYS[1]:%Y%m%d}"
)
SAVED_REPORTS = {
    "all_days": (
        _COVERAGE_QUERY_TEMPLATE.format(days="true"),
        "Each application's events and days so far",
    ),
    "year_end": (
        _COVERAGE_QUERY_TEMPLATE.format(days=_YEAR_END_FILTER),
        "The same for the turn of the year",
    ),
}

# History is split into three loads by file write date. The second and third start on these dates.
LOAD_STARTS = (date(2024, 12, 16), date(2025, 1, 1))


def _load_domain(spark: SparkSession, sf_dir: str) -> Domain:
    return Domain.declared_by(read_input(spark, sf_dir, "served_apps"))


def _unique_database_name() -> str:
    return f"eventlake_{uuid.uuid4().hex[:12]}"


def _create_served_table(spark: SparkSession, sf_dir: str) -> ServedTable:
    lake = open_lake(spark, new_workspace(spark))
    table = ServedTable(spark, _unique_database_name(), DEFAULT_TABLE)
    table.register(lake, _load_domain(spark, sf_dir))
    load_history(lake, sf_dir)
    return table


def queue_to_served_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline from queue to served table and query the table for daily event counts.

    The run fails unless the quarantine and the lake together account for every message.
    """
    queue_pattern = input_pattern(sf_dir, "queue_messages")
    domain = _load_domain(spark, sf_dir)
    table = load_and_serve(
        spark, queue_pattern, new_workspace(spark), domain, _unique_database_name()
    )
    return table.sql(DAILY_REPORT_QUERY).drop("last_time")


QUEUE_TO_SERVED_TABLE_SQL = f"""
SELECT {sql.PARTITION_COLUMNS}, type, count(*) AS events
FROM (SELECT application, type, {sql.CALENDAR_COLUMNS} FROM {sql.events_of(sql.PARSED_MESSAGES)})
WHERE {sql.IS_SERVED} GROUP BY ALL
"""


def serve_event_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register an external table over the lake and return all of its rows.

    Rows are visible only if their partition keys have a served application and a year in 2024-2099.
    """
    return _create_served_table(spark, sf_dir).sql(f"SELECT * FROM {DEFAULT_TABLE}")


SERVE_EVENT_TABLE_SQL = f"SELECT timestamp, type, {sql.PARTITION_COLUMNS} FROM lake_rows WHERE {sql.IS_SERVED}"


def saved_sample_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a query that previews ten rows of the served table, and run it by name.

    The query is stored alongside the lake and always runs against the current data.
    """
    table = _create_served_table(spark, sf_dir)
    table.save_query("sample_rows", PREVIEW_QUERY, "Any ten rows of the served table")
    return table.run_query("sample_rows")


def export_query_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a daily report from the served table and read it back.

    Each export gets its own directory under ``results``, for consumers without access to the lake.
    """
    report = _create_served_table(spark, sf_dir).sql(DAILY_REPORT_QUERY)
    return read_export(spark, export_result(report, new_workspace(spark)))


EXPORT_QUERY_RESULT_SQL = f"""
SELECT {sql.PARTITION_COLUMNS}, type, count(*) AS events, max(timestamp) AS last_time
FROM lake_rows WHERE {sql.IS_SERVED} GROUP BY ALL
"""


def run_saved_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save two reports, run them after each of three incremental loads and return all results.

    Each run uses a new session given only the table name. It discovers new partitions from the
    lake's change log, and date-filtered reports read only the matching partitions.
    """
    workspace = new_workspace(spark)
    database = _unique_database_name()
    lake = open_lake(spark, workspace)
    table = ServedTable(spark, database, DEFAULT_TABLE)
    table.register(lake, _load_domain(spark, sf_dir))
    for name, (query, description) in SAVED_REPORTS.items():
        table.save_query(name, query, description)

    history_df = normalize_empty_application(read_input(spark, sf_dir, "lake_rows"))
    load_no_col = 1 + sum(
        (to_date("written_at") >= start).cast("int") for start in LOAD_STARTS
    )
    results = []
    for load_no in range(1, len(LOAD_STARTS) + 2):
        lake.append(history_df.filter(load_no_col == load_no), f"load-{load_no}")
        reopened_table = ServedTable(
            configure(spark.newSession()), database, DEFAULT_TABLE
        )
        for name, export in reopened_table.export_all_queries(workspace).items():
            labels = lit(load_no).alias("load_no"), lit(name).alias("report")
            results.append(read_export(spark, export).select(*labels, "*"))
    return reduce(DataFrame.union, results)


RUN_SAVED_REPORTS_SQL = f"""
SELECT load_no, report, application, count(*) AS events,
    count(DISTINCT (timestamp_year, timestamp_month, timestamp_day)) AS partitions,
    max(timestamp) AS last_time
FROM lake_rows, (VALUES ('all_days'), ('year_end')) AS reports(report),
    (VALUES (1, DATE '{LOAD_STARTS[0]}'), (2, DATE '{LOAD_STARTS[1]}'), (3, NULL))
        AS loads(load_no, next_start)
WHERE {sql.IS_SERVED} AND coalesce(written_at::DATE < next_start, true)
    AND (report = 'all_days' OR {_YEAR_END_FILTER})
GROUP BY ALL
"""


def projected_range_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read one week of rows for the served applications directly from their partition directories.

    This bypasses the catalog, so a partition can be read as soon as it is written.
    """
    lake = load_history(open_lake(spark, new_workspace(spark)), sf_dir)
    applications = _load_domain(spark, sf_dir).applications
    return read_date_range(lake, applications, *SCANNED_DAYS).select(*SERVED_COLUMNS)


PROJECTED_RANGE_SCAN_SQL = f"""
SELECT timestamp, type, {sql.PARTITION_COLUMNS} FROM {sql.STORED_ROWS}
WHERE application IN (FROM served_apps)
    AND try(make_date(timestamp_year, timestamp_month, timestamp_day))
        BETWEEN '{SCANNED_DAYS[0]}' AND '{SCANNED_DAYS[1]}'
"""


def hidden_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored partitions outside the table's domain, with the reason each is excluded.

    They use storage but cannot be queried, and indicate an undeclared application or clock skew.
    """
    history_df, served_apps = (
        read_input(spark, sf_dir, name) for name in ("lake_rows", "served_apps")
    )
    return find_hidden_partitions(history_df, served_apps)


HIDDEN_PARTITIONS_SQL = f"""
SELECT {sql.PARTITION_COLUMNS}, reason, count(*) AS events, count(DISTINCT file_name) AS files
FROM (SELECT *, CASE WHEN (application IN (FROM served_apps)) IS NOT TRUE THEN 'application'
        WHEN (timestamp_year BETWEEN 2024 AND 2099) IS NOT TRUE THEN 'year'
        WHEN (timestamp_month BETWEEN 1 AND 12) IS NOT TRUE THEN 'month'
        WHEN (timestamp_day BETWEEN 1 AND 31) IS NOT TRUE THEN 'day' END AS reason
    FROM lake_rows)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def served_apps_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the applications seen in events into the application registry and return it.

    The declared list is maintained manually, so this flags undeclared and idle applications.
    """
    registry = ApplicationRegistry(spark, new_workspace(spark))
    registry.declare(read_input(spark, sf_dir, "served_apps"))
    registry.record(read_input(spark, sf_dir, "app_events"), "app_events")
    return registry.read()


SERVED_APPS_UPSERT_SQL = """
WITH seen AS (
    SELECT application, count(*) AS events, min(timestamp) AS first_seen,
        max(timestamp) AS last_seen
    FROM app_events WHERE application <> '' GROUP BY ALL)
SELECT application,
    CASE WHEN served_apps.application IS NULL THEN 'undeclared' WHEN events IS NULL THEN 'idle'
        ELSE 'active' END AS status,
    coalesce(events, 0) AS events, first_seen, last_seen
FROM served_apps FULL JOIN seen USING (application)
"""
