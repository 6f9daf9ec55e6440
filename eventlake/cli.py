"""Command-line interface. Each job function's name and docstring define a subcommand."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.batching import DEFAULT_POLICY, BatchPolicy
from eventlake.plans import maintenance, validation
from eventlake.plans.adoption import migrate_lake
from eventlake.plans.build import drain_staging, rebuild_lake
from eventlake.plans.end_to_end import load_and_serve
from eventlake.plans.erasure import erase_users
from eventlake.plans.replay import open_batch_audit, replay_messages
from eventlake.plans.reruns import drop_rerun_files
from eventlake.plans.restore import restore_days
from eventlake.plans.salvage import open_fragments, salvage_objects
from eventlake.plans.serving import EXPORT_FORMATS, Domain, ServedTable, export_result
from eventlake.plans.staging_audit import audit_objects
from eventlake.queries import all_queries
from eventlake.schemas import (
    EVENT_SCHEMA,
    GATEWAY_REQUEST_SCHEMA,
    MESSAGE_SCHEMA,
    SERVED_YEARS,
)
from eventlake.session import get_spark
from eventlake.sources.access_log import AccessLog
from eventlake.sources.inputs import stream_files
from eventlake.sources.lake import DEFAULT_TABLE, open_lake, read_date_range
from eventlake.sources.purge import purge as purge_table
from eventlake.sources.staging import parse_events, read_objects
from eventlake.streaming import counts, deliveries, devices, landing, slow_calls
from eventlake.streaming.staging import (
    build_incrementally,
    consume_and_archive,
    open_consumed_objects,
)

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | StreamingQuery | None]

# Maps each streaming table to its (input schema, table opener, streaming job).
_STREAMED_TABLES = {
    "deliveries": (
        MESSAGE_SCHEMA,
        deliveries.open_first_deliveries,
        deliveries.maintain_first_deliveries,
    ),
    "daily-counts": (
        EVENT_SCHEMA,
        counts.open_daily_counts,
        counts.maintain_daily_counts,
    ),
    "error-alerts": (
        EVENT_SCHEMA,
        counts.open_error_alerts,
        counts.maintain_error_alerts,
    ),
    "devices": (
        EVENT_SCHEMA,
        devices.open_device_states,
        devices.maintain_device_states,
    ),
    "sessions": (EVENT_SCHEMA, devices.open_session_pieces, devices.maintain_sessions),
    "slow-calls": (
        EVENT_SCHEMA,
        slow_calls.open_slow_call_errors,
        slow_calls.match_slow_calls,
    ),
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Options without a default are required by the jobs that take them.
_OPTIONS = {
    "queue": {"help": "folder of Parquet message files"},
    "staging": {"help": "folder of staged batches"},
    "quarantine": {"help": "folder for what cannot be used"},
    "archive": {"help": "archive folder"},
    "source": {"help": "folder of Parquet files to read"},
    "output": {"help": "folder to write to"},
    "root": {"help": "folder for staging, quarantine, lake and checkpoints"},
    "lake": {"help": "folder that holds the lake's tables"},
    "log": {"help": "folder of the stored access log"},
    "data": {"help": "folder of input tables"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "load-id": {"help": "name under which this work is done only once"},
    "table": {"default": DEFAULT_TABLE},
    "database": {"default": "eventlake"},
    "applications": {"nargs": "+", "help": "the applications that queries can see"},
    "years": {
        "nargs": 2,
        "type": int,
        "default": SERVED_YEARS,
        "metavar": ("FIRST", "LAST"),
    },
    "every": {
        "default": None,
        "help": 'keep running at this interval, such as "5 minutes"',
    },
    "max-messages": {"type": int, "default": DEFAULT_POLICY.max_messages},
    "window-seconds": {"type": int, "default": DEFAULT_POLICY.window_seconds},
    "keep-data": {
        "action": "store_true",
        "default": False,
        "help": "keep attributes as JSON",
    },
    "manifest-only": {
        "action": "store_true",
        "default": False,
        "help": "do not list staging for the files of other writers",
    },
    "kind": {"choices": list(_STREAMED_TABLES)},
    "first-day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "cutoff": {"type": _instant, "help": "ISO-8601 time, UTC unless it has an offset"},
    "as-of": {"type": _instant, "help": "ISO-8601 time, UTC unless it has an offset"},
    "retention-days": {"type": int, "default": 30},
    "grace-hours": {
        "type": float,
        "default": 0,
        "help": "how long replaced files are kept",
    },
    "folder": {"help": "folder of any table, log or archive"},
    "report": {"help": "name of a saved query"},
    "description": {"default": ""},
    "rows-per-file": {"type": int, "default": maintenance.ROWS_PER_COMPACTED_FILE},
    "statement": {"help": "Spark SQL"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "export": {
        "default": None,
        "help": "save the result under this folder instead of showing it",
    },
    "format": {"choices": list(EXPORT_FORMATS), "default": "parquet"},
}
_LAKE_OPTIONS = ("lake", "table")
_POLICY_OPTIONS = ("max-messages", "window-seconds")
_DOMAIN_OPTIONS = ("database", "applications", "years")
_SERVED_TABLE_OPTIONS = (*_LAKE_OPTIONS, *_DOMAIN_OPTIONS, "keep-data")
_OUTPUT_OPTIONS = ("export", "format")

_JOBS: dict[Job, tuple[str, ...]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job] = options
        return job

    return register


def _build_policy(args: Arguments) -> BatchPolicy:
    return BatchPolicy(args.max_messages, args.window_seconds)


def _build_domain(args: Arguments) -> Domain:
    return Domain(tuple(args.applications), tuple(args.years))


def _open_served_table(spark: SparkSession, args: Arguments) -> ServedTable:
    served_table = ServedTable(spark, args.database, args.table)
    lake = open_lake(spark, args.lake, args.table)
    served_table.register(lake, _build_domain(args), with_data=args.keep_data)
    return served_table


@_register_job("queue", "root", "table", *_DOMAIN_OPTIONS, *_POLICY_OPTIONS)
def load(spark: SparkSession, args: Arguments) -> None:
    """Land new messages, add them to the lake and register the served table."""
    load_and_serve(
        spark,
        args.queue,
        args.root,
        _build_domain(args),
        args.database,
        args.table,
        _build_policy(args),
    )


@_register_job(
    "queue", "staging", "quarantine", "checkpoint", "every", *_POLICY_OPTIONS
)
def land(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Stage queued messages in batches and quarantine those with invalid bodies."""
    messages = stream_files(spark, args.queue, MESSAGE_SCHEMA)
    quarantine = validation.open_checked_messages(spark, args.quarantine)
    return landing.land_messages(
        messages,
        args.staging,
        quarantine,
        args.checkpoint,
        policy=_build_policy(args),
        every=args.every,
    )


@_register_job("queue", "output", "quarantine", "load-id")
def validate(spark: SparkSession, args: Arguments) -> None:
    """Write the messages whose body is a JSON object to the output, and quarantine the others."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.queue)
    accepted = validation.open_checked_messages(spark, args.output)
    quarantine = validation.open_checked_messages(spark, args.quarantine)
    validation.split_messages(messages, accepted, quarantine, args.load_id)


@_register_job("queue", "output", "quarantine", "load-id")
def decode(spark: SparkSession, args: Arguments) -> None:
    """Write messages to the output as typed events, and quarantine those that fail to decode."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.queue)
    events = validation.open_typed_events(spark, args.output)
    quarantine = validation.open_undecoded_messages(spark, args.quarantine)
    validation.ingest_events(messages, events, quarantine, args.load_id)


@_register_job("queue", "archive", "checkpoint", "every")
def archive(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Archive raw messages by arrival date."""
    messages = stream_files(spark, args.queue, MESSAGE_SCHEMA)
    table = landing.open_message_archive(spark, args.archive)
    return landing.archive_messages(messages, table, args.checkpoint, every=args.every)


@_register_job(
    "archive", "first-day", "last-day", "staging", "output", "load-id", *_POLICY_OPTIONS
)
def replay(spark: SparkSession, args: Arguments) -> None:
    """Restage archived messages without validation and write a batch audit to the output."""
    table = landing.open_message_archive(spark, args.archive)
    messages = landing.read_archive(table, args.first_day, args.last_day)
    audit = open_batch_audit(spark, args.output)
    replay_messages(messages, args.staging, audit, _build_policy(args), args.load_id)


@_register_job(
    "archive", "first-day", "last-day", *_LAKE_OPTIONS, "keep-data", *_OUTPUT_OPTIONS
)
def restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild a date range of the lake from archived messages, including late arrivals."""
    lake = open_lake(spark, args.lake, args.table)
    messages = landing.read_archive(landing.open_message_archive(spark, args.archive))
    return restore_days(
        lake, messages, args.first_day, args.last_day, keep_data=args.keep_data
    )


@_register_job("staging", "quarantine", *_OUTPUT_OPTIONS)
def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit staged files and copy corrupt ones to the quarantine."""
    return audit_objects(read_objects(spark, args.staging), args.quarantine)


@_register_job("quarantine", "staging", "output", "load-id", *_OUTPUT_OPTIONS)
def salvage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restage intact events from quarantined files and write the fragments to the output."""
    corrupt_files = read_objects(spark, args.quarantine)
    return salvage_objects(
        corrupt_files, args.staging, open_fragments(spark, args.output), args.load_id
    )


@_register_job("staging", "output", "archive", "checkpoint", "manifest-only", "every")
def consume(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Store each staged file's content in the output, then move the file to the archive."""
    output = open_consumed_objects(spark, args.output)
    options = {"discover": not args.manifest_only, "every": args.every}
    return consume_and_archive(
        args.staging, output, args.archive, args.checkpoint, **options
    )


@_register_job(
    "staging", *_LAKE_OPTIONS, "checkpoint", "keep-data", "manifest-only", "every"
)
def build(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Incrementally load files staged since the last run into the lake."""
    lake = open_lake(spark, args.lake, args.table)
    options = {
        "keep_data": args.keep_data,
        "discover": not args.manifest_only,
        "every": args.every,
    }
    return build_incrementally(args.staging, lake, args.checkpoint, **options)


@_register_job("staging", *_LAKE_OPTIONS, "archive", "keep-data")
def drain(spark: SparkSession, args: Arguments) -> None:
    """Load all staged files into the lake and move them to the archive."""
    lake = open_lake(spark, args.lake, args.table)
    drain_staging(args.staging, lake, args.archive, keep_data=args.keep_data)


@_register_job("staging", *_LAKE_OPTIONS, "keep-data")
def rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the lake's partitions from all staged files."""
    rebuild_lake(spark, args.staging, args.lake, args.table, keep_data=args.keep_data)


@_register_job(
    "staging", *_LAKE_OPTIONS, "first-day", "last-day", "keep-data", *_OUTPUT_OPTIONS
)
def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild a date range from the staged files."""
    lake = open_lake(spark, args.lake, args.table)
    events = parse_events(read_objects(spark, args.staging), keep_data=args.keep_data)
    return maintenance.backfill_days(
        lake, events, args.first_day, args.last_day, keep_data=args.keep_data
    )


@_register_job(*_LAKE_OPTIONS, "rows-per-file")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files in each partition."""
    maintenance.compact(open_lake(spark, args.lake, args.table), args.rows_per_file)


@_register_job(*_LAKE_OPTIONS, *_OUTPUT_OPTIONS)
def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move incorrectly partitioned rows to the partition for their UTC date."""
    return maintenance.repair_days(open_lake(spark, args.lake, args.table))


@_register_job(*_LAKE_OPTIONS, "output", *_OUTPUT_OPTIONS)
def drop_reruns(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the lake to the output, excluding files duplicated by later reruns."""
    lake_rows = open_lake(spark, args.lake, args.table).read_with_file()
    return drop_rerun_files(lake_rows, open_lake(spark, args.output, args.table))


@_register_job(*_LAKE_OPTIONS, "cutoff", "output")
def roll_up(spark: SparkSession, args: Arguments) -> None:
    """Replace events older than the cutoff with hourly counts in the output."""
    summary = maintenance.open_hourly_summary(spark, args.output)
    maintenance.roll_up(open_lake(spark, args.lake, args.table), summary, args.cutoff)


@_register_job("kind", "source", "output", "checkpoint", "every")
def maintain(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Update the output table from a stream of event files (message files for deliveries)."""
    schema, open_table, job = _STREAMED_TABLES[args.kind]
    source_stream = stream_files(spark, args.source, schema)
    return job(
        source_stream, open_table(spark, args.output), args.checkpoint, every=args.every
    )


@_register_job("source", "log", "load-id")
def store_log(spark: SparkSession, args: Arguments) -> None:
    """Append gateway requests to the access log."""
    requests = spark.read.schema(GATEWAY_REQUEST_SCHEMA).parquet(args.source)
    AccessLog(spark, args.log).append(requests, args.load_id)


@_register_job("log", "as-of", "retention-days", "grace-hours", *_OUTPUT_OPTIONS)
def expire_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove access log records older than the retention period."""
    periods = timedelta(days=args.retention_days), timedelta(hours=args.grace_hours)
    return AccessLog(spark, args.log).expire(args.as_of, *periods)


@_register_job("folder", "as-of", "grace-hours", *_OUTPUT_OPTIONS)
def purge(spark: SparkSession, args: Arguments) -> DataFrame:
    """List replaced files past their grace period. Only files from the current run are deleted."""
    return purge_table(
        spark, args.folder, args.as_of, timedelta(hours=args.grace_hours)
    )


@_register_job("archive", "source", *_OUTPUT_OPTIONS)
def erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase the users listed in the source from the archive, and list obsolete files to delete."""
    users = spark.read.schema("user string").parquet(args.source)
    return erase_users(landing.open_message_archive(spark, args.archive), users)


@_register_job("source", *_LAKE_OPTIONS)
def adopt(spark: SparkSession, args: Arguments) -> None:
    """Migrate rows from a lake written with pandas, leaving the source files unchanged."""
    migrate_lake(args.source, open_lake(spark, args.lake, args.table))


@_register_job(
    *_LAKE_OPTIONS, "applications", "first-day", "last-day", *_OUTPUT_OPTIONS
)
def scan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a date range for the given applications, scanning only the matching partitions."""
    lake = open_lake(spark, args.lake, args.table)
    return read_date_range(lake, args.applications, args.first_day, args.last_day)


@_register_job("statement", *_SERVED_TABLE_OPTIONS, *_OUTPUT_OPTIONS)
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the served table and run SQL on it."""
    return _open_served_table(spark, args).sql(args.statement)


@_register_job("report", "statement", "description", *_SERVED_TABLE_OPTIONS)
def save_report(spark: SparkSession, args: Arguments) -> None:
    """Save a named SQL query for the served table."""
    _open_served_table(spark, args).save_query(
        args.report, args.statement, args.description
    )


@_register_job(*_SERVED_TABLE_OPTIONS, *_OUTPUT_OPTIONS)
def list_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the saved queries."""
    return _open_served_table(spark, args).saved_queries()


@_register_job("report", *_SERVED_TABLE_OPTIONS, *_OUTPUT_OPTIONS)
def run_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a saved query by name."""
    return _open_served_table(spark, args).run_query(args.report)


@_register_job(*_SERVED_TABLE_OPTIONS, "output", "format")
def run_reports(spark: SparkSession, args: Arguments) -> None:
    """Run all saved queries and export each result to the output directory."""
    for name, export in (
        _open_served_table(spark, args)
        .export_all_queries(args.output, args.format)
        .items()
    ):
        print(name, export)


@_register_job("name", "data", *_OUTPUT_OPTIONS)
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return all_queries()[args.name](spark, args.data)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or export its result."""
    parser = argparse.ArgumentParser(prog="eventlake")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        help_text = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for option in options:
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )

    args = parser.parse_args(argv)
    result = args.job(get_spark(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.export:
        print(export_result(result, args.export, args.format))
    elif result is not None:
        result.show()
