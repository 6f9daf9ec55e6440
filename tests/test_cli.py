"""CLI tests using a small set of synthetic messages."""

import json
import shlex

import pytest

from eventlake.cli import main
from eventlake.plans.serving import read_export
from eventlake.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from eventlake.sources.access_log import AccessLog
from eventlake.sources.inputs import read_input
from eventlake.sources.lake import open_lake
from tests.support import (
    assert_same_rows,
    list_data_files,
    write_stream_input,
    collect_tuples,
    utc,
)

NOON = utc("2025-01-01T12:00:00")


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@`` to ``tmp_path``, and return the last line of stdout."""
    body = json.dumps(
        {"application": "shop", "timestamp": NOON.isoformat(), "data": {"k": "v"}}
    )
    write_stream_input(
        tmp_path / "queue",
        MESSAGE_SCHEMA,
        [(1, NOON, body), (2, NOON, "oops"), (3, NOON, body)],
    )

    def run_command(command: str) -> str:
        main(shlex.split(command.replace("@", f"{tmp_path}/")))
        return capsys.readouterr().out.strip().rpartition("\n")[2]

    return run_command


def test_end_to_end_from_queue_to_export(spark, tmp_path, run):
    run(
        "land --queue @queue --staging @staging --quarantine @bad --checkpoint @landing"
    )
    run("build --staging @staging --lake @lake --checkpoint @building --keep-data")
    run(
        "consume --staging @staging --output @read --archive @done --checkpoint @consuming"
    )
    run("compact --lake @lake")
    run("repair --lake @lake")
    run("drop-reruns --lake @lake --output @clean")
    export_path = run(
        "sql --lake @clean --database cli --applications shop --keep-data --export @out"
        " --format csv --statement 'SELECT data, count(*) AS events FROM app_events GROUP BY 1'"
    )
    assert collect_tuples(read_export(spark, export_path, "csv")) == [('{"k":"v"}', 2)]
    assert not list_data_files(tmp_path / "staging")


def test_replay_salvage_and_backfill_recover_archived_events(spark, tmp_path, run):
    date_args = "--first-day 2025-01-01 --last-day 2025-01-01"
    lake = open_lake(spark, f"{tmp_path}/lake")
    run("archive --queue @queue --archive @archive --checkpoint @archiving")
    run(
        f"replay --archive @archive {date_args} --staging @staging --output @audit --load-id again"
    )
    run("rebuild --staging @staging --lake @lake")
    assert lake.read().filter("application = 'shop'").count() == 0
    run("audit --staging @staging --quarantine @spoiled")
    run(
        "salvage --quarantine @spoiled --staging @staging --output @fragments --load-id first"
    )
    run(f"backfill --staging @staging --lake @lake {date_args}")
    assert lake.read().filter("application = 'shop'").count() == 2


def test_restore_matches_original_load_including_late_events(spark, tmp_path, run):
    late_body = json.dumps(
        {"application": "shop", "timestamp": int(NOON.timestamp()), "type": 2}
    )
    write_stream_input(
        tmp_path / "queue", MESSAGE_SCHEMA, [(4, utc("2025-03-01T00:00:00"), late_body)]
    )
    date_args = "--first-day 2025-01-01 --last-day 2025-01-01"
    run(
        "land --queue @queue --staging @staging --quarantine @bad --checkpoint @landing"
    )
    run("drain --staging @staging --lake @lake --archive @done --keep-data")
    run("archive --queue @queue --archive @archive --checkpoint @archiving")
    run(f"restore --archive @archive --lake @restored {date_args} --keep-data")
    export_path = run(
        f"scan --lake @restored --applications shop {date_args} --export @out"
    )
    loaded_rows = collect_tuples(open_lake(spark, f"{tmp_path}/lake").read())
    assert len(loaded_rows) == 3
    assert_same_rows(read_export(spark, export_path), loaded_rows)


def test_validate_and_decode_quarantine_invalid_messages(spark, tmp_path, run):
    run("validate --queue @queue --output @accepted --quarantine @bad --load-id first")
    run(
        "decode --queue @accepted --output @typed --quarantine @untyped --load-id first"
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/bad")) == [
        (2, NOON, "oops", "malformed")
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/untyped").select(
        "message_id", "status"
    )
    assert_same_rows(quarantined_df, [(1, "bad_type"), (3, "bad_type")])


def test_maintain_updates_daily_counts(spark, tmp_path, run):
    write_stream_input(
        tmp_path / "events", EVENT_SCHEMA, [("shop", NOON, "Trace", None)] * 2
    )
    run(
        "maintain --kind daily-counts --source @events --output @counts --checkpoint @counting"
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts").drop("bucket")
    assert collect_tuples(counts_df) == [("shop", NOON.date(), "Trace", 2, NOON)]


def test_load_and_hourly_rollup(spark, tmp_path, run):
    run("load --queue @queue --root @system --database loaded --applications shop")
    assert spark.table("loaded.app_events").count() == 2
    run("roll-up --lake @system/lake --cutoff 2025-01-02 --output @hours")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/hours")) == [
        ("shop", None, NOON, 2)
    ]


def test_named_queries_and_log_expiry(spark, tmp_path, run, awkward_data):
    export_path = run(
        f"query --name gateway_outages --data {awkward_data} --export @out"
    )
    assert read_export(spark, export_path).columns[0] == "outage_start"
    log = AccessLog(spark, f"{tmp_path}/log")
    run(
        f"store-log --source {awkward_data}/gateway_requests.parquet --log @log --load-id first"
    )
    assert (
        log.read().count()
        == read_input(spark, awkward_data, "gateway_requests").count()
    )
    run("expire-log --log @log --as-of 2030-01-01")
    assert log.read().isEmpty()


def test_saved_report_runs_by_name_after_catalog_entries_are_dropped(
    spark, tmp_path, run
):
    serving_args = "--lake @system/lake --database reports --applications shop"
    run("load --queue @queue --root @system --database reports --applications shop")
    run(
        f"save-report {serving_args} --report total --statement 'SELECT count(*) AS n FROM app_events'"
    )
    spark.sql("DROP VIEW reports.app_events")
    spark.sql("DROP TABLE reports.app_events_stored")
    assert (
        read_export(spark, run(f"list-reports {serving_args} --export @out"))
        .first()
        .name
        == "total"
    )
    export_path = run(f"run-report {serving_args} --report total --export @out")
    assert collect_tuples(read_export(spark, export_path)) == [(2,)]
    assert run(f"run-reports {serving_args} --output @out").startswith("total file:")


def test_erase_and_purge(spark, tmp_path, run):
    write_stream_input(tmp_path / "users", "user string", [("oops",)])
    run("archive --queue @queue --archive @archive --checkpoint @archiving")
    run("erase --archive @archive --source @users")
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 2
    export_path = run("purge --folder @archive --as-of 2100-01-01 --export @out")
    assert read_export(spark, export_path).isEmpty()
