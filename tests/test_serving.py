"""Test the served table, saved queries, exports, application registry and end-to-end pipeline."""

import json
from collections import Counter

import pytest

from eventlake.plans.end_to_end import load_and_serve
from eventlake.plans.registry import ApplicationRegistry
from eventlake.plans.serving import (
    EXPORT_FORMATS,
    Domain,
    ServedTable,
    export_result,
    read_export,
)
from eventlake.queries.serving import SERVE_EVENT_TABLE_SQL, saved_sample_query
from eventlake.schemas import EVENT_SCHEMA, LAKE_SCHEMA, MESSAGE_SCHEMA
from eventlake.sources.lake import open_lake
from eventlake.streaming import landing, staging
from eventlake.streaming.runner import UnbalancedLoadError
from tests.support import (
    assert_same_rows,
    write_stream_input,
    make_df,
    get_query_plan,
    run_sql,
    collect_tuples,
    utc,
)

NOON = utc("2025-01-01T12:00:00.123456")


@pytest.fixture
def served(spark, tmp_path):
    return ServedTable(spark, tmp_path.name, "events")


def add_rows(lake, *partitions):
    rows = [
        (NOON, "Trace", "{}", application, year, 1, 1)
        for application, year in partitions
    ]
    lake.append(make_df(lake.spark, LAKE_SCHEMA, rows), repr(partitions[0]))


def test_served_table_filters_by_domain_and_includes_new_partitions(
    spark, tmp_path, served, monkeypatch
):
    monkeypatch.delattr(ServedTable, "discover_partitions")
    lake = open_lake(spark, str(tmp_path))
    add_rows(
        lake, ("007", 2023), ("007", 2024), ("7", 2024), (None, 2024), ("007", None)
    )
    served.register(lake, Domain(("007",)))
    served.save_query("years", "SELECT timestamp_year FROM events", "It's the years")
    assert collect_tuples(served.run_query("years")) == [(2024,)]

    add_rows(lake, ("007", 2099), ("007", 2100), ("007", 2024))
    assert_same_rows(served.run_query("years"), [(2024,), (2024,), (2099,)])
    assert "DataFilters: []" in get_query_plan(served.run_query("years"))
    assert served.saved_queries().first().description == "It's the years"

    served.save_query("years", "SELECT max(timestamp_year) AS last FROM events")
    assert collect_tuples(served.run_query("years")) == [(2099,)]
    assert spark.catalog.currentDatabase() == "default"


def test_reregistering_updates_domain_without_modifying_files(spark, tmp_path, served):
    lake = open_lake(spark, str(tmp_path))
    add_rows(lake, ("a", 2023), ("a", 2024))
    served.register(lake, Domain(()))
    assert served.sql("SELECT * FROM events").isEmpty()
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    served.register(lake, Domain(("a",), (2020, 2023)), with_data=True)
    assert collect_tuples(served.sql("SELECT data, timestamp_year FROM events")) == [
        ("{}", 2023)
    ]
    assert mtimes == {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    with pytest.raises(ValueError, match="already exists"):
        served.register(open_lake(spark, str(tmp_path), "other"), Domain(()))


def test_saved_sample_returns_ten_visible_rows(spark, awkward_data):
    sample = Counter(collect_tuples(saved_sample_query(spark, awkward_data)))
    assert sample.total() == 10
    assert sample <= Counter(
        collect_tuples(run_sql(awkward_data, SERVE_EVENT_TABLE_SQL))
    )


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trips_and_isolates_runs(spark, tmp_path, file_format):
    texts = [None, "", " padded ", 'a,"b"', "two\nlines\r\n", "back\\slash", "é🙂"]
    rows = [(text, NOON, 1) for text in texts] + [(None, None, None)]
    result = make_df(spark, "`odd name` string, time timestamp, n int", rows)
    first_path = export_result(result, str(tmp_path), file_format)
    second_path = export_result(result.limit(0), str(tmp_path), file_format)
    assert first_path.startswith(f"file:{tmp_path}/results/")
    assert_same_rows(read_export(spark, first_path, file_format), rows)
    assert read_export(spark, second_path, file_format).isEmpty()


def test_registry_accumulates_loads_idempotently(spark, tmp_path):
    registry = ApplicationRegistry(spark, str(tmp_path))
    events = make_df(
        spark, EVENT_SCHEMA, [("a", NOON, None, None), ("A", None, None, None)]
    )
    for load_id in ("first", "first", "second"):
        registry.record(events, load_id)
    registry.declare(make_df(spark, "application string", [("a",), ("b",)]))
    expected = [
        ("a", "active", 2, NOON, NOON),
        ("A", "undeclared", 2, None, None),
        ("b", "idle", 0, None, None),
    ]
    assert_same_rows(registry.read(), expected)


@pytest.mark.parametrize(
    ("module", "step"), [(landing, "pack_batches"), (staging, "read_objects")]
)
def test_load_with_row_count_mismatch_is_not_published(
    spark, tmp_path, monkeypatch, module, step
):
    body = json.dumps({"application": "a", "timestamp": NOON.isoformat()})
    load_args = (
        spark,
        f"{tmp_path}/queue",
        str(tmp_path),
        Domain(("a",)),
        tmp_path.name,
    )
    write_stream_input(tmp_path / "queue", MESSAGE_SCHEMA, [(1, NOON, body)])
    original_step = getattr(module, step)
    with monkeypatch.context() as patch:
        patch.setattr(
            module, step, lambda *args: original_step(*args).filter("payload IS NULL")
        )
        with pytest.raises(Exception, match=UnbalancedLoadError.__name__):
            load_and_serve(*load_args)
    assert collect_tuples(
        load_and_serve(*load_args).sql("SELECT count(*) FROM app_events")
    ) == [(1,)]


def test_discovers_partitions_from_external_writer(spark, tmp_path, served):
    lake = open_lake(spark, str(tmp_path))
    df = make_df(spark, LAKE_SCHEMA, [(NOON, "Trace", None, "a", 2024, 1, 1)])
    df.write.parquet(lake.path, partitionBy=list(lake.partition_by))
    add_rows(lake, ("a", 2025))
    served.register(lake, Domain(("a",)))
    assert_same_rows(
        served.sql("SELECT timestamp_year FROM events"), [(2024,), (2025,)]
    )
