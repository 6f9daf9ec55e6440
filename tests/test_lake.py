"""Tests for lake builds and maintenance, including reruns and interruptions."""

import json
import os
import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from eventlake.plans import maintenance
from eventlake.plans.build import rebuild_lake, staged_lake_rows
from eventlake.plans.reruns import drop_rerun_files
from eventlake.schemas import EVENT_SCHEMA, LAKE_SCHEMA, LAKE_FILE_ROW_SCHEMA
from eventlake.session import Scratch
from eventlake.sources import file_table, staging
from eventlake.sources.lake import folder_name, open_lake, read_date_range
from eventlake.sources.purge import purge
from eventlake.streaming.staging import build_incrementally
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    get_query_plan,
    list_stored_files,
    collect_tuples,
    utc,
)

FIRST, SECOND, THIRD = (utc(f"2025-01-0{day}T10:30:00") for day in (1, 2, 3))


def stored(timestamp, day=None, application="a", data=None):
    return timestamp, "Trace", data, application, 2025, 1, day or timestamp.day


def stage_events(staging_dir: Path, file_name: str, *timestamps) -> Path:
    staging_dir.mkdir(exist_ok=True)
    events = [
        {"application": "a", "timestamp": ts.isoformat(), "type": "Trace"}
        for ts in timestamps
    ]
    (staging_dir / file_name).write_text(json.dumps(events, indent=2))
    return staging_dir / file_name


@pytest.fixture
def lake(spark, tmp_path):
    return open_lake(spark, f"{tmp_path}/lake")


def populate_lake(lake, *loads):
    for index, rows in enumerate(loads):
        lake.append(make_df(lake.spark, LAKE_SCHEMA, rows), f"load-{index}")
    return list_data_files(lake.path)


def test_rebuild_is_idempotent_and_writes_one_file_per_partition(spark, tmp_path):
    stage_events(tmp_path / "staging", "1.json", FIRST, SECOND)
    stage_events(tmp_path / "staging", "2.json", FIRST)
    for _ in range(2):
        lake = rebuild_lake(spark, f"{tmp_path}/staging", f"{tmp_path}/lake", "events")
    assert_same_rows(lake.read(), [stored(FIRST), stored(FIRST), stored(SECOND)])
    files = sorted(list_data_files(tmp_path / "lake"))
    assert [os.path.dirname(name) for name in files] == [
        f"events/application=a/timestamp_year=2025/timestamp_month=1/timestamp_day={day}"
        for day in (1, 2)
    ]
    assert pq.read_schema(tmp_path / "lake" / files[0]).names[:2] == [
        "timestamp",
        "type",
    ]


def test_rebuild_handles_boundary_timestamps_and_invalid_utf8(spark, tmp_path):
    timestamps = [
        utc("0001-01-01T00:00"),
        utc("1582-10-10T00:00"),
        utc("9999-12-31T23:59:59.999999"),
    ]
    stage_events(tmp_path / "staging", "1.json", *timestamps)
    # Synthetic, deliberately corrupt content.
    (tmp_path / "staging" / "2.json").write_bytes(b"\xff\xfe[\xf0")
    lake = rebuild_lake(spark, f"{tmp_path}/staging", f"{tmp_path}/lake")
    expected = [
        (ts, "Trace", None, "a", ts.year, ts.month, ts.day) for ts in timestamps
    ]
    assert_same_rows(lake.read(), [*expected, (None,) * 7])


def test_build_shuffles_only_file_names_and_rows_and_lists_files_on_executors(
    spark, tmp_path, lake
):
    stage_events(tmp_path / "staging", "1.json", FIRST)
    clustered_df = lake.clustered(
        staged_lake_rows(staging.read_objects(spark, f"{tmp_path}/staging"))
    )
    assert get_query_plan(clustered_df).count("Exchange") == 2
    assert "Exchange hashpartitioning(name" in get_query_plan(clustered_df)
    assert not any(name.endswith(".json") for name in clustered_df.inputFiles())


def test_staging_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    objects_df = spark.range(24, numPartitions=1).selectExpr(
        "concat(id, '.json') AS object_key",
        "concat('[', space(1000000), id, ']') AS payload",
    )
    original_map_in_arrow = type(objects_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 6_000_000:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(objects_df), "mapInArrow", map_with_size_check)
    staging.stage_objects(objects_df, str(tmp_path), "load")
    staged = [
        json.loads((tmp_path / name).read_text()) for name in list_data_files(tmp_path)
    ]
    assert sorted(staged) == [[index] for index in range(24)]


def test_large_partition_is_written_by_multiple_tasks(spark, lake, monkeypatch):
    size_setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setitem(file_table._PARTITIONED_WRITE_SETTINGS, size_setting, "10k")
    rows = [stored(FIRST + timedelta(seconds=n)) for n in range(5000)]
    lake.append(make_df(spark, LAKE_SCHEMA, rows).repartition(8).checkpoint(), "load")
    assert len(list_data_files(lake.path)) > 1
    assert_same_rows(lake.read(), rows)


def test_manifest_build_does_not_list_or_reread_processed_files(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.delattr(staging, "list_files")
    staging_dir = tmp_path / "staging"
    for load_id, timestamp in enumerate([FIRST, SECOND]):
        payload = stage_events(tmp_path / "made", "any.json", timestamp).read_text()
        objects_df = make_df(
            spark, "object_key string, payload string", [(f"{load_id}.json", payload)]
        )
        staging.stage_objects(objects_df, str(staging_dir), str(load_id))
        build_incrementally(
            str(staging_dir), lake, f"{tmp_path}/checkpoint", discover=False
        )
        for name in list_data_files(staging_dir):
            (staging_dir / name).write_text("spoiled after it was read")
    assert_same_rows(lake.read(), [stored(FIRST), stored(SECOND)])


def test_append_preserves_existing_files_and_can_enable_keep_data(spark, lake):
    existing_files = populate_lake(lake, [stored(FIRST)])
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [("a", FIRST, "Trace", {"k": None}), ("a", FIRST, "Trace", {})],
    )
    for expected_counts in [(1, 2, 3), (3, 0, 3)]:
        report_df = maintenance.append_events(lake, events_df, "late", keep_data=True)
        assert collect_tuples(report_df) == [("a", 2025, 1, 1, *expected_counts)]
    assert existing_files < list_data_files(lake.path)
    expected_data = [None, '{"k":null}', '{"__empty":"true"}']
    assert_same_rows(lake.read(), [stored(FIRST, data=data) for data in expected_data])


def test_compacted_files_are_sorted_by_timestamp(lake):
    rows = [stored(FIRST + timedelta(seconds=n * 37 % 100)) for n in range(100)]
    populate_lake(lake, rows[:50], rows[50:])
    maintenance.compact(lake)
    (file_name,) = list_data_files(lake.path)
    timestamps = (
        pq.ParquetFile(f"{lake.path}/{file_name}").read()["timestamp"].to_pylist()
    )
    assert timestamps == sorted(row[0] for row in rows)


def test_path_unsafe_application_names_round_trip(spark, lake):
    names = [
        "x" * 243,
        "x" * 244,
        "/" * 81,
        "/" * 82,
        "長" * 100,
        "..",
        "_a",
        "a\0",
        "a._COPYING_",
    ]
    names += ["", "__HIVE_DEFAULT_PARTITION__", folder_name("x" * 244)]
    rows = [stored(FIRST, application=name) for name in names]
    populate_lake(lake, rows, rows)
    maintenance.compact(lake)
    assert_same_rows(lake.read(), rows * 2)
    assert_same_rows(read_date_range(lake, names, FIRST.date(), FIRST.date()), rows * 2)
    assert_same_rows(
        lake.files().select("application"), [(folder_name(name),) for name in names]
    )


def test_rollup_and_purge_delete_raw_files_before_cutoff(spark, tmp_path, lake):
    summary = maintenance.open_hourly_summary(spark, f"{tmp_path}/summary")
    populate_lake(lake, [stored(FIRST), stored(SECOND)])
    maintenance.roll_up(lake, summary, SECOND)
    assert collect_tuples(purge(spark, lake.path).select("deleted")) == [(True,)]
    (remaining_file,) = list_stored_files(lake.path)
    assert pq.ParquetFile(remaining_file).read()["timestamp"].to_pylist() == [SECOND]


def few_small_files(rng):
    return [
        Counter(rng.choices([None, *"abcde"], k=rng.randint(1, 7))) for _ in range(60)
    ]


def many_overlapping_files(rng):
    """Generate files that mostly overlap partially, with some early files contained in later ones."""
    files = [Counter(map(str, rng.choices(range(40), k=45))) for _ in range(600)]
    duplicates = [files[n] for n in (0, 1, 87, 88, 300, 535, 536, 599)]
    subsets = [content - Counter([min(content)]) for content in duplicates]
    supersets = [content + Counter([max(content)]) for content in duplicates]
    return supersets + subsets + duplicates + files


def a_chain_of_reruns(rng):
    return [Counter("aab")] * 130


@pytest.mark.parametrize(
    "make", [few_small_files, many_overlapping_files, a_chain_of_reruns]
)
def test_superseded_files_match_brute_force_comparison(spark, lake, make):
    files = make(random.Random(6))
    rows = [
        (f"{index:03}", FIRST, None, event_type, "a", None, None, None)
        for index, content in enumerate(files)
        for event_type in content.elements()
    ]
    superseded_by = [
        max(
            (f"{n:03}" for n in range(index + 1, len(files)) if content <= files[n]),
            default=None,
        )
        for index, content in enumerate(files)
    ]
    report_df = drop_rerun_files(make_df(spark, LAKE_FILE_ROW_SCHEMA, rows), lake)
    assert [
        row[-1] for row in collect_tuples(report_df.orderBy("file_name"))
    ] == superseded_by
    retained_rows = [(row[3],) for row in rows if superseded_by[int(row[0])] is None]
    assert_same_rows(lake.read().select("type"), retained_rows)


def test_rerun_detection_does_not_broadcast_row_level_tables(spark, lake, monkeypatch):
    plans, original_write = [], Scratch.write

    def capture_plan_and_write(scratch, df):
        plans.append(get_query_plan(df))
        return original_write(scratch, df)

    monkeypatch.setattr(Scratch, "write", capture_plan_and_write)
    rows = [
        (name, FIRST, FIRST, event_type, "a", 2025, 1, 1)
        for name in "12"
        for event_type in "xyz"
    ]
    report_df = drop_rerun_files(make_df(spark, LAKE_FILE_ROW_SCHEMA, rows), lake)
    assert [row[-3:] for row in sorted(collect_tuples(report_df))] == [
        ("1", 3, "2"),
        ("2", 3, None),
    ]
    join_plans = [plan for plan in plans if "FileScan" in plan and "Join" in plan]
    assert join_plans and not any("Broadcast" in plan for plan in join_plans)


def test_date_range_scan_prunes_partitions(lake):
    names = ["a*", "ab", "{a,b}", "007", "7"]
    rows = [
        stored(ts, application=name) for name in names for ts in (FIRST, SECOND, THIRD)
    ]
    populate_lake(lake, [*rows, stored(FIRST, day=32, application="007")])
    selected_apps = ["a*", "{a,b}", "007", "absent"]
    scan_df = read_date_range(lake, selected_apps, SECOND.date(), date(2025, 2, 9))
    assert_same_rows(
        scan_df, [row for row in rows if row[3] in selected_apps and row[0] >= SECOND]
    )
    assert len(scan_df.inputFiles()) == 6
    empty_df = read_date_range(lake, selected_apps, date(2030, 1, 1), date(2030, 1, 2))
    assert empty_df.isEmpty() and empty_df.dtypes == scan_df.dtypes
