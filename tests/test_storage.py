"""Test folder operations, commits, file tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from eventlake.session import Scratch, new_workspace, overridden, get_checkpoint_dir
from eventlake.sources import file_table, folders
from eventlake.sources.file_table import FileTable
from eventlake.sources.folders import Folder, list_files, write_files
from eventlake.sources.storage import hadoop_settings, s3_options
from tests.support import assert_same_rows, list_data_files, make_df

SCHEMA = "n bigint, key string"
ROWS = [(1, "a"), (2, "b}*"), (3, None)]


@pytest.fixture
def table(spark, tmp_path):
    return FileTable(spark, f"{tmp_path}/a table+é%41", SCHEMA, ["key"])


def add_up(stored, new):
    return stored.unionByName(new).groupBy("key").agg(F.sum("n").alias("n"))


def test_workspaces_are_unique_and_under_checkpoint_dir(spark):
    first = new_workspace(spark)
    second = new_workspace(spark)
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_existing_file_is_never_overwritten(spark, tmp_path):
    source, target = (
        Folder.at(spark, f"file://{tmp_path}/{name}/") for name in ("here", "there")
    )
    source.write("x/file", b"one")
    source.write("x/file", b"one")
    target.write("x/file", b"two")
    with pytest.raises(FileExistsError):
        source.write("x/file", b"two")
    with pytest.raises(FileExistsError):
        source.move("x/file", target)
    assert (source.read("x/file"), target.read("x/file")) == (b"one", b"two")


def test_move_is_idempotent_and_raises_on_missing_file(spark, tmp_path):
    source, target = (
        Folder.at(spark, f"{tmp_path}/{name}") for name in ("here", "there")
    )
    source.write("file", b"one")
    source.move("file", target)
    source.move("file", target)
    assert list_data_files(tmp_path) == {"there/file"}
    with pytest.raises(FileNotFoundError):
        source.move("other", target)


def test_listing_includes_empty_and_nested_files_but_skips_hidden(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_ENTRIES_AT_ONCE", 1)
    folder = Folder.at(spark, str(tmp_path))
    for name, content in {
        "empty": b"",
        "a/b/c": b"abc",
        "_x/y": b"y",
        "a/.z": b"z",
    }.items():
        folder.write(name, content)
    assert_same_rows(
        list_files(spark, folder).drop("modified_at"), [("empty", 0), ("a/b/c", 3)]
    )


def test_tasks_are_retried_after_partial_write_or_move(spark, table, monkeypatch):
    def fail_on_first_attempt(operation):
        def wrapper(*args):
            operation(*args)
            if (task := TaskContext.get()) and task.attemptNumber() == 0:
                raise RuntimeError("lost executor")

        return wrapper

    for name in ("write", "move"):
        monkeypatch.setattr(Folder, name, fail_on_first_attempt(getattr(Folder, name)))
    df = make_df(spark, SCHEMA, ROWS)
    for _ in range(2):
        table.replace_partitions(df)
    assert_same_rows(table.read(), ROWS)

    files = make_df(
        spark, "name string, content binary", [("a", b"1"), ("b", b"2")]
    ).coalesce(1)
    write_files(files, Folder.at(spark, f"{table.path}-files"))
    assert list_data_files(f"{table.path}-files") == {"a", "b"}


def test_failed_write_is_invisible_to_parquet_readers(spark, table):
    table.append(make_df(spark, SCHEMA, ROWS), "first")
    n = when(col("id") < 7, col("id")).otherwise(raise_error(lit("lost executor")))
    failing_df = spark.range(8, numPartitions=8).select(
        n.alias("n"), lit("a").alias("key")
    )
    with pytest.raises(Exception, match="lost executor"):
        table.append(failing_df, "second", cluster=False)
    assert_same_rows(spark.read.parquet(table.path), ROWS)


def test_replace_partitions_archives_only_replaced_files(spark, table):
    table.append(make_df(spark, SCHEMA, ROWS), "first")
    files_before = list_data_files(table.path)
    table.replace_partitions(make_df(spark, SCHEMA, [(8, "b}*"), (9, None)]))
    assert_same_rows(table.read(), [(1, "a"), (8, "b}*"), (9, None)])
    (archive_dir,) = Path(table.path).glob("_changes/*/replaced-*")
    assert list_data_files(archive_dir) == files_before - list_data_files(table.path)
    assert len(files_before & list_data_files(table.path)) == 1


@pytest.mark.parametrize("named_files", [0, 100])
@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_upsert_rewrites_only_files_with_updated_keys(
    spark, tmp_path, monkeypatch, partition_by, named_files
):
    monkeypatch.setattr(file_table, "MAX_NAMED_FILES", named_files)
    table = FileTable(spark, str(tmp_path), SCHEMA, partition_by)
    for index, row in enumerate(ROWS):
        table.append(make_df(spark, SCHEMA, [row]), f"load-{index}")
    files_before = list_data_files(table.path)
    updates = make_df(spark, SCHEMA, [(10, "b}*"), (20, None), (5, "c")])
    for _ in range(2):
        table.upsert(updates, ["key"], add_up, "updates")
    assert_same_rows(table.read(), [(1, "a"), (12, "b}*"), (23, None), (5, "c")])
    assert len(files_before & list_data_files(table.path)) == 1


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        (file_uri,) = scratch.write(spark.range(1, numPartitions=1)).inputFiles()
        assert Path.from_uri(file_uri).exists()
    assert not Path.from_uri(file_uri).parents[1].exists()


def test_arrow_filesystem_uses_spark_object_store_config(spark):
    # These are dummy endpoints and credentials; the test opens no connections.
    settings = {
        "fs.s3a.endpoint": "http://store.invalid:9000",
        "fs.s3a.endpoint.region": "nowhere-1",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.lake.access.key": "particular",
        "fs.s3a.secret.key": "made-up",
    }
    with overridden(spark, settings):
        options = s3_options(hadoop_settings(spark), "lake")
        folder = Folder.at(spark, "s3a://lake/events/")
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "store.invalid:9000",
    )
    assert (options["access_key"], options["force_virtual_addressing"]) == (
        "particular",
        False,
    )
    assert (folder.filesystem.type_name, folder.path) == ("s3", "lake/events")
    assert (
        Folder.at(spark, "wasbs://lake@account.blob.invalid/events").path
        == "lake/events"
    )
