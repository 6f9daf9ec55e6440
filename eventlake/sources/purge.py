"""Reclaim the storage used by files that committed changes have replaced.

The library deletes only files written by the current process. That covers streaming jobs, which
continually replace their own files. Replaced files from earlier runs or other writers are never
deleted here. They are reported once their grace period expires, for the storage owner to remove.
"""

import logging
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlake.session import materialize_as_parquet
from eventlake.sources.changes import RUN_PREFIX, Change, Journal
from eventlake.sources.folders import Folder

_REPORT_SCHEMA = "file string, size_bytes bigint, deleted boolean"


def purge(
    spark: SparkSession,
    table: str,
    as_of: datetime | None = None,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Purge files replaced at least ``grace`` before ``as_of``, which defaults to now.

    Covers the changes recorded in the journal of ``table``. Returns each expired ``file`` that
    still existed, its ``size_bytes`` and whether it was ``deleted``. Live files are never touched,
    and an interrupted purge is safe to rerun.
    """
    cutoff = (as_of or datetime.now(timezone.utc)).astimezone(timezone.utc) - grace
    journal = Journal(spark, table)
    records = map(journal.record, range(1, journal.catch_up() + 1))
    expired = (
        record for record in records if datetime.fromisoformat(record["time"]) <= cutoff
    )
    report = materialize_as_parquet(
        _purge_folders(spark, [move for record in expired for move in record["moves"]])
    )
    if skipped_count := report.filter("NOT deleted").count():
        message = "%d replaced files of %s are due, but are not this run's to delete"
        logging.getLogger(__name__).warning(message, skipped_count, table)
    return report


def list_replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """List the non-empty folders to which a table's own changes moved its replaced files."""
    journal = Journal(spark, table)
    uri = Folder.at(spark, table).uri
    records = map(journal.record, range(1, journal.latest() + 1))
    moves = (move for record in records for move in record["moves"])
    table_moves = (move for move in moves if move["source"] == uri)
    folders = (move["target"] for move in table_moves if move["kind"] == "replace")
    return [folder for folder in folders if not Folder.at(spark, folder).is_empty()]


def purge_replaced(spark: SparkSession, change: Change) -> None:
    """Immediately purge the files replaced by one committed change, without a report."""
    _purge_folders(spark, change.moves).write.save(format="noop", mode="append")


def _purge_folders(spark: SparkSession, moves: Sequence[dict]) -> DataFrame:
    folders = [
        Folder.at(spark, move["target"]) for move in moves if move["kind"] == "replace"
    ]
    run_prefix = RUN_PREFIX

    def purge_folder(folder: Folder) -> Iterator[dict]:
        for name, info in folder.entries(recursive=True):
            if info.is_file:
                is_owned = posixpath.basename(name).startswith(run_prefix)
                if is_owned:
                    with suppress(FileNotFoundError):
                        folder.filesystem.delete_file(info.path)
                yield {
                    "file": f"{folder.uri}/{name}",
                    "size_bytes": info.size,
                    "deleted": is_owned,
                }

    def purge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                if files := list(purge_folder(folders[index])):
                    yield pa.RecordBatch.from_pylist(files)

    num_tasks = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    return materialize_as_parquet(
        spark.range(len(folders), numPartitions=num_tasks).mapInArrow(
            purge_batches, _REPORT_SCHEMA
        )
    )
