"""Consume the staging directory incrementally by streaming its manifest.

The cost of a run depends only on its new files, not on how many were already processed. Files from
external writers are not in the manifest. ``discover`` lists the directory to find them when the
stream starts; disable it if this library is the only writer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from eventlake.plans.build import staged_lake_rows
from eventlake.schemas import STAGED_OBJECT_SCHEMA
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.sources.staging import discover_objects, read_objects, stream_manifest
from eventlake.streaming.runner import validate_row_counts, run_stream


def build_incrementally(
    staging: str,
    lake: FileTable,
    checkpoint: str,
    *,
    keep_data: bool = False,
    archive: str | None = None,
    discover: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append each staged file's events to the lake exactly once.

    Late events go to the partition of their event date. If every file in a load has a message
    count, the load is committed only if its row count matches the total. If ``archive`` is set,
    the files are moved there in the same commit.
    """

    def load_batch(files: DataFrame, load_id: str) -> None:
        change = Change(lake.spark, lake.path, load_id)
        if change.applied:
            return
        objects = read_objects(lake.spark, staging, files)
        added = lake.add(
            change, lake.clustered(staged_lake_rows(objects, keep_data=keep_data))
        )
        message_count, all_counts_known = files.agg(
            F.sum("messages"), F.every(isnotnull("messages"))
        ).first()
        if all_counts_known:
            validate_row_counts(message_count, added.read().count())
        if archive:
            change.retire(files, staging, archive)
        change.commit()

    return run_stream(
        _stream_new_files(lake.spark, staging, discover), checkpoint, load_batch, every
    )


def open_consumed_objects(spark: SparkSession, path: str) -> FileTable:
    """Open the table of consumed file contents. ``name`` is each file's name in the archive."""
    return FileTable(spark, path, f"{STAGED_OBJECT_SCHEMA}, name string")


def consume_and_archive(
    staging: str,
    output: FileTable,
    archive: str,
    checkpoint: str,
    *,
    discover: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Store each staged file's content in ``output``, then move the file to ``archive``.

    Both steps share one commit, so a restart finishes the moves without rereading any file.
    Empty files have no content to store and remain in staging.
    """

    def consume_batch(files: DataFrame, load_id: str) -> None:
        change = Change(output.spark, output.path, load_id)
        if not change.applied:
            output.add(change, read_objects(output.spark, staging, files))
            change.retire(files, staging, archive)
            change.commit()

    return run_stream(
        _stream_new_files(output.spark, staging, discover),
        checkpoint,
        consume_batch,
        every,
    )


def _stream_new_files(spark: SparkSession, staging: str, discover: bool) -> DataFrame:
    if discover:
        discover_objects(spark, staging)
    return stream_manifest(spark, staging)
