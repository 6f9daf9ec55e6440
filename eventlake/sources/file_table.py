"""File-based tables with writes that are safe to interrupt and retry."""

import posixpath
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, some, substring_index
from pyspark.sql.types import StructType

from eventlake.functions.text import percent_decode
from eventlake.operators.joins import join_on
from eventlake.session import cached, overridden
from eventlake.sources.changes import Change
from eventlake.sources.folders import Folder
from eventlake.sources.purge import purge_replaced

BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_DETAILS = "file string, file_name string, written_at timestamp"

# Spark's partition path encoding: the characters it escapes as %XX, and its placeholder for null.
ESCAPED_IN_FOLDERS = r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]"""
NULL_IN_FOLDERS = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of files or directories to load by path. Above this, scan and filter with a join.
MAX_NAMED_FILES = 10_000

# ``top_up`` does not rewrite files of this size or larger.
FULL_FILE_BYTES = 16 * 2**20

# A few kilobytes of rows can fan out into thousands of files, so partitioned writes use all cores
# regardless of input size, and split a partition only when it would produce a large file.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

# Limit the Arrow batch size, since one row can contain an entire staged file. Default batches would
# reach many megabytes, and each Python worker uses several times its batch size in memory.
_PYTHON_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# On local disks Hadoop writes a checksum file next to each data file, which publishing would orphan.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Takes existing rows and updates, and returns the merged rows that replace both.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class FileTable:
    """A directory of data files with an explicit schema and optional Hive-style partitioning.

    Any engine can read the directory directly. A table that was never written reads as empty. If
    ``keep_replaced`` is false, a merge purges replaced files immediately.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    keep_replaced: bool = True

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def is_new(self) -> bool:
        """Return True if nothing has been published to the table yet."""
        return Folder.at(self.spark, self.path).is_empty()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_with_file().select(*self.columns)

    def read_with_file(self) -> DataFrame:
        """Read all rows with file metadata: URI (``file``), ``file_name`` and ``written_at``."""
        return self._rows_at([] if self.is_new() else [self.path])

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or partition directories without listing the rest of the table."""
        return self._rows_at(paths).select(*self.columns)

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read the files listed in the ``file`` column, whose values must be distinct."""
        file_rows = files.select("file").take(MAX_NAMED_FILES + 1)
        if len(file_rows) <= MAX_NAMED_FILES:
            return self.read_paths([unquote(row.file) for row in file_rows])
        return (
            self.read_with_file().join(files, "file", "left_semi").select(*self.columns)
        )

    def files(self) -> DataFrame:
        """List each data file's partition keys, URI (``file``) and ``length`` without opening it."""
        return self._files_at([] if self.is_new() else [self.path])

    def files_in(self, partitions: DataFrame) -> DataFrame:
        """List only the data files in ``partitions``, with the same columns as ``files``."""
        distinct_partitions = partitions.select(*self.partition_by).distinct()
        partition_rows = distinct_partitions.take(MAX_NAMED_FILES + 1)
        if len(partition_rows) > MAX_NAMED_FILES:
            return join_on(
                self.files(), distinct_partitions, self.partition_by, "left_semi"
            )
        root = Folder.at(self.spark, self.path)
        existing_dirs = filter(
            root.holds, (partition_folder(row.asDict()) for row in partition_rows)
        )
        return self._files_at([(root / directory).uri for directory in existing_dirs])

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so each partition gets one file, or several if it is very large."""
        return rows.hint("rebalance", *self.partition_by)

    def add(
        self, change: Change, rows: DataFrame, rows_per_file: int = 0
    ) -> "FileTable":
        """Stage ``rows``, without repartitioning, for ``change`` to publish to this table.

        Schema columns missing from ``rows`` are omitted from the files. Until the commit, the
        returned table contains only the staged files.
        """
        staged_table = replace(self, path=change.work_folder(self.path))
        writer = _writer(self.as_stored(rows))
        settings = _PARTITIONED_WRITE_SETTINGS if self.partition_by else {}
        with overridden(rows.sparkSession, _PYTHON_BATCH_SETTINGS | settings):
            writer.partitionBy(*self.partition_by).save(
                staged_table.path, self.format, maxRecordsPerFile=rows_per_file
            )
        entries = Folder.at(self.spark, staged_table.path).entries(recursive=True)
        partitions = sorted(
            {posixpath.dirname(name) for name, info in entries if info.is_file}
        )
        change.publish(
            staged_table.path, self.path, partitions=partitions, was_empty=self.is_new()
        )
        return staged_table

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Select the data and partition columns present in ``rows``, cast to their schema types."""
        fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if field.name in rows.columns
        ]
        return rows.select(*(col(field.name).cast(field.dataType) for field in fields))

    def retire(self, change: Change, files: DataFrame) -> None:
        """Mark the files in the ``file`` column for removal by ``change``. They must be distinct."""
        relative_path = substring_index("file", "/", -1 - len(self.partition_by))
        change.retire(
            files.select(percent_decode(relative_path).alias("name")), self.path
        )

    def append(self, rows: DataFrame, load_id: str, *, cluster: bool = True) -> bool:
        """Append ``rows`` unless ``load_id`` was already applied. Return whether they were added.

        Pass ``cluster=False`` to skip the shuffle if the rows are already grouped by partition.
        """
        change = Change(self.spark, self.path, load_id)
        if change.applied:
            return False
        self.add(change, self.clustered(rows) if cluster else rows)
        change.commit()
        return True

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        change = Change(self.spark, self.path, exclusive=True)
        staged_table = self.add(change, self.clustered(rows))
        if not self.is_new():
            self.retire(change, self.files_in(staged_table.files()))
        change.commit()

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        load_id: str | None = None,
    ) -> None:
        """Merge ``updates`` into the table, unless ``load_id`` was already applied.

        Only files that may contain an updated key are rewritten. If the keys include the partition
        columns, those files are found by partition pruning. Otherwise the key columns are scanned,
        filtered to the min/max range of the first key in ``updates``.
        """
        self._merge(
            updates, lambda: self._files_holding(updates, keys), merge_fn, load_id
        )

    def top_up(self, updates: DataFrame, merge_fn: MergeFunction, load_id: str) -> None:
        """Upsert into a partitioned merge-on-read table, whose readers combine rows by key.

        Updates are merged with only the small files in their partitions. Full-size files are not
        rewritten, so the cost of a load does not grow with the size of those partitions.
        """
        is_small = col("length") < FULL_FILE_BYTES
        self._merge(
            updates, lambda: self.files_in(updates).filter(is_small), merge_fn, load_id
        )

    def _merge(
        self,
        updates: DataFrame,
        find_files: Callable[[], DataFrame],
        merge_fn: MergeFunction,
        load_id: str | None,
    ) -> None:
        change = Change(self.spark, self.path, load_id, exclusive=True)
        if change.applied:
            return
        if self.is_new():
            self.add(change, self.clustered(merge_fn(self.read(), updates)))
            change.commit()
            return
        with cached(updates), cached(find_files()) as affected_files:
            self.add(
                change,
                self.clustered(merge_fn(self.read_files(affected_files), updates)),
            )
            self.retire(change, affected_files)
        change.commit()
        if not self.keep_replaced:
            purge_replaced(self.spark, change)

    def _files_holding(self, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self.partition_by and set(self.partition_by) <= set(keys):
            return self.files_in(updates)
        first_key = col(keys[0])
        min_key, max_key, has_nulls = updates.agg(
            F.min(first_key), F.max(first_key), some(first_key.isNull())
        ).first()
        in_range = first_key.between(lit(min_key), lit(max_key)) | (
            first_key.isNull() & lit(bool(has_nulls))
        )
        existing_keys = self.read_with_file().filter(in_range).select(*keys, "file")
        updated_keys = updates.select(*keys).distinct()
        return (
            join_on(existing_keys, updated_keys, keys, "left_semi")
            .select("file")
            .distinct()
        )

    def _rows_at(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths, self.format, self.schema)

    def _files_at(self, paths: Sequence[str]) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        partition_fields = [
            f"{key} {fields[key].dataType.simpleString()}" for key in self.partition_by
        ]
        listing = self._scan(
            paths, "binaryFile", ", ".join([BINARY_FILE, *partition_fields])
        )
        return listing.select(*self.partition_by, "file", "length")

    def _scan(self, paths: Sequence[str], file_format: str, schema: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, f"{schema}, {_FILE_DETAILS}")
        escaped_paths = [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) for path in paths]
        return self.spark.read.load(
            escaped_paths, file_format, schema, basePath=self.path
        ).select(
            "*",
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_modification_time").alias("written_at"),
        )


def append_split(
    rows: DataFrame,
    condition: Column,
    passed_table: FileTable,
    failed_table: FileTable,
    load_id: str,
) -> None:
    """Route each row to one of two unpartitioned Parquet tables. Idempotent per ``load_id``.

    The rows are computed once and not shuffled: a single write partitions them by ``condition``
    into two subdirectories, which are then published to the two tables.
    """
    change = Change(passed_table.spark, passed_table.path, load_id)
    if change.applied:
        return
    work_dir = change.work_folder(passed_table.path)
    flagged_rows = rows.withColumn("passes", coalesce(condition, lit(False)))
    _writer(flagged_rows).partitionBy("passes").parquet(work_dir)
    change.publish(f"{work_dir}/passes=true", passed_table.path)
    change.publish(f"{work_dir}/passes=false", failed_table.path)
    change.commit()


def partition_folder(partition_spec: Mapping[str, object]) -> str:
    """Build a partition path, relative to the table root, from string, integer or date values."""

    def escape_value(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            re.sub(ESCAPED_IN_FOLDERS, lambda m: f"%{ord(m[0]):02X}", text)
            or NULL_IN_FOLDERS
        )

    return "/".join(
        f"{key}={escape_value(value)}" for key, value in partition_spec.items()
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty."""
    null_cols = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_cols).filter(lit(False))


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(ignoreNullFields=False, **_NO_LOCAL_CHECKSUMS)
