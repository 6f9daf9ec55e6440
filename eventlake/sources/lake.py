"""The data lake: Parquet files partitioned by application and UTC day."""

import hashlib
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_count,
    sha2,
    to_json,
    when,
)

from eventlake.functions.events import data_or_marker
from eventlake.functions.text import null_if_empty
from eventlake.functions.times import calendar_keys
from eventlake.schemas import CALENDAR_KEYS, LAKE_SCHEMA, PARTITION_KEYS
from eventlake.sources.file_table import (
    ESCAPED_IN_FOLDERS,
    NULL_IN_FOLDERS,
    FileTable,
    partition_folder,
)
from eventlake.sources.folders import Folder

DEFAULT_TABLE = "app_events"

# Stores the original application name when it cannot be used as a partition value.
FULL_NAME_COLUMN = "application_name"

_HASHED_NAME_PREFIX = "sha256-"
_MAX_NAME_BYTES = 255 - len("application=")


class Lake(FileTable):
    """An event table that accepts any string as an application name.

    Clients can send names that are invalid as folder names, and these must neither fail a load nor
    be lost. Such a name is partitioned under ``sha256-`` plus its digest, stored in the data files
    and restored on read. Only ``files`` and ``files_in`` use the on-disk partition values.
    """

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert rows to their stored data and partition columns. This is idempotent."""
        if FULL_NAME_COLUMN in df.columns:
            return df
        name = col("application")
        escaped_length = octet_length(name) + 2 * regexp_count(
            name, lit(ESCAPED_IN_FOLDERS)
        )
        too_long = (3 * octet_length(name) > _MAX_NAME_BYTES) & (
            escaped_length > _MAX_NAME_BYTES
        )
        # Spark reads the first two values as null, and skips folders that end in ._COPYING_.
        reserved = name.isin("", NULL_IN_FOLDERS) | name.endswith("._COPYING_")
        invalid = (
            too_long
            | reserved
            | name.contains("\0")
            | name.startswith(_HASHED_NAME_PREFIX)
        )
        partition_value = coalesce(
            concat(lit(_HASHED_NAME_PREFIX), sha2(FULL_NAME_COLUMN, 256)), name
        )
        with_full_name = (
            super().as_stored(df).withColumn(FULL_NAME_COLUMN, when(invalid, name))
        )
        return with_full_name.withColumn("application", partition_value)

    def _rows_at(self, paths: Sequence[str]) -> DataFrame:
        stored = self._scan(
            paths, self.format, f"{self.schema}, {FULL_NAME_COLUMN} string"
        )
        # A union of two branches lets an application filter still prune the unhashed partitions.
        is_hashed = col("application").startswith(_HASHED_NAME_PREFIX).eqNullSafe(True)
        full_name = coalesce(FULL_NAME_COLUMN, "application")
        restored = stored.filter(is_hashed).withColumn("application", full_name)
        return stored.filter(~is_hashed).union(restored).drop(FULL_NAME_COLUMN)


def open_lake(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> Lake:
    """Open the event table ``table`` under the lake folder ``root``."""
    return Lake(spark, f"{root.rstrip('/')}/{table}", LAKE_SCHEMA, PARTITION_KEYS)


def folder_name(application: str) -> str:
    """Return the partition value under which ``Lake`` stores an application."""
    folder = partition_folder({"application": application})
    reserved = application in ("", NULL_IN_FOLDERS) or application.endswith(
        "._COPYING_"
    )
    invalid = len(folder.encode()) > 255 or reserved or "\0" in application
    if invalid or application.startswith(_HASHED_NAME_PREFIX):
        return _HASHED_NAME_PREFIX + hashlib.sha256(application.encode()).hexdigest()
    return application


def with_date_columns(events: DataFrame) -> DataFrame:
    """Add the UTC year, month and day of each event's timestamp."""
    return events.withColumns(calendar_keys())


def normalize_empty_application(df: DataFrame) -> DataFrame:
    """Replace empty application names with null."""
    return df.withColumn("application", null_if_empty(col("application")))


def to_lake_rows(events: DataFrame, *, keep_data: bool = False) -> DataFrame:
    """Convert events to lake rows. Attributes are kept as JSON if ``keep_data``, else dropped."""
    data_columns = [to_json(data_or_marker()).alias("data")] if keep_data else []
    with_keys = with_date_columns(normalize_empty_application(events))
    return with_keys.select(
        "application", "timestamp", "type", *data_columns, *CALENDAR_KEYS
    )


def partition_path(table: str) -> Column:
    """Build the unescaped partition path relative to the lake root; null if any key is null."""
    parts = [concat(lit(f"/{key}="), col(key).cast("string")) for key in PARTITION_KEYS]
    return concat(lit(table), *parts)


def count_rows_per_partition(df: DataFrame, count_column: str) -> DataFrame:
    """Return the partition keys with each partition's row count in ``count_column``."""
    return df.groupBy(*PARTITION_KEYS).agg(count("*").alias(count_column))


def summarize_partitions(df: DataFrame) -> DataFrame:
    """Compute each partition's ``events`` count, ``first_time`` and ``last_time``."""
    return df.groupBy(*PARTITION_KEYS).agg(
        count("*").alias("events"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def read_date_range(
    lake: FileTable, applications: Collection[str], start_date: date, end_date: date
) -> DataFrame:
    """Read the rows for the given applications and inclusive date range.

    Partitions are pruned while walking the directory tree, so none has to be registered and the
    cost does not grow with the rest of the lake.
    """
    partition_values = set(map(folder_name, applications))
    start = start_date.timetuple()[:3]
    end = end_date.timetuple()[:3]

    def iter_day_paths(folder: Folder, date_parts: tuple[int, ...]) -> Iterator[str]:
        depth = len(date_parts)
        if not start[:depth] <= date_parts <= end[:depth]:
            return
        if depth < len(CALENDAR_KEYS):
            for value, child in _iter_partition_folders(
                folder, CALENDAR_KEYS[depth], str.isdecimal
            ):
                yield from iter_day_paths(child, (*date_parts, int(value)))
        elif _is_valid_date(*date_parts):
            yield folder.uri

    root = Folder.at(lake.spark, lake.path)
    app_folders = _iter_partition_folders(
        root, "application", lambda name: name in partition_values
    )
    return lake.read_paths(
        [
            path
            for _, app_folder in app_folders
            for path in iter_day_paths(app_folder, ())
        ]
    )


def _iter_partition_folders(
    parent: Folder, key: str, predicate: Callable[[str], bool]
) -> Iterator[tuple[str, Folder]]:
    for name, _ in parent.entries():
        folder_key, _, value = name.partition("=")
        if folder_key == key and predicate(unquote(value)):
            yield unquote(value), parent / name


def _is_valid_date(year: int, month: int, day: int) -> bool:
    try:
        date(year, month, day)
    except ValueError:
        return False
    return True
