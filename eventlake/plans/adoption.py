"""Migrate a legacy lake written with pandas, with one file per application and day.

The legacy lake cannot be read as a table. Its partition folder names are unescaped and encode null
as ``None`` or ``nan``, its timestamps are timezone-naive nanoseconds, and files with null calendar
keys store them as floating-point columns. Tasks therefore ignore the folder names, read each file
individually and take the partition keys from its columns.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.operators.joins import outer_join_counts
from eventlake.schemas import PARTITION_KEYS, SERVED_COLUMNS, SERVED_TABLE_SCHEMA
from eventlake.session import Scratch
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.sources.folders import Folder, repartition_by_file_size, list_files
from eventlake.sources.lake import count_rows_per_partition, normalize_empty_application


class IncompleteMigrationError(RuntimeError):
    """A migrated partition's row count differs from the legacy files. Nothing was committed."""


def migrate_lake(legacy_path: str, lake: FileTable) -> None:
    """Idempotently append all rows under ``legacy_path`` to ``lake``, leaving the source unchanged.

    Rows keep their stored partition keys, even if those disagree with their timestamps. The change
    is committed only after every partition's row count is reconciled with the legacy files.
    """
    folder = Folder.at(lake.spark, legacy_path)
    digest = hashlib.sha256(folder.uri.encode()).hexdigest()
    change = Change(lake.spark, lake.path, f"adopt-{digest}")
    if change.applied or folder.is_empty():
        return
    with Scratch(lake.spark) as scratch:
        listing = scratch.write(list_files(lake.spark, folder).where("size_bytes > 0"))
        files = repartition_by_file_size(listing).select("name")
        written = lake.add(
            change, lake.clustered(_read_legacy_files(files, folder, SERVED_COLUMNS))
        )
        counts = outer_join_counts(
            PARTITION_KEYS,
            count_rows_per_partition(
                _read_legacy_files(files, folder, PARTITION_KEYS), "old_rows"
            ),
            count_rows_per_partition(written.read(), "new_rows"),
        )
        if mismatch := counts.where("old_rows != new_rows").first():
            raise IncompleteMigrationError(f"row counts differ: {mismatch.asDict()}")
    change.commit()


def _read_legacy_files(
    files: DataFrame, folder: Folder, columns: Sequence[str]
) -> DataFrame:
    schema = StructType(
        [StructType.fromDDL(SERVED_TABLE_SCHEMA)[name] for name in columns]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with folder.filesystem.open_input_file(f"{folder.path}/{name}") as file:
                for rows in parquet.ParquetFile(file).iter_batches(
                    columns=list(columns)
                ):
                    values = [
                        _cast_array(rows[field.name], field.type)
                        for field in arrow_schema
                    ]
                    yield pa.record_batch(values, arrow_schema)

    return normalize_empty_application(files.mapInArrow(read_files, schema))


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, values)
    if values.null_count == len(values):
        return pa.nulls(len(values), target_type)
    if pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values, unit="microsecond")
    return values.cast(target_type)
