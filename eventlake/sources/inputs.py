"""Readers for the input tables of a data folder, each stored as ``<name>.parquet``."""

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.session import configure
from eventlake.sources.folders import Folder

INPUT_SCHEMAS = {
    "gateway_requests": schemas.GATEWAY_REQUEST_SCHEMA,
    "queue_messages": schemas.MESSAGE_SCHEMA,
    "staged_objects": schemas.STAGED_OBJECT_SCHEMA,
    "app_events": schemas.EVENT_SCHEMA,
    "lake_rows": schemas.LAKE_FILE_ROW_SCHEMA,
    "served_apps": "application string",
}

# By default a file stream ignores a file that is a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"

# Input size limit for a micro-batch, per cluster core.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def read_input_in_parallel(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table for expensive per-row work, such as parsing JSON.

    Spark cannot split a row group, so a single-file table with few row groups is repartitioned to
    use all cores. Larger tables are read without a shuffle.
    """
    df = read_input(spark, folder, name)
    table = Folder.at(spark, folder) / f"{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    if not table.filesystem.get_file_info(table.path).is_file:
        return df
    num_row_groups = parquet.read_metadata(
        table.path, filesystem=table.filesystem
    ).num_row_groups
    return df.repartition(cores) if 2 * num_row_groups < cores else df


def input_pattern(folder: str, name: str) -> str:
    """Return an input table's path as a glob, which a stream accepts even for a single file."""
    return f"{folder}/{{{name}.parquet}}"


def stream_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_files(
        configure(spark), input_pattern(folder, name), INPUT_SCHEMAS[name]
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files that arrive under ``path``, in micro-batches sized to the cluster."""
    return spark.readStream.load(
        path,
        file_format,
        schema,
        maxBytesPerTrigger=_BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        maxFileAge=MAX_FILE_AGE,
    )
