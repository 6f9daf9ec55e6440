"""Spark session configuration and shared storage for checkpoints and intermediate files."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Required for correctness: dates are in UTC, and JSON objects may contain duplicate keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values already set on the cluster take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Once a table is written, its upstream shuffle files are no longer needed.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_spark(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session configured for the jobs in this package."""
    startup_settings = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **(settings or {}),
    }
    return configure(
        SparkSession.builder.appName("eventlake")
        .config(map=startup_settings)
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and performance defaults to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # By default Spark lists up to 10,000 paths with one task each, which is slow for small files.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    defaults = {
        **PREFERRED_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="eventlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for a run with no output location."""
    return f"{get_checkpoint_dir(spark)}/eventlake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` now and keep them in the shared folder, safe from lost executors."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``materialize`` when iterating.

    A checkpoint retains its plan's size estimate. A self-join squares that estimate on every
    iteration, until computing it dominates planning time. A Parquet table reports its actual size.
    """
    return _write_table(rows, new_workspace(rows.sparkSession))


class Scratch:
    """Context manager for a job's temporary directory on shared storage, deleted on exit.

    Use ``materialize_as_parquet`` for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = new_workspace(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._path}/{uuid.uuid4().hex}"

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the scratch directory; see ``materialize_as_parquet``."""
        return _write_table(rows, self.new_path())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several actions, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    with overridden(rows.sparkSession, _RELEASE_SHUFFLES):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
