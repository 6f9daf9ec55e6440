"""The registry of applications: which are declared, which send events, and which do both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, some, when

from eventlake.sources.file_table import FileTable

_REGISTRY_SCHEMA = "application string, declared boolean, events bigint, first_seen timestamp, last_seen timestamp"


class ApplicationRegistry:
    """A persistent table with one entry per application. Entries are upserted, never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = FileTable(spark, path, _REGISTRY_SCHEMA)

    def declare(self, served_apps: DataFrame) -> None:
        """Mark the names in the ``application`` column as declared."""
        entries = served_apps.select("application", lit(True).alias("declared"))
        self._table.upsert(entries, ["application"], _merge_entries)

    def record(self, events: DataFrame, load_id: str) -> None:
        """Upsert each application's event statistics. Idempotent per ``load_id``."""
        entries = (
            events.filter(col("application") != "")
            .groupBy("application")
            .agg(
                count("*").alias("events"),
                F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen"),
            )
        )
        self._table.upsert(entries, ["application"], _merge_entries, load_id)

    def read(self) -> DataFrame:
        """Return every entry with its ``status``: active, idle (declared only) or undeclared."""
        status = (
            when(~col("declared"), "undeclared")
            .when(col("events") > 0, "active")
            .otherwise("idle")
        )
        return self._table.read().select(
            "application", status.alias("status"), "events", "first_seen", "last_seen"
        )


def _merge_entries(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new, allowMissingColumns=True)
        .groupBy("application")
        .agg(
            coalesce(some("declared"), lit(False)).alias("declared"),
            coalesce(F.sum("events"), lit(0)).alias("events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
