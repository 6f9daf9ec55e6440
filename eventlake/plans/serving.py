"""SQL serving layer for the lake: table registration, partition domain, saved queries, exports."""

import itertools
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when
from pyspark.sql.types import StructType

from eventlake.functions.text import sql_literal, sql_name
from eventlake.schemas import (
    LAKE_SCHEMA,
    PARTITION_KEYS,
    SERVED_TABLE_SCHEMA,
    SERVED_YEARS,
)
from eventlake.sources.changes import Journal
from eventlake.sources.file_table import NULL_IN_FOLDERS, FileTable
from eventlake.sources.folders import Folder
from eventlake.sources.lake import folder_name

SAVED_QUERY_SCHEMA = "name string, database string, text string, description string"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Reader and writer options that let values round-trip in each export format. The one exception is
# CSV, which cannot distinguish null from a string equal to its nullValue.
EXPORT_FORMATS = {
    "parquet": {},
    "json": {"timestampFormat": _TIMESTAMP_FORMAT},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "nullValue": r"\N",
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
}


@dataclass(frozen=True)
class Domain:
    """The set of partitions exposed to queries. Rows outside it are stored but filtered out."""

    applications: tuple[str, ...]
    years: tuple[int, int] = SERVED_YEARS

    @classmethod
    def declared_by(
        cls, served_apps: DataFrame, years: tuple[int, int] = SERVED_YEARS
    ) -> "Domain":
        """Build a domain from the distinct, non-empty values of the ``application`` column."""
        apps_df = (
            served_apps.select("application").filter("application != ''").distinct()
        )
        return cls(tuple(sorted(row.application for row in apps_df.collect())), years)

    def condition(self) -> str:
        """Return the SQL predicate for visible rows, using only partition keys to allow pruning."""
        folders = ", ".join(
            sql_literal(folder_name(name)) for name in self.applications
        )
        app_predicate = f"application IN ({folders})" if folders else "false"
        return " AND ".join([app_predicate, *_calendar_predicates(self.years).values()])

    def application(self) -> str:
        """Return a SQL expression that maps a visible row's folder name to its application name."""
        cases = "".join(
            f" WHEN {sql_literal(folder_name(name))} THEN {sql_literal(name)}"
            for name in self.applications
            if folder_name(name) != name
        )
        return (
            f"CASE application{cases} ELSE application END" if cases else "application"
        )


def find_hidden_partitions(
    lake_df: DataFrame, served_apps: DataFrame, years: tuple[int, int] = SERVED_YEARS
) -> DataFrame:
    """Return out-of-domain partitions with their first failed rule, event count and file count."""
    apps_df = served_apps.filter("application != ''").select(
        "application", lit(1).alias("listed")
    )
    rules = {"application": "listed = 1", **_calendar_predicates(years)}
    violations = [
        when(expr(f"({rule}) IS NOT TRUE"), name) for name, rule in rules.items()
    ]
    return (
        lake_df.groupBy(*PARTITION_KEYS)
        .agg(count("*").alias("events"), count_distinct("file_name").alias("files"))
        .join(apps_df.distinct(), "application", "left")
        .select(
            *PARTITION_KEYS, coalesce(*violations).alias("reason"), "events", "files"
        )
        .filter("reason IS NOT NULL")
    )


@dataclass(frozen=True)
class ServedTable:
    """The view ``database.name``, which filters the external table ``name_stored`` to a domain."""

    spark: SparkSession
    database: str
    name: str

    def register(
        self, lake: FileTable, domain: Domain, *, with_data: bool = False
    ) -> None:
        """Create the database, external table and view without modifying any data files.

        This is idempotent. Call it again to change the domain or expose the ``data`` column.
        """
        folder = Folder.at(self.spark, lake.path)
        folder.create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(self.database)}"
            f" LOCATION {sql_literal((folder / '_database').uri)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._stored} ({LAKE_SCHEMA}) USING parquet"
            f" PARTITIONED BY ({', '.join(PARTITION_KEYS)}) LOCATION {sql_literal(folder.uri)}"
            f" TBLPROPERTIES ('lake' = {sql_literal(folder.uri)})"
        )
        if self._properties().get("lake") != folder.uri:
            raise ValueError(
                f"{self._stored} already exists and does not serve {folder.uri}"
            )
        view_columns = StructType.fromDDL(
            LAKE_SCHEMA if with_data else SERVED_TABLE_SCHEMA
        ).names
        projection = dict(zip(view_columns, view_columns))
        projection["application"] = f"{domain.application()} AS application"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {sql_name(self.database, self.name)} AS"
            f" SELECT {', '.join(projection.values())} FROM {self._stored} WHERE {domain.condition()}"
        )
        self.refresh()

    def refresh(self) -> None:
        """Register in the catalog the partitions that the journal recorded since the last refresh.

        This avoids listing partition folders, except once for a lake created by another writer.
        """
        properties = self._properties()
        lake_uri = properties["lake"]
        last_synced = int(properties.get("last_change", -1))
        journal = Journal(self.spark, lake_uri)
        if (latest := journal.latest()) > last_synced:
            records = map(journal.record, range(max(last_synced, 0) + 1, latest + 1))
            moves = [
                move
                for rec in records
                for move in rec["moves"]
                if move["target"] == lake_uri
            ]
            if last_synced >= 0 or (moves and moves[0]["was_empty"]):
                self._add_partitions(
                    {folder for move in moves for folder in move["partitions"]}
                )
            elif not Folder.at(self.spark, lake_uri).is_empty():
                self.discover_partitions()
            self.spark.sql(
                f"ALTER TABLE {self._stored} SET TBLPROPERTIES (last_change {latest})"
            )
        self.spark.catalog.refreshTable(self._stored)

    def discover_partitions(self) -> None:
        """Run full partition discovery to register partitions added by other writers."""
        self.spark.catalog.recoverPartitions(self._stored)

    def sql(self, query: str) -> DataFrame:
        """Refresh the table, then run a SQL query in its database."""
        self.refresh()
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(sql_name(self.database))
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def save_query(self, name: str, text: str, description: str = "") -> None:
        """Upsert a query by name, persisting it with the lake so other processes can run it."""
        # Wrap the SQL in a subquery to validate it without side effects.
        self.sql(f"SELECT * FROM ({text}\n)")
        values = {
            "name": name,
            "database": self.database,
            "text": text,
            "description": description,
        }
        row_df = self.spark.range(1).select(
            *(lit(values[key]).alias(key) for key in values)
        )
        keys = ["name", "database"]
        self._saved().upsert(
            row_df, keys, lambda old, new: old.join(new, keys, "anti").union(new)
        )

    def saved_queries(self) -> DataFrame:
        """Return this database's queries: ``name``, ``database``, ``text`` and ``description``."""
        return (
            self._saved()
            .read()
            .filter(col("database") == self.database)
            .orderBy("name")
        )

    def run_query(self, name: str) -> DataFrame:
        """Run a saved query."""
        query = self.saved_queries().filter(col("name") == name).first()
        if query is None:
            raise KeyError(f"{self.database} has no saved query {name!r}")
        return self.sql(query.text)

    def export_all_queries(
        self, output_dir: str, file_format: str = "parquet"
    ) -> dict[str, str]:
        """Export every saved query with ``export_result`` and return output URIs by query name."""
        return {
            query.name: export_result(self.sql(query.text), output_dir, file_format)
            for query in self.saved_queries().toLocalIterator()
        }

    def _add_partitions(self, partition_paths: Iterable[str]) -> None:
        def to_partition_spec(path: str) -> str:
            pairs = (segment.split("=") for segment in path.split("/"))
            spec = ", ".join(
                f"{key} = {sql_literal(unquote(value))}" for key, value in pairs
            )
            return f"PARTITION ({spec})"

        # Skip partitions with a null key, since no domain includes them.
        non_null_paths = (
            path for path in partition_paths if f"={NULL_IN_FOLDERS}/" not in f"{path}/"
        )
        for batch in itertools.batched(map(to_partition_spec, non_null_paths), 500):
            self.spark.sql(
                f"ALTER TABLE {self._stored} ADD IF NOT EXISTS {' '.join(batch)}"
            )

    def _saved(self) -> FileTable:
        return FileTable(
            self.spark,
            f"{self._properties()['lake']}/_saved/queries",
            SAVED_QUERY_SCHEMA,
        )

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._stored}").collect())

    @property
    def _stored(self) -> str:
        return sql_name(self.database, f"{self.name}_stored")


def export_result(df: DataFrame, output_dir: str, file_format: str = "parquet") -> str:
    """Write a query result to a new folder under ``output_dir/results`` and return its URI."""
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"
    export_dir = Folder.at(df.sparkSession, output_dir) / "results" / run_id
    df.write.save(export_dir.uri, file_format, **EXPORT_FORMATS[file_format])
    export_dir.write("_schema.sql", df.schema.toDDL().encode())
    return export_dir.uri


def read_export(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a completed export, using its saved schema to restore the original column types."""
    schema = Folder.at(spark, path).read("_schema.sql").decode()
    return spark.read.load(path, file_format, schema, **EXPORT_FORMATS[file_format])


def _calendar_predicates(years: tuple[int, int]) -> dict[str, str]:
    """Return the SQL predicates on a visible partition's year, month and day, in that order."""
    return {
        "year": f"timestamp_year BETWEEN {years[0]:d} AND {years[1]:d}",
        "month": "timestamp_month BETWEEN 1 AND 12",
        "day": "timestamp_day BETWEEN 1 AND 31",
    }
