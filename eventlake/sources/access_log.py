"""The gateway's access log, stored as JSON records partitioned by UTC day."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, to_date, when

from eventlake.functions.text import parse_unsigned_int
from eventlake.functions.times import parse_access_time
from eventlake.operators.joins import outer_join_counts
from eventlake.schemas import ACCESS_LOG_FIELDS
from eventlake.session import materialize
from eventlake.sources.changes import Change
from eventlake.sources.file_table import NULL_IN_FOLDERS, FileTable
from eventlake.sources.folders import Folder
from eventlake.sources.purge import purge, list_replaced_folders

# Placeholder that the gateway logs for a missing value.
NULL_MARKER = "-"

_RECORD_SCHEMA = ", ".join(f"`{field}` string" for field in ACCESS_LOG_FIELDS.values())
_NUMBER_TYPES = {
    "status": "int",
    "response_length": "bigint",
    "integration_status": "int",
}


def logged_value(column: str) -> Column:
    """Return a log column with the gateway's missing-value placeholder replaced by null."""
    return when(col(column) != NULL_MARKER, col(column)).alias(column)


def parse_log_fields(requests: DataFrame) -> DataFrame:
    """Parse log strings into typed columns. Placeholders and invalid values become null."""
    parsed_cols = {
        name: logged_value(name) for name in ACCESS_LOG_FIELDS if name != "request_id"
    }
    parsed_cols["request_time"] = parse_access_time(col("request_time"))
    for name, data_type in _NUMBER_TYPES.items():
        parsed_cols[name] = parse_unsigned_int(col(name)).cast(data_type)
    return requests.withColumns(parsed_cols)


class AccessLog:
    """Access log table. Requests without a valid timestamp go to the null partition.

    Daily record counts are stored alongside the data, so expiry can report them without a full scan.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._table = FileTable(
            spark, path, f"{_RECORD_SCHEMA}, log_day date", ["log_day"], "json"
        )
        self._counts = FileTable(
            spark, f"{path}/_days/counts", "log_day date, records bigint"
        )

    def append(self, requests: DataFrame, load_id: str) -> None:
        """Append one record of 16 string fields per request. Idempotent per ``load_id``."""
        change = Change(self._table.spark, self.path, load_id)
        if change.applied:
            return
        records = requests.withColumnsRenamed(ACCESS_LOG_FIELDS)
        dated_records = records.withColumn("log_day", to_date(_record_time()))
        self._table.add(change, self._table.clustered(dated_records))
        self._counts.add(
            change, dated_records.groupBy("log_day").agg(count("*").alias("records"))
        )
        change.commit()

    def read(self) -> DataFrame:
        """Read the 16 string fields of every stored request."""
        return _records_to_requests(self._table.read())

    def read_replaced(self) -> DataFrame:
        """Read requests from files that have been removed from the table but not yet purged."""
        spark = self._table.spark
        replaced_dirs = list_replaced_folders(spark, self.path)
        return _records_to_requests(
            spark.read.json(replaced_dirs, _RECORD_SCHEMA, recursiveFileLookup=True)
        )

    def expire(
        self,
        as_of: datetime,
        retention: timedelta = timedelta(days=30),
        grace_period: timedelta = timedelta(0),
    ) -> DataFrame:
        """Remove records that are older than ``retention`` or have no valid timestamp.

        Fully expired partitions are dropped, and only the cutoff day's partition is scanned. Files
        are then purged if ``grace_period`` has elapsed since their removal. Returns the ``kept``
        and ``expired`` record counts for each ``log_day``.
        """
        table = self._table
        cutoff = as_of.astimezone(timezone.utc) - retention
        change = Change(table.spark, self.path, exclusive=True)
        is_retained = (_record_time() >= lit(cutoff)).eqNullSafe(True)
        day, cutoff_day = col("log_day"), cutoff.date()
        files_to_remove = materialize(table.files_in(self._days_until(cutoff_day)))
        cutoff_records = table.read_files(files_to_remove.filter(day == cutoff_day))

        stored_counts = self._counts.read().filter(~day.eqNullSafe(cutoff_day))
        full_day_counts = stored_counts.withColumn(
            "kept", when(day > cutoff_day, col("records"))
        )
        cutoff_counts = cutoff_records.select(
            day, lit(1).alias("records"), is_retained.cast("int")
        )
        totals = outer_join_counts(
            ["log_day"], full_day_counts.union(cutoff_counts)
        ).filter("records > 0")
        report = materialize(
            totals.select(day, "kept", expr("records - kept AS expired"))
        )

        if report.filter((day == cutoff_day) & (col("expired") > 0)).isEmpty():
            files_to_remove = files_to_remove.filter(~day.eqNullSafe(cutoff_day))
        else:
            table.add(change, cutoff_records.filter(is_retained))
        if not files_to_remove.isEmpty():
            table.retire(change, files_to_remove)
            count_deltas = report.filter("expired > 0").select(
                day, expr("-expired AS records")
            )
            self._counts.add(change, count_deltas)
            change.commit(as_of)
        purge(table.spark, self.path, as_of, grace_period)
        return report

    def _days_until(self, cutoff_day: date) -> DataFrame:
        """List existing partitions up to and including ``cutoff_day``, plus the null partition."""
        entries = Folder.at(self._table.spark, self.path).entries()
        partition_values = [
            name.partition("=")[2] for name, _ in entries if name.startswith("log_day=")
        ]
        matching_days = [
            day
            for day in partition_values
            if day <= str(cutoff_day) or day == NULL_IN_FOLDERS
        ]
        days = explode(lit(matching_days).cast("array<string>").try_cast("array<date>"))
        return self._table.spark.range(1).select(days.alias("log_day"))


def _records_to_requests(records: DataFrame) -> DataFrame:
    return records.select(
        *(col(field).alias(name) for name, field in ACCESS_LOG_FIELDS.items())
    )


def _record_time() -> Column:
    return parse_access_time(col(ACCESS_LOG_FIELDS["request_time"]))
