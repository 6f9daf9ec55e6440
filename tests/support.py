"""Helpers for building small inputs and comparing results."""

import io
import json
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from eventlake.sources.inputs import INPUT_SCHEMAS

CRASH_POINTS = ("before the record", "amid the last moves", "after the last move")


def utc(text: str) -> datetime:
    """Parse an ISO-8601 timestamp without an offset as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_stream_input(source_dir: Path, schema: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), source_dir / ".arriving")
    (source_dir / ".arriving").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        table = make_arrow_table(INPUT_SCHEMAS[name], rows)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=5000)
    return str(data_dir)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the host time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_input_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="lossy"
    )


def assert_same_rows(result: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = result if isinstance(result, list) else collect_tuples(result)
    unexpected = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_non_float_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_non_float_key
    )
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_approx_equal, unexpected, missing)
    )
    assert (
        rows_match
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against a directory of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return the relative paths of the files visible to readers of the directory."""
    relative_paths = (
        path.relative_to(table_dir)
        for path in Path(table_dir).rglob("*")
        if path.is_file()
    )
    return {
        str(name)
        for name in relative_paths
        if not any(part[0] in "._" for part in name.parts)
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def reference_verdict(body: str | None) -> str:
    """Classify a body with Python's JSON parser, rejecting its NaN and Infinity extensions."""
    try:
        value = json.loads(body or "", parse_constant=int)
    except ValueError:
        return "malformed"
    return "object" if isinstance(value, dict) else "non_object"


def reference_event_type(text: str | None) -> str | None:
    for code, name in enumerate(["Error", "Trace", "Performance"]):
        if (text or "").lower() in (name.lower(), str(code)):
            return name
    return None


def list_stored_files(table_dir: Path | str, suffix: str = ".parquet") -> list[Path]:
    """List all of a table's data files on disk, including superseded and uncommitted ones."""
    files = Path(table_dir).rglob(f"*{suffix}")
    return [path for path in files if not path.parent.name.startswith("names-")]


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
