"""Test queries against their reference SQL and on empty tables."""

import re
import sys

import pytest

from eventlake.queries import all_queries
from tests.support import assert_same_rows, get_query_plan, run_sql, collect_tuples

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
    )
    result = df.toArrow()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(result), collect_tuples(expected))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("slowest_events", r"WindowGroupLimit .* Partial"),
        ("hourly_error_rates", r"PushedFilters: .*GreaterThanOrEqual\(timestamp"),
        (
            "partition_manifest",
            r"ReadSchema: struct<application:string,timestamp:timestamp>",
        ),
        ("hidden_partitions", r"partial_count"),
    ],
)
def test_plan_reduces_data_before_shuffle(spark, small_data, name, step):
    assert re.search(step, get_query_plan(QUERIES[name](spark, small_data)))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("error_breadcrumbs", 1),
        ("latency_percentiles", 1),
        ("gateway_outages", 1),
        ("gateway_queue_reconcile", 2),
    ],
)
def test_sliced_windows_scan_each_table_once(spark, small_data, name, tables):
    df = QUERIES[name](spark, small_data)
    df.collect()
    assert (
        get_query_plan(df).partition("== Initial Plan ==")[0].count("FileScan")
        == tables
    )
