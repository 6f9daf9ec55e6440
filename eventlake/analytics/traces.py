"""Reconstruct trace call trees from the span and parent attributes of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, some, try_divide

from eventlake.functions.events import get_attribute, identifier, is_error
from eventlake.functions.text import parse_unsigned_int
from eventlake.operators.ancestry import find_roots
from eventlake.operators.joins import join_on
from eventlake.session import materialize


def resolve_span_roots(events: DataFrame) -> DataFrame:
    """Resolve each span's root and depth, and classify its tree as rooted, orphaned or cyclic.

    If a span's events have conflicting parents, the smallest parent id is used.
    """
    spans = (
        events.select(
            "application", identifier("span").alias("node"), identifier("parent")
        )
        .filter("node IS NOT NULL")
        .groupBy("application", "node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(spans, ["application"]).select(
        "application",
        col("node").alias("span"),
        "status",
        col("root").alias("root_span"),
        col("depth").cast("int"),
    )


def call_graph(events: DataFrame) -> DataFrame:
    """Aggregate call counts, failures and mean duration by caller and callee operation.

    ``max_fan_out`` is the maximum number of such calls from a single span. Calls are pre-aggregated
    by parent before the join, so a span with many children contributes only one row per callee.
    Calls whose parent span is missing are excluded.
    """
    span_keys = ["application", "span"]
    duration = parse_unsigned_int(get_attribute("duration_ms")).alias("duration_ms")
    spans = materialize(
        events.select(
            "application", "type", duration, *map(identifier, ("span", "parent", "op"))
        )
        .filter("span IS NOT NULL")
        .groupBy(*span_keys)
        .agg(
            F.min("parent").alias("parent"),
            F.min("op").alias("op"),
            some(is_error()).alias("failed"),
            F.max("duration_ms").alias("duration_ms"),
        )
    )
    calls = (
        spans.filter("parent IS NOT NULL")
        .groupBy("application", col("parent").alias("span"), col("op").alias("callee"))
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed"),
            count("duration_ms").alias("timed"),
            F.sum(col("duration_ms").cast("double")).alias("total_ms"),
        )
    )
    return (
        join_on(calls, spans.select(*span_keys, col("op").alias("caller")), span_keys)
        .groupBy("application", "caller", "callee")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("failed").alias("failed"),
            F.max("calls").alias("max_fan_out"),
            try_divide(F.sum("total_ms"), F.sum("timed")).alias("mean_ms"),
        )
    )
