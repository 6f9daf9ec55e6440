"""Latency metrics computed from performance events with a parseable duration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    log1p,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    shiftright,
    to_date,
    when,
)

from eventlake.functions.events import get_attribute, duration_ms
from eventlake.functions.text import parse_unsigned_int
from eventlake.operators.ordered import exact_percentiles

PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}


def timings(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``application``, ``duration_ms`` and any extra columns from events with a duration."""
    return events.select("application", duration_ms(), *extra_cols).filter(
        "duration_ms IS NOT NULL"
    )


def duration_bucket() -> Column:
    """Bucket ``duration_ms``. It is below 2**30, giving at most 2**15 buckets of 2**15 values."""
    return shiftright("duration_ms", 15)


def percentiles_by_route(events: DataFrame) -> DataFrame:
    """Compute exact latency percentiles, without interpolation, per application and route."""
    group_keys = ["application", "route"]
    histogram = (
        timings(events, get_attribute("route"))
        .groupBy(*group_keys, "duration_ms")
        .count()
    )
    total_ms = F.sum(col("duration_ms").cast("double") * col("count"))
    report = exact_percentiles(
        histogram,
        group_keys,
        "duration_ms",
        PERCENTILES,
        F.sum("count").alias("timings"),
        (total_ms / F.sum("count")).alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
        slice_by=duration_bucket(),
    )
    return report.select(*group_keys, "timings", "mean_ms", *PERCENTILES, "max_ms")


def daily_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each application's daily percentiles in one pass, to within ``rank_error``."""
    fractions = [percent / 100 for percent in PERCENTILES.values()]
    quantiles = percentile_approx("duration_ms", fractions, int(1 / rank_error))
    return (
        timings(events, _event_day())
        .groupBy("application", "event_day")
        .agg(
            count("*").alias("timings"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def slowest_per_day(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest timings per application and day.

    Spark applies the limit in each task before the shuffle, so a high-volume day is never
    shuffled in full to one partition.
    """
    detail_cols = ("timestamp", "session", "route")
    rank_window = Window.partitionBy("application", "event_day").orderBy(
        desc("duration_ms"), *map(asc_nulls_last, detail_cols)
    )
    return (
        timings(
            events,
            _event_day(),
            "timestamp",
            get_attribute("session"),
            get_attribute("route"),
        )
        .filter("timestamp IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("application", "event_day", "place", "duration_ms", *detail_cols)
    )


def regress_duration_on_size(events: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(1 + duration) on ln(1 + bytes) per application.

    A slope near 0 points to slow code, and one near 1 to large payloads.
    """
    samples = timings(
        events, parse_unsigned_int(get_attribute("bytes")).alias("bytes")
    ).dropna(subset="bytes")
    sizes_vary = F.min("bytes") < F.max("bytes")
    durations_vary = F.min("duration_ms") < F.max("duration_ms")
    return (
        samples.withColumns({"x": log1p("bytes"), "y": log1p("duration_ms")})
        .groupBy("application")
        .agg(
            count("*").alias("timings"),
            when(sizes_vary, regr_slope("y", "x")).alias("slope"),
            when(sizes_vary, regr_intercept("y", "x")).alias("intercept"),
            when(sizes_vary & durations_vary, regr_r2("y", "x")).alias("r_squared"),
        )
    )


def _event_day() -> Column:
    return to_date("timestamp").alias("event_day")
