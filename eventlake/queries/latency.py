"""Reports on the durations of performance events."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import latency
from eventlake.queries import sql_parts as sql
from eventlake.sources.inputs import read_input


def latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact latency percentiles for each application and route.

    Each percentile is an observed duration (nearest rank), so it can be compared against an SLO.
    """
    return latency.percentiles_by_route(read_input(spark, sf_dir, "app_events"))


LATENCY_PERCENTILES_SQL = f"""
SELECT application, route, timings, mean_ms, sorted[(timings * 50 + 99) // 100] AS p50_ms,
    sorted[(timings * 95 + 99) // 100] AS p95_ms, sorted[(timings * 99 + 99) // 100] AS p99_ms,
    sorted[-1] AS max_ms
FROM (SELECT application, data['route'] AS route, count(*) AS timings, avg(duration_ms) AS mean_ms,
        list(duration_ms ORDER BY duration_ms) AS sorted
    FROM {sql.TIMINGS} GROUP BY ALL)
"""


def approx_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per application in one pass, within 0.1% rank error.

    This is enough for trends and avoids the histogram shuffle that exact percentiles require.
    """
    return latency.daily_quantiles(read_input(spark, sf_dir, "app_events"))


def slowest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten slowest performance events per application and day.

    Each row includes the session and route to help with debugging.
    """
    return latency.slowest_per_day(read_input(spark, sf_dir, "app_events"))


SLOWEST_EVENTS_SQL = f"""
SELECT application, timestamp::DATE AS event_day,
    (row_number() OVER (PARTITION BY application, timestamp::DATE
        ORDER BY duration_ms DESC, timestamp, data['session'] NULLS LAST, data['route'] NULLS LAST)
    )::INTEGER AS place,
    duration_ms, timestamp, data['session'] AS session, data['route'] AS route
FROM {sql.TIMINGS} WHERE timestamp IS NOT NULL QUALIFY place <= 10
"""


def latency_size_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a log-log regression of latency on transfer size for each application.

    A steep slope suggests reducing payload size, while a flat one suggests profiling the code.
    """
    return latency.regress_duration_on_size(read_input(spark, sf_dir, "app_events"))


LATENCY_SIZE_MODEL_SQL = f"""
SELECT application, count(*) AS timings,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT application, ln(1 + {sql.number("data['bytes']")}) AS x, ln(1 + duration_ms) AS y
    FROM {sql.TIMINGS})
WHERE x IS NOT NULL GROUP BY application
"""
