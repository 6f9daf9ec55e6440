"""Rank gateway clients by anomaly score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    stddev_pop,
    when,
)

from eventlake.analytics.gateway import deduplicate_requests, peak_load_from_counts
from eventlake.operators.ordered import with_position
from eventlake.session import materialize
from eventlake.sources.access_log import logged_value

# HTTP status codes for refused and rate-limited requests.
REFUSED_STATUSES = ("401", "403", "404", "405")
THROTTLED_STATUS = "429"

# HTTP methods used by legitimate clients. Browsers send an OPTIONS preflight before a POST.
EXPECTED_METHODS = ("POST", "OPTIONS")

# Rates are smoothed by adding this many normal requests per client, so that a single failed
# request does not flag the client as a scanner.
_SMOOTHING_REQUESTS = 30


def client_behaviour(log: DataFrame) -> DataFrame:
    """Return the request count, peak requests per minute and error counts by type for each IP."""
    count_conditions = {
        "requests": lit(True),
        "refused": col("status").isin(*REFUSED_STATUSES),
        "odd_methods": ~logged_value("http_method").isin(*EXPECTED_METHODS),
        "throttled": col("status") == THROTTLED_STATUS,
    }
    counts_per_second = materialize(
        deduplicate_requests(log.filter(logged_value("ip").isNotNull()))
        .groupBy("ip", "time")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    timestamped_counts = counts_per_second.filter("time IS NOT NULL").withColumnRenamed(
        "requests", "count"
    )
    return (
        counts_per_second.groupBy("ip")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .join(
            peak_load_from_counts(timestamped_counts).select("ip", "peak_requests"),
            "ip",
            "left",
        )
        .fillna(0, ["peak_requests"])
    )


def rank_clients(log: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return each IP's metrics with an anomaly ``score``, ``rank`` and ``looks_like`` label.

    Z-scores use the median and standard deviation of each feature across all IPs. The scanner
    score is the lower of the z-scores for refusals and unexpected methods; the flood score is the
    lower of those for peak request rate and throttling. High traffic alone, such as from a busy
    office, therefore does not rank high. An IP is ``normal`` unless a score reaches ``threshold``.
    """
    clients = materialize(client_behaviour(log))
    scanner_score = _min_z_score(
        clients, _smoothed_share("refused"), _smoothed_share("odd_methods")
    )
    flood_score = _min_z_score(
        clients, log1p("peak_requests"), _smoothed_share("throttled")
    )
    label = (
        when(col("score") < threshold, "normal")
        .when(scanner_score >= flood_score, "scanner")
        .otherwise("flood")
    )
    scored = clients.withColumn(
        "score", F.round(greatest(scanner_score, flood_score, lit(0.0)), 6)
    )
    order = [desc("score"), desc("requests"), "ip"]
    return (
        with_position(scored.withColumn("looks_like", label), [], order)
        .withColumn("rank", col("position") + 1)
        .drop("position")
    )


def _smoothed_share(count_col: str) -> Column:
    return col(count_col) / (col("requests") + _SMOOTHING_REQUESTS)


def _min_z_score(clients: DataFrame, *features: Column) -> Column:
    feature_stats = clients.agg(
        *(
            array(percentile_approx(feature, 0.5), stddev_pop(feature))
            for feature in features
        )
    ).first()
    z_scores = [
        (feature - median) / stddev if stddev else lit(0.0)
        for feature, (median, stddev) in zip(features, feature_stats)
    ]
    return least(*z_scores)
