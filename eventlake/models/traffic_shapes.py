"""Cluster application days by their hourly traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    lit,
    sqrt,
    struct,
    to_date,
    transform,
    when,
    zip_with,
)

from eventlake.session import materialize

HOURS = range(24)

# Iteration limit for MLlib's k-means. ``_refine_centres`` continues from its result.
_KMEANS_MAX_ITERATIONS = 300
# Centres have converged once they move less than this.
_TOLERANCE = 1e-5

Centres = list[list[float]]


def cluster_days(events: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Return the ``cluster`` and ``distance`` from the cluster mean for each application and day.

    A day's profile is the fraction of its events in each UTC hour. Large distances mark anomalies.
    """
    profiles = materialize(hourly_profiles(events))
    centres, means = _refine_centres(
        profiles, _fit_initial_centres(profiles, num_clusters, seed), num_clusters
    )
    cluster_mean = _centres_literal(means)[col("cluster")]
    return (
        profiles.withColumn("cluster", _nearest_centre_index(centres))
        .withColumn("distance", _euclidean_distance(cluster_mean))
        .drop("profile")
    )


def hourly_profiles(events: DataFrame) -> DataFrame:
    """Count ``events`` per application and UTC day, with the hourly fractions as ``profile``."""
    hourly_counts = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) for hour in HOURS
    ]
    return (
        events.filter("timestamp IS NOT NULL")
        .groupBy(
            "application",
            to_date("timestamp").alias("event_day"),
            F.hour("timestamp").alias("hour"),
        )
        .count()
        .groupBy("application", "event_day")
        .agg(F.sum("count").alias("events"), array(*hourly_counts).alias("profile"))
        .withColumn(
            "profile", transform("profile", lambda count: count / col("events"))
        )
    )


def _fit_initial_centres(profiles: DataFrame, num_clusters: int, seed: int) -> Centres:
    if profiles.isEmpty():
        return []
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=_KMEANS_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = k_means.fit(profiles.select(array_to_vector("profile").alias("features")))
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _refine_centres(
    profiles: DataFrame, centres: Centres, num_clusters: int
) -> tuple[Centres, Centres]:
    """Return converged centres with no empty clusters, along with the exact cluster means.

    MLlib can return too few centres or empty clusters. In that case, the profile farthest from its
    nearest centre seeds a new cluster and iteration continues. Usually one iteration confirms
    MLlib's result. Each additional one lowers the sum of squared distances, so the loop terminates
    without an iteration limit.
    """
    means = _cluster_means(profiles, centres)
    while True:
        new_centres = (
            means + _farthest_profile(profiles, centres)
            if len(means) < num_clusters
            else means
        )
        if (
            len(new_centres) == len(means) == len(centres)
            and _shift(means, centres) < _TOLERANCE
        ):
            return centres, means
        centres = new_centres
        means = _cluster_means(profiles, centres)


def _cluster_means(profiles: DataFrame, centres: Centres) -> Centres:
    """Return the mean profile of each non-empty cluster."""
    mean = array(*(avg(col("profile")[hour]) for hour in HOURS))
    rows = (
        profiles.groupBy(_nearest_centre_index(centres).alias("cluster"))
        .agg(mean.alias("mean"))
        .collect()
    )
    return [row.mean for row in sorted(rows)]


def _farthest_profile(profiles: DataFrame, centres: Centres) -> Centres:
    """Return the profile farthest from its centre as a single-element list.

    Clusters with only one distinct profile are skipped, so the list may be empty.
    """
    cluster_stats = profiles.groupBy(_nearest_centre_index(centres)).agg(
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
        F.max(struct(array_min(_distances_to_centres(centres)), "profile")).alias(
            "farthest"
        ),
    )
    farthest_rows = cluster_stats.filter("is_mixed").orderBy(desc("farthest")).take(1)
    return [row.farthest.profile for row in farthest_rows]


def _shift(new_centres: Centres, centres: Centres) -> float:
    return max(
        (abs(a - b) for pair in zip(new_centres, centres) for a, b in zip(*pair)),
        default=0.0,
    )


def _nearest_centre_index(centres: Centres) -> Column:
    distances = _distances_to_centres(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _distances_to_centres(centres: Centres) -> Column:
    return transform(_centres_literal(centres), _euclidean_distance)


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _centres_literal(centres: Centres) -> Column:
    return lit(centres).cast("array<array<double>>")
