"""Queries that train a model on events and return its predictions."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventlake.models.event_types import suggest_types
from eventlake.models.forecast import forecast_next_week
from eventlake.models.templates import assign_templates
from eventlake.models.traffic_shapes import cluster_days
from eventlake.sources.inputs import read_input

FORECAST_FROM = date(2025, 1, 6)
TYPE_TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def forecast_daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast a week of daily event counts per served application from the previous four weeks.

    This is for capacity and cost planning. Actual counts are included for comparison.
    """
    served_apps = read_input(spark, sf_dir, "served_apps")
    return forecast_next_week(
        read_input(spark, sf_dir, "app_events"), served_apps, FORECAST_FROM
    )


def infer_event_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the type of every event outside the model's training set.

    Most reports exclude events with a missing or invalid type, but the type can be inferred from
    their attributes.
    """
    return suggest_types(read_input(spark, sf_dir, "app_events"), TYPE_TRAINING_CUTOFF)


def traffic_shape_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group (application, day) pairs into four clusters by hourly traffic profile.

    Clusters represent typical daily patterns, so a day far from its centroid may be an anomaly.
    """
    return cluster_days(read_input(spark, sf_dir, "app_events"))


def mine_error_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every error with the templates mined for its message and stack trace.

    Unlike a fixed fingerprint, template mining also detects variable tokens such as identifiers.
    """
    return assign_templates(read_input(spark, sf_dir, "app_events"))
