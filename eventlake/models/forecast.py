"""Forecast daily event counts per application."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    median,
    percentile,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

DAYS_PER_WEEK = 7

# Daily counts more than this many typical deviations above the weekday median are capped as bursts.
_BURST_DEVIATIONS = 8


def forecast_next_week(
    events: DataFrame, applications: DataFrame, first_day: date, training_weeks: int = 4
) -> DataFrame:
    """Return a daily ``forecast`` for each listed application for seven days from ``first_day``.

    The model is a linear trend with multiplicative weekly seasonality, fitted to the preceding
    weeks. Each component is shrunk by the fraction attributable to noise, so low-volume
    applications get a nearly flat forecast while high-volume ones retain trend and seasonality.
    Each row also includes the ``actual`` count and ``last_week``, a seasonal naive baseline.
    """
    if training_weeks < 2:
        raise ValueError("a trend and a weekday pattern need at least two weeks")
    daily_counts = _daily_counts(events, applications, first_day, training_weeks)
    # Window partitions hold at most one row per day, so their size is independent of traffic.
    app_window = Window.partitionBy("application")
    weekday_window = Window.partitionBy("application", "weekday")
    y, week = col("y"), col("week")
    week_sum_squares = DAYS_PER_WEEK * training_weeks * (training_weeks**2 - 1) / 12
    degrees_of_freedom = DAYS_PER_WEEK * training_weeks - DAYS_PER_WEEK - 1

    fitted = (
        _with_bursts_capped(
            daily_counts.repartition("application"), col("event_day") < first_day
        )
        .withColumn("level", avg(y).over(app_window))
        .withColumn("pattern", avg(y).over(weekday_window) - col("level"))
        .withColumn("trend", F.sum(y * week).over(app_window) / week_sum_squares)
    )
    seasonality = col("pattern")
    trend = col("trend")
    noise_variance = (
        F.sum((y - _expected_count(trend, seasonality)) ** 2).over(app_window)
        / degrees_of_freedom
    )
    seasonal_mean_square = (
        avg(seasonality**2).over(app_window)
        * DAYS_PER_WEEK
        * training_weeks
        / (DAYS_PER_WEEK - 1)
    )
    forecast = _expected_count(
        trend * _shrinkage_factor(trend**2 * week_sum_squares, noise_variance),
        seasonality * _shrinkage_factor(seasonal_mean_square, noise_variance),
    )
    return fitted.select(
        "application",
        "event_day",
        "actual",
        lag("actual").over(weekday_window.orderBy("event_day")).alias("last_week"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    ).filter(col("event_day") >= first_day)


def _daily_counts(
    events: DataFrame, applications: DataFrame, first_day: date, training_weeks: int
) -> DataFrame:
    """Return zero-filled daily counts for the training and forecast periods.

    ``week`` is centred on the middle of the training period.
    """
    start = first_day - timedelta(weeks=training_weeks)
    end = first_day + timedelta(DAYS_PER_WEEK - 1)
    day = col("timestamp").cast("date")
    counts = (
        events.filter(day.between(start, end))
        .groupBy("application", day.alias("event_day"))
        .agg(count("*").alias("actual"))
    )
    date_spine = explode(sequence(lit(start), lit(end))).alias("event_day")
    week = (
        floor(datediff("event_day", lit(start)) / DAYS_PER_WEEK)
        - (training_weeks - 1) / 2
    )
    return (
        applications.select("application", date_spine)
        .join(counts, ["application", "event_day"], "left")
        .fillna(0, ["actual"])
        .withColumns({"weekday": weekday("event_day"), "week": week})
    )


def _with_bursts_capped(daily_counts: DataFrame, is_training: Column) -> DataFrame:
    """Add ``y``, each training day's count, capped so outliers do not inflate the forecast."""
    weekday_median, y = col("usual"), col("y")
    deviation = percentile(F.abs(y - weekday_median), 0.75).over(
        Window.partitionBy("application")
    )
    cap = weekday_median + _BURST_DEVIATIONS * greatest(
        deviation, sqrt(weekday_median + 1)
    )
    return (
        daily_counts.withColumn("y", when(is_training, col("actual")))
        .withColumn(
            "usual", median(y).over(Window.partitionBy("application", "weekday"))
        )
        .withColumn("y", when(is_training, least(y, cap)))
    )


def _expected_count(trend: Column, seasonality: Column) -> Column:
    """Return the expected daily count from the weekly trend and weekday offset from ``level``."""
    weekday_factor = 1 + coalesce(try_divide(seasonality, col("level")), lit(0))
    return (col("level") + trend * col("week")) * weekday_factor


def _shrinkage_factor(mean_square: Column, noise_variance: Column) -> Column:
    """Return the fraction of an effect's mean square that is not explained by noise."""
    return when(
        mean_square > noise_variance, 1 - try_divide(noise_variance, mean_square)
    ).otherwise(0.0)
