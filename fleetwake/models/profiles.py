"""Vehicle usage profiling: fleet-wide usage segmentation and per-vehicle daily anomaly scoring."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    hour,
    lit,
    median,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from fleetwake.analytics.duty import legs_with_status
from fleetwake.analytics.movement import (
    MAX_PLAUSIBLE_MPS,
    SILENCE_SECONDS,
    is_moving,
    build_legs,
)
from fleetwake.functions.space import earth_centred_coordinates
from fleetwake.functions.times import day_of, is_weekend
from fleetwake.operators.frames import sum_or_zero
from fleetwake.sources.scratch import materialize, materialize_with_metric
from fleetwake.sources.tables import read_duty_events, read_updates

MIN_PROFILE_LEGS = 20

_PROFILE_FEATURES = (
    "active_days",
    "log1p(meters_per_day / 1000)",
    "morning_share",
    "weekend_share",
)
# Features used to score a vehicle-day: name -> (SQL transform, minimum standard deviation after the transform).
_ANOMALY_FEATURES = {
    "distance": ("log1p(driven_meters / 1000)", 0.1),
    "hours": ("log1p(active_hours)", 0.1),
    "night_driving": ("log1p(night_hours)", 0.15),
    "off_duty_driving": ("log1p(off_duty_meters / 1000)", 0.6),
    "area": ("log1p(meters_from_usual_area / 1000)", 0.2),
    "position_jumps": ("sqrt(jump_share)", 0.05),
}
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Number of observed days at which a vehicle's own MAD and the fleet's MAD are weighted equally.
_SHRINKAGE_PRIOR_DAYS = 5


def usage_profiles(updates: DataFrame) -> DataFrame:
    """Aggregate driving frequency, distance and timing for vehicles with at least ``MIN_PROFILE_LEGS`` moving legs."""
    active_days = count_distinct(day_of("updated_at"))
    profiles = (
        build_legs(updates)
        .filter(is_moving())
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("legs"),
            active_days.alias("active_days"),
            (F.sum("meters") / active_days).alias("meters_per_day"),
            avg((hour("updated_at") < 12).cast("int")).alias("morning_share"),
            avg(is_weekend("updated_at").cast("int")).alias("weekend_share"),
        )
    )
    return profiles.filter(col("legs") >= MIN_PROFILE_LEGS).drop("legs")


def segment_vehicles_by_usage(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each vehicle's usage profile with a ``segment`` assigned by k-means on the standardized features."""
    features = [F.expr(feature) for feature in _PROFILE_FEATURES]
    profiles = usage_profiles(read_updates(spark, data_dir))
    profiles, stddevs = materialize_with_metric(
        profiles, array(*map(stddev_pop, features))
    )
    scaled_features = [
        feature / stddev for feature, stddev in zip(features, stddevs) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    return (
        KMeans(k=num_segments, seed=1, tol=0.01, predictionCol="segment")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )


def _build_daily_features(legs: DataFrame) -> DataFrame:
    """Aggregate activity per vehicle and UTC day, with the distance from the day's centroid to the median centroid."""
    seconds = col("seconds")
    meters = col("meters")
    moving = is_moving()
    is_jump = col("speed_mps") > MAX_PLAUSIBLE_MPS
    is_night = ~hour("updated_at").between(5, 21)
    axes = earth_centred_coordinates()
    daily_features = (
        legs.filter(seconds <= SILENCE_SECONDS)
        .groupBy("vehicle_id", day_of("updated_at").alias("event_day"))
        .agg(
            sum_or_zero(when(moving, meters)).alias("driven_meters"),
            (F.sum(seconds) / 3600).alias("active_hours"),
            (sum_or_zero(when(moving & is_night, seconds)) / 3600).alias("night_hours"),
            sum_or_zero(when(moving & col("off_duty"), meters)).alias(
                "off_duty_meters"
            ),
            avg(is_jump.cast("int")).alias("jump_share"),
            *[avg(when(~is_jump, value)).alias(axis) for axis, value in axes.items()],
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id")
    centroid_distance = sqrt(
        sum(F.pow(col(axis) - median(axis).over(vehicle_window), 2) for axis in axes)
    )
    return daily_features.withColumn("meters_from_usual_area", centroid_distance).drop(
        *axes
    )


def score_unusual_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle-day with an anomaly ``score`` and the top-scoring feature as ``main_reason``.

    A feature's baseline is its median over the vehicle's days. The score is the largest absolute robust z-score
    across features; days above about 4 are worth reviewing. Distance, hours, night driving, off-duty driving and
    area suggest misuse, while position jumps suggest a faulty tracker. For vehicles with few observed days,
    the MAD is shrunk towards the fleet's.
    """
    daily_features = _build_daily_features(
        legs_with_status(
            *read_duty_events(spark, data_dir), read_updates(spark, data_dir)
        )
    )
    # Each window partition has one row per calendar day, regardless of how often the vehicle reports.
    vehicle_window = Window.partitionBy("vehicle_id")
    deviation_cols = {
        name: F.abs(F.expr(expr) - median(F.expr(expr)).over(vehicle_window))
        for name, (expr, _) in _ANOMALY_FEATURES.items()
    }
    deviations = materialize(
        daily_features.withColumns(
            {"days_observed": count("*").over(vehicle_window), **deviation_cols}
        )
    )
    eligible_deviations = deviations.filter(
        col("days_observed") >= _SHRINKAGE_PRIOR_DAYS
    )
    fleet_mads = eligible_deviations.agg(
        *[percentile_approx(name, 0.5).alias(name) for name in _ANOMALY_FEATURES]
    ).first()

    vehicle_weight = col("days_observed") / (
        col("days_observed") + _SHRINKAGE_PRIOR_DAYS
    )
    feature_scores = []
    for name, (_, min_sigma) in _ANOMALY_FEATURES.items():
        sigma = _MAD_TO_SIGMA * (
            vehicle_weight * median(name).over(vehicle_window)
            + (1 - vehicle_weight) * (fleet_mads[name] or 0.0)
        )
        score = col(name) / greatest(sigma, lit(min_sigma))
        feature_scores.append(
            struct(score.alias("score"), when(score > 0, name).alias("main_reason"))
        )
    scored = deviations.withColumn("verdict", greatest(*feature_scores))
    return scored.select(*daily_features.columns, "days_observed", "verdict.*")
