"""Spatiotemporal proximity queries: vehicle encounters and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window

from fleetwake.analytics.movement import filter_valid_reports
from fleetwake.functions.geo import latest_position
from fleetwake.functions.times import day_of
from fleetwake.operators.proximity import find_pairs_within_distance, nearest_neighbours
from fleetwake.sources.tables import read_updates


def _get_latest_positions(reports: DataFrame, time_bucket_col: str) -> DataFrame:
    latest = reports.groupBy(time_bucket_col, "vehicle_id").agg(
        latest_position().alias("fix")
    )
    return latest.select(time_bucket_col, "vehicle_id", "fix.lat", "fix.long")


def vehicle_encounters(
    spark: SparkSession, data_dir: str, meters: float = 100.0
) -> DataFrame:
    """Find vehicle pairs whose last positions in a minute are within ``meters``, aggregated per UTC day.

    These pairs indicate vehicle bunching or duplicate trackers.
    """
    reports = filter_valid_reports(read_updates(spark, data_dir))
    positions = _get_latest_positions(
        reports.withColumn("minute", window("updated_at", "1 minute").start), "minute"
    )
    positions_with_day = positions.withColumn("event_day", day_of("minute"))
    encounters = find_pairs_within_distance(
        positions_with_day, ["event_day"], "vehicle_id", meters, "minute"
    )
    pair_cols = [col("id").alias("vehicle_a"), col("other_id").alias("vehicle_b")]
    return encounters.groupBy(*pair_cols, "event_day").agg(
        count("*").alias("minutes"),
        F.min("minute").alias("first_minute"),
        F.min("meters").alias("closest_meters"),
    )


def nearest_backup_vehicles(
    spark: SparkSession, data_dir: str, k: int = 3, meters: float = 5000.0
) -> DataFrame:
    """Find each vehicle's ``k`` nearest neighbours per 15-minute snapshot, using the last five minutes of reports."""
    windowed = filter_valid_reports(read_updates(spark, data_dir)).withColumn(
        "quarter", window("updated_at", "15 minutes")
    )
    reports = windowed.withColumn(
        "snapshot_at",
        expr("if(updated_at = quarter.start, quarter.start, quarter.end)"),
    )
    positions = _get_latest_positions(
        reports.filter("updated_at > snapshot_at - INTERVAL 5 MINUTES"), "snapshot_at"
    )
    nearest = nearest_neighbours(positions, ["snapshot_at"], "vehicle_id", k, meters)
    return nearest.selectExpr(
        "snapshot_at", "id AS vehicle_id", "place", "other_id AS neighbor_id", "meters"
    )
