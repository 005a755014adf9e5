"""Driven distance, summed from the metres of the position table. Each report counts toward its run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    grouping_id,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from fleetwake.plans.positions import compute_position_distances
from fleetwake.sources.tables import read_updates


def vehicle_days(updates: DataFrame, *groups: str) -> DataFrame:
    """``positions`` and ``driven_meters`` per vehicle, run date and further columns of the reports."""
    days = compute_position_distances(updates, *groups).groupBy(
        "vehicle_id", "date", *groups
    )
    return days.agg(
        F.sum("copies").alias("positions"),
        F.sum("driven_meters").alias("driven_meters"),
    )


def daily_driven_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance driven and the positions reported per vehicle and run date."""
    return vehicle_days(read_updates(spark, data_dir))


def organization_distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and vehicles by organization and run date, with both subtotals and the total, told apart by level."""
    levels = lit(["organization_date", "organization", "date", "total"])
    cube = vehicle_days(read_updates(spark, data_dir), "organization_id").cube(
        "organization_id", "date"
    )
    totals = cube.agg(
        levels[grouping_id()].alias("level"),
        F.sum("positions").alias("positions"),
        count_distinct("vehicle_id").alias("vehicles"),
        F.sum("driven_meters").alias("driven_meters"),
    )
    return totals.select(
        "level", "organization_id", "date", "positions", "vehicles", "driven_meters"
    )


def top_vehicles_by_distance(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """The vehicles that drove farthest in each organization on each run date; ties in whole metres go by id."""
    days = vehicle_days(read_updates(spark, data_dir), "organization_id").dropna(
        subset="organization_id"
    )
    ranking = Window.partitionBy("organization_id", "date").orderBy(
        F.round("driven_meters").desc(), "vehicle_id"
    )
    leaders = days.withColumn("place", row_number().over(ranking)).filter(
        col("place") <= places
    )
    return leaders.select(
        "organization_id", "date", "place", "vehicle_id", "driven_meters"
    )


def vehicle_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's distance per day, over the last seven days and in all, from its first run date to its last."""
    # These windows hold one row per calendar day, however often a vehicle reports.
    by_date = Window.partitionBy("vehicle_id").orderBy("date")
    idle_days = coalesce(datediff(lead("date").over(by_date), "date") - 1, lit(0))
    active = vehicle_days(read_updates(spark, data_dir)).withColumn(
        "idle_days", idle_days
    )
    calendar = active.withColumn(
        "offset", explode(sequence(lit(0), "idle_days"))
    ).select(
        "vehicle_id",
        date_add("date", "offset").alias("date"),
        when(col("offset") == 0, col("driven_meters"))
        .otherwise(0.0)
        .alias("day_meters"),
    )
    return calendar.select(
        "*",
        F.sum("day_meters").over(by_date.rowsBetween(-6, 0)).alias("week_meters"),
        F.sum("day_meters")
        .over(by_date.rowsBetween(Window.unboundedPreceding, 0))
        .alias("odometer_meters"),
    )
