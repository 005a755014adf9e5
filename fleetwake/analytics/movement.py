"""Vehicle movement analytics: fixes, legs, trips, stops and journeys.

A *fix* is a position report with a vehicle id, a timestamp and valid coordinates. Fixes are deduplicated by vehicle
and timestamp, keeping the smallest coordinates. A *leg* connects two consecutive fixes of a vehicle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    struct,
    when,
)

from fleetwake.functions.geo import has_valid_coordinates, map_cell, meters_to
from fleetwake.functions.times import day_of, is_weekend, seconds_between
from fleetwake.operators.frames import sum_or_zero, with_column_no_inline
from fleetwake.operators.quantiles import exact_quantiles
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import Aggregate, Timeline, first_in_run
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_updates

SILENCE_SECONDS = 600
MIN_MOVING_MPS = 1
MAX_PLAUSIBLE_MPS = 50
MIN_STOP_SECONDS = 180
MAX_JOURNEY_SECONDS = 3600
STOP_CELLS_PER_DEGREE = 100


def filter_valid_reports(updates: DataFrame) -> DataFrame:
    """Keep reports with a vehicle id, a timestamp and valid coordinates, without deduplicating."""
    return updates.filter("vehicle_id IS NOT NULL AND updated_at IS NOT NULL").filter(
        has_valid_coordinates()
    )


def extract_fixes(updates: DataFrame) -> DataFrame:
    """Return deduplicated fixes for callers that do not need them ordered."""
    min_position = F.min(struct("lat", "long")).alias("fix")
    return (
        filter_valid_reports(updates)
        .groupBy("updated_at", "vehicle_id")
        .agg(min_position)
        .select("*", "fix.*")
        .drop("fix")
    )


def fix_timeline(updates: DataFrame, hot_keys: HotKeys | None = None) -> Timeline:
    """Build a timeline of fixes keyed by vehicle, or by the columns of ``hot_keys`` if provided."""
    hot_keys = HotKeys.find(updates, "vehicle_id") if hot_keys is None else hot_keys
    reports = filter_valid_reports(updates).select(
        *hot_keys.columns, "updated_at", "lat", "long"
    )
    return Timeline.of(reports, hot_keys, distinct_on=["updated_at"])


def leg_seconds() -> Column:
    """Return the seconds elapsed since the ``previous`` fix."""
    return seconds_between("previous.updated_at", "updated_at")


def measure_legs(fixes: DataFrame) -> DataFrame:
    """Add ``seconds``, ``meters`` and ``speed_mps`` relative to the ``previous`` fix, dropping rows without one."""
    leg_metrics = struct(
        leg_seconds().alias("seconds"), meters_to("previous").alias("meters")
    )
    legs = with_column_no_inline(
        fixes.dropna(subset="previous"), "leg", leg_metrics
    ).select(*fixes.columns, "leg.*")
    return legs.withColumn("speed_mps", col("meters") / col("seconds"))


def build_legs(updates: DataFrame) -> DataFrame:
    """Build all legs with their duration, distance and speed."""
    return measure_legs(fix_timeline(updates).with_neighbours())


def is_moving() -> Column:
    """Return a predicate for moving legs, excluding reporting gaps, idling and GPS jumps."""
    return (col("seconds") <= SILENCE_SECONDS) & col("speed_mps").between(
        MIN_MOVING_MPS, MAX_PLAUSIBLE_MPS
    )


def stop_timeline(
    updates: DataFrame, **extra_aggregations: tuple[Aggregate, Column]
) -> Timeline:
    """Build a timeline of stops per vehicle, located at their first fix, with ``extra_aggregations`` of their fixes."""
    is_stationary = (leg_seconds() <= SILENCE_SECONDS) & (
        meters_to("previous") / leg_seconds() < MIN_MOVING_MPS
    )
    aggregations = {
        "arrived_at": (F.min, "updated_at"),
        "left_at": (F.max, "updated_at"),
        "fixes": (F.sum, lit(1)),
        "lat": first_in_run("lat"),
        "long": first_in_run("long"),
    }
    meets_min_duration = seconds_between("arrived_at", "left_at") >= MIN_STOP_SECONDS
    return fix_timeline(updates).runs(
        is_stationary, aggregations | extra_aggregations, keep=meets_min_duration
    )


def journeys(updates: DataFrame) -> DataFrame:
    """Return journeys of at most an hour between consecutive stops, with origin and destination grid cells."""
    cell_cols = dict(zip(("cell_row", "cell_col"), map_cell(STOP_CELLS_PER_DEGREE)))
    stops = stop_timeline(updates).transform(
        lambda df: df.withColumns(cell_cols).drop("fixes", "lat", "long")
    )
    candidates = stops.with_neighbours().select(
        "vehicle_id",
        "previous.left_at",
        "arrived_at",
        col("previous.cell_row").alias("from_row"),
        col("previous.cell_col").alias("from_col"),
        col("cell_row").alias("to_row"),
        col("cell_col").alias("to_col"),
        seconds_between("previous.left_at", "arrived_at").alias("seconds"),
    )
    return candidates.filter(col("seconds") <= MAX_JOURNEY_SECONDS)


def vehicle_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leg with both fixes, duration, distance and speed, without filtering outliers."""
    return build_legs(read_updates(spark, data_dir)).select(
        "vehicle_id",
        "updated_at",
        "lat",
        "long",
        col("previous.updated_at").alias("previous_at"),
        col("previous.lat").alias("previous_lat"),
        col("previous.long").alias("previous_long"),
        "seconds",
        "meters",
        "speed_mps",
    )


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum moving and idle time per vehicle and UTC day. Reporting gaps and GPS jumps count only as unreliable legs."""
    seconds, moving = col("seconds"), is_moving()
    idle = (seconds <= SILENCE_SECONDS) & (col("speed_mps") < MIN_MOVING_MPS)
    by_vehicle_day = build_legs(read_updates(spark, data_dir)).groupBy(
        "vehicle_id", day_of("updated_at").alias("event_day")
    )
    return by_vehicle_day.agg(
        sum_or_zero(when(moving, seconds)).alias("moving_seconds"),
        sum_or_zero(when(idle, seconds)).alias("idle_seconds"),
        sum_or_zero(when(moving, col("meters"))).alias("moving_meters"),
        count_if(~moving & ~idle).alias("unreliable_legs"),
    )


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted mean and exact median and p90 of driving speed by UTC hour and weekend flag."""
    keys = ["weekend", "hour_of_day"]
    key_exprs = [
        is_weekend("updated_at").alias("weekend"),
        hour("updated_at").alias("hour_of_day"),
    ]
    moving_legs = build_legs(read_updates(spark, data_dir)).filter(is_moving())
    speeds = materialize(
        moving_legs.select(*key_exprs, "seconds", "meters", "speed_mps")
    )
    mean_speed = F.sum("meters") / F.sum("seconds")
    hourly_stats = speeds.groupBy(*keys).agg(
        count("*").alias("legs"), mean_speed.alias("mean_mps")
    )
    probabilities = {"median_mps": Fraction(1, 2), "p90_mps": Fraction(9, 10)}
    return hourly_stats.join(
        exact_quantiles(speeds, keys, "speed_mps", probabilities), keys
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's fixes into numbered trips, splitting on reporting gaps of more than ten minutes."""
    is_trip_end = col("next").isNull() | (
        seconds_between("updated_at", "next.updated_at") > SILENCE_SECONDS
    )
    aggregations = {
        "started_at": (F.min, "updated_at"),
        "ended_at": (F.max, "updated_at"),
        "fixes": (F.sum, lit(1)),
        "driven_meters": (
            F.sum,
            when(col("starts_run"), 0.0).otherwise(meters_to("previous")),
        ),
        "start_lat": first_in_run("lat"),
        "start_long": first_in_run("long"),
        "end_lat": (F.max, when(is_trip_end, col("lat"))),
        "end_long": (F.max, when(is_trip_end, col("long"))),
    }
    trips = fix_timeline(read_updates(spark, data_dir)).runs(
        leg_seconds() <= SILENCE_SECONDS, aggregations, following=True
    )
    return (
        trips.with_running("trip_no", F.sum, lit(1))
        .rows()
        .select("vehicle_id", "trip_no", *aggregations)
    )


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and dwell time of each stop: at least three minutes under 1 m/s with no reporting gap."""
    dwell_seconds = seconds_between("arrived_at", "left_at").alias("dwell_seconds")
    stops = stop_timeline(read_updates(spark, data_dir)).rows()
    return stops.select(
        "vehicle_id", "arrived_at", "left_at", dwell_seconds, "fixes", "lat", "long"
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journey count, distinct vehicle count and mean duration per origin-destination cell pair."""
    flows = journeys(read_updates(spark, data_dir)).groupBy(
        "from_row", "from_col", "to_row", "to_col"
    )
    return flows.agg(
        count("*").alias("journeys"),
        count_distinct("vehicle_id").alias("vehicles"),
        avg("seconds").alias("mean_seconds"),
    )
