"""Detect GPS tracker faults that distort driven distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lower, trim

from fleetwake.analytics.movement import MAX_PLAUSIBLE_MPS, fix_timeline, leg_seconds
from fleetwake.functions.geo import haversine_sql, has_valid_coordinates, meters_to
from fleetwake.functions.times import seconds_between
from fleetwake.operators.skew import Lookup
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_updates

MIN_SPIKE_METERS = 200


def _detect_spikes(updates: DataFrame) -> DataFrame:
    fixes = fix_timeline(updates).with_neighbours(following=True)
    spikes = fixes.withColumns(
        {"meters_in": meters_to("previous"), "meters_out": meters_to("next")}
    )
    durations = {
        "meters_in": leg_seconds(),
        "meters_out": seconds_between("updated_at", "next.updated_at"),
    }
    for meters, seconds in durations.items():
        spikes = spikes.filter(
            (col(meters) > MIN_SPIKE_METERS)
            & (col(meters) / seconds > MAX_PLAUSIBLE_MPS)
        )
    return spikes


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier GPS fixes whose incoming and outgoing legs are both long and implausibly fast."""
    return _detect_spikes(read_updates(spark, data_dir)).drop("previous", "next")


def tracker_fault_report(
    spark: SparkSession, data_dir: str, max_delay_days: int = 30
) -> DataFrame:
    """Count tracker faults by type for each vehicle, to identify trackers that need maintenance.

    A report counts as ``wrong_clock`` if it is dated more than one day after delivery or more than ``max_delay_days``
    before it. A spike counts as ``swapped`` if swapping its latitude and longitude makes it plausible.
    """
    updates = read_updates(spark, data_dir).dropna(subset="vehicle_id")
    report_counts = updates.groupBy("vehicle_id").agg(
        count("*").alias("reports"),
        count_if(col("updated_at").isNull()).alias("without_time"),
        expr(
            f"count_if(datediff(date, date(updated_at)) NOT BETWEEN -1 AND {max_delay_days})"
        ).alias("wrong_clock"),
        count_if(~has_valid_coordinates().eqNullSafe(True)).alias("off_map"),
    )
    corrected_meters = expr(
        haversine_sql("previous.lat", "previous.long", "long", "lat")
    )
    is_swapped = corrected_meters / leg_seconds() <= MAX_PLAUSIBLE_MPS
    spikes_by_vehicle = _detect_spikes(updates).groupBy("vehicle_id")
    spike_counts = spikes_by_vehicle.agg(
        count("*").alias("spikes"), count_if(is_swapped).alias("swapped")
    )
    return report_counts.join(spike_counts, "vehicle_id", "left").fillna(0)


def vehicle_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that differ from a more frequent id only in case or padding, which splits a vehicle's track."""
    id_counts = (
        read_updates(spark, data_dir)
        .groupBy("vehicle_id")
        .agg(count("*").alias("reports"))
    )
    normalized_ids = materialize(
        id_counts.withColumn("plain_id", lower(trim("vehicle_id")))
    )
    most_frequent = expr(
        "min_by(struct(vehicle_id AS usual_id, reports AS usual_reports), struct(-reports, vehicle_id))"
    )
    canonical_ids = (
        normalized_ids.groupBy("plain_id")
        .agg(most_frequent.alias("usual"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    variants = (
        Lookup.of(canonical_ids, ["plain_id"])
        .join(normalized_ids)
        .filter("vehicle_id != usual.usual_id")
    )
    return variants.select("vehicle_id", "reports", "usual.*")
