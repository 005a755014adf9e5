"""Approximate metrics computed from small, mergeable sketches to minimize shuffle volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from fleetwake.analytics.movement import is_moving, build_legs, filter_valid_reports
from fleetwake.functions.geo import map_cell
from fleetwake.functions.times import day_of
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.scratch import materialize_with_metric, create_scratch_folder
from fleetwake.sources.tables import read_updates

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
_SKETCH_BITS = 14
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _hll_sketch(*cols: Column | str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    return hll_sketch_agg(xxhash64(*cols), _SKETCH_BITS).alias("sketch")


def approx_area_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct 100-metre grid cells each organization visited, per run date and overall (null date)."""
    reports = filter_valid_reports(read_updates(spark, data_dir)).dropna(
        subset="organization_id"
    )
    daily_sketches = reports.groupBy("organization_id", "date").agg(
        count("*").alias("fixes"), _hll_sketch(*map_cell(1000))
    )
    grouped = daily_sketches.groupingSets(
        [("organization_id", "date"), ("organization_id",)], "organization_id", "date"
    )
    return grouped.agg(
        F.sum("fixes").alias("fixes"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("cells"),
    )


def vehicle_summaries(updates: DataFrame) -> DataFrame:
    """Return the report count and an HLL sketch of vehicle ids per organization and run date."""
    grouped = updates.dropna(subset=["vehicle_id", "organization_id"]).groupBy(
        "organization_id", "date"
    )
    return grouped.agg(count("*").alias("updates"), _hll_sketch("vehicle_id"))


def weekly_active_vehicles(summaries: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day active vehicles using only the output of :func:`vehicle_summaries`."""
    week_window = (
        Window.partitionBy("organization_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-6, 0)
    )
    return summaries.select(
        "organization_id",
        "date",
        "updates",
        hll_sketch_estimate("sketch").alias("day_vehicles"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "week_vehicles"
        ),
    )


def approx_weekly_active_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily vehicle sketches and use them to estimate each organization's daily and weekly active vehicles.

    Existing partitions for other dates in ``output_dir`` are kept and included, so only new dates need to be read.
    """
    summaries = vehicle_summaries(read_updates(spark, data_dir))
    folder = DatePartitionedFolder(
        spark,
        output_dir or create_scratch_folder(spark, "vehicle-summaries"),
        summaries.schema,
    )
    folder.overwrite_partitions(summaries)
    return weekly_active_vehicles(folder.read())


def approx_daily_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the fleet's driving speed per UTC day."""
    probabilities = {"p50_mps": 0.5, "p90_mps": 0.9, "p99_mps": 0.99}
    quantiles = percentile_approx(
        "speed_mps", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    by_day = (
        build_legs(read_updates(spark, data_dir))
        .filter(is_moving())
        .groupBy(day_of("updated_at").alias("event_day"))
    )
    return by_day.agg(
        count("*").alias("legs"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def approx_busiest_cells(
    spark: SparkSession, data_dir: str, support_denominator: int = 1000
) -> DataFrame:
    """Return the grid cells containing at least ``1 / support_denominator`` of all valid reports.

    Counts are exact because map-side partial aggregation is as cheap as a sketch here.
    """
    by_cell = filter_valid_reports(read_updates(spark, data_dir)).groupBy(
        *map_cell(100)
    )
    counts, total = materialize_with_metric(
        by_cell.agg(count("*").alias("fixes")), F.sum("fixes")
    )
    return counts.withColumn("total_fixes", lit(total).cast("bigint")).filter(
        col("fixes") * support_denominator >= total
    )
