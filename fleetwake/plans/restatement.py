"""Restate daily distances that were correct as of their run date but were invalidated by late-arriving positions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    floor,
    lit,
    struct,
    when,
)

from fleetwake.operators.frames import sum_or_zero, union_all
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import Timeline
from fleetwake.plans.positions import (
    POSITION_ORDER,
    meters_from_previous,
    build_position_timeline,
)
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)
from fleetwake.sources.tables import read_updates

TOLERANCE_METERS = 1.0

_VEHICLE_DAY_KEYS = ["vehicle_id", "date"]


def _with_predecessor_as_of_run_date(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the ``displaced`` rows with ``earlier``: the latest preceding ``shadowed`` row as of their run date.

    One as-of join per run date would be quadratic in the number of dates. Instead, dates are grouped into aligned
    blocks of 1, 2, 4, ... days, as in a Fenwick tree. The first n dates decompose into one block per set bit of n,
    so each row is a candidate in, and probes, only a logarithmic number of blocks.
    """
    start_date = min(days, default=date.max)
    num_days = (max(days, default=start_date) - start_date).days + 1
    exploded = df.withColumn(
        "size", explode(lit([2**bit for bit in range(num_days.bit_length())]))
    )
    day_offset = datediff("date", lit(start_date))
    candidates = exploded.filter("shadowed").withColumn(
        "block", floor(day_offset / col("size"))
    )
    probes = exploded.filter("displaced").withColumn(
        "block", floor((day_offset + 1) / col("size")) - 1
    )
    entries = union_all(
        [
            candidates.withColumn("is_offer", lit(True)),
            probes.withColumn("is_offer", lit(False)),
        ]
    )
    keys = ["vehicle_id", "size", "block"]
    entries = entries.filter(col("block") % 2 == 0).select(
        *keys, *POSITION_ORDER, "is_offer"
    )
    matches = Timeline.of(entries, HotKeys.find(entries, *keys)).with_latest(
        earlier=col("is_offer")
    )
    return (
        matches.filter("NOT is_offer")
        .groupBy("vehicle_id", *POSITION_ORDER)
        .agg(F.max("earlier").alias("earlier"))
    )


def compute_original_and_current_distances(updates: DataFrame) -> DataFrame:
    """Compute each vehicle-day's distance as of its run date (``then``) and including late-arriving rows (``now``).

    The two differ only for ``displaced`` rows, whose predecessor arrived on a later run date. Their original
    predecessor is a ``shadowed`` row, one whose successor arrived on a later run date.
    A single ordered pass therefore aggregates all other rows, and only these few need reprocessing.
    """
    has_late_previous = col("previous.date") > col("date")
    has_late_next = col("next.date") > col("date")
    detail = struct(
        "updated_at",
        "lat",
        "long",
        has_late_previous.alias("displaced"),
        has_late_next.alias("shadowed"),
    )
    subtotals = (
        build_position_timeline(updates)
        .with_neighbours(following=True)
        .groupBy(
            *_VEHICLE_DAY_KEYS,
            when(has_late_previous | has_late_next, detail).alias("detail"),
        )
        .agg(F.sum(meters_from_previous("previous")).alias("now"))
        .select(*_VEHICLE_DAY_KEYS, "now", "detail.*")
    )
    subtotals, days = materialize_with_metric(subtotals, collect_set("date"))
    unchanged = subtotals.withColumn(
        "then", when(col("displaced"), None).otherwise(col("now"))
    )
    recomputed = _with_predecessor_as_of_run_date(subtotals, days).select(
        *_VEHICLE_DAY_KEYS, meters_from_previous("earlier").alias("then")
    )
    aggregations = [sum_or_zero(name).alias(name) for name in ("then", "now")]
    return (
        union_all([unchanged, recomputed])
        .groupBy(*_VEHICLE_DAY_KEYS)
        .agg(*aggregations)
    )


def restate_distances(table: DatePartitionedFolder, current: DataFrame) -> DataFrame:
    """Correct and return the vehicle-days in ``table`` whose ``driven_meters`` differ from ``current`` beyond tolerance.

    Only partitions with a correction are rewritten, and their other rows keep their values.
    """
    stored = table.read().select(
        *_VEHICLE_DAY_KEYS, col("driven_meters").alias("stored_meters")
    )
    restated = current.select(
        *_VEHICLE_DAY_KEYS, col("driven_meters").alias("restated_meters")
    )
    exceeds_tolerance = (
        F.abs(col("stored_meters") - col("restated_meters")) > TOLERANCE_METERS
    )
    corrections, days = materialize_with_metric(
        stored.join(restated, _VEHICLE_DAY_KEYS).filter(exceeds_tolerance),
        collect_set("date"),
    )
    affected = table.read_dates(days).join(corrections, _VEHICLE_DAY_KEYS, "left")
    corrected = affected.withColumn(
        "driven_meters", coalesce("restated_meters", "driven_meters")
    )
    table.overwrite_partitions(corrected.hint("rebalance", "date"))
    return corrections


def restate_distance_after_late_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily distances as of each run date, restate those affected by late rows and return the corrections."""
    distances = materialize(
        compute_original_and_current_distances(read_updates(spark, data_dir))
    )
    original, current = (
        distances.select(*_VEHICLE_DAY_KEYS, col(name).alias("driven_meters"))
        for name in ("then", "now")
    )
    table = DatePartitionedFolder(
        spark, output or create_scratch_folder(spark, "daily-distance"), original.schema
    )
    table.overwrite_partitions(original.hint("rebalance", "date"))
    return restate_distances(table, current)
