"""Current-state tables, maintained incrementally by merging one run date at a time.

Change records share the state table's schema, and the merge resolves conflicts by event time alone.
Merges are therefore idempotent and independent of delivery order, so a date whose files were
rewritten is simply merged again. This can add events but cannot retract them: after a re-run
that removed events, or an erasure, the table must be rebuilt in another folder.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct

from fleetwake.functions.geo import has_valid_coordinates, latest_position
from fleetwake.operators.frames import union_all
from fleetwake.sources import files
from fleetwake.sources.scratch import create_scratch_folder
from fleetwake.sources.snapshots import SnapshotTable
from fleetwake.sources.tables import read_table

PERIOD_STATE_SCHEMA = """operating_period_id string, status string, changed_at timestamp_ntz,
    start timestamp_ntz, finish timestamp_ntz, organization_id string"""
VEHICLE_STATE_SCHEMA = """vehicle_id string, status string, status_at timestamp_ntz,
    updated_at timestamp_ntz, lat double, long double, first_date date, last_date date"""

CombineFunction = Callable[[DataFrame], DataFrame]


def merge_date(
    table: SnapshotTable, changes: DataFrame, combine: CombineFunction, run_date: date
) -> None:
    """Merge one run date's changes into ``table``, reading only those changes and the stored state."""
    merged = combine(union_all([table.read(), changes.filter(col("date") == run_date)]))
    table.replace(merged, max(run_date.isoformat(), table.last_step() or ""))


def merge_new_dates(
    table: SnapshotTable, changes: DataFrame, combine: CombineFunction
) -> None:
    """Re-merge run dates whose ``written_at`` exceeds the high-water mark, then merge new dates, oldest first.

    Spark identifies both from the file listing, so files for other dates are not opened.
    """
    marker_files = files.glob_paths(table.spark, f"{table.path}/_seen-*")
    high_water_mark = (
        int(marker_files[-1].name.removeprefix("_seen-")) if marker_files else 0
    )
    last_merged_date = date.fromisoformat(table.last_step() or date.min.isoformat())
    is_new = expr(f"date > DATE '{last_merged_date}'")
    pending_changes = changes.filter(is_new).union(
        changes.filter(~is_new).filter(col("written_at") > high_water_mark)
    )
    written_at_by_date = dict(
        sorted(pending_changes.groupBy("date").agg(F.max("written_at")).collect())
    )
    for run_date in (
        run_date for run_date in written_at_by_date if run_date <= last_merged_date
    ):
        merge_date(table, changes, combine, run_date)
    files.touch(
        table.spark,
        f"{table.path}/_seen-{max([high_water_mark, *written_at_by_date.values()]):020d}",
    )
    for run_date in (
        run_date for run_date in written_at_by_date if run_date > last_merged_date
    ):
        merge_date(table, changes, combine, run_date)


def _read_events(
    spark: SparkSession, data_dir: str, *event_names: str
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"{name}_events", written_at=True)
        for name in event_names
    ]


def build_period_changes(creates: DataFrame, deletes: DataFrame) -> DataFrame:
    """Convert create and delete events to period state rows, keeping their run date."""
    changes = [
        creates.withColumnRenamed("created_at", "changed_at").withColumn(
            "status", lit("active")
        ),
        deletes.withColumnRenamed("deleted_at", "changed_at").withColumn(
            "status", lit("deleted")
        ),
    ]
    return union_all(changes).dropna(subset=["operating_period_id", "changed_at"])


def merge_period_state(rows: DataFrame) -> DataFrame:
    """Return the latest row per period. Deletes take precedence on ties, as ``deleted`` sorts after ``active``."""
    latest_row = F.max(
        struct("changed_at", "status", "start", "finish", "organization_id")
    ).alias("winner")
    latest_df = (
        rows.groupBy("operating_period_id")
        .agg(latest_row)
        .select("operating_period_id", "winner.*")
    )
    return latest_df.select(
        "operating_period_id",
        "status",
        "changed_at",
        "start",
        "finish",
        "organization_id",
    )


def build_vehicle_changes(
    registers: DataFrame, deregisters: DataFrame, updates: DataFrame
) -> DataFrame:
    """Convert registers, deregisters and valid position updates to vehicle state rows, keeping their run date."""
    changes = union_all(
        [
            registers.withColumnRenamed("registed_at", "status_at").withColumn(
                "status", lit("registered")
            ),
            deregisters.withColumnRenamed("deregisted_at", "status_at").withColumn(
                "status", lit("deregistered")
            ),
            updates.filter(has_valid_coordinates()).withColumn(
                "status", lit("unknown")
            ),
        ]
    )
    valid_changes = changes.filter(
        col("vehicle_id").isNotNull() & coalesce("status_at", "updated_at").isNotNull()
    )
    return valid_changes.withColumns(
        {"first_date": col("date"), "last_date": col("date")}
    )


def combine_vehicles(rows: DataFrame) -> DataFrame:
    """Return each vehicle's latest status (deregistered on ties), latest position, and first and last run dates."""
    latest_status = max_by(
        struct("status", "status_at"),
        struct("status_at", col("status") == "deregistered"),
    )
    combined = rows.groupBy("vehicle_id").agg(
        latest_status.alias("duty"),
        latest_position().alias("position"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return combined.select(
        "vehicle_id", "duty.*", "position.*", "first_date", "last_date"
    )


def merge_operating_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the operating period state table at ``output``, with one row per period.

    The change with the latest event time takes precedence, so a create after a delete reactivates the period.
    """
    table = SnapshotTable(
        spark,
        output or create_scratch_folder(spark, "period-state"),
        PERIOD_STATE_SCHEMA,
    )
    merge_new_dates(
        table,
        build_period_changes(*_read_events(spark, data_dir, "create", "delete")),
        merge_period_state,
    )
    return table.read()


def merge_vehicle_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the state table at ``output``, which holds each vehicle's duty status and last position."""
    table = SnapshotTable(
        spark,
        output or create_scratch_folder(spark, "vehicle-state"),
        VEHICLE_STATE_SCHEMA,
    )
    changes = build_vehicle_changes(
        *_read_events(spark, data_dir, "register", "deregister", "update")
    )
    merge_new_dates(table, changes, combine_vehicles)
    return table.read()
