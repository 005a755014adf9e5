"""Infer missing register and deregister events from position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct

from fleetwake.functions.times import (
    day_of,
    seconds,
    seconds_between,
    second_number_to_time,
)
from fleetwake.operators.frames import union_all
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import Timeline
from fleetwake.schemas import DEREGISTER, REGISTER, UPDATE
from fleetwake.sources.scratch import materialize, create_scratch_folder
from fleetwake.sources.tables import EventTables, read_event_tables

SHIFT_GAP_SECONDS = 3600
MIN_SHIFT_SECONDS = 600
LEEWAY_SECONDS = 3600


def _sessionize_shifts(updates: DataFrame) -> DataFrame:
    """Return each shift's ``start`` and ``end``, with the minimum run date and organization at each boundary."""
    reports = updates.select("vehicle_id", "updated_at", "date", "organization_id")
    timeline = Timeline.of(
        reports.dropna(subset=["vehicle_id", "updated_at"]),
        HotKeys.find(updates, "vehicle_id"),
    )
    aggregations = {"start": (F.min, "updated_at"), "end": (F.max, "updated_at")}
    for boundary, sort_key in (
        ("start", col("updated_at")),
        ("end", second_number_to_time(0) - col("updated_at")),
    ):
        for name in ("date", "organization_id"):
            aggregations[f"{boundary}_{name}"] = F.min, struct(
                sort_key.alias("order"), isnull(name).alias("lacks"), name
            )
    is_same_shift = col("updated_at") <= col("previous.updated_at") + seconds(
        SHIFT_GAP_SECONDS
    )
    return timeline.runs(
        is_same_shift,
        aggregations,
        keep=seconds_between("start", "end") >= MIN_SHIFT_SECONDS,
    ).rows()


def find_missing_duty_events(tables: EventTables) -> DataFrame:
    """Find the duty events missing at the start or end of each shift.

    A shift that ends on the latest run date may still be in progress, so its deregister is not reported.
    """
    start = col("start")
    end = col("end")
    tolerance = seconds(LEEWAY_SECONDS)

    def build_expected_event(
        event: str, boundary: str, window_start: Column, window_end: Column
    ) -> Column:
        boundary_cols = [
            col(f"{boundary}_{name}.{name}").alias(name)
            for name in ("date", "organization_id")
        ]
        window_cols = [
            window_start.alias("at"),
            lit(False).alias("is_delivered"),
            window_end.alias("until"),
        ]
        return struct(
            lit(event).alias("event"),
            *window_cols,
            col(boundary).alias("event_at"),
            *boundary_cols,
        )

    boundary_events = [
        build_expected_event(REGISTER.name, "start", start - tolerance, end),
        build_expected_event(DEREGISTER.name, "end", start, end + tolerance),
    ]
    expected = _sessionize_shifts(tables[UPDATE]).select(
        "vehicle_id", inline(array(*boundary_events))
    )
    delivered = union_all(
        tables[event_type].selectExpr(
            "vehicle_id",
            f"'{event_type.name}' event",
            f"{event_type.time_column} at",
            "true is_delivered",
        )
        for event_type in (REGISTER, DEREGISTER)
    ).dropna()
    # A vehicle's shifts are over an hour apart, so only its delivered events can make it a hot key.
    timeline = Timeline.of(
        union_all([expected, delivered]), HotKeys.find(delivered, "vehicle_id", "event")
    )
    with_next_delivered = timeline.with_upcoming(answer=col("is_delivered"))
    (latest_date,) = tables[UPDATE].agg(F.max("date")).first()
    is_in_progress = (col("event") == DEREGISTER.name) & (
        day_of("event_at") >= lit(latest_date)
    )
    missing = with_next_delivered.filter(
        "NOT is_delivered AND (answer IS NULL OR answer.at > until)"
    ).filter(~is_in_progress)
    return missing.select("vehicle_id", "event", "event_at", "date", "organization_id")


def infer_missing_duty_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer and return each shift's missing register and deregister events, so its vehicle can still be mapped.

    A shift is at least ten minutes of position reports with gaps of at most an hour. Its register may be up to an
    hour early, and its deregister up to an hour late. Overwrites ``completed_register_events`` and
    ``completed_deregister_events`` in ``output`` with all delivered rows plus the ``inferred`` ones.
    """
    tables = read_event_tables(spark, data_dir)
    output = output or create_scratch_folder(spark, "duty")
    missing = materialize(find_missing_duty_events(tables))
    for event_type in (REGISTER, DEREGISTER):
        inferred = missing.filter(col("event") == event_type.name).drop("event")
        inferred = inferred.withColumnRenamed("event_at", event_type.time_column)
        dfs = [
            tables[event_type].withColumn("inferred", lit(False)),
            inferred.withColumn("inferred", lit(True)),
        ]
        writer = (
            union_all(dfs)
            .hint("rebalance", "date")
            .write.option("partitionOverwriteMode", "static")
        )
        writer.parquet(
            f"{output}/completed_{event_type.table}",
            mode="overwrite",
            partitionBy="date",
        )
    return missing
