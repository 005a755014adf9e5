"""Vehicle duty sessions and organization history.

Each vehicle's events are ordered by time, with register events first on ties. A register event opens a *session*
unless one is already open, and the next deregister event closes it. Retries and unmatched events are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from fleetwake.analytics.movement import measure_legs, filter_valid_reports
from fleetwake.functions.geo import meters_to
from fleetwake.functions.times import seconds_between
from fleetwake.operators.frames import sum_or_zero, union_all
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import Timeline, first_in_run
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_duty_events, read_updates

# Event kinds, in tie-break order for events with the same timestamp.
ON, OFF, REPORT = 0, 1, 2


def _to_events(
    df: DataFrame, time_col: str, kind: int, *extra_cols: Column | str
) -> DataFrame:
    valid_rows = df.dropna(subset=["vehicle_id", time_col])
    return valid_rows.select(
        "vehicle_id",
        col(time_col).alias("event_at"),
        lit(kind).alias("kind"),
        *extra_cols,
    )


def _build_timeline(*event_dfs: DataFrame, distinct: bool) -> Timeline:
    events = union_all(event_dfs)
    return Timeline.of(
        events,
        HotKeys.find(events, "vehicle_id"),
        ["event_at", "kind"] if distinct else (),
    )


def duty_timeline(registers: DataFrame, deregisters: DataFrame) -> Timeline:
    """Build a deduplicated timeline of duty events per vehicle, keeping each event's smallest non-null organization."""
    organization_cols = [
        col("organization_id").isNull().alias("lacks_organization"),
        "organization_id",
    ]
    return _build_timeline(
        _to_events(registers, "registed_at", ON, *organization_cols),
        _to_events(deregisters, "deregisted_at", OFF, *organization_cols),
        distinct=True,
    )


def duty_sessions(registers: DataFrame, deregisters: DataFrame) -> DataFrame:
    """Return duty sessions with ``started_at``, ``ended_at`` (null while open) and the organization at the start."""
    aggregations = {
        "started_at": (F.min, when(col("kind") == ON, col("event_at"))),
        "ended_at": (F.max, when(col("kind") == OFF, col("event_at"))),
        "organization_id": first_in_run("organization_id"),
    }
    runs = duty_timeline(registers, deregisters).runs(
        col("previous.kind") == ON, aggregations
    )
    return runs.rows().dropna(subset="started_at")


def reports_with_status(
    registers: DataFrame, deregisters: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each report's ``event_at``, ``date`` and ``copies`` with the vehicle's ``status`` as of that time."""
    events = _build_timeline(
        _to_events(registers, "registed_at", ON),
        _to_events(deregisters, "deregisted_at", OFF),
        _to_events(updates, "updated_at", REPORT, "date"),
        distinct=False,
    )
    is_report = col("kind") == REPORT
    latest_duty_kind = col("duty.kind")
    status = (
        when(latest_duty_kind == ON, "registered")
        .when(latest_duty_kind == OFF, "deregistered")
        .otherwise("unknown")
    )
    return (
        events.with_latest(duty=~is_report)
        .filter(is_report)
        .withColumn("status", status)
        .drop("kind", "duty")
    )


def legs_with_status(
    registers: DataFrame, deregisters: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return legs with an ``off_duty`` flag, true if the latest duty event as of the leg's end is a deregister."""
    events = _build_timeline(
        _to_events(registers, "registed_at", ON),
        _to_events(deregisters, "deregisted_at", OFF),
        _to_events(filter_valid_reports(updates), "updated_at", REPORT, "lat", "long"),
        distinct=True,
    ).transform(lambda df: df.withColumnRenamed("event_at", "updated_at"))
    is_fix = col("kind") == REPORT
    fixes = events.with_latest(duty=~is_fix, previous=is_fix).filter(is_fix)
    return measure_legs(
        fixes.withColumn("off_duty", col("duty.kind").eqNullSafe(OFF)).drop(
            "kind", "duty"
        )
    )


def vehicle_duty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duty session, with its duration. Only a vehicle's last session can be open."""
    duration = seconds_between("started_at", "ended_at").alias("duration_seconds")
    sessions = duty_sessions(*read_duty_events(spark, data_dir))
    return sessions.select(
        "vehicle_id", "started_at", "ended_at", duration, "organization_id"
    )


def positions_by_duty_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position reports by vehicle, run date and duty status (registered, deregistered or unknown)."""
    reports = reports_with_status(
        *read_duty_events(spark, data_dir), read_updates(spark, data_dir)
    )
    return reports.groupBy("vehicle_id", "date", "status").agg(
        F.sum("copies").alias("updates"),
        F.min("event_at").alias("first_at"),
        F.max("event_at").alias("last_at"),
    )


def duty_session_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duty session's fix count and the total distance of the legs fully contained in it."""
    sessions = materialize(duty_sessions(*read_duty_events(spark, data_dir)))
    events = _build_timeline(
        _to_events(sessions, "started_at", ON, "ended_at"),
        _to_events(
            filter_valid_reports(read_updates(spark, data_dir)),
            "updated_at",
            REPORT,
            "lat",
            "long",
        ),
        distinct=True,
    )
    is_fix = col("kind") == REPORT
    started_at = when(is_fix, col("session.event_at")).otherwise(col("event_at"))
    ended_at = when(is_fix, col("session.ended_at")).otherwise(col("ended_at"))
    in_session_meters = when(
        col("last_fix.event_at") >= col("started_at"), meters_to("last_fix")
    )
    return (
        events.with_latest(session=~is_fix, last_fix=is_fix)
        .withColumns({"started_at": started_at, "ended_at": ended_at})
        .filter(
            col("event_at").between(col("started_at"), coalesce("ended_at", "event_at"))
        )
        .groupBy("vehicle_id", "started_at", "ended_at")
        .agg(
            count_if(is_fix).alias("fixes"),
            sum_or_zero(in_session_meters).alias("driven_meters"),
        )
    )


def fleet_size_timeline(sessions: DataFrame) -> Timeline:
    """Return each organization's ``net_change`` in open sessions per ``changed_at`` and running total ``on_duty``."""
    changes = materialize(
        sessions.selectExpr(
            "organization_id",
            "stack(2, started_at, 1, ended_at, -1) AS (changed_at, step)",
        )
        .dropna()
        .groupBy("organization_id", "changed_at")
        .agg(F.sum("step").alias("net_change"))
        .filter("net_change != 0")
    )
    timeline = Timeline.of(changes, HotKeys.find(changes, "organization_id"))
    return timeline.with_running("on_duty", F.sum, col("net_change"))


def on_duty_fleet_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in an organization's on-duty vehicle count, with its timestamp and the new count."""
    changes = fleet_size_timeline(
        duty_sessions(*read_duty_events(spark, data_dir))
    ).rows()
    return changes.select("organization_id", "changed_at", "on_duty", "net_change")


def vehicle_organization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's organization history as contiguous SCD Type 2 intervals; the last is open-ended."""
    updates = read_updates(spark, data_dir)
    observations = updates.select(
        "vehicle_id", "updated_at", "organization_id"
    ).dropna()
    timeline = Timeline.of(
        observations, HotKeys.find(updates, "vehicle_id"), distinct_on=["updated_at"]
    )
    aggregations = {
        "valid_from": (F.min, "updated_at"),
        "organization_id": first_in_run("organization_id"),
        "observations": (F.sum, lit(1)),
    }
    runs = timeline.runs(
        col("organization_id") == col("previous.organization_id"), aggregations
    )
    return runs.with_neighbours(following=True).select(
        "vehicle_id",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "organization_id",
        "observations",
    )
