"""Per-vehicle streaming jobs. All use event time, so results do not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    last,
    lit,
    max_by,
    min_by,
    nullif,
    sequence,
    struct,
    when,
)

from fleetwake.analytics.movement import SILENCE_SECONDS, filter_valid_reports
from fleetwake.functions.times import (
    day_number,
    hour_number,
    seconds,
    seconds_between,
    second_number_to_time,
)
from fleetwake.operators.frames import union_all
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import Timeline
from fleetwake.plans.positions import meters_from_previous, filter_usable_positions
from fleetwake.sources.scratch import materialize, create_scratch_folder
from fleetwake.sources.snapshots import SnapshotTable
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.by_day import (
    DailyTable,
    HourLog,
    DailyVehicleTable,
    day_from_hour,
    upsert_by,
)
from fleetwake.streaming.running import run_foreach_batch

FIRST_POSITION_SECONDS = 300

_LATEST_POSITIONS_SCHEMA = """vehicle_id string, updated_at timestamp_ntz, lat double, long double,
    organization_id string, fixes_seen bigint"""
_DISTANCES_SCHEMA = """vehicle_id string, positions bigint, driven_meters double,
    hours array<struct<hour: int, positions: bigint, driven_meters: double>>, date date"""
_HOURLY_TRACKS_SCHEMA = """vehicle_id string, hour int, date date, positions bigint, driven_meters double,
    first_lat double, first_long double, last_lat double, last_long double, batch bigint, day int"""
_SESSIONS_SCHEMA = """vehicle_id string, first_at timestamp_ntz, last_at timestamp_ntz, updates bigint,
    silence_seconds double, next_at timestamp_ntz, day int"""
_FIRST_POSITIONS_SCHEMA = """vehicle_id string, registed_at timestamp_ntz, first_update_at timestamp_ntz, silent boolean,
    day int"""


def stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return a table of each vehicle's latest valid position and GPS fix count."""
    output = output or create_scratch_folder(spark, "latest-positions")
    table = SnapshotTable(spark, f"{output}/result", _LATEST_POSITIONS_SCHEMA)
    organization = col("organization_id")
    sort_key = struct(
        second_number_to_time(0) - col("updated_at"),
        "lat",
        "long",
        organization.isNull(),
        organization,
    )
    latest_fix = min_by(struct("updated_at", "lat", "long", organization), sort_key)
    per_vehicle = filter_valid_reports(
        stream_table(spark, data_dir, "update_events")
    ).groupBy("vehicle_id")
    changes = per_vehicle.agg(latest_fix.alias("fix"), count("*").alias("fixes_seen"))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        stored = table.read().withColumn(
            "fix", struct("updated_at", "lat", "long", organization)
        )
        versions = union_all([stored, changed]).groupBy("vehicle_id")
        latest = versions.agg(
            max_by("fix", "fixes_seen").alias("fix"),
            F.max("fixes_seen").alias("fixes_seen"),
        )
        table.replace(latest.select("vehicle_id", "fix.*", "fixes_seen"), str(batch_id))

    run_foreach_batch(changes, upsert, output, interval)
    return table.read()


def _build_vehicle_hour_timeline(df: DataFrame) -> Timeline:
    return Timeline.of(df, HotKeys.find(df, "vehicle_id", "hour"))


def _compute_hourly_tracks(positions: DataFrame) -> DataFrame:
    """Compute the distance in meters and the track endpoints per vehicle, hour and run date."""
    endpoints = [
        F.max(when(col(neighbour).isNull(), col(axis))).alias(f"{endpoint}_{axis}")
        for endpoint, neighbour in (("first", "previous"), ("last", "next"))
        for axis in ("lat", "long")
    ]
    tracks = (
        _build_vehicle_hour_timeline(positions)
        .with_neighbours(following=True)
        .groupBy("vehicle_id", "hour", "date")
    )
    return tracks.agg(
        F.sum("copies").alias("positions"),
        F.sum(meters_from_previous("previous")).alias("driven_meters"),
        *endpoints,
    )


def _link_hourly_tracks(tracks: DataFrame, batch_id: int) -> DataFrame:
    """Return the hours updated by this batch and their successors, adding the distance from the previous track."""
    endpoint = when(
        col("last_lat").isNotNull(),
        expr("struct(last_lat AS lat, last_long AS long, batch)"),
    )
    # A vehicle has one row per hour and run date here, so the date range bounds the window partition size.
    prior_hours = (
        Window.partitionBy("vehicle_id")
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    linked = tracks.withColumn(
        "previous", last(endpoint, ignorenulls=True).over(prior_hours)
    )
    changed = linked.filter(f"{batch_id} IN (batch, previous.batch)")
    link_meters = coalesce(meters_from_previous("previous"), lit(0.0))
    return changed.withColumnsRenamed(
        {"first_lat": "lat", "first_long": "long"}
    ).select(
        "vehicle_id",
        "date",
        "hour",
        "positions",
        (col("driven_meters") + link_meters).alias("driven_meters"),
    )


def _upsert_hourly_totals(stored: DataFrame, changed: DataFrame) -> DataFrame:
    hourly = upsert_by("vehicle_id", "date", "hour")(
        stored.select("vehicle_id", "date", inline("hours")), changed
    )
    metrics = ("positions", "driven_meters")
    subtotals = collect_list(struct("hour", *metrics)).alias("hours")
    return hourly.groupBy("vehicle_id", "date").agg(
        *[F.sum(name).alias(name) for name in metrics], subtotals
    )


def stream_driven_distance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return the distance driven per vehicle and run date, handling out-of-order positions.

    Only the vehicle-hours affected by a batch are recomputed. Adjacent hours contribute their endpoints,
    and all other hours contribute their stored subtotals.
    """
    output = output or create_scratch_folder(spark, "driven-distance")
    positions = filter_usable_positions(stream_table(spark, data_dir, "update_events"))
    positions = positions.withColumn("hour", hour_number("updated_at"))
    log = HourLog(spark, f"{output}/log", positions.schema)
    tracks = DailyVehicleTable(spark, f"{output}/tracks", _HOURLY_TRACKS_SCHEMA)
    result = DailyTable(spark, output, _DISTANCES_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        recomputed = _compute_hourly_tracks(log.add(batch, batch_id, "vehicle_id"))
        recomputed = materialize(
            recomputed.withColumns({"batch": lit(batch_id), "day": day_from_hour()})
        )
        tracks.change(recomputed, upsert_by("vehicle_id", "hour"), batch_id)
        result.change(
            _link_hourly_tracks(tracks.around(recomputed), batch_id),
            _upsert_hourly_totals,
            batch_id,
        )

    run_foreach_batch(positions, process_batch, output, interval)
    return result.read().select("vehicle_id", "date", "positions", "driven_meters")


def _is_within_session_gap(time_col: str, previous_time_col: str) -> Column:
    return col(time_col) <= col(previous_time_col) + seconds(SILENCE_SECONDS)


def _sessionize_reports(reports: DataFrame) -> DataFrame:
    aggs = {
        "first_at": (F.min, "updated_at"),
        "last_at": (F.max, "updated_at"),
        "updates": (F.sum, "copies"),
    }
    timeline = Timeline.of(reports, HotKeys.find(reports, "vehicle_id"))
    return timeline.runs(
        _is_within_session_gap("updated_at", "previous.updated_at"), aggs
    ).rows()


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions that overlap or fall within the session gap, and compute the inactivity gap after each.

    A stored session records the start of its successor, so the successor need not be in ``sessions``.
    """
    # Stored sessions are over ten minutes apart, as are a batch's, so each vehicle has few and needs no skew handling.
    timeline = Timeline(
        ["vehicle_id"],
        sessions.select("vehicle_id", "first_at", "last_at", "updates", "next_at"),
    )
    aggs = {
        "first_at": (F.min, "first_at"),
        "last_at": (F.max, "last_at"),
        "updates": (F.sum, "updates"),
    }
    with_max_end = timeline.with_running("reached", F.max, col("last_at"))
    merged = with_max_end.runs(
        _is_within_session_gap("first_at", "previous.reached"),
        aggs | {"next_at": (F.max, "next_at")},
    )
    next_at = expr("least(next.first_at, if(next_at > last_at, next_at, NULL))")
    linked = (
        merged.with_neighbours(following=True)
        .withColumn("next_at", next_at)
        .drop("previous", "next")
    )
    return linked.withColumns(
        {
            "silence_seconds": seconds_between("last_at", "next_at"),
            "day": day_number("first_at"),
        }
    )


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each vehicle's reports (at most ten minutes apart) and return the sessions with the gap after each.

    Only whole sessions are stored, partitioned by start day. Sessions that a batch extends or merges are
    retracted and replaced, even across midnight, so the stored result needs no post-processing after any batch.
    """
    output = output or create_scratch_folder(spark, "reporting-sessions")
    result = DailyVehicleTable(spark, output, _SESSIONS_SCHEMA)

    def upsert_sessions(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return upsert_by("vehicle_id", "day")(stored, changes).dropna(subset="first_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sessions = materialize(_sessionize_reports(batch))
        days = sequence(
            day_number("first_at"),
            day_number(f"last_at + INTERVAL {SILENCE_SECONDS} SECOND"),
        )
        nearby = result.around(sessions.withColumn("day", explode(days)))
        tombstones = nearby.select("vehicle_id", "day")
        result.change(
            union_all([_merge_sessions(union_all([nearby, sessions])), tombstones]),
            upsert_sessions,
            batch_id,
        )

    reports = (
        stream_table(spark, data_dir, "update_events")
        .select("vehicle_id", "updated_at")
        .dropna()
    )
    run_foreach_batch(reports, process_batch, output, interval)
    return result.read().drop("next_at", "day")


def _find_first_positions(events: DataFrame) -> DataFrame:
    registrations = (
        _build_vehicle_hour_timeline(events)
        .with_upcoming(report=col("is_report"))
        .filter("NOT is_report")
    )
    within_timeout = col("report.event_at") <= col("event_at") + seconds(
        FIRST_POSITION_SECONDS
    )
    first_at = when(within_timeout, col("report.event_at"))
    columns = [
        col("event_at").alias("registed_at"),
        first_at.alias("first_update_at"),
        first_at.isNull().alias("silent"),
    ]
    return registrations.select(
        "vehicle_id", *columns, day_from_hour().alias("day")
    ).distinct()


def stream_first_position_after_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the first report within five minutes of each registration. ``silent`` is true while there is none."""
    output = output or create_scratch_folder(spark, "first-positions")
    registrations = stream_table(spark, data_dir, "register_events").selectExpr(
        "vehicle_id", "registed_at AS event_at", "false AS is_report"
    )
    reports = stream_table(spark, data_dir, "update_events").selectExpr(
        "vehicle_id", "updated_at AS event_at", "true AS is_report"
    )
    # A report early in an hour can match a registration from the previous hour, so assign it to both hours.
    event_hour = hour_number("event_at")
    lookback_hour = hour_number(f"event_at - INTERVAL {FIRST_POSITION_SECONDS} SECOND")
    report_hours = explode(array(event_hour, nullif(lookback_hour, event_hour)))
    events = union_all(
        [
            registrations.withColumn("hour", event_hour),
            reports.withColumn("hour", report_hours),
        ]
    ).dropna()
    log = HourLog(spark, f"{output}/log", events.schema)
    result = DailyTable(spark, output, _FIRST_POSITIONS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        first_positions = _find_first_positions(log.add(batch, batch_id, "vehicle_id"))
        result.change(first_positions, upsert_by("vehicle_id", "registed_at"), batch_id)

    run_foreach_batch(events, process_batch, output, interval)
    return result.read().drop("day")
