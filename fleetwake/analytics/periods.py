"""Fleet activity metrics inside and outside operating periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from fleetwake.analytics.duty import duty_sessions, fleet_size_timeline
from fleetwake.functions.times import (
    second_number,
    seconds_between,
    second_number_to_time,
    truncate_time_columns,
)
from fleetwake.operators.frames import sum_or_zero, union_all
from fleetwake.operators.intervals import IntervalIndex
from fleetwake.operators.skew import HotKeys, join_where
from fleetwake.operators.timeline import Timeline
from fleetwake.plans.operations import (
    build_period_index,
    get_events_by_run_date,
    get_duty_events,
    exclude_deleted_periods,
)
from fleetwake.plans.positions import (
    meters_from_previous,
    get_latest_positions,
    compute_position_distances,
    filter_usable_positions,
)
from fleetwake.schemas import CREATE, UPDATE
from fleetwake.sources.scratch import materialize, materialize_with_metric
from fleetwake.sources.tables import (
    EventTables,
    read_duty_events,
    read_event_tables,
    read_period_events,
    read_updates,
)


def get_active_periods(creates: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the latest version of each period that was never deleted."""
    versions = exclude_deleted_periods(
        creates.dropna(subset="operating_period_id"), deletes
    ).groupBy("operating_period_id")
    latest = versions.agg(
        F.max(struct("created_at", "start", "finish", "organization_id")).alias(
            "latest"
        )
    )
    return latest.select("operating_period_id", "latest.*").drop("created_at")


def index_by_organization(periods: DataFrame) -> IntervalIndex:
    """Build an interval index for range-joining events to their organization's periods at second precision.

    Each period is extended to the end of its last second, which avoids truncating every event timestamp.
    """
    extended_periods = truncate_time_columns(periods).withColumn(
        "finish", expr("finish + INTERVAL '0.999999' SECOND")
    )
    return IntervalIndex(extended_periods, "start", "finish", ["organization_id"])


def active_operating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all create events for periods that were never deleted, including amendments and duplicates."""
    return truncate_time_columns(
        exclude_deleted_periods(*read_period_events(spark, data_dir))
    ).select(*CREATE.schema.names)


def operation_spans(tables: EventTables, run_date: date) -> DataFrame:
    """Return the earliest operation start and latest finish per period and vehicle for one run date.

    The bounds are derived from each vehicle's latest deregister events, without building the operations table.
    """
    run_date_events = get_events_by_run_date(tables, [run_date])
    duty_events = get_duty_events(run_date_events)
    # Treat a null deregister timestamp as far in the future, so the operation runs until its period finishes.
    ended_at = expr(
        "if(is_register, NULL, coalesce(event_at, TIMESTAMP_NTZ '+200000-01-01'))"
    )
    duty_stats = struct(
        bool_or("is_register").alias("registered"), F.max(ended_at).alias("last_end")
    )
    events_in_periods = (
        build_period_index(run_date_events, [run_date])
        .join(duty_events, "event_at")
        .dropna(subset="operating_period_id")
    )
    period_stats = events_in_periods.groupBy(
        "vehicle_id", "operating_period_id", "start", "finish"
    ).agg(duty_stats.alias("inside"))
    vehicle_stats = duty_events.groupBy("vehicle_id").agg(duty_stats.alias("ever"))
    joined = period_stats.join(
        vehicle_stats.filter("ever.registered AND ever.last_end IS NOT NULL"),
        "vehicle_id",
    )
    last_end = when(col("inside.registered"), col("ever.last_end")).otherwise(
        col("inside.last_end")
    )
    return joined.groupBy("operating_period_id", "vehicle_id").agg(
        F.min("start").alias("operation_start"),
        F.max(least(last_end, "finish")).alias("operation_finish"),
    )


def operating_period_distance(
    spark: SparkSession, data_dir: str, run_date: date = date(2019, 5, 22)
) -> DataFrame:
    """Compute the distance driven per vehicle and period in the operations table for one run date.

    Span boundaries are merged into each vehicle's position timeline, splitting it into disjoint segments.
    Each position is aggregated once, into its segment, regardless of how many overlapping spans contain it.
    """
    tables = read_event_tables(spark, data_dir)
    time_range = struct(
        F.min(second_number("operation_start")),
        F.max(second_number("operation_finish")) + 1,
    )
    spans, (start_second, end_second) = materialize_with_metric(
        operation_spans(tables, run_date), time_range
    )
    updates = tables[UPDATE]
    updated_at = col("updated_at")
    start_time = second_number_to_time(start_second or 0)
    end_time = second_number_to_time(end_second or 0)
    updates_in_range = updates.filter(updated_at.between(start_time, end_time))
    boundaries = spans.selectExpr(
        "vehicle_id",
        "stack(2, operation_start, operation_finish + INTERVAL 1 SECOND) updated_at",
    )
    timeline_rows = union_all(
        [
            filter_usable_positions(updates_in_range),
            get_latest_positions(updates.filter(updated_at < start_time)),
            boundaries,
        ]
    )

    is_boundary = col("lat").isNull()
    segments = (
        Timeline.of(timeline_rows, HotKeys.find(updates_in_range, "vehicle_id"))
        .with_latest(cut=is_boundary, previous=~is_boundary)
        .filter(~is_boundary)
        .groupBy("vehicle_id", col("cut.updated_at").alias("cut_at"))
        .agg(
            F.sum("copies").alias("positions"),
            F.sum(meters_from_previous("previous")).alias("driven_meters"),
        )
    )
    is_within_span = expr("operation_start <= cut_at AND cut_at <= operation_finish")
    aggregations = [
        sum_or_zero(name).alias(name) for name in ("positions", "driven_meters")
    ]
    return (
        join_where(spans, segments, ["vehicle_id"], "left", is_within_span)
        .groupBy(*spans.columns)
        .agg(*aggregations)
    )


def average_distance_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average distance driven by an organization's vehicles in each active period."""
    periods = get_active_periods(*read_period_events(spark, data_dir))
    positions = compute_position_distances(
        read_updates(spark, data_dir), "organization_id"
    )
    positions_in_periods = index_by_organization(periods).join(positions, "updated_at")
    by_period = union_all([periods, positions_in_periods]).groupBy(
        "operating_period_id", "organization_id"
    )
    return by_period.agg(
        count_distinct("vehicle_id").alias("vehicles"),
        sum_or_zero("driven_meters").alias("total_meters"),
    ).withColumn("average_meters", try_divide("total_meters", "vehicles"))


def _compute_overlaps(periods: DataFrame, duty_spans: DataFrame) -> DataFrame:
    """Intersect periods with their organization's duty spans, keeping overlaps with positive ``seconds``."""
    index = IntervalIndex(periods, "start", "finish", ["organization_id"])
    bounds = {
        "came_on": greatest("started_at", "start"),
        "went_off": least("ended_at", "finish"),
    }
    overlaps = index.overlapping(
        materialize(duty_spans), "started_at", "ended_at"
    ).withColumns(bounds)
    return overlaps.filter("came_on < went_off").withColumn(
        "seconds", seconds_between("came_on", "went_off")
    )


def session_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's actual on-duty time in each of its organization's active periods.

    Unlike the operations table, this includes open sessions and sessions that fully contain a period.
    """
    periods = get_active_periods(*read_period_events(spark, data_dir))
    overlaps = _compute_overlaps(
        periods, duty_sessions(*read_duty_events(spark, data_dir))
    )
    return overlaps.groupBy("operating_period_id", "vehicle_id").agg(
        count("*").alias("sessions"),
        F.sum("seconds").alias("duty_seconds"),
        F.min("came_on").alias("first_on"),
        F.max("went_off").alias("last_off"),
    )


def period_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an organization's peak and mean on-duty vehicle count and unstaffed time per active period."""
    periods = get_active_periods(*read_period_events(spark, data_dir)).filter(
        "start < finish"
    )
    fleet_sizes = fleet_size_timeline(
        duty_sessions(*read_duty_events(spark, data_dir))
    ).with_neighbours(following=True)
    staffed_spans = fleet_sizes.filter("on_duty > 0").selectExpr(
        "organization_id",
        "changed_at AS started_at",
        "next.changed_at AS ended_at",
        "on_duty",
    )
    by_period = union_all([periods, _compute_overlaps(periods, staffed_spans)]).groupBy(
        *periods.columns
    )
    staffed_time_sql = "coalesce(sum(went_off - came_on), INTERVAL 0 SECOND)"
    return by_period.agg(
        coalesce(F.max("on_duty"), lit(0)).alias("peak_vehicles"),
        (
            sum_or_zero(expr("on_duty * seconds")) / seconds_between("start", "finish")
        ).alias("mean_vehicles"),
        seconds_between(f"(start + {staffed_time_sql})", "finish").alias(
            "unstaffed_seconds"
        ),
    )


def positions_outside_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates and vehicles outside all of an organization's non-deleted periods, per run date."""
    periods = exclude_deleted_periods(*read_period_events(spark, data_dir)).select(
        "organization_id", "start", "finish"
    )
    updates = read_updates(spark, data_dir).dropna(
        subset=["organization_id", "updated_at"]
    )
    group_keys = ["organization_id", "date"]
    outside_groups = (
        index_by_organization(periods.distinct())
        .outside(updates, "updated_at")
        .groupBy(*group_keys)
    )
    outside_counts = outside_groups.agg(
        count("*").alias("outside_updates"),
        count_distinct("vehicle_id").alias("outside_vehicles"),
    )
    return (
        updates.groupBy(*group_keys)
        .agg(count("*").alias("updates"))
        .join(outside_counts, group_keys, "left")
        .fillna(0)
    )
