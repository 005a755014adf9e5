"""Track processing for storage and display: resampling, export, simplification and outlier-filtered distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    last,
    least,
    lit,
    radians,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    window,
)

from fleetwake.analytics.movement import (
    MAX_PLAUSIBLE_MPS,
    fix_timeline,
    leg_seconds,
    filter_valid_reports,
)
from fleetwake.functions.geo import METERS_PER_DEGREE, haversine_sql
from fleetwake.functions.kernels import douglas_peucker_mask
from fleetwake.functions.times import (
    day_of,
    second_number,
    seconds_between,
    seconds_between_sql,
    second_number_to_time,
)
from fleetwake.operators.frames import union_all
from fleetwake.operators.skew import HotKeys, Lookup
from fleetwake.operators.timeline import SLICE_COLUMN, Timeline
from fleetwake.session import hot_key_rows
from fleetwake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release,
    create_scratch_folder,
)
from fleetwake.sources.tables import read_updates

MAX_BRIDGED_SECONDS = 300

_TRACK_KEYS = ["vehicle_id", "event_day"]
_SLICE_KEYS = [*_TRACK_KEYS, SLICE_COLUMN]
_FIX_COLUMNS = ("updated_at", "lat", "long")


def resample_tracks_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's track to whole minutes, interpolating between fixes at most five minutes apart."""
    legs = (
        fix_timeline(read_updates(spark, data_dir))
        .with_neighbours()
        .withColumn("seconds", leg_seconds())
    )
    can_interpolate = col("seconds") <= MAX_BRIDGED_SECONDS
    last_minute = floor(second_number("updated_at") / 60)
    first_minute = least(
        when(can_interpolate, floor(second_number("previous.updated_at") / 60) + 1),
        last_minute,
    )
    minutes = legs.withColumn("minute", explode(sequence(first_minute, last_minute)))
    minute_at = col("minute_at")
    is_observed = minute_at == col("updated_at")
    elapsed_fraction = seconds_between("previous.updated_at", "minute_at") / col(
        "seconds"
    )

    def interpolate_coordinate(name: str) -> Column:
        previous = col(f"previous.{name}")
        current = col(name)
        return (
            when(is_observed, current)
            .otherwise(previous + (current - previous) * col("share"))
            .alias(name)
        )

    return (
        minutes.withColumn("minute_at", second_number_to_time("minute * 60"))
        .filter(
            is_observed | (can_interpolate & (minute_at > col("previous.updated_at")))
        )
        .withColumn("share", elapsed_fraction)
        .select(
            "vehicle_id",
            "minute_at",
            interpolate_coordinate("lat"),
            interpolate_coordinate("long"),
            (~is_observed).alias("interpolated"),
        )
    )


def export_daily_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily vehicle tracks as GeoJSON LineString features partitioned by day, and return the written rows.

    Tracks are downsampled to the first fix of each minute, so each has at most 1440 points. Tracks with fewer
    than two points cannot form a line and are dropped.
    """
    minute = window("updated_at", "1 minute").start
    reports = filter_valid_reports(read_updates(spark, data_dir)).withColumn(
        "minute", minute
    )
    points = reports.groupBy("minute", "vehicle_id").agg(
        F.min(struct(*_FIX_COLUMNS)).alias("fix")
    )
    tracks = _collect_sorted_fixes(
        points.select("vehicle_id", day_of("minute").alias("event_day"), "fix.*")
    )
    coordinates = transform("fixes", lambda fix: array(fix["long"], fix["lat"]))
    properties = struct(
        "vehicle_id",
        size("fixes").cast("bigint").alias("points"),
        element_at("fixes.updated_at", 1).alias("started_at"),
        element_at("fixes.updated_at", -1).alias("ended_at"),
    )
    features = tracks.filter(size("fixes") >= 2).select(
        lit("Feature").alias("type"),
        struct(lit("LineString").alias("type"), coordinates.alias("coordinates")).alias(
            "geometry"
        ),
        properties.alias("properties"),
        "event_day",
    )
    output = output or create_scratch_folder(spark, "tracks")
    timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    writer = features.hint("rebalance", "event_day").write.options(
        partitionOverwriteMode="dynamic", **timestamp_options
    )
    writer.partitionBy("event_day").json(output, mode="overwrite")
    written = spark.read.options(**timestamp_options).json(output, features.schema)
    flattened = written.select("properties.*", "event_day", "geometry.coordinates")
    return flattened.select(
        *_TRACK_KEYS, "points", "started_at", "ended_at", "coordinates"
    )


def _collect_sorted_fixes(fixes: DataFrame, *group_cols: str) -> DataFrame:
    """Collect ``fixes`` into a sorted array per track and group. The caller must bound the group size."""
    return fixes.groupBy(*_TRACK_KEYS, *group_cols).agg(
        sort_array(collect_list(struct(*_FIX_COLUMNS))).alias("fixes")
    )


def _build_track_timeline(updates: DataFrame) -> Timeline:
    """Build a timeline of fixes per vehicle and UTC day, treating tracks too long for one array as hot keys."""
    updates_with_day = updates.withColumn("event_day", day_of("updated_at"))
    return fix_timeline(
        updates_with_day,
        HotKeys.above(
            hot_key_rows(updates.sparkSession), updates_with_day, *_TRACK_KEYS
        ),
    )


def _slice_hot_tracks(timeline: Timeline) -> DataFrame:
    """Return one row per slice of each hot track, with the slice's ``fixes`` and the full track's ``first_fix``."""
    slices = materialize(
        _collect_sorted_fixes(timeline.sliced, SLICE_COLUMN).withColumn(
            "own_first", col("fixes")[0]
        )
    )
    first_fixes = slices.select(
        *_SLICE_KEYS,
        F.min("own_first").over(Window.partitionBy(*_TRACK_KEYS)).alias("first_fix"),
    )
    return slices.join(first_fixes, _SLICE_KEYS)


def _project_to_plane(
    fix: Column, reference_lat: Column, tolerance_meters: float
) -> list[Column]:
    """Project a fix to planar ``x`` and ``y`` coordinates, in units of the tolerance."""
    scale = METERS_PER_DEGREE / tolerance_meters
    return [
        (fix["long"] * (scale * cos(radians(reference_lat)))).alias("x"),
        (fix["lat"] * scale).alias("y"),
    ]


def _simplify_polylines(polylines: DataFrame) -> DataFrame:
    """Run Douglas-Peucker on each polyline's ``plane`` coordinates and return the retained ``fixes`` as rows."""
    with_mask = polylines.withColumn(
        "kept", arrow_udf(douglas_peucker_mask, "array<boolean>")("plane")
    )
    fixes = with_mask.select("vehicle_id", inline(arrays_zip("fixes", "kept")))
    return fixes.filter("kept").select("vehicle_id", "fixes.*")


def _join_points_to_segments(
    segments: DataFrame, points: DataFrame, bin_size: int
) -> DataFrame:
    """Range-join each ``point`` to every segment whose ``begin`` to ``end`` index range contains it."""
    binned_segments = segments.withColumn(
        "block",
        expr(f"explode(sequence(begin.n DIV {bin_size}, end.n DIV {bin_size}))"),
    )
    binned_points = points.withColumn("block", expr(f"point.n DIV {bin_size}"))
    return Lookup.of(binned_segments, [*_TRACK_KEYS, "block"]).join(
        binned_points, where=expr("point.n BETWEEN begin.n AND end.n")
    )


def _split_at_farthest(segment_points: DataFrame) -> DataFrame:
    """Run one Douglas-Peucker step as an aggregation.

    The arithmetic and tie-breaking match ``douglas_peucker_mask``.
    """
    dx, dy = (expr(f"end.{axis} - begin.{axis}") for axis in "xy")
    offset_x, offset_y = (expr(f"point.{axis} - begin.{axis}") for axis in "xy")
    projection = coalesce(
        try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy), lit(0.0)
    )
    projection = least(greatest(projection, lit(0.0)), lit(1.0))
    residual_x = offset_x - projection * dx
    residual_y = offset_y - projection * dy
    squared_distance = (residual_x * residual_x + residual_y * residual_y).alias(
        "squared"
    )
    sort_key = struct(
        squared_distance,
        expr("-abs(2 * point.n - begin.n - end.n)"),
        expr("-point.n"),
        "point",
    )
    farthest = segment_points.groupBy(*_TRACK_KEYS, "begin", "end").agg(
        F.max(sort_key).alias("far")
    )
    split_sql = "array((begin, far.point AS end, false AS is_straight), (far.point AS begin, end, false AS is_straight))"
    unsplit_sql = "array((begin, end, true AS is_straight))"
    return farthest.selectExpr(
        *_TRACK_KEYS, f"inline(if(far.squared > 1, {split_sql}, {unsplit_sql}))"
    )


def _simplify_long_tracks(timeline: Timeline, tolerance_meters: float) -> DataFrame:
    """Simplify hot tracks, splitting at the farthest fix until each segment is within tolerance or fits one array."""
    max_segment_size = hot_key_rows(timeline.sliced.sparkSession)
    fix = struct(*_FIX_COLUMNS)
    indexed_fixes = (
        timeline.with_running("n", F.sum, lit(1))
        .with_running("first_fix", F.min, fix)
        .sliced
    )
    point = struct(
        "n",
        *_project_to_plane(fix, col("first_fix.lat"), tolerance_meters),
        fix.alias("fix"),
    )
    points = materialize(indexed_fixes.select(*_TRACK_KEYS, point.alias("point")))
    aggregations = [
        F.min("point").alias("begin"),
        F.max("point").alias("end"),
        lit(False).alias("is_straight"),
    ]
    segments = checkpoint = points.groupBy(*_TRACK_KEYS).agg(*aggregations)
    needs_split = expr(f"NOT is_straight AND end.n - begin.n > {max_segment_size}")
    while True:
        stale_checkpoint, (checkpoint, pending_count) = (
            checkpoint,
            materialize_with_metric(segments, count_if(needs_split)),
        )
        release(stale_checkpoint)
        if not pending_count:
            break
        segments = checkpoint.filter(~needs_split).union(
            _split_at_farthest(
                _join_points_to_segments(
                    checkpoint.filter(needs_split), points, max_segment_size
                )
            )
        )
    by_segment = _join_points_to_segments(
        checkpoint.filter("NOT is_straight"), points, max_segment_size
    ).groupBy(*_TRACK_KEYS, "begin")
    polylines = by_segment.agg(sort_array(collect_list("point")).alias("points"))
    polylines = polylines.selectExpr(
        "vehicle_id",
        "points.fix AS fixes",
        "transform(points, p -> (p.x, p.y)) AS plane",
    )
    endpoints = checkpoint.filter("is_straight").selectExpr(
        "vehicle_id", "inline(array(begin.fix, end.fix))"
    )
    return _simplify_polylines(polylines).union(endpoints).distinct()


def simplify_daily_tracks(
    spark: SparkSession, data_dir: str, tolerance_meters: float = 25.0
) -> DataFrame:
    """Simplify each vehicle's daily track so that every dropped fix is within the tolerance of the resulting line.

    Uses Douglas-Peucker on a planar projection at the latitude of the track's first fix. For very long tracks,
    the first recursion levels run as distributed aggregations and select the same fixes.
    """
    timeline = _build_track_timeline(read_updates(spark, data_dir))
    projected_points = transform(
        "fixes",
        lambda fix: struct(
            *_project_to_plane(fix, col("fixes")[0]["lat"], tolerance_meters)
        ),
    )
    simplified = _simplify_polylines(
        _collect_sorted_fixes(timeline.ordinary).withColumn("plane", projected_points)
    )
    return (
        simplified
        if timeline.sliced is None
        else simplified.union(_simplify_long_tracks(timeline, tolerance_meters))
    )


def _apply_outlier_filter(slices: DataFrame) -> DataFrame:
    """Scan ``fixes`` in order, rejecting those that imply an implausible speed from the last accepted fix.

    ``entry`` is the last fix accepted before the array, or null if there is none. Replaces ``fixes`` with the
    ``last`` accepted fix, the ``accepted`` and ``rejected`` counts, and ``driven_meters``.
    """
    distance_sql = haversine_sql(
        "so_far.last.lat", "so_far.last.long", "fix.lat", "fix.long"
    )
    aggregate_sql = f"""
        aggregate(fixes, struct(entry AS last, 0L AS accepted, 0D AS driven_meters), (so_far, fix) -> if(
            {distance_sql} > {MAX_PLAUSIBLE_MPS} * {seconds_between_sql("so_far.last.updated_at", "fix.updated_at")},
            so_far,
            struct(fix AS last, so_far.accepted + 1 AS accepted,
                so_far.driven_meters + coalesce({distance_sql}, 0) AS driven_meters)))
    """
    results = slices.selectExpr("*", f"inline(array({aggregate_sql}))")
    return results.withColumn("rejected", size("fixes") - col("accepted")).drop("fixes")


def _filter_outliers_in_parallel(slices: DataFrame) -> DataFrame:
    """Apply the outlier filter to all slices of long tracks in parallel, iterating until convergence.

    Each slice depends on its ``entry``, the last fix accepted before it, which is initially assumed to be the
    track's first fix. Slices whose entry disagrees with the preceding slices' results are reprocessed with
    the corrected entry until no mismatches remain. Each iteration finalizes at least one more slice per track.
    Scans from different entries converge quickly, so two iterations are usually enough.
    """
    preceding_window = (
        Window.partitionBy(*_TRACK_KEYS)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_accepted_fix = last(
        when(col("accepted") > 0, col("last")), ignorenulls=True
    ).over(preceding_window)
    entry_matches = col("entry").eqNullSafe(col("handed_on"))
    initial_entry = when(col("first_fix") != col("own_first"), col("first_fix"))
    pending = slices.select(*_SLICE_KEYS, "fixes", initial_entry.alias("entry"))
    reusable_results = []
    stale_checkpoints = []
    while True:
        results = union_all(
            [_apply_outlier_filter(pending), *reusable_results]
        ).withColumn("handed_on", previous_accepted_fix)
        results, mismatch_count = materialize_with_metric(
            results, count_if(~entry_matches)
        )
        release(*stale_checkpoints)
        stale_checkpoints = [results]
        if not mismatch_count:
            return results
        corrected_entries = results.filter(~entry_matches).select(
            *_SLICE_KEYS, col("handed_on").alias("entry")
        )
        pending = slices.select(*_SLICE_KEYS, "fixes").join(
            corrected_entries, _SLICE_KEYS
        )
        reusable_results = [results.filter(entry_matches)]


def speed_gated_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's distance per UTC day, excluding fixes that imply an implausible speed.

    Speed is measured from the last accepted fix.
    """
    timeline = _build_track_timeline(read_updates(spark, data_dir))
    null_fix = lit(None).cast(
        "struct<updated_at: timestamp_ntz, lat: double, long: double>"
    )
    results = [
        _apply_outlier_filter(
            _collect_sorted_fixes(timeline.ordinary).withColumn("entry", null_fix)
        )
    ]
    metric_cols = ("accepted", "rejected", "driven_meters")
    if timeline.sliced is not None:
        slice_results = _filter_outliers_in_parallel(_slice_hot_tracks(timeline))
        results.append(
            slice_results.groupBy(*_TRACK_KEYS).agg(
                *[F.sum(name).alias(name) for name in metric_cols]
            )
        )
    return union_all(result.select(*_TRACK_KEYS, *metric_cols) for result in results)
