"""Spatial fleet analytics: coverage, frequent stops, service areas, depot travel times and standby points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    unix_date,
    when,
)

from fleetwake.analytics.movement import (
    SILENCE_SECONDS,
    fix_timeline,
    extract_fixes,
    stop_timeline,
)
from fleetwake.functions.geo import map_cell
from fleetwake.functions.times import day_of, seconds_between
from fleetwake.operators.clusters import with_cluster
from fleetwake.operators.frames import create_local_df, sum_or_zero
from fleetwake.operators.graphs import (
    decode_grid_node,
    encode_grid_node,
    shortest_distances,
    with_component,
)
from fleetwake.operators.skew import HotKeys, salted_join
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_updates

ZOOM_LEVELS = [10, 100, 1000]
AREA_CELLS_PER_DEGREE = 200
# Minimum number of observations to count as frequent: fixes per cell, stops per cluster or transitions per edge.
MIN_SIGHTINGS = 3
MIN_REGION_FIXES = 100

_ZOOM_CELL_KEYS = ["cells_per_degree", "cell_row", "cell_col"]
_REGION_KEYS = ["region_lat", "region_long"]

# Maps a standby point's (region_lat, region_long, point_no) to its (lat, long, fix count).
_Centroids = dict[tuple[int, int, int], tuple[float, float, int]]


def _aggregate_sightings(positions: DataFrame) -> DataFrame:
    """Count ``fixes`` per zoom level and cell in two grouping sets: by vehicle and by 64-day ``block``.

    ``days`` is a bitmask of the block's active days, so a cell visited daily does not need one row per day.
    """
    return (
        positions.withColumn("day", unix_date(day_of("updated_at")))
        .selectExpr(
            "*",
            "shiftright(day, 6) AS block",
            "shiftleft(1L, pmod(day, 64)) AS day_bit",
        )
        .withColumn("cells_per_degree", explode(lit(ZOOM_LEVELS)))
        .select("*", *map_cell("cells_per_degree"))
        .groupingSets(
            [(*_ZOOM_CELL_KEYS, "vehicle_id"), (*_ZOOM_CELL_KEYS, "block")],
            *_ZOOM_CELL_KEYS,
            "vehicle_id",
            "block",
        )
        .agg(count("*").alias("fixes"), bit_or("day_bit").alias("days"))
    )


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes, vehicles and active days per grid cell at three zoom levels."""
    cell_stats = _aggregate_sightings(
        fix_timeline(read_updates(spark, data_dir)).rows()
    )
    is_block_row = F.col("block").isNotNull()
    return cell_stats.groupBy(*_ZOOM_CELL_KEYS).agg(
        F.sum(when(is_block_row, F.col("fixes"))).alias("fixes"),
        count("vehicle_id").alias("vehicles"),
        sum_or_zero(when(is_block_row, bit_count("days"))).alias("active_days"),
    )


def frequent_stop_places(
    spark: SparkSession, data_dir: str, link_meters: float = 75.0
) -> DataFrame:
    """Find frequent stop locations, such as depots and pick-up points.

    Each location is a single-linkage cluster of at least three stops, identified by its earliest stop.
    """
    stops = (
        stop_timeline(read_updates(spark, data_dir))
        .rows()
        .select("arrived_at", "vehicle_id", "lat", "long")
    )
    stop_struct = expr(
        "struct(arrived_at AS first_arrival, vehicle_id AS first_vehicle_id, lat, long)"
    )
    by_cluster_and_vehicle = with_cluster(stops, link_meters).groupBy(
        "cluster", "vehicle_id"
    )
    clusters = (
        by_cluster_and_vehicle.agg(
            F.min(stop_struct).alias("first"), count("*").alias("stops")
        )
        .groupBy("cluster")
        .agg(
            F.min("first").alias("first"),
            F.sum("stops").alias("stops"),
            count("*").alias("vehicles"),
        )
    )
    return clusters.filter(F.col("stops") >= MIN_SIGHTINGS).select(
        "first.*", "stops", "vehicles"
    )


def connected_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each frequently visited grid cell with its service area (connected component) and the area's size."""
    by_cell = extract_fixes(read_updates(spark, data_dir)).groupBy(
        *map_cell(AREA_CELLS_PER_DEGREE)
    )
    row, col = F.col("cell_row"), F.col("cell_col")
    frequent_cells = materialize(
        by_cell.agg(count("*").alias("fixes"))
        .filter(F.col("fixes") >= MIN_SIGHTINGS)
        .withColumn("node", encode_grid_node(row, col))
    )
    forward_neighbours = array(
        *[
            encode_grid_node(row + d_row, col + d_col)
            for d_row, d_col in ((0, 1), (1, -1), (1, 0), (1, 1))
        ]
    )
    candidate_edges = frequent_cells.select(
        F.col("node").alias("source"), explode(forward_neighbours).alias("target")
    )
    labelled_cells = with_component(
        frequent_cells,
        candidate_edges.join(
            frequent_cells.select(F.col("node").alias("target")), "target"
        ),
    )
    component_sizes = labelled_cells.groupBy("component").agg(
        count("*").alias("area_cells")
    )
    return salted_join(
        labelled_cells, component_sizes, HotKeys.find(labelled_cells, "component")
    ).select(
        "cell_row",
        "cell_col",
        "fixes",
        *decode_grid_node("component", "area_row", "area_col"),
        "area_cells",
    )


def _count_cell_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions by ``source`` cell, ``target`` cell and duration in whole ``seconds``.

    ``day_starts`` counts the fixes in the target cell visits that were a vehicle's first of the day.
    ``seconds`` is null for a vehicle's first visit and for transitions longer than ``SILENCE_SECONDS``.
    """
    node = encode_grid_node(*map_cell(AREA_CELLS_PER_DEGREE))
    cell_timeline = fix_timeline(updates).transform(
        lambda df: df.withColumn("target", node).drop("lat", "long")
    )
    is_first_of_day = ~day_of("previous.updated_at").eqNullSafe(day_of("updated_at"))
    aggregations = {
        "entered_at": (F.min, "updated_at"),
        "target": (F.min, "target"),
        "day_starts": (F.sum, is_first_of_day.cast("int")),
    }
    visits = cell_timeline.runs(
        F.col("target") == F.col("previous.target"), aggregations
    ).with_neighbours()
    seconds = ceil(seconds_between("previous.entered_at", "entered_at"))
    by_transition = visits.groupBy(
        F.col("previous.target").alias("source"),
        "target",
        when(seconds <= SILENCE_SECONDS, seconds).alias("seconds"),
    )
    return by_transition.agg(
        count("*").alias("moves"), F.sum("day_starts").alias("day_starts")
    )


def travel_time_from_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from any depot to each grid cell, using observed cell transitions.

    A depot is a cell where vehicles frequently start their day. An edge connects two cells if vehicles frequently
    moved directly from one to the other, and its weight is the median duration of those transitions.
    """
    transitions = materialize(_count_cell_transitions(read_updates(spark, data_dir)))
    day_starts = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("day_starts").alias("day_starts")
    )
    depots = day_starts.filter(F.col("day_starts") >= MIN_SIGHTINGS)

    # An edge has one row per duration in whole seconds, so each window partition has at most 600 rows.
    edge_window = Window.partitionBy("source", "target")
    transition_counts = {
        "all": F.sum("moves").over(edge_window),
        "so_far": F.sum("moves").over(edge_window.orderBy("seconds")),
    }
    edges = (
        transitions.dropna(subset="seconds")
        .withColumns(transition_counts)
        .filter((F.col("all") >= MIN_SIGHTINGS) & (2 * F.col("so_far") >= F.col("all")))
        .groupBy("source", "target")
        .agg(F.min("seconds").alias("weight"))
    )
    travel_times = shortest_distances(depots, edges)
    return travel_times.select(
        *decode_grid_node("node", "cell_row", "cell_col"),
        F.col("distance").alias("seconds"),
    )


def _init_centroids(positions: DataFrame, num_centroids: int) -> DataFrame:
    """Seed each region that has enough fixes with its densest cells' mean positions, ranked by ``point_no``."""
    # A region has 100 by 100 cells, which bounds the size of each window partition.
    region_window = Window.partitionBy(*_REGION_KEYS)
    point_no = row_number().over(
        region_window.orderBy(desc("fixes"), "cell_row", "cell_col")
    )
    cell_means = _compute_mean_positions(positions, *map_cell(100))
    ranked = cell_means.withColumns(
        {"point_no": point_no, "region_fixes": F.sum("fixes").over(region_window)}
    )
    return ranked.filter(
        (F.col("point_no") <= num_centroids)
        & (F.col("region_fixes") >= MIN_REGION_FIXES)
    )


def _compute_mean_positions(positions: DataFrame, *group_cols: Column) -> DataFrame:
    aggregations = [
        avg("lat").alias("lat"),
        avg("long").alias("long"),
        count("*").alias("fixes"),
    ]
    return positions.groupBy(*_REGION_KEYS, *group_cols).agg(*aggregations)


def _update_centroids(
    positions: DataFrame, centroids: _Centroids, num_centroids: int
) -> DataFrame:
    """Run one k-means iteration and return the mean position of each non-empty cluster."""
    centroid_ids = range(1, num_centroids + 1)
    coordinates = {key: (lat, long) for key, (lat, long, _) in centroids.items()}
    region_rows = [
        (
            lat,
            long,
            math.cos(math.radians(lat + 0.5)),
            *(coordinates.get((lat, long, i)) for i in centroid_ids),
        )
        for lat, long, point_no in centroids
        if point_no == 1
    ]
    centroid_fields = ", ".join(
        f"point{i} struct<lat: double, long: double>" for i in centroid_ids
    )
    centroid_lookup = create_local_df(
        positions.sparkSession,
        region_rows,
        f"region_lat int, region_long int, width double, {centroid_fields}",
    )
    squared_distances = {
        f"gap{i}": expr(
            f"pow(lat - point{i}.lat, 2) + pow((long - point{i}.long) * width, 2)"
        )
        for i in centroid_ids
    }
    nearest_centroid = array_position(
        array(*squared_distances), array_min(array(*squared_distances))
    ).alias("point_no")
    return _compute_mean_positions(
        positions.join(broadcast(centroid_lookup), _REGION_KEYS).withColumns(
            squared_distances
        ),
        nearest_centroid,
    )


def standby_points(
    spark: SparkSession, data_dir: str, points: int = 4, iterations: int = 10
) -> DataFrame:
    """Find standby points near vehicle activity by running k-means on the fixes in each one-degree region.

    Only the centroids are collected and broadcast between iterations; there are at most 181 by 361 regions.
    """
    positions = materialize(
        extract_fixes(read_updates(spark, data_dir)).select("lat", "long")
    )
    positions_with_region = positions.selectExpr(
        "int(floor(lat)) AS region_lat", "int(floor(long)) AS region_long", "*"
    )

    def collect_centroids(df: DataFrame) -> _Centroids:
        return {
            row[:3]: row[3:]
            for row in df.select(
                *_REGION_KEYS, "point_no", "lat", "long", "fixes"
            ).collect()
        }

    centroids = collect_centroids(_init_centroids(positions_with_region, points))
    for _ in range(iterations):
        empty_cluster_defaults = {
            key: (lat, long, 0) for key, (lat, long, _) in centroids.items()
        }
        centroids = empty_cluster_defaults | collect_centroids(
            _update_centroids(positions_with_region, centroids, points)
        )
    schema = "region_lat int, region_long int, point_no int, lat double, long double, fixes bigint"
    return create_local_df(
        spark, [key + centroid for key, centroid in centroids.items()], schema
    )
