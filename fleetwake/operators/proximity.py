"""Distance joins and nearest-neighbour search, implemented as equi-joins on nearby grid cells.

Input points must have ``lat``, ``long`` and an id that is unique per key. They are materialized once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from fleetwake.functions import space
from fleetwake.functions.space import AXES, CUBE, MARGIN_METERS
from fleetwake.operators.frames import union_all
from fleetwake.operators.skew import SALT_COLUMN, HotKeys, Lookup, salted_join
from fleetwake.session import hot_key_rows, get_shuffle_partitions
from fleetwake.sources.scratch import materialize

# Side length of a microcell: a cell small enough that every distance within it rounds to 0 metres.
_MICROCELL_METERS = 0.28


def _with_point(points: DataFrame, id_column: str) -> DataFrame:
    with_coords = points.withColumns(space.earth_centred_coordinates())
    return with_coords.withColumn("point", struct(col(id_column).alias("id"), *AXES))


def _materialize_points(points: DataFrame, id_column: str) -> DataFrame:
    return _with_point(materialize(points), id_column)


def _compute_pair_distances(pairs: DataFrame, *keys: str) -> DataFrame:
    meters = space.chord_to_arc(space.chord_distance("point", "other"))
    return pairs.select(
        *keys, "point.id", col("other.id").alias("other_id"), meters.alias("meters")
    )


def find_pairs_within_distance(
    points: DataFrame,
    keys: Sequence[str],
    id_column: str,
    meters: float,
    *secondary_keys: str,
) -> DataFrame:
    """Return point pairs with matching keys within ``meters``, as ``id``, the greater ``other_id`` and ``meters``.

    Each pair is emitted by the cell containing its midpoint, so a point is replicated only to cells within half the
    distance. ``secondary_keys`` must also match but are not partition keys. All matches of a pair in one cell thus
    come from one task, so a per-pair aggregation can combine them map-side. Dense cells are split into buckets
    (``lane``) by id hash, with one ``tile`` per bucket pair, which bounds the points with matching keys in any task.
    """
    spark = points.sparkSession
    cell_size = 8 * meters
    cell_keys = [*keys, *CUBE]
    replicated = space.explode_to_nearby_cubes(
        _materialize_points(points, id_column), meters / 2 + MARGIN_METERS, cell_size
    )
    replicated = replicated.select(
        *cell_keys, *secondary_keys, id_column, "lat", "long"
    )
    # Detect dense cells by a hash of the cell keys. A collision can only give a cell more buckets than it needs.
    hashed = replicated.withColumn("place_hash", F.hash(*cell_keys))
    bucket_size = math.isqrt(hot_key_rows(spark))
    dense_cells = (
        hashed.groupBy("place_hash", *secondary_keys)
        .count()
        .filter(col("count") > bucket_size)
    )
    bucket_counts = dense_cells.groupBy("place_hash").agg(
        ceil(F.max("count") / bucket_size).alias("width")
    )
    with_bucket_counts = (
        Lookup.of(bucket_counts, ["place_hash"])
        .join(hashed, "left")
        .fillna({"width": 1})
    )
    bucket = pmod(F.hash(id_column), col("width"))
    tile = least(bucket, "other_lane") * col("width") + greatest(bucket, "other_lane")
    tiled = with_bucket_counts.selectExpr(
        "*", "explode(sequence(0, width - 1)) AS other_lane"
    )
    tiled = tiled.select("width", tile.alias("tile"), *replicated.columns)
    # Compute columns derived from id, latitude and longitude after repartitioning to reduce the shuffle size.
    partitioned = _with_point(
        tiled.repartition(get_shuffle_partitions(spark), *cell_keys, "tile"), id_column
    )
    tile_points = (
        partitioned.withColumn("lane", bucket)
        .groupBy(*cell_keys, "width", "tile", *secondary_keys)
        .agg(
            expr("collect_list(point) FILTER (WHERE tile DIV width = lane) AS points"),
            expr("collect_list(point) FILTER (WHERE tile % width = lane) AS others"),
        )
    )
    tile_points = tile_points.withColumn(
        "has_both_orders", expr("tile DIV width = tile % width")
    )
    pairs = tile_points.withColumn("point", explode("points")).withColumn(
        "other", explode("others")
    )
    is_unique_pair = expr(
        "if(has_both_orders, point.id < other.id, point.id != other.id)"
    )
    in_range = space.chord_distance("point", "other") <= space.arc_to_chord(meters)
    matches = _compute_pair_distances(
        pairs.filter(
            in_range
            & is_unique_pair
            & space.cube_contains_midpoint("point", "other", cell_size)
        ),
        *keys,
        *secondary_keys,
    )
    return matches.withColumns(
        {"id": least("id", "other_id"), "other_id": greatest("id", "other_id")}
    )


def _with_search_radius(
    points: DataFrame, keys: Sequence[str], k: int, meters: float
) -> DataFrame:
    """Add ``reach``: a search radius guaranteed to contain a point's ``k`` nearest neighbours within ``meters``.

    Any ``k`` other points give an upper bound. Adjacent points on a Z-order curve give a tight one.
    """
    with_region = points.selectExpr("*", "floor(lat) * 1000 + floor(long) AS region")
    salted = HotKeys.find(with_region, *keys, "region").deal_out(with_region)
    # Parsing binary digits as base 4 moves them to every second bit, ready for interleaving.
    lat_bits, long_bits = (
        f"bigint(conv(bin(floor(pmod({axis}, 1) * {2**20})), 4, 10))"
        for axis in ("lat", "long")
    )
    z_order_window = Window.partitionBy(*keys, "region", SALT_COLUMN).orderBy(
        expr(f"2 * {lat_bits} + {long_bits}")
    )
    offsets = [offset for offset in range(-k, k + 1) if offset]
    neighbour_cols = {
        f"beside{index}": lag(struct(*AXES), offset).over(z_order_window)
        for index, offset in enumerate(offsets)
    }
    distances = sort_array(
        array_compact(
            array(*[space.chord_distance("point", name) for name in neighbour_cols])
        )
    )
    # Distances are ranked in whole metres, so any point with the same rounded distance can still win the id tie-break.
    kth_distance = floor(space.chord_to_arc(get(distances, k - 1)) + 0.5)
    radius = least(kth_distance + 0.5, lit(meters)) + MARGIN_METERS
    return salted.withColumns(neighbour_cols).select(
        *points.columns, radius.alias("reach")
    )


def _join_within_radius(
    query_points: DataFrame, candidates: DataFrame, keys: Sequence[str], meters: float
) -> DataFrame:
    """Join each ``point`` to every ``other`` within its ``reach``, using a cell size suited to that radius."""
    cell_sizes = [
        2.0 * meters / 4**level
        for level in range(max(1, math.ceil(math.log(meters, 4))))
    ]
    indexed = candidates.withColumn("side", explode(lit(cell_sizes)))
    indexed = indexed.select(
        *keys, "side", *space.cube_index("side"), col("point").alias("other")
    )
    probe_cell_size = coalesce(
        *[
            expr(f"if(2 * reach <= {size}D, {size}D, NULL)")
            for size in cell_sizes[::-1]
        ],
        lit(cell_sizes[0]),
    )
    probes = space.explode_to_nearby_cubes(
        query_points.withColumn("side", probe_cell_size), "reach", "side"
    )
    in_range = space.chord_distance("point", "other") <= least(
        "reach", lit(space.arc_to_chord(meters))
    )
    hot_keys = HotKeys.for_pairing(indexed, *keys, "side", *CUBE)
    return salted_join(
        indexed,
        probes.select(*hot_keys.columns, "point", "reach"),
        hot_keys,
        where=in_range,
    )


def _join_dense_cells(
    microcell_points: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    dense_cells: Lookup,
) -> DataFrame:
    """Join each ``point`` in a dense microcell to every nearby ``other`` whose id is at most the cell's ``bound``."""
    nearby_cells = dense_cells.table.withColumn("speck", struct(*CUBE))
    for name in CUBE:
        nearby_cells = nearby_cells.withColumn(
            name, explode(sequence(col(name) - 2, col(name) + 2))
        )
    indexed = candidates.select(
        *keys, *space.cube_index(_MICROCELL_METERS), col("point").alias("other")
    )
    nearby_candidates = Lookup.of(nearby_cells, dense_cells.keys).join(
        indexed, where=expr("other.id <= bound")
    )
    dense_points = dense_cells.join(
        microcell_points.select(*dense_cells.keys, "point"), "left_semi"
    )
    # The join has a high fan-out, so partitions must not be coalesced by byte size.
    partitioned = dense_points.repartition(
        get_shuffle_partitions(microcell_points.sparkSession), *dense_cells.keys
    )
    hot_keys = HotKeys.for_pairing(dense_points, *dense_cells.keys)
    in_range = space.chord_distance("point", "other") < 0.5
    return salted_join(
        partitioned,
        nearby_candidates.select(*keys, "speck.*", "other"),
        hot_keys,
        where=in_range,
    )


def nearest_neighbours(
    points: DataFrame, keys: Sequence[str], id_column: str, k: int, meters: float
) -> DataFrame:
    """Return each ``id`` with the ``other_id`` of its ``k`` nearest neighbours with matching keys within ``meters``.

    ``place`` ranks neighbours by rounded ``meters``, then by id. Each point has its own search radius, so dense
    areas cost no more per point than sparse ones. A point with ``k`` others in its microcell already has enough
    neighbours at 0 metres, so only ids affect the ranking and candidates with greater ids than theirs are pruned.
    """
    points = _materialize_points(points, id_column)

    def row_number_by_id(*location_cols: str) -> Column:
        return row_number().over(
            Window.partitionBy(*keys, *location_cols).orderBy(id_column)
        )

    # Among points with identical coordinates, only those with the smallest ids can be selected as neighbours.
    candidates = points.withColumn("nth", row_number_by_id("lat", "long")).filter(
        col("nth") <= k + 1
    )
    microcell_points = points.select("*", *space.cube_index(_MICROCELL_METERS))
    id_bounds = microcell_points.withColumn("nth", row_number_by_id(*CUBE)).filter(
        (col("nth") == k + 1) & lit(meters >= 0.5)
    )
    dense_cells = Lookup.of(
        id_bounds.select(*keys, *CUBE, col(id_column).alias("bound")), [*keys, *CUBE]
    )
    query_points = _with_search_radius(microcell_points, keys, k, meters)
    pairs = []
    if dense_cells.size:
        query_points = dense_cells.join(query_points, "left_anti")
        pairs.append(_join_dense_cells(microcell_points, candidates, keys, dense_cells))
    pairs.append(
        _join_within_radius(query_points.drop(*CUBE), candidates, keys, meters)
    )
    rank_window = Window.partitionBy(*keys, "id").orderBy(
        floor(col("meters") + 0.5), "other_id"
    )
    distances = _compute_pair_distances(
        union_all(pairs).filter("point.id != other.id"), *keys
    )
    return distances.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )
