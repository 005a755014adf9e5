"""Single-linkage spatial clustering that avoids all-pairs comparisons in dense areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, sqrt, struct

from fleetwake.functions import space
from fleetwake.functions.space import AXES, CUBE, MARGIN_METERS
from fleetwake.operators.frames import union_all
from fleetwake.operators.graphs import encode_grid_node, with_component
from fleetwake.operators.skew import HotKeys, salted_join
from fleetwake.sources.scratch import materialize, materialize_with_metric

# A smaller linkage distance would need more cells per axis than a grid node id can encode.
MIN_STEP_METERS = 35

_MAX_DIRECT_COMPARISONS = 4096
_CELL_SUBDIVISIONS = 4


def _cell_key(cell_size: float) -> Column:
    return struct(space.cube_index(cell_size))


def _compute_bounding_boxes(sites: DataFrame, cell_size: float) -> DataFrame:
    """Return the site count, bounding box and a representative site for each grid cell."""
    min_corner, max_corner = (
        struct(*[agg_fn(axis).alias(axis) for axis in AXES])
        for agg_fn in (F.min, F.max)
    )
    by_cell = sites.groupBy(
        "node",
        _cell_key(cell_size).alias("cube"),
        _cell_key(_CELL_SUBDIVISIONS * cell_size).alias("parent"),
    )
    return by_cell.agg(
        count("*").alias("sites"),
        min_corner.alias("low"),
        max_corner.alias("high"),
        F.min("site").alias("site"),
    )


def _find_neighbouring_boxes(sites: DataFrame, cell_size: float) -> DataFrame:
    """Return candidate box pairs (``a``, ``b``) at most a few cells apart; a link can span up to two cells."""
    boxes = (
        _compute_bounding_boxes(sites, cell_size)
        .select(struct("*"), "cube.*")
        .toDF("box", *AXES)
    )
    indexed = boxes.select(*space.cube_index(8), col("box").alias("a"))
    probes = space.explode_to_nearby_cubes(boxes, 2, 8).select(
        *CUBE, col("box").alias("b")
    )
    return indexed.join(probes, list(CUBE)).filter("a.node < b.node").select("a", "b")


def _expand_box_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Replace both boxes of each pair with their rows in ``children``, joined on ``parent``."""
    for box_col in ("a", "b"):
        joined = pairs.join(
            children.select(struct("*").alias("content")),
            expr(f"{box_col}.cube = content.parent"),
        )
        pairs = joined.withColumn(box_col, col("content")).select("a", "b")
    return pairs


def _build_cell_edges(
    sites: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Return an edge for each pair of cells that have sites within ``max_chord`` of each other.

    Most cell pairs are resolved by their bounding boxes or representative sites. Of the rest, sparse
    pairs are compared site by site, and dense pairs are subdivided and checked in the next iteration.
    """
    axis_gaps = [
        f"greatest(0, a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis})"
        for axis in AXES
    ]
    boxes_in_range = (
        sqrt(expr(" + ".join(f"pow({gap}, 2)" for gap in axis_gaps))) <= max_chord
    )
    sites_in_range = space.chord_distance("a.site", "b.site") <= max_chord
    is_dense = expr(f"a.sites > {_MAX_DIRECT_COMPARISONS} / b.sites")
    edge_cols = [col("a.node").alias("source"), col("b.node").alias("target")]
    pairs = _find_neighbouring_boxes(sites, cell_size)
    edges = []
    while True:
        pairs, dense_count = materialize_with_metric(
            pairs.filter(boxes_in_range), count_if(~sites_in_range & is_dense)
        )
        linked = pairs.filter(sites_in_range).select(*edge_cols)
        unresolved = pairs.filter(~sites_in_range).select(*edge_cols, "a", "b")
        cell_sites = sites.select("node", _cell_key(cell_size).alias("parent"), "site")
        edges += [
            linked,
            _expand_box_pairs(unresolved.filter(~is_dense), cell_sites)
            .filter(sites_in_range)
            .select(*edge_cols),
        ]
        if not dense_count:
            return union_all(edges).distinct()
        cell_size /= _CELL_SUBDIVISIONS
        unlinked = unresolved.filter(is_dense).join(
            linked.distinct(), ["source", "target"], "left_anti"
        )
        pairs = _expand_box_pairs(unlinked, _compute_bounding_boxes(sites, cell_size))


def with_cluster(points: DataFrame, meters: float) -> DataFrame:
    """Add a ``cluster`` id shared by points connected through links of at most ``meters`` each.

    A cell's diagonal fits within the linkage distance, so its points share a cluster without being compared.
    The graph therefore has one node per cell, regardless of how many points the cell contains.
    """
    if meters < MIN_STEP_METERS:
        raise ValueError(f"steps must be at least {MIN_STEP_METERS} metres long")
    max_chord = space.arc_to_chord(meters)
    cell_size = max_chord / math.sqrt(3) - MARGIN_METERS
    with_coords = points.withColumns(space.earth_centred_coordinates())
    indexed = materialize(
        with_coords.withColumn("node", encode_grid_node(*space.cube_index(cell_size)))
    )
    sites = indexed.select("node", *AXES).distinct().withColumn("site", struct(*AXES))
    clusters = with_component(
        indexed.select("node").distinct(),
        _build_cell_edges(sites, cell_size, max_chord),
    )
    labelled = salted_join(indexed, clusters, HotKeys.find(indexed, "node"))
    return labelled.select(*points.columns, col("component").alias("cluster"))
