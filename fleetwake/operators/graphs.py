"""Connected components and shortest paths on graphs whose nodes are grid cells.

These graphs have long paths, so propagating labels one edge per Spark job would take hundreds of jobs.
Instead, the grid is partitioned into square tiles, whose size bounds the nodes per task. Each task solves
its tile locally, and only work that crosses a tile boundary carries over to the next job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from fleetwake.functions.kernels import (
    find_local_components,
    compute_shortest_distances,
)
from fleetwake.operators.frames import union_all
from fleetwake.sources.scratch import materialize, materialize_with_metric, release

_AXIS_BITS = 20
_TILE_BITS = (8, 11, 14, 17, _AXIS_BITS)
# Makes coordinates positive. The alternating bits keep coordinate 0 away from tile boundaries at every tile size.
_AXIS_OFFSET = 0b1010_1010_1010_1010_1010


def encode_grid_node(*coordinates: Column) -> Column:
    """Pack up to three integer coordinates within +/-349,000 into one ``bigint``, preserving their sort order."""
    node = lit(0).cast("bigint")
    for coordinate in coordinates:
        node = shiftleft(node, _AXIS_BITS) + coordinate + _AXIS_OFFSET
    return node


def decode_grid_node(node_col: str, *names: str) -> list[Column]:
    """Unpack a node id from :func:`encode_grid_node` into coordinate columns with the given ``names``."""
    shifts = range(_AXIS_BITS * (len(names) - 1), -1, -_AXIS_BITS)
    return [
        (shiftright(node_col, shift) % 2**_AXIS_BITS - _AXIS_OFFSET)
        .cast("int")
        .alias(name)
        for name, shift in zip(names, shifts)
    ]


def _tile_id(node_col: str, tile_bits: int = _TILE_BITS[0]) -> Column:
    axis_mask = 2**_AXIS_BITS - 2**tile_bits
    return col(node_col).bitwiseAND(
        sum(axis_mask << (axis * _AXIS_BITS) for axis in range(3))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select(col("node").alias(column), col("component").alias("_label")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node id connected to the row's ``node`` by ``source``-``target`` edges.

    Each pass contracts the components within a tile to single nodes. The remaining edges are processed in
    tiles eight times as wide, until one tile covers the whole grid. This takes at most five passes.
    """
    labels_by_pass = []
    for tile_bits in _TILE_BITS:
        is_intra_tile = _tile_id("source", tile_bits) == _tile_id("target", tile_bits)
        edges, cross_tile_count = materialize_with_metric(
            edges, count_if(~is_intra_tile)
        )
        by_tile = edges.filter(is_intra_tile).groupBy(_tile_id("source", tile_bits))
        labels = materialize(
            by_tile.applyInArrow(find_local_components, "node bigint, component bigint")
        )
        labels_by_pass.append(labels)
        if not cross_tile_count:
            break
        edges = _relabel(
            _relabel(edges.filter(~is_intra_tile), "source", labels), "target", labels
        ).distinct()
    # Resolve labels in reverse pass order, so no join key matches more than one tile's rows, even in a giant component.
    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        labels = union_all([_relabel(earlier_labels, "component", labels), labels])
    return _relabel(df.withColumn("component", col("node")), "component", labels)


def shortest_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from any ``node`` in ``start_nodes`` to each reachable node.

    Edges are directed from ``source`` to ``target`` and have a positive integer ``weight``. The number of passes
    depends on how many tile boundaries a shortest path crosses, not on its number of edges.
    """
    edges = materialize(edges).withColumn("tile", _tile_id("source"))
    distances = materialize(
        start_nodes.selectExpr("node", "0L AS distance", "true AS is_new")
    )
    while True:
        frontier = distances.filter("is_new").withColumn("tile", _tile_id("node"))
        active_edges = edges.join(
            frontier.select("tile").distinct(), "tile", "left_semi"
        )
        by_tile = frontier.groupBy("tile").cogroup(active_edges.groupBy("tile"))
        reached = by_tile.applyInArrow(
            compute_shortest_distances, "node bigint, distance bigint, tile bigint"
        )
        is_outside_tile = _tile_id("node") != col("tile")
        candidates = union_all(
            [
                distances.withColumn("is_new", lit(False)),
                reached.withColumn("is_new", is_outside_tile),
            ]
        )
        best = candidates.groupBy("node").agg(
            F.min(struct("distance", "is_new")).alias("best")
        )
        previous, (distances, frontier_size) = distances, materialize_with_metric(
            best.select("node", "best.*"), count_if("is_new")
        )
        release(previous)
        if not frontier_size:
            return distances.select("node", "distance")
