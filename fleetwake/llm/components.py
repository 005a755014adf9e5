"""Connected components of an arbitrary graph, computed by iterative contraction in bounded-size partitions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from fleetwake.functions.kernels import find_local_components
from fleetwake.llm.steps import settle, materialize_and_count
from fleetwake.sources.scratch import release


def _find_local_roots(edges: pa.Table) -> pa.Table:
    non_roots = find_local_components(edges)
    roots = np.unique(non_roots["component"].to_numpy())
    return pa.concat_tables([non_roots, pa.table({"node": roots, "component": roots})])


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``edges`` has ``source`` and ``target`` columns; self-loops are ignored. Edges are hash-partitioned, so a
    high-degree node does not become a hot key. Each task contracts its local components to one root each, and roots
    that share a node form the next, smaller graph. The number of iterations is logarithmic in the graph size,
    provided that node ids are not ordered along the paths.
    """
    root_mappings = []
    edges, num_edges = materialize_and_count(
        edges.select("source", "target").filter("source != target").distinct()
    )
    while num_edges > edges_per_task:
        bucket = pmod(
            xxhash64("source", "target"), lit(math.ceil(num_edges / edges_per_task))
        )
        roots = settle(
            edges.groupBy(bucket).applyInArrow(
                _find_local_roots, "node bigint, component bigint"
            )
        )
        root_mappings.append(
            settle(roots.groupBy("node").agg(F.min("component").alias("root")))
        )
        root_pairs = roots.join(root_mappings[-1], "node").filter("component != root")
        previous, (edges, num_edges) = edges, materialize_and_count(
            root_pairs.selectExpr("component source", "root target").distinct()
        )
        release(previous, roots)
    labels = settle(
        edges.groupBy(lit(True)).applyInArrow(
            _find_local_roots, "node bigint, component bigint"
        )
    )
    for mapping in reversed(root_mappings):
        resolved = mapping.join(
            labels.withColumnRenamed("node", "root"), "root", "left"
        )
        previous = labels
        labels = settle(
            resolved.selectExpr("node", "coalesce(component, root) AS component")
        )
        release(previous, mapping)
    return labels
