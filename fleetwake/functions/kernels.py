"""Python kernels that run inside Spark tasks, each on a batch or group of bounded size.

The module is pickled by value, so executors do not need the package installed.
"""

import json
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from fleetwake.functions.geo import EARTH_RADIUS_METERS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()


def list_members(texts: pd.Series) -> pd.Series:
    """List the path (``keys``) and ``json_type`` of every member of each JSON document, including nested objects."""

    def extract_members(text: str) -> list[dict]:
        members = []
        stack = [([], json.loads(text, parse_int=float))]
        while stack:
            keys, value = stack.pop()
            if keys:
                members.append({"keys": keys, "json_type": _JSON_TYPES[type(value)]})
            if isinstance(value, dict):
                stack += [
                    ([*keys, _sanitize_utf8(key)], child)
                    for key, child in value.items()
                ]
        return members

    return texts.map(extract_members)


def list_values(texts: pd.Series) -> pd.Series:
    """Flatten each JSON object to the dotted ``path`` and ``text`` of every non-null, non-object value."""

    def extract_values(text: str | None) -> list[dict]:
        text_by_path = {}
        stack = list((json.loads(text or "null") or {}).items())
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif value is not None:
                text_by_path[_sanitize_utf8(path)] = (
                    _sanitize_utf8(value)
                    if isinstance(value, str)
                    else json.dumps(value, separators=",:")
                )
        return [{"path": path, "text": text} for path, text in text_by_path.items()]

    return texts.map(extract_values)


def list_scalars(texts: pd.Series) -> pd.Series:
    """Flatten each JSON object keyed by JSON Pointer to its strings, numbers and booleans, with their full pointers."""

    def extract_scalars(text: str) -> list[dict]:
        scalars = []
        stack = list(json.loads(text, parse_int=float).items())
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict | list):
                children = (
                    value.items() if isinstance(value, dict) else enumerate(value)
                )
                stack += [
                    (f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", child)
                    for key, child in children
                ]
            elif isinstance(value, float):
                scalars.append(
                    {
                        "path": _sanitize_utf8(path),
                        "json_type": "number",
                        "number_value": value,
                    }
                )
            elif value is not None:
                text_value = (
                    _sanitize_utf8(value)
                    if isinstance(value, str)
                    else json.dumps(value)
                )
                scalars.append(
                    {
                        "path": _sanitize_utf8(path),
                        "json_type": _JSON_TYPES[type(value)],
                        "text_value": text_value,
                    }
                )
        return scalars

    return texts.map(extract_scalars)


def find_local_components(edges: pa.Table) -> pa.Table:
    """Label each node in one tile with the smallest node of its connected component, omitting those root nodes."""
    nodes, endpoints = np.unique(
        [edges["source"].to_numpy(), edges["target"].to_numpy()], return_inverse=True
    )
    source, target = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while not np.array_equal(root[source], root[target]):
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.table({"node": nodes[is_non_root], "component": nodes[root][is_non_root]})


def compute_shortest_distances(
    tile: tuple[pa.Scalar], starts: pa.Table, edges: pa.Table
) -> pa.Table:
    """Compute the shortest ``distance`` to each reachable node in one tile, given initial distances in ``starts``."""
    node_arrays = [
        starts["node"].to_numpy(),
        edges["source"].to_numpy(),
        edges["target"].to_numpy(),
    ]
    nodes = np.unique(np.concatenate(node_arrays))
    start, source, target = (
        np.searchsorted(nodes, node_ids) for node_ids in node_arrays
    )
    weight = edges["weight"].to_numpy()
    distance = np.full(len(nodes), np.inf)
    distance[start] = starts["distance"].to_numpy()
    while (is_shorter := distance[source] + weight < distance[target]).any():
        np.minimum.at(
            distance,
            target[is_shorter],
            distance[source[is_shorter]] + weight[is_shorter],
        )
    is_reachable = np.isfinite(distance)
    result = pa.table(
        {
            "node": nodes[is_reachable],
            "distance": distance[is_reachable].astype(np.int64),
        }
    )
    return result.append_column("tile", pa.repeat(tile[0], result.num_rows))


def douglas_peucker_mask(lines: pa.Array) -> pa.Array:
    """Return a mask of the ``x``, ``y`` points that Douglas-Peucker keeps in each polyline at a tolerance of 1.

    Vectorized over the batch, with one recursion level per pass. Distance ties go to the point closest to
    the middle of its segment, which limits the number of passes on repetitive tracks.
    """
    x, y = (axis.to_numpy() for axis in lines.flatten().flatten())
    offsets = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    keep = np.zeros(len(x), dtype=bool)
    keep[offsets[:-1]] = keep[offsets[1:] - 1] = True
    candidates = np.flatnonzero(~keep)
    while candidates.size:
        # Candidate points form contiguous runs, each bounded by two kept points.
        run_starts = np.flatnonzero(np.diff(candidates, prepend=-1) > 1)
        run_lengths = np.diff(run_starts, append=candidates.size)
        run_ids = np.repeat(np.arange(run_starts.size), run_lengths)
        start, end = (candidates[run_starts] - 1)[run_ids], (
            candidates[run_starts] + run_lengths
        )[run_ids]
        dx, dy, point_dx, point_dy = (
            axis[indices] - axis[start]
            for indices in (end, candidates)
            for axis in (x, y)
        )
        length_sq = dx * dx + dy * dy
        projection = np.divide(
            point_dx * dx + point_dy * dy,
            length_sq,
            out=np.zeros_like(length_sq),
            where=length_sq > 0,
        )
        residual_x = point_dx - projection.clip(0, 1) * dx
        residual_y = point_dy - projection.clip(0, 1) * dy
        distance_sq = residual_x * residual_x + residual_y * residual_y
        max_distance_sq = np.maximum.reduceat(distance_sq, run_starts)[run_ids]
        farthest = np.flatnonzero(
            (max_distance_sq > 1) & (distance_sq == max_distance_sq)
        )
        farthest = farthest[
            np.argsort(np.abs(2 * candidates - start - end)[farthest], kind="stable")
        ]
        keep[
            candidates[farthest[np.unique(run_ids[farthest], return_index=True)[1]]]
        ] = True
        candidates = candidates[(max_distance_sq > 1) & ~keep[candidates]]
    return pa.ListArray.from_arrays(offsets, keep)


def _augment_matching(adjacency: list[int], end_by_start: list[int]) -> None:
    """Extend a bipartite matching in place to a maximum matching, using augmenting paths.

    ``adjacency`` holds a bitmask of compatible starts per end; ``end_by_start`` holds each start's matched end, or -1.
    """
    unmatched = sum(1 << start for start, end in enumerate(end_by_start) if end < 0)
    augmented = True
    while augmented:
        unvisited = (1 << len(end_by_start)) - 1
        augmented = False
        for root in sorted(set(range(len(adjacency))).difference(end_by_start)):
            path = []
            while (
                neighbors := adjacency[end_by_start[path[-1]] if path else root]
                & unvisited
            ) or path:
                if not neighbors:
                    path.pop()
                    continue
                candidates = neighbors & unmatched or neighbors
                unvisited ^= candidates & -candidates
                path.append((candidates & -candidates).bit_length() - 1)
                if end_by_start[path[-1]] < 0:
                    for start, end in zip(
                        path, [root, *(end_by_start[start] for start in path)]
                    ):
                        end_by_start[start] = end
                    unmatched = unmatched ^ 1 << path[-1]
                    augmented = True
                    break


def find_maximum_matching(table: pa.Table, meters: float, mps: float) -> pa.Table:
    """Find a maximum bipartite matching of one area's ``end`` and ``start`` points. Rows with both seed the matching.

    A start is compatible with an end if it is at most ``meters`` away and reachable in time at a speed of ``mps``.
    """
    records = table.to_pylist()
    ends = sorted(
        (row["end"] for row in records if row["end"]),
        key=lambda point: -point["second"],
    )
    start_rows = sorted(
        (row for row in records if row["start"]), key=lambda row: row["start"]["second"]
    )
    second, lat, long = (
        np.array([row["start"][name] for row in start_rows])
        for name in ("second", "lat", "long")
    )
    adjacency, cos_lat = [], np.cos(np.radians(lat))
    for end in ends:
        sin_half_dlat = np.sin(np.radians(lat - end["lat"]) / 2)
        sin_half_dlong = np.sin(np.radians(long - end["long"]) / 2)
        haversine = (
            sin_half_dlat**2
            + np.cos(np.radians(end["lat"])) * cos_lat * sin_half_dlong**2
        )
        distance = 2 * EARTH_RADIUS_METERS * np.arcsin(np.sqrt(haversine.clip(0, 1)))
        is_compatible = (distance <= meters) & (
            second >= end["second"] + distance / mps
        )
        adjacency.append(
            int.from_bytes(
                np.packbits(is_compatible, bitorder="little").tobytes(), "little"
            )
        )
    index_by_journey = {end["journey"]: i for i, end in enumerate(ends)}
    end_by_start = [
        index_by_journey[row["end"]["journey"]] if row["end"] else -1
        for row in start_rows
    ]
    _augment_matching(adjacency, end_by_start)
    updated_start_rows = [
        row | {"end": ends[end] if end >= 0 else None}
        for row, end in zip(start_rows, end_by_start)
    ]
    unmatched_end_rows = [
        records[0] | {"end": ends[end], "start": None}
        for end in set(index_by_journey.values()).difference(end_by_start)
    ]
    return pa.Table.from_pylist(updated_start_rows + unmatched_end_rows, table.schema)
