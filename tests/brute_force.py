"""Brute-force reference implementations of the library's distributed geometry algorithms."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Sequence

Point = tuple[float, float]


def haversine(point_a: Point, point_b: Point) -> float:
    lat_a, long_a, lat_b, long_b = map(math.radians, (*point_a, *point_b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlong = math.sin((long_b - long_a) / 2)
    hav_angle = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlong**2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, hav_angle)))


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def distance_to_segment(point: Point, start: Point, end: Point) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    dot_product = (point[0] - start[0]) * dx + (point[1] - start[1]) * dy
    fraction = min(1.0, max(0.0, dot_product / (dx**2 + dy**2))) if dx or dy else 0.0
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def douglas_peucker_count(line: Sequence[Point], tolerance: float) -> int:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line[1:-1]]
    if max(distances, default=0) <= tolerance:
        return min(len(line), 2)
    split = 1 + distances.index(max(distances))
    return (
        douglas_peucker_count(line[: split + 1], tolerance)
        + douglas_peucker_count(line[split:], tolerance)
        - 1
    )


def max_simplification_error(line: Sequence[Point], keep_mask: Sequence[bool]) -> float:
    """Return the maximum distance from a dropped point to the simplified line, which must keep both endpoints."""
    assert keep_mask[0] and keep_mask[-1]
    indices = [index for index, keep in enumerate(keep_mask) if keep]
    distances = [
        distance_to_segment(point, line[a], line[b])
        for a, b in zip(indices, indices[1:])
        for point in line[a + 1 : b]
    ]
    return max(distances, default=0.0)


def max_bipartite_matching_size(adjacency: Sequence[Sequence[int]]) -> int:
    """Return the size of a maximum matching, where ``adjacency`` lists the right nodes adjacent to each left node."""
    left_by_right: dict[int, int] = {}

    def try_augment(left: int, visited: set[int]) -> bool:
        for right in sorted(adjacency[left], key=left_by_right.__contains__):
            if right not in visited:
                visited.add(right)
                if right not in left_by_right or try_augment(
                    left_by_right[right], visited
                ):
                    left_by_right[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in range(len(adjacency)))
