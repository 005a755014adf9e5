"""Represent texts as sets of word shingles in a metric space under Jaccard distance.

This is the task-local part of the similarity join. It runs on a single batch or tile of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetwake.functions.kernels import find_local_components
from fleetwake.llm.hashing import Words, pieces, run_starts, hash_windows

EPSILON = 1e-9
"""Tolerance added to search windows so rounding errors cannot drop a pair. Matches use exact integer arithmetic."""

_NUM_PIVOTS = 8
_LEAF_SETS = 32
_MATRIX_CELLS = 2**22


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[run_starts(sorted_values)]


def _intersection_and_union_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes of the left and right sets using matrix multiplication."""
    sizes = [np.array([len(shingles) for shingles in side]) for side in (left, right)]
    postings = []
    for side, lengths in zip((left, right), sizes):
        shingles = np.concatenate(side)
        order = np.argsort(shingles)
        postings.append(
            (shingles[order], np.repeat(np.arange(len(side)), lengths)[order])
        )
    common = np.intersect1d(
        *(_deduplicate_sorted(shingles) for shingles, _ in postings), assume_unique=True
    )
    intersection = np.zeros((len(left), len(right)), dtype=np.int64)
    chunk_size = _MATRIX_CELLS // max(len(left), len(right))
    for start in range(0, len(common), chunk_size):
        columns = common[start : start + chunk_size]
        matrices = []
        for (shingles, rows), lengths in zip(postings, sizes):
            span = slice(
                np.searchsorted(shingles, columns[0]),
                np.searchsorted(shingles, columns[-1], side="right"),
            )
            column_idx = np.searchsorted(columns, shingles[span])
            is_common = columns[column_idx] == shingles[span]
            matrices.append(np.zeros((len(lengths), len(columns)), dtype=np.float32))
            matrices[-1][rows[span][is_common], column_idx[is_common]] = 1
        intersection += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection, sizes[0][:, None] + sizes[1] - intersection


@dataclass(frozen=True)
class ShingleSpace:
    """Jaccard space over shingles of ``width`` words, with ``similarity`` as the inclusive match threshold."""

    width: int
    similarity: Fraction

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return float(1 - self.similarity)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for chunk in pieces(texts):
            words = Words(pc.ascii_lower(texts[chunk]))
            hashes = words.hashes()
            shingles = hash_windows(hashes, range(self.width))
            for start, end in pairwise(words.bounds.tolist()):
                if end - start >= self.width:
                    yield _deduplicate_sorted(
                        np.sort(shingles[start : end - self.width + 1])
                    )
                else:
                    yield hash_windows(hashes[start:end], range(max(end - start, 1)))

    def distances(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return row-wise Jaccard distances. At least one text in each pair must be non-empty."""
        distances = []
        for left, right in zip(self.sets(left_texts), self.sets(right_texts)):
            intersection = len(np.intersect1d(left, right, assume_unique=True))
            distances.append(1 - intersection / (len(left) + len(right) - intersection))
        return pa.array(distances, pa.float64())

    def _regions(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Partition ``left`` into Voronoi regions and pair each with the ``right`` candidates in its search window.

        By the triangle inequality, a set that matches a region's member is at most twice the radius farther from that
        region's pivot than from its own nearest pivot, and within one radius of the members' pivot distance range.
        """
        pivots = [sets[index] for index in left[:: -(-len(left) // _NUM_PIVOTS)]]
        left_dists, right_dists = (
            1
            - np.divide(
                *_intersection_and_union_sizes([sets[index] for index in side], pivots)
            )
            for side in (left, right)
        )
        nearest = left_dists.argmin(axis=1)
        excess_dists = right_dists - right_dists.min(axis=1, keepdims=True)
        search_radius, regions = self.radius + EPSILON, []
        for pivot in np.unique(nearest):
            member_dists = left_dists[nearest == pivot, pivot]
            dists = right_dists[:, pivot]
            in_window = (excess_dists[:, pivot] <= 2 * search_radius) & (
                dists >= member_dists.min() - search_radius
            )
            regions.append(
                (
                    left[nearest == pivot],
                    right[in_window & (dists <= member_dists.max() + search_radius)],
                )
            )
        return regions

    def links(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each matching (``left``, ``right``) index pair once, in arrays of shape (2, n).

        Regions are split recursively as long as that prunes more than a quarter of the comparisons.
        """
        pending = [(left, right)]
        while pending:
            left, right = pending.pop()
            if not len(left) or not len(right):
                continue
            if min(len(left), len(right)) > _LEAF_SETS:
                regions = self._regions(sets, left, right)
                if sum(
                    len(members) * len(window) for members, window in regions
                ) < 0.75 * len(left) * len(right):
                    pending += regions
                    continue
            intersection, union = _intersection_and_union_sizes(
                [sets[i] for i in left], [sets[i] for i in right]
            )
            rows, columns = np.nonzero(
                intersection * self.similarity.denominator
                >= union * self.similarity.numerator
            )
            yield np.stack([left[rows], right[columns]])

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return each matched ``node`` with its tile-local connected component (``root``) and match count (``links``).

        Compares ``is_left`` rows with ``is_right`` rows. A pair of ``is_rim`` rows is counted in one direction only.
        Each match is weighted by the other node's ``copies``.
        """
        nodes, copies, is_left, is_right, is_rim = (
            tile[name].to_numpy()
            for name in ("node", "copies", "is_left", "is_right", "is_rim")
        )
        sets = list(self.sets(tile["text"].combine_chunks()))
        matches = self.links(sets, np.flatnonzero(is_left), np.flatnonzero(is_right))
        source, target = np.concatenate(
            [np.empty((2, 0), dtype=np.int64), *matches], axis=1
        )
        dedup_mask = ~(is_rim[source] & is_rim[target]) | (
            nodes[source] < nodes[target]
        )
        source = source[dedup_mask]
        target = target[dedup_mask]
        match_counts = np.zeros(len(nodes), dtype=np.int64)
        np.add.at(match_counts, source, copies[target])
        np.add.at(match_counts, target, copies[source])
        components = find_local_components(
            pa.table({"source": source, "target": target})
        )
        roots = nodes.copy()
        roots[components["node"].to_numpy()] = nodes[components["component"].to_numpy()]
        return pa.table({"node": nodes, "root": roots, "links": match_counts}).filter(
            match_counts > 0
        )
