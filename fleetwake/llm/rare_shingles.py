"""Prefix filtering on each text's rarest shingles, used to generate candidates for the similarity join.

Nearly all pairs of texts are at distance 1, so a pivot gives no information about texts that are far from it,
and a random pivot's window would contain the whole corpus. Under a global shingle ordering, two similar sets
must share several of their first few shingles. These *prefix shingles* are used to find a text's nearby pivots.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, floor, least, lit

from fleetwake.llm.shingles import ShingleSpace

_SLICE_CELLS = 2**16
# Extend the prefix by one per this many shingles, so the join can require more overlap and prune chance matches.
_SHINGLES_PER_EXTRA_MARK = 32
_EXTRA_MARKS = 2


def _shingle_buckets(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return shingles.view(np.int64) & n_buckets - 1


def compute_frequency_ranks(
    texts: DataFrame, space: ShingleSpace, bucket_bits: int
) -> np.ndarray:
    """Count the shingles of all texts in ``2 ** bucket_bits`` hash buckets and return log-scaled counts as ranks."""
    n_buckets = 2**bucket_bits

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, dtype=np.uint32)
        for batch in batches:
            for shingles in space.sets(batch["text"]):
                counts[_shingle_buckets(shingles, n_buckets)] += 1
        for start in range(0, n_buckets, _SLICE_CELLS):
            if (chunk := counts[start : start + _SLICE_CELLS]).any():
                yield pa.record_batch(
                    {
                        "start": [start],
                        "counts": [zstandard.compress(chunk.tobytes(), 1)],
                    }
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                totals[start] += np.frombuffer(
                    zstandard.decompress(counts.as_py()), dtype=np.uint32
                )
        for start, total in totals.items():
            yield pa.record_batch(
                {"start": [start], "counts": [total.astype(np.float32).tobytes()]}
            )

    schema = "start bigint, counts binary"
    totals = np.zeros(n_buckets, dtype=np.float32)
    merged = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .repartition("start")
        .mapInArrow(merge_counts, schema)
    )
    for start, counts in merged.collect():
        totals[start : start + _SLICE_CELLS] = np.frombuffer(counts, dtype=np.float32)
    return (2000 * np.log1p(totals)).astype(np.uint16)


def select_prefix_shingles(
    texts: pa.Array, space: ShingleSpace, ranks: np.ndarray
) -> pa.Array:
    """Return each text's shingle set ``size`` and prefix (``marks``): its first shingles by bucket rank, then hash.

    The join is exact under any ordering. This one keeps boilerplate out of the prefix if a text has enough other content.
    ``commonness`` is the prefix's mean rank. Among near-duplicates, the one with the least unique content scores highest.
    """
    sizes, prefixes, mean_ranks = [], [], []
    for shingles in space.sets(texts):
        size = len(shingles)
        sort_keys = (
            ranks[_shingle_buckets(shingles, len(ranks))].astype(np.uint64) << 48
            | shingles >> 16
        )
        prefix_length = (
            size
            - math.ceil(size * space.similarity)
            + _EXTRA_MARKS
            + size // _SHINGLES_PER_EXTRA_MARK
        )
        sizes.append(size)
        prefix = (
            np.partition(sort_keys, prefix_length)[:prefix_length]
            if prefix_length < size
            else sort_keys
        )
        prefixes.append(prefix.astype(np.int64))
        mean_ranks.append((prefix >> 48).sum() / max(len(prefix), 1))
    columns = [
        pa.array(sizes, pa.int64()),
        pa.array(prefixes, pa.list_(pa.int64())),
        pa.array(mean_ranks, pa.float64()),
    ]
    return pa.StructArray.from_arrays(columns, ["size", "marks", "commonness"])


def min_candidate_size(size: Column, space: ShingleSpace) -> Column:
    """Return the minimum size, and overlap, a set needs to meet the similarity threshold with a set of ``size``."""
    numerator, denominator = space.similarity.as_integer_ratio()
    return call_function("div", size * numerator + denominator - 1, lit(denominator))


def min_prefix_overlap(size: Column, space: ShingleSpace) -> Column:
    """Return the minimum number of prefix shingles that a set of ``size`` shares with any similar set."""
    min_size = min_candidate_size(size, space)
    return least(min_size, _EXTRA_MARKS + floor(min_size / _SHINGLES_PER_EXTRA_MARK))
