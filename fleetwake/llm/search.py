"""Exact top-k search by integer inner product, with MaxScore pruning.

Each dimension is a term whose posting list holds the weights of a shard's vectors, ordered by id.
A term's upper bound is its maximum contribution to a query's score. Once k results are known, terms
whose combined bounds cannot beat the k-th score are *non-essential*: only the essential lists are traversed,
and the rest are probed only while a vector can still reach the top k. Each pair of query block and shard
is processed in one task, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

_MAX_BLOCK_SIZE = 4096
_MIN_SHARD_SIZE = 2048


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, non-finite or overflows ``bigint``."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), dtype=np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


class _PostingBlock:
    """A contiguous block of all posting lists, with each term's minimum and maximum weight in the block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.weights = np.ascontiguousarray(vectors.T)
        self.least = vectors.min(axis=0, initial=0)
        self.greatest = vectors.max(axis=0, initial=0)

    def above(
        self, query: np.ndarray, threshold: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of vectors scoring above ``threshold``, or of all vectors if it is ``None``."""
        if threshold is None:
            return self.ids, query @ self.weights
        upper_bounds = np.maximum(query * self.least, query * self.greatest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        cumulative_bounds = np.concatenate([[0], np.cumsum(upper_bounds[terms])])
        n_unprobed = int(
            np.searchsorted(cumulative_bounds[1:], threshold, side="right")
        )
        essential = terms[n_unprobed:]
        scores = np.einsum("t,tv->v", query[essential], self.weights[essential])
        positions = np.arange(len(scores))
        while True:
            competitive = np.flatnonzero(
                scores + cumulative_bounds[n_unprobed] > threshold
            )
            positions = positions[competitive]
            scores = scores[competitive]
            if not n_unprobed or not len(positions):
                return self.ids[positions], scores
            n_unprobed -= 1
            scores += (
                query[terms[n_unprobed]] * self.weights[terms[n_unprobed]][positions]
            )


def _iter_posting_blocks(
    ids: np.ndarray, vectors: np.ndarray
) -> Iterator[_PostingBlock]:
    """Yield blocks of increasing size, so the pruning threshold rises before the large blocks are scanned."""
    start, block_size = 0, 64
    while start < len(ids):
        yield _PostingBlock(
            ids[start : start + block_size], vectors[start : start + block_size]
        )
        start = start + block_size
        block_size = min(8 * block_size, _MAX_BLOCK_SIZE)


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, dim: int, exclude_self: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_matrix = _to_matrix(queries["vector"], dim)
    shard_matrix = _to_matrix(shard["vector"], dim)
    if (
        np.abs(query_matrix, dtype=float)
        @ np.abs(shard_matrix, dtype=float).max(axis=0, initial=0)
        >= 2.0**63
    ).any():
        raise OverflowError(
            "inner products may not fit 64 bits: quantize the vectors with a smaller scale"
        )
    posting_blocks = list(
        _iter_posting_blocks(shard["vec_id"].to_numpy(), shard_matrix)
    )
    results = [np.empty((3, 0), dtype=np.int64)]
    for row, (query_id, query) in enumerate(
        zip(queries["vec_id"].to_pylist(), query_matrix)
    ):
        best_ids = best_scores = np.empty(0, dtype=np.int64)
        for postings in posting_blocks:
            # Ids are sorted ascending, so a later vector that ties with the k-th best loses the tiebreak.
            ids, scores = postings.above(
                query, best_scores[-1] if len(best_scores) == k else None
            )
            if exclude_self:
                ids, scores = ids[ids != query_id], scores[ids != query_id]
            ids = np.concatenate([best_ids, ids])
            scores = np.concatenate([best_scores, scores])
            order = np.argsort(-scores, kind="stable")[:k]
            best_ids, best_scores = ids[order], scores[order]
        results.append(np.stack([np.full_like(best_ids, row), best_ids, best_scores]))
    rows, ids, scores = np.concatenate(results, axis=1)
    query_keys = queries.select(["vec_id", "variant"]).take(rows).columns
    return pa.table(
        [*query_keys, ids, scores], names=["query_id", "variant", "vec_id", "score"]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    values_per_task: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` ``vectors`` for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the
    smaller id, and ``exclude_self`` skips vectors with the query's id. Rows with a null id, vector or
    component are dropped. Short vectors are zero-padded. Duplicate candidates are ranked once per occurrence.
    Duplicate queries are deduplicated, while different queries that share an id are searched independently.
    An empty input returns no rows. ``values_per_task`` sizes shards and query blocks and never affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(
        queries
    ).distinct().withColumn("variant", xxhash64("vector"))
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (vectors, queries)
    )
    dim = max(vector_dim or 1, query_dim or 1)
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_vectors // _MIN_SHARD_SIZE,
    )
    n_shards = max(1, parallelism, math.ceil(n_vectors * dim / values_per_task))
    n_blocks = max(1, math.ceil(n_queries * dim / values_per_task))

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, pmod(F.hash("vec_id", "vector"), lit(n_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        # Cost scales with the product of both sides, so partitions must not be coalesced by byte size.
        return replicated.repartition(4 * n_shards * n_blocks, "shard", "block")

    # Cap duplicate rows at k to limit skew: no more can appear in a result, and they all hash to the same shard.
    copy_number = row_number().over(
        Window.partitionBy("vec_id", "vector").orderBy("vec_id")
    )
    vectors = (
        vectors.withColumn("copy", copy_number).filter(col("copy") <= k).drop("copy")
    )
    grouped = partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    grouped = grouped.cogroup(
        partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks).groupBy(
            "shard", "block"
        )
    )
    per_shard = grouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, dim, exclude_self),
        "query_id bigint, variant bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return per_shard.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
