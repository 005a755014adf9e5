"""Tests for top-k vector search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from fleetwake.llm.search import quantize, top_k_search
from fleetwake.operators.frames import create_local_df
from tests.comparing import rows_of

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def _brute_force_top_k(queries, vectors, k: int) -> Counter:
    def drop_nulls(rows):
        return [
            (key, tuple(vector))
            for key, vector in rows
            if None not in (key, vector) and None not in vector
        ]

    results = Counter()
    for query_id, query in set(drop_nulls(queries)):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in drop_nulls(vectors)
            if key != query_id
        ]
        results.update(
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scored)[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    "weights",
    [range(-100, 100), [0] * 12 + [1, 2, 90], [-3, -1]],
    ids=["dense", "sparse", "ties"],
)
def test_sharded_search_with_pruning_matches_brute_force(spark, weights):
    rng = random.Random(1)
    rows = [(key, rng.choices(weights, k=12)) for key in range(900)]
    rows += [(key, rows[7][1]) for key in range(900, 1350)] + [rows[30]] * 20
    rows += [
        (None, rows[0][1]),
        (-30, None),
        (-60, [1, None]),
        (-90, []),
        (-120, [5]),
        (60, [1] * 12),
        (-150, [2**40]),
    ]
    vectors_df = create_local_df(spark, rows[:-1], VECTOR_SCHEMA).withColumns(
        {"shard": lit("x"), "score": lit("x")}
    )
    queries = [row for row in rows if not (row[0] or 0) % 30]
    actual_df = top_k_search(
        create_local_df(spark, queries, VECTOR_SCHEMA),
        vectors_df,
        k=5,
        values_per_task=500 * 12,
    )
    assert rows_of(actual_df) == _brute_force_top_k(queries, rows[:-1], 5)


def test_multiple_query_blocks_with_fewer_vectors_than_k(spark):
    queries = [(key, [key - 10, 3]) for key in range(20)]
    rows = [(1, [2, -1]), (2, [-2, 1]), (30, [0, 0])]
    actual_df = top_k_search(
        create_local_df(spark, queries, VECTOR_SCHEMA),
        create_local_df(spark, rows, VECTOR_SCHEMA),
        values_per_task=10,
    )
    assert rows_of(actual_df) == _brute_force_top_k(queries, rows, 5)


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = create_local_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_local_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df).isEmpty()
        and top_k_search(empty_df, vectors_df).isEmpty()
    )


def test_raises_on_int64_score_overflow(spark):
    overflow_df = create_local_df(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="smaller scale"):
        top_k_search(overflow_df, overflow_df).collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    floats_df = create_local_df(
        spark,
        [([0.999, -0.001, math.nan, -math.inf, None, 1e30],)],
        "vector array<float>",
    )
    assert floats_df.select(quantize(col("vector"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]
