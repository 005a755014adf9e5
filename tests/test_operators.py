"""Test the generic operators against brute-force results on data dense with edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, struct

from fleetwake.functions.geo import latest_position
from fleetwake.operators.clusters import with_cluster
from fleetwake.operators.frames import create_local_df
from fleetwake.operators.graphs import (
    decode_grid_node,
    encode_grid_node,
    shortest_distances,
    with_component,
)
from fleetwake.operators.intervals import IntervalIndex
from fleetwake.operators.proximity import find_pairs_within_distance, nearest_neighbours
from fleetwake.operators.quantiles import exact_quantiles
from fleetwake.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    Lookup,
    repeat_rows,
    salted_join,
)
from tests.brute_force import connected_components, haversine
from tests.comparing import rows_of


def _collect_clusters(labelled: Counter) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in labelled:
        members[label].add(member)
    return set(map(frozenset, members.values()))


@pytest.fixture(scope="module")
def skewed(strained_spark):
    return strained_spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id END AS key", "id"
    )


def test_detects_and_salts_only_the_skewed_key(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert list(hot_keys.counts.values()) == [1000]
    assert (
        max(rows_of(hot_keys.deal_out(skewed), "key", SALT_COLUMN).values()) < 3000 / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, skewed, how):
    right_df = create_local_df(
        strained_spark,
        [(7, "a"), (7, "b"), (10, "c"), (None, "d")],
        "key bigint, name string",
    )
    salted_df = salted_join(skewed, right_df, HotKeys.find(skewed, "key"), how)
    assert rows_of(salted_df) == rows_of(skewed.join(right_df, "key", how))


def test_lookup_is_broadcast_only_below_the_size_limit(spark, strained_spark, capsys):
    for session, is_broadcast in ((spark, True), (strained_spark, False)):
        Lookup.of(session.range(10), ["id"]).join(session.range(100)).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_repeat_rows(strained_spark):
    counts = {("none",): 0, ("one",): 1, ("even",): 80, ("many",): 1001}
    df = create_local_df(
        strained_spark,
        [(*key, count) for key, count in counts.items()],
        "name string, times bigint",
    )
    assert rows_of(repeat_rows(df, "times")) == Counter(counts)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_interval_index_handles_lengths_from_zero_to_centuries(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)
    offsets = [
        timedelta(seconds=sign * 7.3**power)
        for power in range(-1, 12)
        for sign in (-1, 1)
    ]
    timestamps = [*(datetime(2019, 6, 1) + offset for offset in offsets), None]
    intervals, spans = (
        [(row_id, *rng.choices(timestamps, k=2)) for row_id in range(size)]
        for size in (12, 80)
    )
    intervals_df = create_local_df(
        spark, intervals, "i int, start timestamp_ntz, finish timestamp_ntz"
    )
    index = IntervalIndex(intervals_df, "start", "finish")
    spans_df = create_local_df(
        spark, spans, "s int, begin timestamp_ntz, end timestamp_ntz"
    )

    valid_intervals = [
        (i, start, finish)
        for i, start, finish in intervals
        if start and finish and start <= finish
    ]
    expected = Counter(
        (s, i)
        for s, ts, _ in spans
        for i, start, finish in valid_intervals
        if ts and start <= ts <= finish
    )
    assert rows_of(index.join(spans_df, "begin"), "s", "i") == expected
    matched_ids = {s for s, _ in expected}
    assert rows_of(index.outside(spans_df, "begin"), "s") == Counter(
        (s,) for s, *_ in spans if s not in matched_ids
    )
    overlapping_df = index.overlapping(
        spans_df.filter("begin <= coalesce(end, begin)"), "begin", "end"
    )
    assert rows_of(overlapping_df, "s", "i") == Counter(
        (s, i)
        for s, begin, end in spans
        for i, start, finish in valid_intervals
        if begin and max(begin, start) <= min(end or datetime.max, finish)
    )


def test_exact_quantiles_of_uniform_clustered_and_constant_values(spark):
    rng = random.Random(6)
    groups = {
        "spread": [rng.uniform(-50, 50) for _ in range(5000)],
        "bunched": [1 + rng.randrange(99) * 2**-52 for _ in range(500)] + [0.0, 1e9],
        "equal": [3.0] * 10,
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "key string, value double")
    quantiles = {"middle": Fraction(1, 2), "high": Fraction(9, 10), "top": Fraction(1)}
    assert rows_of(exact_quantiles(df, ["key"], "value", quantiles)) == Counter(
        (
            key,
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )


def test_exact_quantiles_with_high_cardinality_keys(spark):
    df = spark.range(60_000).selectExpr("id DIV 3 AS key", "double(id) AS value")
    medians_df = exact_quantiles(df, ["key"], "value", {"middle": Fraction(1, 2)})
    assert medians_df.filter("middle = 3 * key + 1").count() == 20_000


def _create_edges_df(spark, edges):
    rows = [(*source, *target, weight) for source, target, weight in edges]
    df = create_local_df(spark, rows, "a int, b int, c int, d int, weight long")
    edges_df = df.select(
        encode_grid_node(df.a, df.b), encode_grid_node(df.c, df.d), "weight"
    )
    return edges_df.toDF("source", "target", "weight")


def test_connected_components_span_tiles_of_every_size(strained_spark):
    rng = random.Random(8)
    extents = enumerate((50, 900, 340_000))
    chains = [
        [(row, column) for column in range(-extent, extent, extent // 50)]
        for row, extent in extents
    ]
    edges = [
        (*pair, 1)
        for chain in chains
        for pair in pairwise(chain)
        if rng.random() < 0.99
    ]
    cells = [(9, 9), *(cell for chain in chains for cell in chain)]
    nodes_df = create_local_df(strained_spark, cells, "a int, b int").withColumn(
        "node", encode_grid_node(col("a"), col("b"))
    )
    labelled_df = with_component(
        nodes_df, _create_edges_df(strained_spark, edges).drop("weight")
    )
    components = connected_components(cells, [edge[:2] for edge in edges])
    actual = rows_of(
        labelled_df.select("a", "b", *decode_grid_node("component", "c", "d"))
    )
    assert actual == Counter(
        (*cell, *min(component)) for component in components for cell in component
    )


def test_shortest_paths_can_exit_and_reenter_a_tile(strained_spark):
    rng = random.Random(9)
    cells = [
        (row, column)
        for row in (0, 1, 2, 3, 300, 301, -300)
        for column in (0, 1, 2, 900)
    ]
    edges = [(*rng.sample(cells, 2), rng.choice([1, 2, 600])) for _ in range(70)]
    expected = {(0, 0): 0, (5000, 5000): 0}
    sources_df = create_local_df(strained_spark, expected, "a int, b int").select(
        encode_grid_node(col("a"), col("b")).alias("node")
    )
    for source, target, weight in edges * len(cells):
        if expected.get(source, math.inf) + weight < expected.get(target, math.inf):
            expected[target] = expected[source] + weight
    actual = shortest_distances(sources_df, _create_edges_df(strained_spark, edges))
    assert len(expected) > 10
    assert rows_of(
        actual.select(struct(decode_grid_node("node", "a", "b")), "distance")
    ) == Counter(expected.items())


def _create_points_df(spark, points):
    rows = [(0, point_id, *point) for point_id, point in enumerate(points)]
    return create_local_df(spark, rows, "key int, id int, lat double, long double")


@pytest.fixture(scope="module")
def points() -> list[tuple[float, float]]:
    """Return point clusters, from zero to kilometres wide, around the antimeridian, the North Pole and (0, 0)."""
    rng = random.Random(10)
    return [
        (
            min(90.0, lat + rng.gauss(0, stddev)),
            (long + rng.gauss(0, stddev) * long_scale + 180) % 360 - 180,
        )
        for lat, long, long_scale in (
            (10.0, 180.0, 1),
            (89.999, 0.0, 30_000),
            (0.0, 0.0, 1),
        )
        for stddev in (0, 1e-6, 3e-6, 1e-5, 1e-3, 5e-2)
        for _ in range(25)
    ]


def test_pairs_within_distance(strained_spark, points):
    actual = rows_of(
        find_pairs_within_distance(
            _create_points_df(strained_spark, points), ["key"], "id", 100.0
        ),
        "id",
        "other_id",
    )
    pairs = combinations(range(len(points)), 2)
    assert actual == Counter(
        (a, b) for a, b in pairs if haversine(points[a], points[b]) <= 100
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_pairs_within_distance_with_duplicate_ids_and_missing_values(request, session):
    # The points surround (0, 0), where four cells of the 3D grid meet.
    coordinates = [
        (lat * 3e-4, long * 3e-4) for lat in range(-2, 3) for long in range(-2, 3)
    ]
    rows = [
        (key, i % 20, *point)
        for key in (0, None)
        for i, point in enumerate(coordinates)
    ]
    rows += rows[:3]
    invalid_rows = [(0, None, 0.0, 0.0), (0, 98, None, 0.0), (0, 99, 0.0, math.nan)]
    df = create_local_df(
        request.getfixturevalue(session),
        rows + invalid_rows,
        "key int, id int, lat double, long double",
    )
    expected_pairs = [
        (a, b)
        for a in rows
        for b in rows
        if a[0] == b[0] and a[1] < b[1] and haversine(a[2:], b[2:]) <= 100
    ]
    actual = rows_of(
        find_pairs_within_distance(df, ["key"], "id", 100.0), "key", "id", "other_id"
    )
    assert actual == Counter((a[0], a[1], b[1]) for a, b in expected_pairs)


def test_latest_position_handles_ties_and_nulls(spark):
    early = datetime(2019, 5, 1, 8)
    late = datetime(2019, 5, 1, 9)
    expected = [
        (0, late, -1.0, 2.0),
        (1, None, None, None),
        (2, late, 1.0, None),
        (None, early, 0.0, 3.0),
    ]
    discarded = [
        (0, early, -9.0, -9.0),
        (0, late, -1.0, 3.0),
        (0, late, 1.0, -2.0),
        (2, late, None, 0.0),
    ]
    rows = [*discarded, *expected, *expected, (None, None, -1.0, -1.0)]
    df = create_local_df(
        spark, rows, "key int, updated_at timestamp_ntz, lat double, long double"
    )
    latest_df = df.groupBy("key").agg(latest_position().alias("fix"))
    assert rows_of(
        latest_df, "key", "fix.updated_at", "fix.lat", "fix.long"
    ) == Counter(expected)


def test_nearest_neighbours(strained_spark, points):
    expected = Counter()
    for point_id, point in enumerate(points):
        distances = [
            (haversine(point, other), other_id)
            for other_id, other in enumerate(points)
            if other_id != point_id
        ]
        ranked = sorted(
            (round(meters), other_id)
            for meters, other_id in distances
            if meters <= 5000
        )
        expected.update(
            (point_id, rank, other_id)
            for rank, (_, other_id) in enumerate(ranked[:3], 1)
        )
    actual = nearest_neighbours(
        _create_points_df(strained_spark, points), ["key"], "id", 3, 5000.0
    )
    assert rows_of(actual, "id", "place", "other_id") == expected


def test_clustering_dense_points_near_the_distance_threshold(strained_spark, points):
    meters_per_degree = math.pi * 6_371_000 / 180
    # Dense parallel diagonals, 74.9 and 75.1 metres apart: bounding boxes alone cannot distinguish the two cases.
    diagonal_points = [
        (
            (along + across) / meters_per_degree / 2**0.5,
            20 + (along - across) / meters_per_degree / 2**0.5,
        )
        for across in (0, 74.9, 150)
        for along in (step / 8 for step in range(300))
    ]
    all_points = points + diagonal_points
    edges = [
        (a, b)
        for a, b in combinations(range(len(all_points)), 2)
        if haversine(all_points[a], all_points[b]) <= 75
    ]
    actual = rows_of(
        with_cluster(_create_points_df(strained_spark, all_points), 75.0),
        "id",
        "cluster",
    )
    assert _collect_clusters(actual) == connected_components(
        range(len(all_points)), edges
    )
