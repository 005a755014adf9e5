"""Minimum number of vehicles needed to serve each day's journeys with a shared fleet.

A *handover* assigns the vehicle that ends one journey to start another. Each saves a vehicle, so the minimum fleet
is given by a maximum bipartite matching of journey ends to starts. Handovers cover short distances, so each connected
area is matched independently. An area too large for one task is first matched per partition, then completed with a
join-based search for *augmenting paths*. A matching with no augmenting path is maximum, so task size does not affect
the vehicle count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from fleetwake.analytics.movement import MAX_JOURNEY_SECONDS, stop_timeline
from fleetwake.functions.geo import meters_to
from fleetwake.functions.kernels import find_maximum_matching
from fleetwake.functions.space import (
    CUBE,
    MARGIN_METERS,
    earth_centred_coordinates,
    explode_to_nearby_cubes,
    cube_index,
)
from fleetwake.functions.times import day_of, seconds_between
from fleetwake.operators.clusters import with_cluster
from fleetwake.operators.frames import union_all
from fleetwake.operators.skew import HotKeys, Lookup, salted_join
from fleetwake.sources.scratch import materialize, materialize_with_metric, release
from fleetwake.sources.tables import read_updates

_AREA_KEYS = ["day", "cluster"]
_MIN_IMPROVEMENT = 0.001


def _build_journeys(updates: DataFrame) -> DataFrame:
    """Build journeys with unique ids, from a stop's last fix (``start``) to the next stop's first fix (``end``)."""
    fix = struct("updated_at", "lat", "long")
    stops = stop_timeline(
        updates, first_fix=(F.min, fix), last_fix=(F.max, fix)
    ).with_neighbours()
    candidates = stops.selectExpr(
        "vehicle_id", "previous.last_fix AS start", "first_fix AS end"
    )
    journeys = candidates.filter(
        seconds_between("start.updated_at", "end.updated_at") <= MAX_JOURNEY_SECONDS
    )
    return journeys.withColumns(
        {
            "event_day": day_of("start.updated_at"),
            "journey": monotonically_increasing_id(),
        }
    )


def _build_unmatched_endpoints(journeys: DataFrame, meters: float) -> DataFrame:
    """Split each journey into an ``end`` row and a ``start`` row, each keyed by its area."""
    endpoints = union_all(
        journeys.select("journey", "event_day", lit(side).alias("edge"), f"{side}.*")
        for side in ("end", "start")
    )
    offset_seconds = seconds_between(
        "cast(event_day AS timestamp_ntz)", "updated_at"
    ).alias("second")

    def build_endpoint(side: str) -> Column:
        return when(
            col("edge") == side, struct("journey", offset_seconds, "lat", "long")
        ).alias(side)

    clustered = with_cluster(endpoints, meters).withColumn(
        "day", unix_date("event_day")
    )
    return clustered.select(*_AREA_KEYS, build_endpoint("end"), build_endpoint("start"))


def _index_starts_by_cube(matching: DataFrame, meters: float) -> DataFrame:
    starts = matching.dropna(subset="start").select("day", "start.*")
    return starts.withColumns(earth_centred_coordinates()).select(
        *starts.columns, *cube_index(2 * (meters + MARGIN_METERS))
    )


def _find_candidate_predecessors(
    frontier: DataFrame, waiting: DataFrame, crowded: HotKeys, meters: float, mps: float
) -> DataFrame:
    """Pick one feasible predecessor (``earlier``) from ``frontier`` for each ``journey`` starting in ``waiting``."""
    ends = frontier.select("day", "end", "end.lat", "end.long").withColumns(
        earth_centred_coordinates()
    )
    radius = meters + MARGIN_METERS
    distance = meters_to("end")
    gap_seconds = col("second") - col("end.second")
    nearby_ends = explode_to_nearby_cubes(ends, radius, 2 * radius).select(
        "day", *CUBE, "end"
    )
    is_feasible = (gap_seconds >= 0) & (
        distance <= least(lit(meters), gap_seconds * mps)
    )
    candidates = salted_join(
        _index_starts_by_cube(waiting, meters), nearby_ends, crowded, where=is_feasible
    )
    # Choose by hash to distribute starts evenly across ends, so a single search finds many paths.
    return candidates.groupBy("journey").agg(
        expr("min_by(end.journey, xxhash64(journey, end.journey)) AS earlier")
    )


def _find_augmenting_pairs(
    matching: DataFrame, find_predecessors: Callable[[DataFrame, DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Return the new (``end``, ``start``) pairs along vertex-disjoint augmenting paths, and their count.

    Runs a breadth-first search from all unmatched ends. Each step reassigns a start to a frontier end and continues
    from the end it was matched to, until an unmatched start is reached. Each row is visited at most once, so paths
    from different roots are disjoint.
    """
    pair = struct("end", "start")
    is_visited = isnotnull("path")
    is_frontier = is_visited & isnotnull("end")
    is_complete = is_visited & isnull("end")
    state = matching.withColumn("path", when(isnull("start"), array_repeat(pair, 0)))
    frontier_size = True
    while frontier_size:
        frontier = state.filter(is_frontier)
        unvisited = state.filter(~is_visited)
        sources = frontier.selectExpr(
            "end.journey AS earlier", "end AS taker", "path AS before"
        )
        assignments = find_predecessors(frontier, unvisited).join(sources, "earlier")
        extended_path = array_append(
            "before", struct(col("taker").alias("end"), "start")
        )
        expanded = unvisited.join(
            assignments, col("start.journey") == col("journey"), "left"
        ).withColumn("path", extended_path)
        next_state = expanded.select(*state.columns).union(state.filter(is_complete))
        previous_state, (state, frontier_size) = state, materialize_with_metric(
            next_state, count_if(is_frontier)
        )
        release(previous_state)
    by_root = state.filter(is_complete).groupBy("day", expr("path[0].end.journey"))
    shortest_paths = by_root.agg(
        expr("min_by(path, (size(path), start.journey)) AS path")
    )
    pairs_and_count = materialize_with_metric(
        shortest_paths.select("day", inline("path")), count("*")
    )
    release(state)
    return pairs_and_count


def _maximize_matching(
    matching: DataFrame, meters: float, mps: float, rows_per_task: int
) -> DataFrame:
    """Augment ``matching`` until no augmenting path remains."""
    hot_keys = HotKeys.above(
        rows_per_task, _index_starts_by_cube(matching, meters), "day", *CUBE
    )
    while True:
        new_pairs, pair_count = _find_augmenting_pairs(
            matching,
            partial(
                _find_candidate_predecessors, crowded=hot_keys, meters=meters, mps=mps
            ),
        )
        if not pair_count:
            return matching
        unchanged = matching
        for side in ("end", "start"):
            rematched = new_pairs.selectExpr(f"{side}.journey AS moved")
            unchanged = unchanged.join(
                rematched, col(f"{side}.journey") == col("moved"), "left_anti"
            )
        previous_matching = matching
        matching = materialize(unchanged.unionByName(new_pairs))
        release(previous_matching, new_pairs)


def _match_journeys(
    endpoints: DataFrame, meters: float, mps: float, rows_per_task: int
) -> DataFrame:
    """Compute a maximum matching per area and return the matched (``end``, ``start``) pairs.

    An area too large for one task is hash-partitioned, keeping matched pairs together. Each partition improves its
    own matching, and the area is repartitioned with a new salt until an iteration saves at most 0.1% of the vehicles.
    These iterations are cheap and leave few augmenting paths to search for.
    """
    partition_counts = (
        endpoints.groupBy(*_AREA_KEYS)
        .agg(ceil(count("*") / rows_per_task).alias("pieces"))
        .filter("pieces > 1")
    )
    endpoints = (
        Lookup.of(partition_counts, _AREA_KEYS)
        .join(endpoints, "left")
        .fillna({"pieces": 1})
    )

    def match_partitions(df: DataFrame, salt: int) -> tuple[DataFrame, int]:
        grouped = df.groupBy(
            *_AREA_KEYS, pmod(xxhash64("end", "start", lit(salt)), "pieces")
        )
        matched = grouped.applyInArrow(
            lambda partition: find_maximum_matching(partition, meters, mps), df.schema
        )
        return materialize_with_metric(
            matched, expr("count_if(pieces > 1 AND end IS NULL)")
        )

    initial, vehicle_count = match_partitions(endpoints, 0)
    current, improvement, salt = initial, vehicle_count, 0
    while improvement > _MIN_IMPROVEMENT * vehicle_count:
        previous, previous_count, salt = current, vehicle_count, salt + 1
        current, vehicle_count = match_partitions(previous.filter("pieces > 1"), salt)
        improvement = previous_count - vehicle_count
        if previous is not initial:
            release(previous)
    small_areas = initial.filter("pieces = 1")
    large_areas = current.filter("pieces > 1").select("day", "end", "start")
    if vehicle_count:
        large_areas = _maximize_matching(large_areas, meters, mps, rows_per_task)
    return union_all([small_areas, large_areas]).dropna(subset=["end", "start"])


def _find_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve ``earlier`` to the root of the chain for each ``journey``, using pointer jumping."""
    updated_count = True
    while updated_count:
        joined = links.join(
            links.selectExpr("journey AS earlier", "earlier AS further"),
            "earlier",
            "left",
        )
        next_links = joined.selectExpr(
            "journey",
            "coalesce(further, earlier) AS earlier",
            "further IS NOT NULL AS moved",
        )
        previous_links, (links, updated_count) = links, materialize_with_metric(
            next_links, count_if("moved")
        )
        release(previous_links)
    return links.drop("moved")


def plan_minimum_fleet(
    spark: SparkSession,
    data_dir: str,
    meters: float = 10_000.0,
    mps: float = 5.0,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Assign a ``planned_vehicle`` to each journey, minimizing the number of vehicles per UTC day.

    Between journeys, a vehicle drives at most ``meters`` at speed ``mps``. The resulting plan is optimal.
    ``rows_per_task`` limits the endpoints matched per task; it only affects which optimal plan is returned.
    """
    journeys = materialize(_build_journeys(read_updates(spark, data_dir)))
    handovers = _match_journeys(
        materialize(_build_unmatched_endpoints(journeys, meters)),
        meters,
        mps,
        rows_per_task,
    )
    chain_roots = _find_chain_roots(
        handovers.selectExpr("start.journey", "end.journey AS earlier")
    )
    return journeys.join(chain_roots, "journey", "left").selectExpr(
        *(
            "vehicle_id",
            "start.updated_at AS left_at",
            "end.updated_at AS arrived_at",
            "event_day",
        ),
        "coalesce(earlier, journey) AS planned_vehicle",
    )
