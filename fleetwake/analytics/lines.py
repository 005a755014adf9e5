"""Frequent stop sequence mining to identify candidates for fixed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from fleetwake.analytics.movement import STOP_CELLS_PER_DEGREE, stop_timeline
from fleetwake.functions.geo import map_cell
from fleetwake.functions.times import day_of
from fleetwake.operators.frames import sum_or_zero
from fleetwake.operators.skew import Lookup, repartition_by_row_count
from fleetwake.sources.scratch import materialize, materialize_with_metric
from fleetwake.sources.tables import read_updates

_FINGERPRINT_COLUMNS = ["high", "low"]
_VEHICLE_DAY_KEYS = ["vehicle_id", "itinerary"]


def _build_itineraries(updates: DataFrame) -> DataFrame:
    """Collect the ordered stop ``cells`` per vehicle-day, removing consecutive duplicates.

    The minimum stop duration bounds the size of each day's array.
    """
    stop = struct(
        "arrived_at", concat_ws(":", *map_cell(STOP_CELLS_PER_DEGREE)).alias("cell")
    )
    by_vehicle_day = (
        stop_timeline(updates)
        .rows()
        .groupBy("vehicle_id", day_of("arrived_at").alias("event_day"))
    )
    daily_stops = by_vehicle_day.agg(
        sort_array(collect_list(stop))["cell"].alias("stops")
    )
    deduplicated = daily_stops.selectExpr(
        "vehicle_id",
        "filter(stops, (cell, i) -> i = 0 OR cell != stops[i - 1]) AS cells",
    )
    cell_hashes = transform("cells", lambda cell: xxhash64(cell))
    return deduplicated.withColumns(
        {"itinerary": monotonically_increasing_id(), "codes": cell_hashes}
    )


def _occurrences(subsequences: DataFrame) -> DataFrame:
    """Hash ``length`` cells from ``start`` into a 128-bit fingerprint, so shuffled rows don't grow with the route."""
    hash_exprs = [
        f"xxhash64('{name}', slice(codes, start, length)) AS {name}"
        for name in _FINGERPRINT_COLUMNS
    ]
    return subsequences.selectExpr(
        "vehicle_id", "itinerary", "start", "length", *hash_exprs
    )


def _find_frequent_fingerprints(
    occurrences: DataFrame, row_count: int, min_support: int
) -> DataFrame:
    """Return fingerprints that occur in at least ``min_support`` vehicle-days.

    Each includes a sample ``itinerary`` and ``start`` for reconstructing the sequence.
    """
    route_keys = [*_FINGERPRINT_COLUMNS, "length"]
    sample_aggs = [
        F.min("itinerary").alias("itinerary"),
        min_by("start", "itinerary").alias("start"),
    ]
    per_day = occurrences.groupBy(*route_keys, *_VEHICLE_DAY_KEYS).agg(
        F.min("start").alias("start")
    )
    repartitioned = repartition_by_row_count(
        per_day, row_count, *route_keys, "vehicle_id"
    )
    per_vehicle = repartitioned.groupBy(*route_keys, "vehicle_id").agg(
        count("*").alias("days"), *sample_aggs
    )
    support_aggs = [F.sum("days").alias("vehicle_days"), count("*").alias("vehicles")]
    return (
        per_vehicle.groupBy(*route_keys)
        .agg(*support_aggs, *sample_aggs)
        .filter(col("vehicle_days") >= min_support)
    )


def _compute_seed_run_lengths(seeds: DataFrame) -> DataFrame:
    """Collect ``seeds`` per itinerary, with the number of consecutive seeds from each ``start`` as ``reach``."""
    seed_starts = seeds.groupBy(*_VEHICLE_DAY_KEYS).agg(
        collect_list("start").alias("starts")
    )
    run_length = "array_min(array_except(sequence(start, array_max(starts) + 1), starts)) - start"
    return seed_starts.selectExpr(
        *_VEHICLE_DAY_KEYS,
        f"transform(starts, start -> struct(start, {run_length} AS reach)) AS seeds",
    )


def recurring_stop_sequences(
    spark: SparkSession, data_dir: str, min_cells: int = 3, min_support: int = 5
) -> DataFrame:
    """Find closed frequent sequences of stop cells: those with no supersequence of equal vehicle-day support.

    Every contiguous subsequence of a frequent sequence is also frequent (the Apriori property). Minimum-length
    sequences are therefore counted first, and longer candidates of any length are generated only from consecutive
    runs of frequent ones. Route strings are built only for sequences known to be frequent.
    """
    eligible = _build_itineraries(read_updates(spark, data_dir)).filter(
        size("cells") >= min_cells
    )
    last_start = size("cells") - (min_cells - 1)
    itineraries, start_count = materialize_with_metric(
        eligible, sum_or_zero(last_start)
    )
    vehicle_days = repartition_by_row_count(
        itineraries, start_count, *_VEHICLE_DAY_KEYS
    )
    # Avoid broadcast joins: repetitive itineraries and routes compress well on disk but are large in memory.
    cell_hashes = vehicle_days.drop("cells").hint("merge")
    cells = itineraries.select("itinerary", "cells").hint("merge")
    starts = vehicle_days.withColumn("start", explode(sequence(lit(1), last_start)))
    seed_candidates = _occurrences(starts.withColumn("length", lit(min_cells)))
    seed_lookup = Lookup.of(
        _find_frequent_fingerprints(seed_candidates, start_count, min_support).select(
            *_FINGERPRINT_COLUMNS
        ),
        _FINGERPRINT_COLUMNS,
    )
    seeds = repartition_by_row_count(
        seed_lookup.join(seed_candidates, "left_semi"), start_count, *_VEHICLE_DAY_KEYS
    )
    # Each itinerary explodes into many rows, so count them first to choose the number of partitions.
    count_expr = sum_or_zero(
        expr("aggregate(seeds, 0L, (total, seed) -> total + seed.reach)")
    )
    seed_runs, sequence_count = materialize_with_metric(
        _compute_seed_run_lengths(seeds).join(cell_hashes, _VEHICLE_DAY_KEYS),
        count_expr,
    )
    candidates = repartition_by_row_count(
        seed_runs, sequence_count, *_VEHICLE_DAY_KEYS
    ).selectExpr("*", "inline(seeds)")
    candidates = candidates.selectExpr(
        "*", f"explode(sequence({min_cells}, {min_cells - 1} + reach)) AS length"
    )
    frequent_sequences = _find_frequent_fingerprints(
        _occurrences(candidates), sequence_count, min_support
    ).join(cells, "itinerary")
    route_expr = "array_join(slice(cells, start, length), '>') AS route"
    routes = materialize(
        frequent_sequences.selectExpr(route_expr, "vehicle_days", "vehicles")
    )
    subroute = explode(
        array(
            *[
                regexp_replace("route", pattern, "")
                for pattern in ("^[^>]*>", ">[^>]*$")
            ]
        )
    )
    subsumed_routes = routes.filter(col("route").contains(">")).select(
        subroute.alias("route"), "vehicle_days"
    )
    closed_routes = routes.join(
        subsumed_routes.hint("merge"), subsumed_routes.columns, "left_anti"
    )
    return closed_routes.select(
        "route", size(split("route", ">")).alias("cells"), "vehicle_days", "vehicles"
    )
