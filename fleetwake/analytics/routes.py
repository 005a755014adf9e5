"""Find vehicles with similar routes on the same day.

A *route* is the set of grid cells in which a vehicle reported on one UTC day. It is stored as one 64-bit
mask per block of 8 by 8 cells, so a route is never collected into a single value. Identical routes are
deduplicated before comparison. MinHash LSH generates candidate pairs, which are then verified using exact
Jaccard similarity.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from fleetwake.analytics.movement import filter_valid_reports
from fleetwake.functions.geo import map_cell
from fleetwake.functions.times import day_of
from fleetwake.operators.frames import union_all
from fleetwake.operators.graphs import encode_grid_node
from fleetwake.operators.skew import HotKeys, salted_join
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_updates

ROUTE_CELLS_PER_DEGREE = 200
MIN_ROUTE_CELLS = 10
MIN_SIMILARITY = Fraction(3, 5)

# With 5 x 8 bands of 4 hashes, 99.6% of pairs at similarity 0.6 become candidates, versus only 6% at 0.2.
_BAND_GROUPS = 5
_BANDS_PER_GROUP = 8
_HASHES_PER_BAND = 4

_ROUTE_KEYS = ["event_day", "vehicle_id"]


def _meets_min_similarity(numerator: Column, denominator: Column) -> Column:
    return (
        numerator * MIN_SIMILARITY.denominator >= denominator * MIN_SIMILARITY.numerator
    )


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def _build_route_bitmaps(updates: DataFrame) -> DataFrame:
    row, col = map_cell(ROUTE_CELLS_PER_DEGREE)
    cells = filter_valid_reports(updates).select(
        day_of("updated_at").alias("event_day"),
        "vehicle_id",
        encode_grid_node(shiftright(row, 3), shiftright(col, 3)).alias("block"),
        (pmod(row, 8) * 8 + pmod(col, 8)).alias("bit"),
    )
    return cells.groupBy(*_ROUTE_KEYS, "block").agg(
        expr("bit_or(shiftleft(1L, bit))").alias("mask")
    )


def _summarize_routes(bitmaps: DataFrame) -> DataFrame:
    """Return the cell count and ``leader`` of each route with at least ``MIN_ROUTE_CELLS`` cells.

    The leader is the lowest vehicle ID with an identical route on the same day.
    """
    fingerprint = [
        bit_xor(xxhash64(lit(half), "block", "mask")).alias(half)
        for half in ("high", "low")
    ]
    routes = bitmaps.groupBy(*_ROUTE_KEYS).agg(
        F.sum(bit_count("mask")).alias("cells"), *fingerprint
    )
    routes = routes.filter(F.col("cells") >= MIN_ROUTE_CELLS)
    dedup_keys = ["event_day", "cells", "high", "low"]
    leaders = routes.groupBy(*dedup_keys).agg(F.min("vehicle_id").alias("leader"))
    return salted_join(routes, leaders, HotKeys.find(routes, *dedup_keys)).select(
        *_ROUTE_KEYS, "leader", "cells"
    )


def _assign_lsh_buckets(bitmaps: DataFrame) -> DataFrame:
    """Return one row per leader route and LSH band. Routes whose MinHash values match in a band share a ``bucket``."""
    cells = bitmaps.withColumn("bit", explode(sequence(lit(0), lit(63)))).filter(
        getbit("mask", "bit") == 1
    )
    banded_cells = cells.withColumn(
        "band_group", explode(lit(list(range(_BAND_GROUPS))))
    )
    seeded_cells = banded_cells.withColumn(
        "seed", xxhash64("event_day", "band_group", "block", "bit")
    )

    def build_bucket_sql(band: int) -> str:
        min_hashes = ", ".join(
            f"min(xxhash64({band}, {hash_index}, seed))"
            for hash_index in range(_HASHES_PER_BAND)
        )
        return f"xxhash64({min_hashes})"

    buckets = array(*[expr(build_bucket_sql(band)) for band in range(_BANDS_PER_GROUP)])
    signatures = seeded_cells.groupBy("event_day", "leader", "cells", "band_group").agg(
        buckets.alias("buckets")
    )
    return signatures.select(
        "event_day", explode("buckets").alias("bucket"), "leader", "cells"
    )


def _find_similar_route_pairs(bitmaps: DataFrame) -> DataFrame:
    """Return pairs of distinct leaders with similar routes.

    ``shared_cells`` and ``all_cells`` are the sizes of the routes' intersection and union.
    """
    buckets = materialize(_assign_lsh_buckets(bitmaps))
    is_candidate = (F.col("leader_a") < F.col("leader_b")) & _meets_min_similarity(
        least("cells_a", "cells_b"), greatest("cells_a", "cells_b")
    )
    join_sides = [
        _add_column_suffix(buckets, suffix, "leader", "cells") for suffix in "ab"
    ]
    hot_buckets = HotKeys.for_pairing(buckets, "event_day", "bucket")
    candidate_pairs = (
        salted_join(*join_sides, hot_buckets, where=is_candidate)
        .drop("bucket")
        .distinct()
    )

    masks = bitmaps.select("event_day", "leader", "block", "mask")
    intersection_size = F.sum(bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))))
    return (
        candidate_pairs.join(
            _add_column_suffix(masks, "a", "leader", "mask"), ["event_day", "leader_a"]
        )
        .join(
            _add_column_suffix(masks, "b", "leader", "mask"),
            ["event_day", "leader_b", "block"],
        )
        .groupBy(*candidate_pairs.columns)
        .agg(
            intersection_size.alias("shared_cells"),
            (F.col("cells_a") + F.col("cells_b") - intersection_size).alias(
                "all_cells"
            ),
        )
        .filter(_meets_min_similarity(F.col("shared_cells"), F.col("all_cells")))
    )


def similar_daily_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pooling candidates: vehicle pairs whose same-day routes have a Jaccard similarity of at least 60%.

    Every returned pair is verified exactly, and pairs with identical routes are always found. Other pairs
    have a false negative rate of at most 0.4%.
    """
    bitmaps = materialize(_build_route_bitmaps(read_updates(spark, data_dir)))
    routes = materialize(_summarize_routes(bitmaps))
    leaders = routes.filter(F.col("vehicle_id") == F.col("leader"))
    self_pairs = leaders.selectExpr(
        "event_day",
        "leader AS leader_a",
        "leader AS leader_b",
        "cells AS shared_cells",
        "cells AS all_cells",
    )
    leader_pairs = union_all(
        [
            self_pairs,
            _find_similar_route_pairs(bitmaps.join(leaders, _ROUTE_KEYS)).select(
                *self_pairs.columns
            ),
        ]
    )

    members = routes.select("event_day", "leader", "vehicle_id")
    members_a, members_b = (
        _add_column_suffix(members, suffix, "leader", "vehicle_id") for suffix in "ab"
    )
    pairs_with_vehicle_a = materialize(
        salted_join(
            members_a,
            leader_pairs,
            HotKeys.for_pairing(members_a, "event_day", "leader_a"),
        )
    )
    vehicle_id_a = F.col("vehicle_id_a")
    vehicle_id_b = F.col("vehicle_id_b")
    is_unique_pair = (F.col("leader_a") != F.col("leader_b")) | (
        vehicle_id_a < vehicle_id_b
    )
    return salted_join(
        pairs_with_vehicle_a,
        members_b,
        HotKeys.for_pairing(pairs_with_vehicle_a, "event_day", "leader_b"),
        where=is_unique_pair,
    ).select(
        "event_day",
        least(vehicle_id_a, vehicle_id_b).alias("vehicle_a"),
        greatest(vehicle_id_a, vehicle_id_b).alias("vehicle_b"),
        "shared_cells",
        (F.col("shared_cells") / F.col("all_cells")).alias("similarity"),
    )
