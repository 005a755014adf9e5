"""Check that jobs with approximate or non-unique results stay within their stated tolerance of the exact answer."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from fleetwake.analytics import (
    approx_weekly_active_vehicles,
    plan_minimum_fleet,
    similar_daily_routes,
)
from tests.brute_force import (
    douglas_peucker_count,
    max_simplification_error,
    haversine,
    max_bipartite_matching_size,
)
from tests.comparing import assert_same_rows, index_by_key, run_reference_query, rows_of
from tests.made_up import write_tables

on_both_data_sets = pytest.mark.parametrize("data", ["sample", "odd"])


@on_both_data_sets
@pytest.mark.parametrize(
    ("job", "exact_sql", "estimates"),
    [
        ("approx_area_covered", "exact_area_covered", ["cells"]),
        (
            "approx_weekly_active_vehicles",
            "exact_weekly_active_vehicles",
            ["day_vehicles", "week_vehicles"],
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(
    result, data_dir, exact_sql, estimates
):
    expected = run_reference_query(data_dir, exact_sql)
    assert_same_rows(result.drop_columns(estimates), expected.drop_columns(estimates))
    actual = index_by_key(result, "organization_id", "date")
    for key, row in index_by_key(expected, "organization_id", "date").items():
        for column in estimates:
            assert actual[key][column] == pytest.approx(row[column], rel=0.05)


@on_both_data_sets
@pytest.mark.parametrize("job", ["approx_daily_speed_quantiles"])
def test_speed_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    speeds_by_day = defaultdict(list)
    for leg in (
        run_reference_query(data_dir, "moving_legs").sort_by("speed_mps").to_pylist()
    ):
        speeds_by_day[leg["updated_at"].date()].append(leg["speed_mps"])
    assert sorted(result["event_day"].to_pylist()) == sorted(speeds_by_day)
    for row in result.to_pylist():
        speeds = speeds_by_day[row["event_day"]]
        assert row["legs"] == len(speeds)
        for column, quantile in (("p50_mps", 0.5), ("p90_mps", 0.9), ("p99_mps", 0.99)):
            lower_bound = speeds[
                max(1, math.floor((quantile - 0.005) * len(speeds))) - 1
            ]
            upper_bound = speeds[
                min(len(speeds), math.ceil((quantile + 0.005) * len(speeds))) - 1
            ]
            assert lower_bound - 1e-9 <= row[column] <= upper_bound + 1e-9


def _assert_finds_similar_routes(result, data_dir):
    key_cols = ("event_day", "vehicle_a", "vehicle_b")
    actual = index_by_key(result, *key_cols)
    expected = index_by_key(
        run_reference_query(data_dir, "all_similar_routes"), *key_cols
    )
    assert all(row == expected.get(pair) for pair, row in actual.items())
    assert len(actual) >= math.floor(0.9 * len(expected))
    assert all(
        pair in actual for pair, row in expected.items() if row["similarity"] == 1
    )


@on_both_data_sets
@pytest.mark.parametrize("job", ["similar_daily_routes"])
def test_similar_routes_have_exact_scores_and_high_recall(result, data_dir):
    _assert_finds_similar_routes(result, data_dir)


def test_identical_routes_are_paired_within_and_across_groups(strained_spark, tmp_path):
    rng = random.Random(3)
    noon = datetime(2019, 5, 20, 12)
    first_cells = [0] * 20 + [2] * 15 + [rng.randrange(-30, 30) for _ in range(20)]
    first_cell_by_vehicle = {
        f"v{rng.random()}": first_cell for first_cell in first_cells
    }
    updates = [
        (
            vehicle_id,
            noon + timedelta(minutes=step),
            -0.001,
            (first_cell + step + 0.5) / 200,
            noon.date(),
            None,
        )
        for vehicle_id, first_cell in first_cell_by_vehicle.items()
        for step in range(20)
    ]
    data_dir = write_tables(tmp_path, update_events=updates)
    result = similar_daily_routes(strained_spark, data_dir).toArrow()
    assert result.num_rows >= math.comb(35, 2)
    _assert_finds_similar_routes(result, data_dir)


@on_both_data_sets
@pytest.mark.parametrize("job", ["simplify_daily_tracks"])
def test_simplified_tracks_meet_error_and_point_count_bounds(result, data_dir):
    retained_fixes = index_by_key(result, "vehicle_id", "updated_at")
    fixes = index_by_key(
        run_reference_query(data_dir, "vehicle_fixes").sort_by("updated_at"),
        "vehicle_id",
        "updated_at",
    )
    assert all(fix == fixes.get(key) for key, fix in retained_fixes.items())
    tracks = defaultdict(list)
    for vehicle_id, updated_at in fixes:
        tracks[vehicle_id, updated_at.date()].append((vehicle_id, updated_at))
    reference_count = 0
    for track in tracks.values():
        long_scale = math.cos(math.radians(fixes[track[0]]["lat"]))
        polyline = [
            (111_195 * fixes[key]["long"] * long_scale, 111_195 * fixes[key]["lat"])
            for key in track
        ]
        assert (
            max_simplification_error(polyline, [key in retained_fixes for key in track])
            <= 25 + 1e-6
        )
        reference_count += douglas_peucker_count(polyline, 25)
    assert len(retained_fixes) <= 1.25 * reference_count


def _get_planned_and_optimal_fleet_sizes(plan, data_dir: str) -> list[tuple[int, int]]:
    """Assert that the plan is feasible and covers every journey, and return (planned, optimal) fleet sizes per day."""
    fixes = index_by_key(
        run_reference_query(data_dir, "vehicle_fixes"), "vehicle_id", "updated_at"
    )
    journeys_by_day = defaultdict(list)
    planned, expected = (
        index_by_key(table, "vehicle_id", "left_at")
        for table in (plan, run_reference_query(data_dir, "vehicle_journeys"))
    )
    durations = {
        key: (row["arrived_at"] - row["left_at"]).total_seconds()
        for key, row in planned.items()
    }
    assert durations == {key: row["seconds"] for key, row in expected.items()}

    def can_follow(journey: dict, candidate: dict) -> bool:
        end = fixes[journey["vehicle_id"], journey["arrived_at"]]
        start = fixes[candidate["vehicle_id"], candidate["left_at"]]
        meters = haversine((end["lat"], end["long"]), (start["lat"], start["long"]))
        return (
            meters <= 10_000
            and (candidate["left_at"] - journey["arrived_at"]).total_seconds()
            >= meters / 5
        )

    for journey in plan.sort_by(
        [("planned_vehicle", "ascending"), ("left_at", "ascending")]
    ).to_pylist():
        assert journey["event_day"] == journey["left_at"].date()
        journeys_by_day[journey["event_day"]].append(journey)
    fleet_sizes = []
    for journeys in journeys_by_day.values():
        assert all(
            can_follow(a, b)
            for a, b in pairwise(journeys)
            if a["planned_vehicle"] == b["planned_vehicle"]
        )
        adjacency = [
            [
                i
                for i, candidate in enumerate(journeys)
                if can_follow(current, candidate)
            ]
            for current in journeys
        ]
        fleet_sizes.append(
            (
                len({row["planned_vehicle"] for row in journeys}),
                len(journeys) - max_bipartite_matching_size(adjacency),
            )
        )
    return fleet_sizes


@on_both_data_sets
@pytest.mark.parametrize("job", ["plan_minimum_fleet"])
def test_fleet_plan_minimizes_vehicle_count(result, data_dir):
    fleet_sizes = _get_planned_and_optimal_fleet_sizes(result, data_dir)
    assert fleet_sizes and all(planned == optimal for planned, optimal in fleet_sizes)


@pytest.mark.parametrize(("journeys", "rows_per_task"), [(900, 600), (120, 8)])
def test_fleet_plan_split_across_tasks_minimizes_vehicle_count(
    spark, tmp_path, journeys, rows_per_task
):
    rng, updates = random.Random(1), []
    for vehicle_id in range(journeys):
        start, duration_minutes = datetime(2019, 5, 1, 6) + timedelta(
            hours=rng.uniform(0, 8)
        ), rng.uniform(10, 50)
        lat, long = 52 + rng.random() / 20, 13 + rng.random() / 20
        stop_fixes = [
            (0, lat),
            (3, lat),
            (3 + duration_minutes, lat + 0.03),
            (6 + duration_minutes, lat + 0.03),
        ]
        updates += [
            (
                str(vehicle_id),
                start + timedelta(minutes=offset),
                y,
                long,
                start.date(),
                None,
            )
            for offset, y in stop_fixes
        ]
    data_dir = write_tables(tmp_path, update_events=updates)
    plan = plan_minimum_fleet(spark, data_dir, rows_per_task=rows_per_task).toArrow()
    ((planned, optimal),) = _get_planned_and_optimal_fleet_sizes(plan, data_dir)
    assert planned == optimal


def test_weekly_vehicle_counts_use_summaries_from_previous_runs(spark, tmp_path):
    def run_job(day: int, *vehicle_ids: str):
        updates = [
            (vehicle_id, None, None, None, date(2019, 5, day), "north")
            for vehicle_id in vehicle_ids
        ]
        data_dir = write_tables(tmp_path / str(day), update_events=updates)
        return approx_weekly_active_vehicles(
            spark, data_dir, str(tmp_path / "summaries")
        )

    run_job(1, "a", "")
    run_job(7, "a", "b")
    assert sorted(
        rows_of(run_job(8, "c", "c"), "date", "day_vehicles", "week_vehicles")
    ) == [
        (date(2019, 5, 1), 2, 2),
        (date(2019, 5, 7), 2, 3),
        (date(2019, 5, 8), 1, 3),
    ]
