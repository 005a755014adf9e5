"""Test every job that has an exact result against its reference SQL query."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from fleetwake.analytics import standby_points
from fleetwake.expected import has_expected_sql
from fleetwake.jobs import JOBS
from fleetwake.plans import vehicle_position_data
from tests.comparing import assert_same_rows, run_reference_query
from tests.made_up import generate_edge_case_tables, write_tables

EXACT_JOBS = [name for name in JOBS if has_expected_sql(name)]


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_job_matches_reference_query(job, result, data_dir):
    assert_same_rows(result, run_reference_query(data_dir, job))


@pytest.mark.parametrize(
    "job", sorted(JOBS.keys() - EXACT_JOBS - {"compact_update_files"})
)
@pytest.mark.parametrize("data", ["empty"])
def test_approximate_and_model_jobs_return_no_rows_for_empty_input(result):
    assert result.num_rows == 0


def test_position_data_preserves_duplicates_under_heavy_skew(strained_spark, tmp_path):
    reports = generate_edge_case_tables(seed=3)["update_events"]
    reports += [
        ("a", datetime(2019, 5, 22, 8, 10), 52.5, 13.4, date(2019, 5, 22), "north")
    ] * (len(reports) // 2)
    data_dir = write_tables(tmp_path, update_events=reports)
    assert_same_rows(
        vehicle_position_data(strained_spark, data_dir),
        run_reference_query(data_dir, "vehicle_position_data"),
    )


def test_standby_point_with_empty_cluster_keeps_its_position(spark, tmp_path):
    # The second densest cell has its GPS fixes at both edges, each group adjacent to a neighbouring cell's fixes.
    counts_by_lat = {52.0099: 60, 52.0101: 25, 52.0199: 25, 52.0201: 40}
    reports = [
        (f"{lat}-{i}", datetime(2019, 5, 1), lat, 13.005, date(2019, 5, 1), None)
        for lat, count in counts_by_lat.items()
        for i in range(count)
    ]
    data_dir = write_tables(tmp_path, update_events=reports)
    points = standby_points(spark, data_dir).toArrow().sort_by("point_no")
    assert points["fixes"].to_pylist() == [85, 0, 65]
    assert_same_rows(points, run_reference_query(data_dir, "standby_points"))


def test_jobs_handle_timestamps_outside_years_1_to_9999_without_data_loss(
    spark, tmp_path
):
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "0001-01-01T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
        "2019-06-01T08:00:00Z",
    ]
    epoch = datetime.fromisoformat("1970-01-01T00:00:00Z")
    epoch_micros = [
        round((datetime.fromisoformat(ts) - epoch).total_seconds()) * 10**6
        for ts in timestamps
    ]
    events = [
        {
            "event": "update",
            "at": ts,
            "data": {"id": "van", "location": {"lat": 52, "lng": 13 + i}},
        }
        for i, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(
        tmp_path,
        event_lines=[
            ("data/2019-06-01", i, datetime(2019, 6, 1), json.dumps(e))
            for i, e in enumerate(events)
        ],
        update_events=[
            ("van", ts, 52.0, 13.5 + i, date(2019, 5, 22), "north")
            for i, ts in enumerate(epoch_micros)
        ],
        register_events=[
            ("van", ts, date(2019, 5, 22), "north") for ts in epoch_micros
        ],
    )
    jobs = [
        *(
            "daily_run",
            "backfill_days",
            "resume_stopped_backfill",
            "rerun_day_after_late_objects",
        ),
        *(
            "vehicle_position_day",
            "stream_deduplicate_updates",
            "stream_driven_distance",
            "stream_active_vehicles",
        ),
        *("stream_reporting_sessions", "stream_first_position_after_register"),
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        for job, actual in zip(
            jobs, pool.map(lambda job: JOBS[job](spark, data_dir).toArrow(), jobs)
        ):
            assert_same_rows(actual, run_reference_query(data_dir, job))
