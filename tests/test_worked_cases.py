"""Tests on small synthetic datasets, checked against hand-computed results or an alternative code path."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from fleetwake import analytics, quality
from fleetwake.functions.times import dates_between
from fleetwake.plans.operations import count_operations
from fleetwake.session import HOT_KEY_ROWS_CONF
from fleetwake.sources.tables import read_event_tables
from tests.comparing import rows_of
from tests.made_up import write_tables

DAY, NEXT_DAY = date(2019, 5, 1), date(2019, 5, 2)


def _timestamp_at(hours: float) -> datetime:
    return datetime(2019, 5, 1) + timedelta(hours=hours)


def test_overnight_shift_marks_start_date_stale(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        create_events=[
            ("p", _timestamp_at(1), _timestamp_at(8), _timestamp_at(23), DAY, "north")
        ],
        register_events=[
            ("owl", _timestamp_at(20), DAY, "north"),
            ("early", _timestamp_at(7), DAY, "north"),
        ],
        deregister_events=[
            ("owl", _timestamp_at(26), NEXT_DAY, "north"),
            ("early", _timestamp_at(26), NEXT_DAY, "north"),
        ],
    )
    assert rows_of(quality.stale_run_dates(spark, data_dir)) == {(DAY, 0, 1, 0): 1}


def test_all_dates_changed_by_later_events_are_reported_as_stale(spark, tmp_path):
    rng = random.Random(1)
    days = dates_between(DAY, DAY + timedelta(39))

    def make_shift_event(vehicle_id: int, hours: float) -> tuple:
        event_time = _timestamp_at(24 * vehicle_id + hours)
        return (
            str(vehicle_id),
            event_time,
            event_time.date() + timedelta(rng.random() < 0.15),
            "north",
        )

    def make_period_event(i: int, delay_days: int = 0) -> tuple:
        return (
            str(i),
            None,
            _timestamp_at(24 * i + 8),
            _timestamp_at(24 * i + 20),
            days[i] + timedelta(delay_days),
            "north",
        )

    data_dir = write_tables(
        tmp_path,
        create_events=[make_period_event(i) for i in range(40)],
        delete_events=[make_period_event(i, delay_days=i % 2) for i in range(0, 40, 9)],
        register_events=[make_shift_event(i, rng.uniform(4, 22)) for i in range(40)],
        deregister_events=[make_shift_event(i, rng.uniform(14, 28)) for i in range(40)],
    )
    tables = read_event_tables(spark, data_dir)
    original, recomputed = (
        rows_of(count_operations(tables, days, hindsight))
        for hindsight in (False, True)
    )
    changed_dates = {
        row[0] for row in (original - recomputed) + (recomputed - original)
    }
    assert 10 < len(changed_dates) < 30
    assert (
        changed_dates
        <= {row.date for row in quality.stale_run_dates(spark, data_dir).collect()}
        != set(days)
    )


def test_period_staffing_with_two_overlapping_shifts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        create_events=[
            ("p", _timestamp_at(1), _timestamp_at(8), _timestamp_at(12), DAY, "north")
        ],
        register_events=[
            ("a", _timestamp_at(7), DAY, "north"),
            ("b", _timestamp_at(9), DAY, "north"),
            ("c", _timestamp_at(8), DAY, "south"),
        ],
        deregister_events=[
            ("a", _timestamp_at(10), DAY, "north"),
            ("b", _timestamp_at(11), DAY, "north"),
        ],
    )
    (staffing,) = analytics.period_staffing(spark, data_dir).collect()
    assert (
        staffing.peak_vehicles,
        staffing.mean_vehicles,
        staffing.unstaffed_seconds,
    ) == (2, 1, 3600)


def test_only_exact_duplicate_objects_are_reported_as_redelivered(spark, tmp_path):
    objects = {
        "data/b": "xy",
        "data/a": "xy",
        "data/swapped": "yx",
        "data/longer": "xyz",
        "tmp/c": "xy",
    }
    lines = [
        (key, line_number, _timestamp_at(hour), line)
        for hour, (key, content) in enumerate(objects.items())
        for line_number, line in enumerate(content, 1)
    ]
    result_df = quality.redelivered_objects(
        spark, write_tables(tmp_path, event_lines=lines)
    )
    assert rows_of(result_df) == {("data/a", _timestamp_at(1), 2, "data/b"): 1}


def test_tracker_fault_report_counts_each_fault_type(spark, tmp_path):
    coordinates = [
        (52.0, 13.0),
        (13.0, 52.0),
        (52.0, 13.0),
        (52.0, 13.0),
        (53.0, 13.0),
        (52.0, 13.0),
        (0.0, 0.0),
    ]
    updates = [
        ("van", _timestamp_at(8 + minute / 60), *lat_lng, DAY, None)
        for minute, lat_lng in enumerate(coordinates)
    ]
    updates += [
        ("van", event_time, 52.0, 13.0, DAY, None)
        for event_time in (None, datetime(1970, 1, 1))
    ]
    result_df = quality.tracker_fault_report(
        spark, write_tables(tmp_path, update_events=updates)
    )
    assert rows_of(result_df) == {("van", 9, 1, 1, 1, 2, 1): 1}


def test_id_variants_map_to_most_frequent_spelling(spark, tmp_path):
    spelling_counts = Counter({"van": 3, "VAN": 1, " van ": 2, "bus": 1})
    updates = [
        (vehicle_id, _timestamp_at(8), 52.0, 13.0, DAY, None)
        for vehicle_id in spelling_counts.elements()
    ]
    result_df = quality.vehicle_id_variants(
        spark, write_tables(tmp_path, update_events=updates)
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (" van ", 2, "van"),
        ("VAN", 1, "van"),
    ]


@pytest.mark.parametrize(
    ("fixes", "sway", "hot_key_rows"), [(60_000, 0, 50_000), (3000, 0.002, 400)]
)
def test_track_simplification_is_independent_of_hot_key_threshold(
    spark, tmp_path, fixes, sway, hot_key_rows
):
    updates = [
        (
            "van",
            _timestamp_at(second / 3600),
            52 + sway * math.sin(second / 50) ** 3,
            13 + second / 1e5,
            DAY,
            None,
        )
        for second in range(fixes)
    ]
    data_dir = write_tables(tmp_path, update_events=updates)
    session = spark.newSession()
    results = []
    for threshold in (hot_key_rows, 100_000):
        session.conf.set(HOT_KEY_ROWS_CONF, threshold)
        results.append(rows_of(analytics.simplify_daily_tracks(session, data_dir)))
    assert results[0] == results[1]
    # Simplification retains both endpoints, plus the 19 extrema of the oscillating track.
    assert len(results[0]) >= 21 if sway else len(results[0]) == 2
