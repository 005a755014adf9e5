"""Test that larger tables increase task count rather than task size, without affecting results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    ceil,
    col,
    expr,
    floor,
    spark_partition_id,
)

from fleetwake import analytics
from fleetwake.analytics.lines import _build_itineraries, _occurrences
from fleetwake.analytics.movement import stop_timeline
from fleetwake.analytics.places import ZOOM_LEVELS, _aggregate_sightings
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import Timeline
from fleetwake.session import HOT_KEY_ROWS_CONF, TASK_ROWS_CONF
from fleetwake.sources.tables import read_updates
from tests.comparing import assert_same_rows, run_reference_query
from tests.made_up import generate_edge_case_tables, write_tables

ROWS_PER_TASK = 400


@pytest.fixture(scope="module")
def narrow_spark(spark):
    """Return a session with too few shuffle partitions and thresholds that treat small tables as large."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": 2,
        TASK_ROWS_CONF: ROWS_PER_TASK,
        HOT_KEY_ROWS_CONF: 40,
    }.items():
        session.conf.set(name, value)
    return session


def _max_per_partition(rows: DataFrame, amount: str = "count(*)") -> int:
    return max(
        size
        for _, size in rows.groupBy(spark_partition_id()).agg(expr(amount)).collect()
    )


@pytest.mark.parametrize("size", [6000, 24_000])
def test_rows_sorted_per_task_stay_bounded_as_table_grows(narrow_spark, size):
    df = narrow_spark.range(size).selectExpr(
        "if(id % 3 = 0, -1, id DIV 12) AS key", "id AS time"
    )
    timeline = Timeline.of(df, HotKeys.find(df, "key"), distinct_on=["time"])
    assert (
        _max_per_partition(timeline.with_neighbours(), "count(previous)")
        < 3 * ROWS_PER_TASK
    )
    assert timeline.rows().count() == size


def test_oversized_keys_are_hot_even_without_skew(narrow_spark):
    df = narrow_spark.range(12_000_000).selectExpr("id % 10 AS key")
    assert list(HotKeys.find(df, "key").counts.values()) == [1_200_000] * 10


def test_travel_times_match_reference_with_small_tasks(narrow_spark, tmp_path):
    data_dir = write_tables(
        tmp_path, update_events=generate_edge_case_tables(seed=2)["update_events"]
    )
    actual = analytics.travel_time_from_depots(narrow_spark, data_dir)
    assert_same_rows(actual, run_reference_query(data_dir, "travel_time_from_depots"))


def test_heatmap_aggregates_daily_visits_compactly_without_losing_days(spark, tmp_path):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(days=day, hours=hour)
        for day in range(-64, 128)
        for hour in (0, 23)
    ]
    data_dir = write_tables(
        tmp_path,
        update_events=[
            ("van", ts, 52.5, 13.4, date(2019, 5, 1), None) for ts in timestamps
        ],
    )
    assert _aggregate_sightings(read_updates(spark, data_dir)).count() == len(
        ZOOM_LEVELS
    ) * (1 + 3)
    actual = analytics.position_heatmap(spark, data_dir).toArrow()
    assert actual["active_days"].to_pylist() == [192] * len(ZOOM_LEVELS)
    assert_same_rows(actual, run_reference_query(data_dir, "position_heatmap"))


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory) -> str:
    """Write a dataset of 600 vehicles on three routes, with four stops per vehicle and three GPS fixes per stop."""
    start = datetime(2019, 5, 1, 8)
    reports = [
        (
            f"van{van}",
            start + timedelta(minutes=10 * stop + 2 * fix),
            52 + stop / 8,
            13.0 + van % 3,
            start.date(),
            None,
        )
        for van in range(600)
        for stop in range(4)
        for fix in range(3)
    ]
    return write_tables(tmp_path_factory.mktemp("fleet"), update_events=reports)


def test_stop_detection_has_bounded_task_size(narrow_spark, fleet_dir):
    stops_df = analytics.vehicle_stops(narrow_spark, fleet_dir)
    assert _max_per_partition(stops_df, "sum(fixes)") < 2 * ROWS_PER_TASK
    assert_same_rows(stops_df, run_reference_query(fleet_dir, "vehicle_stops"))


def test_moving_fixes_are_filtered_before_stop_aggregation(spark, tmp_path):
    start = datetime(2019, 5, 1, 8)
    lats = [52.0] * 4 + [52 + step / 100 for step in range(1, 100)] + [53.0] * 5
    reports = [
        ("van", start + timedelta(minutes=i), lat, 13.0, start.date(), None)
        for i, lat in enumerate(lats)
    ]

    def assert_stationary(lat: Column | str) -> Column:
        return F.max(
            assert_true(
                floor(lat) == ceil(lat), "a fix on the road was aggregated"
            ).isNull()
        )

    updates_df = read_updates(spark, write_tables(tmp_path, update_events=reports))
    stops_df = stop_timeline(updates_df, parked=(assert_stationary, col("lat"))).rows()
    assert sorted(stops_df.select("lat", "fixes", "parked").collect()) == [
        (52.0, 4, True),
        (53.0, 5, True),
    ]


def test_build_itineraries_has_bounded_task_size(narrow_spark, fleet_dir):
    itineraries_df = _build_itineraries(read_updates(narrow_spark, fleet_dir))
    assert (
        _max_per_partition(itineraries_df, "sum(3 * size(cells))") < 2 * ROWS_PER_TASK
    )
    sequences = analytics.recurring_stop_sequences(narrow_spark, fleet_dir).toArrow()
    assert sequences["vehicle_days"].to_pylist() == [200] * 3
    assert_same_rows(
        sequences, run_reference_query(fleet_dir, "recurring_stop_sequences")
    )


@pytest.mark.parametrize("buses", [60, 240])
def test_sequences_per_task_stay_bounded_as_fleet_grows(
    narrow_spark, tmp_path, monkeypatch, buses
):
    start, captured_dfs = datetime(2019, 5, 1, 8), []
    reports = [
        (
            f"bus{bus}",
            start + timedelta(minutes=10 * stop + 4 * fix),
            52 + stop / 8,
            13.0 + bus % 3,
            start.date(),
            None,
        )
        for bus in range(buses)
        for stop in range(12)
        for fix in range(2)
    ]

    def spy_on_occurrences(subsequences_df: DataFrame) -> DataFrame:
        captured_dfs.append(subsequences_df)
        return _occurrences(subsequences_df)

    monkeypatch.setattr("fleetwake.analytics.lines._occurrences", spy_on_occurrences)
    data_dir = write_tables(tmp_path, update_events=reports)
    sequences = analytics.recurring_stop_sequences(narrow_spark, data_dir).toArrow()
    assert [df.count() for df in captured_dfs] == [10 * buses, 55 * buses]
    assert max(map(_max_per_partition, captured_dfs)) < 3 * ROWS_PER_TASK
    assert sequences["cells"].to_pylist() == [12] * 3
    assert_same_rows(
        sequences, run_reference_query(data_dir, "recurring_stop_sequences")
    )
