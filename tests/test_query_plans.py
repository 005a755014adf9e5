"""Test physical plans for scan pruning, join strategy, and shuffle count and size."""

from __future__ import annotations

import re
from datetime import date

import pytest

from fleetwake import analytics
from fleetwake.functions.geo import latest_position
from fleetwake.operators.proximity import find_pairs_within_distance
from fleetwake.plans.normalize import table_rows
from fleetwake.plans.operations import count_operations
from fleetwake.schemas import REGISTER
from fleetwake.sources.tables import read_event_tables, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def scattered(spark):
    """Return 3000 positions across the globe, with AQE disabled so that plans do not change at runtime."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    coord_exprs = [
        "pmod(hash(id), 160000) / 1e3 - 80 AS lat",
        "pmod(hash(id, 1), 360000) / 1e3 - 180 AS long",
    ]
    return session.range(3000).selectExpr(
        "id", "TIMESTAMP_NTZ '2019-05-01 08:00' AS updated_at", *coord_exprs
    )


def _measure_last_shuffle(df) -> tuple[int, float]:
    """Execute ``df`` and return the row count and mean row size in bytes of its last shuffle."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    row_count, total_bytes = (
        node.metrics().apply(name).value()
        for name in ("shuffleRecordsWritten", "dataSize")
    )
    return row_count, total_bytes / row_count


def test_pair_search_limits_shuffle_row_count_and_width(scattered):
    row_count, row_bytes = _measure_last_shuffle(
        find_pairs_within_distance(scattered, [], "id", 100.0)
    )
    assert row_count < 1.5 * scattered.count()
    assert row_bytes <= 72


def test_latest_position_shuffles_a_single_copy_of_the_position(scattered):
    _, row_bytes = _measure_last_shuffle(
        scattered.groupBy(scattered.id % 100).agg(latest_position())
    )
    assert row_bytes <= 56


@pytest.mark.parametrize(
    "name",
    [
        "daily_driven_distance",
        "vehicle_odometer",
        "vehicle_legs",
        "vehicle_trips",
        "speed_gated_daily_distance",
    ],
)
def test_per_vehicle_job_without_hot_keys_uses_one_pruned_scan_and_one_shuffle(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(getattr(analytics, name)(spark, sample_dir))
    assert (_count_operators(plan, "Scan"), _count_operators(plan, "Exchange")) == (
        1,
        1,
    )
    assert "organization_id" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(vehicle_id\)", plan)
    assert "Python" not in plan


def test_count_operations_uses_only_equi_joins(spark, sample_dir, plan_of):
    plan = plan_of(
        count_operations(read_event_tables(spark, sample_dir), [date(2019, 5, 22)])
    )
    assert _count_operators(plan, "(CartesianProduct|BroadcastNestedLoopJoin)") == 0


def test_top_vehicles_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(analytics.top_vehicles_by_distance(spark, sample_dir)),
    )


def test_event_table_scan_prunes_partitions_and_nested_fields(
    spark, odd_dir, storage, plan_of
):
    storage.raw.overwrite_partitions(read_table(spark, odd_dir, "raw_events"))
    plan = plan_of(table_rows(storage.raw.read(), REGISTER))
    assert re.search(r"PartitionFilters: .*= register", plan)
    assert re.search(r"ReadSchema: .*data:struct<id:string>>", plan)
