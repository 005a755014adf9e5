"""Build the operations table, which maps vehicles to the operating periods they worked in.

Logically, each vehicle's register events are cross joined with its deregister events, and a pair matches a period
if either timestamp falls within it. The cross join is never materialized: only events within a period are looked
up, and the number of pairs behind each result row is computed from counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from fleetwake.functions.times import dates_between, is_on_dates, truncate_time_columns
from fleetwake.operators.frames import create_local_df, sum_or_zero, union_all
from fleetwake.operators.intervals import IntervalIndex
from fleetwake.operators.skew import HotKeys, repeat_rows, salted_join
from fleetwake.schemas import CREATE, DELETE, DEREGISTER, OPERATION_TABLE, REGISTER
from fleetwake.sources.scratch import (
    materialization_scope,
    materialize,
    materialize_with_metric,
)
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import EventTables, read_event_tables
from fleetwake.sources.warehouse import Warehouse


def exclude_deleted_periods(
    creates: DataFrame, deletes: DataFrame, *extra_keys: str
) -> DataFrame:
    """Anti-join creates with deletes on the period ID and ``extra_keys``, regardless of when the delete occurred."""
    join_keys = ["operating_period_id", *extra_keys]
    return creates.join(deletes.select(*join_keys).distinct(), join_keys, "left_anti")


def get_events_by_run_date(
    tables: EventTables, run_dates: Sequence[date], hindsight: bool = True
) -> EventTables:
    """Replicate period and duty events for each ``run_date``. Without ``hindsight``, exclude events from later dates."""
    run_date_column = explode(lit(list(run_dates)))
    is_visible = "true" if hindsight else "date <= run_date"
    kinds = (CREATE, DELETE, REGISTER, DEREGISTER)
    return {
        kind: tables[kind].withColumn("run_date", run_date_column).filter(is_visible)
        for kind in kinds
    }


def build_period_index(
    run_tables: EventTables, run_dates: Sequence[date]
) -> IntervalIndex:
    """Index the non-deleted periods created on each run date, truncated to seconds and counted in ``creates``."""
    creates = (
        run_tables[CREATE]
        .filter(is_on_dates("date", run_dates))
        .filter("date = run_date")
    )
    active = exclude_deleted_periods(creates, run_tables[DELETE], "run_date").drop(
        "created_at", "date", "organization_id"
    )
    periods = (
        truncate_time_columns(active)
        .groupBy(*active.columns)
        .agg(count("*").alias("creates"))
    )
    return IntervalIndex(periods, "start", "finish", ["run_date"])


def get_duty_events(run_tables: EventTables) -> DataFrame:
    """Union register and deregister events that have a vehicle ID, with ``is_register`` and whole-second ``event_at``."""
    events = union_all(
        run_tables[kind].selectExpr(
            "run_date",
            "vehicle_id",
            f"{kind.time_column} AS event_at",
            f"{flag} AS is_register",
        )
        for kind, flag in ((REGISTER, True), (DEREGISTER, False))
    )
    return truncate_time_columns(events.dropna(subset="vehicle_id"))


def count_operations(
    tables: EventTables, run_dates: Sequence[date], hindsight: bool = True
) -> DataFrame:
    """Compute the operations table rows for ``run_dates``, with each row's multiplicity in ``copies``."""
    run_tables = get_events_by_run_date(tables, run_dates, hindsight)
    keys = ["run_date", "vehicle_id"]
    events = get_duty_events(run_tables)
    deregisters = events.filter("NOT is_register")
    events_in_period = build_period_index(run_tables, run_dates).join(
        events, "event_at"
    )
    vehicle_periods = events_in_period.groupBy(
        *keys, "operating_period_id", "start", "finish", "creates"
    ).agg(count_if("is_register").alias("registers_inside"))
    register_counts = (
        events.filter("is_register").groupBy(*keys).agg(count("*").alias("registers"))
    )
    deregister_counts = deregisters.groupBy(*keys, "event_at").agg(
        count("*").alias("ends")
    )
    matches = salted_join(
        deregister_counts,
        vehicle_periods.join(register_counts, keys),
        HotKeys.for_pairing(deregisters, *keys),
    )
    # A deregister within a period pairs with all of the vehicle's registers; any other pairs only with those within it.
    return matches.selectExpr(
        "run_date AS date",
        "vehicle_id",
        "operating_period_id",
        "start AS operation_start",
        "if(event_at < finish, event_at, finish) AS operation_finish",
        "creates * ends * if(event_at BETWEEN start AND finish, registers, registers_inside) AS copies",
    ).filter("copies > 0")


@materialization_scope()
def write_operations(
    warehouse: Warehouse, tables: EventTables, *run_dates: date, hindsight: bool = True
) -> None:
    """Overwrite the operations table partitions for ``run_dates``, one at a time.

    Uses events from all dates in ``tables`` or, without ``hindsight``, only those up to each run date.
    """
    operation_counts, total_rows = materialize_with_metric(
        count_operations(tables, run_dates, hindsight), sum_or_zero("copies")
    )
    operations = repeat_rows(
        operation_counts, "copies", expected_rows=total_rows // len(run_dates)
    )
    for run_date in run_dates:
        warehouse.replace_date(OPERATION_TABLE, run_date, operations)


def vehicle_operation_metadata(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2019, 5, 22),
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Map vehicles to the operating periods created on ``run_date`` and return that partition of the table."""
    warehouse = (storage or StorageLayout.temporary(spark)).warehouse
    warehouse.create_tables([OPERATION_TABLE])
    write_operations(warehouse, read_event_tables(spark, data_dir), run_date)
    return warehouse.read(OPERATION_TABLE).filter(col("date") == run_date)


def refresh_operation_metadata(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 5, 25),
    last: date = date(2019, 5, 28),
) -> DataFrame:
    """Compare row and period counts in past operations table partitions before and after reprocessing.

    Each partition is written as of its run date, then rewritten to include later deletes and deregisters.
    """
    warehouse = StorageLayout.temporary(spark).warehouse
    tables = read_event_tables(spark, data_dir)
    warehouse.create_tables([OPERATION_TABLE])
    days = dates_between(first, last)

    def get_counts(suffix: str) -> DataFrame:
        period_count = count_distinct("operating_period_id").alias(f"periods_{suffix}")
        return (
            warehouse.read(OPERATION_TABLE)
            .groupBy("date")
            .agg(count("*").alias(f"rows_{suffix}"), period_count)
        )

    write_operations(warehouse, tables, *days, hindsight=False)
    before = materialize(get_counts("before"))
    write_operations(warehouse, tables, *days)
    report = (
        create_local_df(spark, zip(days), "date date")
        .join(before, "date", "left")
        .join(get_counts("after"), "date", "left")
    )
    return report.select(
        "date", "rows_before", "rows_after", "periods_before", "periods_after"
    ).fillna(0)
