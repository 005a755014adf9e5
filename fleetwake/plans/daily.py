"""The end-to-end daily pipeline and date-range backfills.

A daily run has three steps: ingest, the five event loads, and the two analytics tables. Each step
overwrites its run date, so all steps are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fleetwake.functions.times import dates_between, is_on_dates
from fleetwake.operators.frames import create_local_df, sum_or_zero, union_all
from fleetwake.plans.ingest import ingest_day
from fleetwake.plans.normalize import load_history, normalize_events
from fleetwake.plans.operations import write_operations
from fleetwake.plans.positions import write_staged_positions
from fleetwake.schemas import (
    EVENT_TYPES,
    OPERATION_TABLE,
    POSITION_TABLE,
    UPDATE,
    WAREHOUSE_TABLE_SCHEMAS,
)
from fleetwake.session import run_concurrently
from fleetwake.sources import files
from fleetwake.sources.objects import (
    LineTableSource,
    Source,
    is_late_arrival,
    open_source,
)
from fleetwake.sources.scratch import materialize
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import read_event_tables

INGEST, EVENTS, ANALYTICS = STEPS = ("ingest", "events", "analytics")
EVENT_LOAD_RETRIES = 2

log = logging.getLogger(__name__)


def _load_with_retries(
    storage: StorageLayout, event_name: str, run_date: date, strict: bool
) -> list[date]:
    load = partial(normalize_events, storage, event_name, run_date, strict=strict)
    for _ in range(EVENT_LOAD_RETRIES):
        try:
            return load()
        except Exception:
            log.warning(
                "loading the %s events of %s failed; trying again",
                event_name,
                run_date,
                exc_info=True,
            )
    return load()


def load_events(storage: StorageLayout, run_date: date, strict: bool = False) -> None:
    """Run the five event loads concurrently. A load that exhausts its retries raises after the others finish."""
    loads = [
        partial(_load_with_retries, storage, event_type.name, run_date, strict)
        for event_type in EVENT_TYPES
    ]
    run_concurrently(storage.spark, loads)


def write_analytics(storage: StorageLayout, run_date: date) -> None:
    """Overwrite one run date in the position and operations tables, using all loaded events."""
    warehouse = storage.warehouse
    tables = {
        event_type: warehouse.read(event_type.table)
        for event_type in EVENT_TYPES
        if event_type is not UPDATE
    }
    writes = [
        partial(write_staged_positions, storage, run_date),
        partial(write_operations, warehouse, tables, run_date),
    ]
    run_concurrently(storage.spark, writes)


def _run_step(
    step: str, source: Source, storage: StorageLayout, run_date: date, strict: bool
) -> bool:
    """Run one pipeline step and return whether the date's remaining steps should run."""
    log.info("%s: %s", run_date, step)
    if step == INGEST:
        return ingest_day(source, storage, run_date, strict)
    if step == EVENTS:
        storage.warehouse.create_tables()
        load_events(storage, run_date, strict)
    else:
        write_analytics(storage, run_date)
    return True


def run_day(
    source: Source, storage: StorageLayout, run_date: date, strict: bool = False
) -> bool:
    """Load one run date through all layers. Return False without writing if it has no source objects.

    Malformed lines and unparseable timestamps are quarantined. With ``strict`` they fail the run instead.
    """
    return all(_run_step(step, source, storage, run_date, strict) for step in STEPS)


def backfill(
    source: Source,
    storage: StorageLayout,
    first: date,
    last: date,
    should_stop: Callable[[date, str], bool] = lambda run_date, step: False,
    strict: bool = False,
) -> list[date]:
    """Load the run dates from ``first`` to ``last``, oldest first, and return the completed dates.

    Each completed step writes a marker file and is skipped on later runs, so a failed or stopped backfill
    resumes when rerun. ``should_stop`` is checked before each step to allow a graceful shutdown.
    No marker is written for a date without source objects, as they may still arrive.
    """
    storage.warehouse.create_tables()
    completed_dates = []
    for run_date in dates_between(first, last):
        for step in STEPS:
            marker_path = f"{storage.progress_path}/{run_date}.{step}"
            if files.exists(storage.spark, marker_path):
                continue
            if should_stop(run_date, step):
                return completed_dates
            if not _run_step(step, source, storage, run_date, strict):
                break
            files.touch(storage.spark, marker_path)
        else:
            completed_dates.append(run_date)
    return completed_dates


def count_table_rows(storage: StorageLayout, days: Sequence[date]) -> DataFrame:
    """Return the ``row_count`` of each of the seven warehouse tables for each of ``days``, including zero counts."""
    all_rows = union_all(
        storage.warehouse.read(table).select("date", lit(table).alias("table_name"))
        for table in WAREHOUSE_TABLE_SCHEMAS
    )
    counts = (
        all_rows.filter(is_on_dates("date", days))
        .groupBy("date", "table_name")
        .agg(count("*").alias("row_count"))
    )
    expected_keys = create_local_df(
        storage.spark,
        product(days, WAREHOUSE_TABLE_SCHEMAS),
        "date date, table_name string",
    )
    return expected_keys.join(counts, ["date", "table_name"], "left").fillna(0)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2019, 6, 1),
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Load the five event tables as history, run the pipeline for one date and return a per-vehicle summary."""
    storage = storage or StorageLayout.temporary(spark)
    storage.warehouse.create_tables()
    load_history(storage, read_event_tables(spark, data_dir))
    run_day(open_source(spark, data_dir), storage, run_date)
    analytics_rows = union_all(
        storage.warehouse.read(table).withColumn(
            "is_position", lit(table == POSITION_TABLE)
        )
        for table in (POSITION_TABLE, OPERATION_TABLE)
    )
    return (
        analytics_rows.filter(col("date") == run_date)
        .groupBy("vehicle_id")
        .agg(
            count_if("is_position").alias("positions"),
            sum_or_zero("driven_meters").alias("driven_meters"),
            count_if(~col("is_position")).alias("operations"),
        )
    )


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 4),
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Backfill a range of run dates from the source, and return row counts per table and completed date."""
    storage = storage or StorageLayout.temporary(spark)
    return count_table_rows(
        storage, backfill(open_source(spark, data_dir), storage, first, last)
    )


def resume_stopped_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 4),
    stop_on: date = date(2019, 6, 2),
) -> DataFrame:
    """Simulate a recovery: stop a backfill before one date's analytics step, resume it and return the position table.

    The resumed run uses an empty catalog database, so it must recover from the stored files alone.
    """
    source = open_source(spark, data_dir)
    storage = StorageLayout.temporary(spark)
    backfill(
        source,
        storage,
        first,
        last,
        lambda run_date, step: (run_date, step) == (stop_on, ANALYTICS),
    )
    resumed_storage = replace(storage, database=f"{storage.database}_resumed")
    backfill(source, resumed_storage, first, last)
    return resumed_storage.warehouse.read(POSITION_TABLE)


def rerun_day_after_late_objects(
    spark: SparkSession, data_dir: str, run_date: date = date(2019, 6, 1)
) -> DataFrame:
    """Run a date without its late-arriving objects, rerun it with them, and compare table row counts."""
    source = open_source(spark, data_dir)
    storage = StorageLayout.temporary(spark)
    storage.warehouse.create_tables()

    def count_rows(alias: str) -> DataFrame:
        return count_table_rows(storage, [run_date]).select(
            "table_name", col("row_count").alias(alias)
        )

    run_day(
        LineTableSource(source.delivered().filter(~is_late_arrival(lit(run_date)))),
        storage,
        run_date,
    )
    initial_counts = materialize(count_rows("rows_first"))
    run_day(source, storage, run_date)
    return initial_counts.join(count_rows("rows_final"), "table_name")
