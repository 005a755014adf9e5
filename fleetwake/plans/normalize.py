"""Normalize raw lake events into the five flat, typed event tables in staging and the warehouse."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when
from pyspark.sql.types import StructType

from fleetwake.functions.times import parse_time, truncate_time_columns
from fleetwake.operators.frames import distinct_dates, union_all
from fleetwake.plans.positions import write_update_summary
from fleetwake.schemas import (
    EVENT_TYPES,
    LAKE_EVENT_SCHEMA,
    UPDATE,
    EventType,
    get_event_type,
)
from fleetwake.session import run_concurrently
from fleetwake.sources.scratch import materialization_scope, materialize
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import EventTables, read_event_tables, read_table
from fleetwake.sources.warehouse import Warehouse

UNKNOWN_EVENT = "unknown_event"
BAD_TIME = "bad_time"


def rejection_reason() -> Column:
    """Return the rejection reason for a raw event of any type, or null if the event is valid."""
    invalid_event_at, invalid_start, invalid_finish = (
        col(field).isNotNull() & parse_time(field).isNull()
        for field in ("event_at", "data.start", "data.finish")
    )
    is_known = col("event").isin([kind.name for kind in EVENT_TYPES])
    has_period = col("event").isin(
        [kind.name for kind in EVENT_TYPES if kind.has_period]
    )
    return when(~is_known, UNKNOWN_EVENT).when(
        invalid_event_at | (has_period & (invalid_start | invalid_finish)), BAD_TIME
    )


def with_table_columns(raw: DataFrame, kind: EventType) -> DataFrame:
    """Filter raw events to one type and add its table's columns and a ``readable`` flag.

    Timestamps are converted to UTC. ``readable`` is false if a timestamp is present but cannot be parsed;
    a missing timestamp stays null.
    """
    time_columns = {name: parse_time(field) for name, field in kind.times.items()}
    payload_columns = {
        name: col(field)
        for name, field in {kind.id_column: "data.id", **kind.coordinates}.items()
    }
    time_checks = [
        col(field).isNull() | col(name).isNotNull()
        for name, field in kind.times.items()
    ]
    events = raw.filter(col("event") == kind.name).withColumns(
        {**time_columns, **payload_columns}
    )
    return events.withColumn("readable", reduce(operator.and_, time_checks))


def table_rows(raw: DataFrame, kind: EventType) -> DataFrame:
    """Return the valid raw events of one type, projected to that type's table schema."""
    return with_table_columns(raw, kind).filter("readable").select(*kind.schema.names)


def union_event_tables(tables: EventTables) -> DataFrame:
    """Union event tables, adding ``table_name`` and renaming their ID and time columns to ``id`` and ``event_at``."""
    return union_all(
        df.select(lit(kind.table).alias("table_name"), "*").withColumnsRenamed(
            {kind.id_column: "id", kind.time_column: "event_at"}
        )
        for kind, df in tables.items()
    )


def _field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _field_paths(field.dataType, f"{prefix}{field.name}.")


def _require_columns(raw: DataFrame, kind: EventType) -> None:
    required = {"date", "event", "event_on", "organization_id", "data.id"}
    missing = required.union(kind.times.values(), kind.coordinates.values()).difference(
        _field_paths(raw.schema)
    )
    if missing:
        raise ValueError(
            f"the raw {kind.name} events lack the columns {sorted(missing)}"
        )


def _copy_to_warehouse(
    warehouse: Warehouse, kind: EventType, staged: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite ``days`` with their ``staged`` rows in one write. Targeting a single partition avoids a sort by date."""
    if len(days) == 1:
        warehouse.replace_date(kind.table, days[0], truncate_time_columns(staged))
    else:
        warehouse.overwrite_dates(kind.table, truncate_time_columns(staged))


def _quarantine(
    storage: StorageLayout,
    kind: EventType,
    events: DataFrame,
    days: Sequence[date],
    flawed: Sequence[date],
) -> None:
    """Quarantine invalid ``events`` for the ``flawed`` dates in one write, and clear quarantine for the other ``days``."""
    folder = storage.rejected_events
    invalid_events = events.filter(col("date").isin(flawed)).filter("NOT readable")
    rejected = invalid_events.withColumn("reason", lit(BAD_TIME))
    if len(flawed) == 1:
        folder.replace_partition(rejected.hint("rebalance"), flawed[0], kind.name)
    elif flawed:
        folder.overwrite_partitions(rejected.hint("rebalance", "date"))
    for day in days:
        if day not in flawed and folder.holds(day, kind.name):
            folder.replace_partition(rejected.limit(0), day, kind.name)


def normalize_events(
    storage: StorageLayout,
    event_name: str,
    run_date: date | list[date],
    raw: DataFrame | None = None,
    strict: bool = False,
) -> list[date]:
    """Overwrite one or more run dates of an event type in staging and the warehouse, and return the dates loaded.

    Events are read from their raw lake partitions, or from ``raw`` if given. The number of scans of ``raw`` does not
    grow with the number of dates. Rows with unparseable timestamps are quarantined. If a date has no valid rows, its
    existing staging and warehouse partitions are left unchanged.
    Raises ``ValueError`` for an unknown event type, a missing column or, with ``strict``, an unparseable timestamp.
    """
    kind, days, sources = (
        get_event_type(event_name),
        run_date if isinstance(run_date, list) else [run_date],
        [raw],
    )
    if raw is None:
        days = [day for day in days if storage.raw.holds(day, kind.name)]
        sources = [storage.raw.read_as_stored(day, kind.name) for day in set(days)]
    if not days:
        return []
    for source in sources:
        _require_columns(source, kind)
    raw_events = union_all(source.to(LAKE_EVENT_SCHEMA) for source in sources)
    events = with_table_columns(raw_events.filter(col("date").isin(days)), kind)
    if strict and (invalid_count := events.filter("NOT readable").count()):
        raise ValueError(
            f"{invalid_count} {kind.name} events of {', '.join(map(str, days))} have unreadable times"
        )

    observation = Observation()
    staging = storage.staging(kind)
    observed = events.observe(
        observation,
        expr("collect_set(if(readable, date, NULL)) AS readable"),
        expr("collect_set(if(readable, NULL, date)) AS unreadable"),
    )
    staging.overwrite_partitions(observed.filter("readable"))
    loaded_dates = sorted(observation.get["readable"])
    writes = []
    if loaded_dates:
        staged = staging.read_dates(loaded_dates)
        writes.append(
            partial(_copy_to_warehouse, storage.warehouse, kind, staged, loaded_dates)
        )
        if kind is UPDATE:
            writes.append(partial(write_update_summary, storage, staged))
    writes.append(
        partial(_quarantine, storage, kind, events, days, observation.get["unreadable"])
    )
    run_concurrently(storage.spark, writes)
    return loaded_dates


def replicate(warehouse: Warehouse, tables: EventTables) -> None:
    """Copy staged event tables to the warehouse, truncating timestamps to seconds and overwriting matching dates."""
    writes = [
        partial(warehouse.overwrite_dates, kind.table, truncate_time_columns(df))
        for kind, df in tables.items()
    ]
    run_concurrently(warehouse.spark, writes)


def load_history(storage: StorageLayout, tables: EventTables) -> None:
    """Backfill staging and the warehouse from already flattened event tables, overwriting matching date partitions."""
    staging_writes = [
        partial(storage.staging(kind).overwrite_partitions, df)
        for kind, df in tables.items()
    ]
    derived_writes = [
        partial(write_update_summary, storage, tables[UPDATE]),
        partial(replicate, storage.warehouse, tables),
    ]
    run_concurrently(storage.spark, derived_writes + staging_writes)


def _normalize_all_dates(
    spark: SparkSession, data_dir: str, event_name: str, storage: StorageLayout | None
) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_events")
    table = get_event_type(event_name).table
    storage = storage or StorageLayout.temporary(spark)
    storage.warehouse.create_tables([table])
    for run_date in distinct_dates(raw.filter(col("event") == event_name)):
        normalize_events(storage, event_name, run_date, raw)
    return storage.warehouse.read(table)


def normalize_create_events(
    spark: SparkSession, data_dir: str, storage: StorageLayout | None = None
) -> DataFrame:
    """Load operating period creations from ``raw_events``, date by date, and return their warehouse table."""
    return _normalize_all_dates(spark, data_dir, "create", storage)


def normalize_delete_events(
    spark: SparkSession, data_dir: str, storage: StorageLayout | None = None
) -> DataFrame:
    """Load operating period deletions from ``raw_events``, date by date, and return their warehouse table."""
    return _normalize_all_dates(spark, data_dir, "delete", storage)


def normalize_register_events(
    spark: SparkSession, data_dir: str, storage: StorageLayout | None = None
) -> DataFrame:
    """Load vehicle registrations from ``raw_events``, date by date, and return their warehouse table."""
    return _normalize_all_dates(spark, data_dir, "register", storage)


def normalize_deregister_events(
    spark: SparkSession, data_dir: str, storage: StorageLayout | None = None
) -> DataFrame:
    """Load vehicle deregistrations from ``raw_events``, date by date, and return their warehouse table."""
    return _normalize_all_dates(spark, data_dir, "deregister", storage)


def normalize_update_events(
    spark: SparkSession, data_dir: str, storage: StorageLayout | None = None
) -> DataFrame:
    """Load position reports from ``raw_events``, date by date, and return their warehouse table."""
    return _normalize_all_dates(spark, data_dir, "update", storage)


def summarize_event_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct ID count and event time range per date partition of the five event tables."""
    events = union_event_tables(
        {kind: warehouse.read(kind.table) for kind in EVENT_TYPES}
    )
    return events.groupBy("table_name", "date").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min("event_at").alias("earliest_at"),
        F.max("event_at").alias("latest_at"),
    )


def load_warehouse_tables(
    spark: SparkSession, data_dir: str, storage: StorageLayout | None = None
) -> DataFrame:
    """Create the seven warehouse tables, load the five staging tables and return a partition summary."""
    warehouse = (storage or StorageLayout.temporary(spark)).warehouse
    warehouse.create_tables()
    replicate(warehouse, read_event_tables(spark, data_dir))
    return summarize_event_partitions(warehouse)


@materialization_scope()
def replace_event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date of ``raw_events`` into already populated event tables and return a partition summary.

    A partition is ``replaced`` if its date has valid events of that type; otherwise its existing rows are kept.
    """
    raw = read_table(spark, data_dir, "raw_events")
    storage = StorageLayout.temporary(spark)
    storage.warehouse.create_tables(kind.table for kind in EVENT_TYPES)
    load_history(storage, read_event_tables(spark, data_dir))
    days = distinct_dates(raw)
    # Position reports far outnumber all other events. Materialize the others once so their loads don't scan the reports.
    non_update_types = [kind.name for kind in EVENT_TYPES if kind is not UPDATE]
    non_update_events = materialize(
        raw.filter(col("event").isin(non_update_types)), "event"
    )

    def load_event_type(kind: EventType) -> Column:
        if kind is UPDATE:
            # Load one date at a time so that no task has to sort reports across dates.
            loaded_dates = [
                run_date
                for run_date in days
                if normalize_events(storage, kind.name, run_date, raw)
            ]
        else:
            loaded_dates = normalize_events(storage, kind.name, days, non_update_events)
        return (col("table_name") == kind.table) & col("date").isin(loaded_dates)

    is_replaced = reduce(
        operator.or_,
        run_concurrently(
            spark, [partial(load_event_type, kind) for kind in EVENT_TYPES]
        ),
    )
    return (
        summarize_event_partitions(storage.warehouse)
        .drop("earliest_at")
        .withColumn("replaced", is_replaced)
    )
