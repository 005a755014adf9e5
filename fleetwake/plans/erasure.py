"""Erase an organization's data from every layer and rebuild the data derived from its events."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    every,
    isnull,
    lit,
    regexp_extract,
    translate,
    trim,
    when,
)

from fleetwake.functions.times import is_on_dates
from fleetwake.operators.frames import distinct_dates, create_local_df, union_all
from fleetwake.operators.skew import Lookup
from fleetwake.plans.normalize import load_history
from fleetwake.plans.operations import write_operations
from fleetwake.plans.positions import (
    build_update_summary,
    build_position_rows,
    build_position_timeline,
    vehicle_position_data,
)
from fleetwake.schemas import (
    CREATE,
    DELETE,
    DEREGISTER,
    EVENT_TYPES,
    OPERATION_TABLE,
    POSITION_TABLE,
    REGISTER,
    UPDATE,
)
from fleetwake.session import run_concurrently
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.rewrites import StagedRewrite
from fleetwake.sources.scratch import (
    materialization_scope,
    materialize,
    materialize_with_metric,
)
from fleetwake.sources.snapshots import SnapshotTable
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import EventTables, read_event_tables, read_table

_LOCATION_COLUMNS = ("folder", "date", "event")


def _matches_organization(organization: str, column: Column) -> Column:
    actual, expected = (
        translate(trim(name), ascii_uppercase, ascii_lowercase)
        for name in (column, lit(organization))
    )
    return actual == expected


def _find_id_references(
    organization: str, tables: Iterable[tuple[DatePartitionedFolder, str]]
) -> DataFrame:
    """Return each row's ``id`` and ``organization_id``, plus the folder and partition of deletion candidates.

    Rows of other organizations are never deleted. Their location is set to null so they deduplicate across partitions.
    """
    references = union_all(
        folder.read().select(
            col(id_column).alias("id"),
            "organization_id",
            lit(folder.path).alias("folder"),
            *folder.partition_by,
        )
        for folder, id_column in tables
    )
    flagged = references.withColumn(
        "may_go",
        coalesce(
            _matches_organization(organization, col("organization_id")), lit(True)
        ),
    )
    return flagged.withColumns(
        {name: when(col("may_go"), col(name)) for name in _LOCATION_COLUMNS}
    ).drop("may_go")


def _find_exclusive_ids(organization: str, references: DataFrame) -> DataFrame:
    """Return the ids that appear with this organization and no other."""
    flagged = references.select(
        col("id").alias("own_id"),
        _matches_organization(organization, col("organization_id")).alias("is_named"),
    )
    return (
        flagged.dropna()
        .groupBy("own_id")
        .agg(every("is_named").alias("is_own"))
        .filter("is_own")
    )


@dataclass(frozen=True)
class _Erasure:
    organization: str
    own_ids: Lookup

    def marked(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add a boolean ``erased`` column that flags the rows to delete."""
        joined = self.own_ids.join(df.withColumn("own_id", col(id_column)), "left")
        is_erased = coalesce(
            _matches_organization(self.organization, col("organization_id")),
            "is_own",
            lit(False),
        )
        return joined.select(*df.columns, is_erased.alias("erased"))


def _rewrite_partitions(
    folder: DatePartitionedFolder, df: DataFrame, partitions: Iterable[Sequence]
) -> None:
    """Overwrite ``partitions`` with ``df``. Partition values are passed explicitly to avoid a scan."""
    partition_schema = ", ".join(
        folder.schema[name].simpleString() for name in folder.partition_by
    )
    StagedRewrite(folder).run(
        df, create_local_df(folder.spark, partitions, partition_schema).coalesce(1)
    )


def _delete_marked_rows(
    folder: DatePartitionedFolder,
    mark_rows: Callable[[DataFrame], DataFrame],
    locations: Sequence[Row],
) -> None:
    """Rewrite the dates of the affected partitions in ``locations``, dropping rows that ``mark_rows`` flags as erased."""
    if days := sorted({location.date for location in locations}):
        partitions = [
            [location[name] for name in folder.partition_by] for location in locations
        ]
        _rewrite_partitions(
            folder, mark_rows(folder.read_dates(days)).filter("NOT erased"), partitions
        )


def _delete_organization_lines(
    folder: DatePartitionedFolder, organization: str
) -> None:
    def mark_lines(lines: DataFrame) -> DataFrame:
        extracted_id = regexp_extract("line", r'"organization_id"\s*:\s*"([^"]+)"', 1)
        return lines.withColumn(
            "erased",
            (extracted_id != "") & _matches_organization(organization, extracted_id),
        )

    _delete_marked_rows(
        folder,
        mark_lines,
        mark_lines(folder.read()).filter("erased").select("date").distinct().collect(),
    )


def _restate_positions(
    storage: StorageLayout, updates: DataFrame, affected_vehicles: DataFrame
) -> None:
    """Recompute positions for ``affected_vehicles`` on the dates of each erased update and the update following it."""
    vehicles = Lookup.of(affected_vehicles, ["vehicle_id"])
    table = storage.warehouse.folder(POSITION_TABLE)
    erased_dates_metric = collect_set(when(col("erased"), col("date")))
    vehicle_updates, erased_dates = materialize_with_metric(
        vehicles.join(updates, "left_semi"), erased_dates_metric
    )
    affected_dates = distinct_dates(
        build_position_timeline(vehicle_updates, "erased")
        .with_neighbours()
        .filter("erased OR previous.erased")
    )
    days = sorted(set(affected_dates).intersection(table.dates()))
    restated = build_position_rows(vehicle_updates.filter("NOT erased")).filter(
        is_on_dates("date", days)
    )
    existing = table.read_dates(days)
    _rewrite_partitions(
        table, union_all([vehicles.join(existing, "left_anti"), restated]), zip(days)
    )

    summary_input = updates.filter(is_on_dates("date", erased_dates))
    _rewrite_partitions(
        storage.update_outline,
        build_update_summary(summary_input.filter("NOT erased")),
        zip(erased_dates),
    )


def _rebuild_operations(storage: StorageLayout, marked_tables: EventTables) -> None:
    """Rebuild existing operations partitions for dates that reference a vehicle, or create a period, with erased events."""
    warehouse = storage.warehouse
    if not (existing_dates := warehouse.dates(OPERATION_TABLE)):
        return

    def find_affected_dates(df: DataFrame, *event_types) -> DataFrame:
        ids = union_all(
            marked_tables[kind].filter("erased").select(kind.id_column)
            for kind in event_types
        ).distinct()
        return (
            df.select("date", *ids.columns)
            .distinct()
            .join(ids, ids.columns)
            .select("date")
        )

    vehicle_dates = find_affected_dates(
        warehouse.read(OPERATION_TABLE), REGISTER, DEREGISTER
    )
    affected_dates = vehicle_dates.union(
        find_affected_dates(marked_tables[CREATE], CREATE, DELETE)
    )
    if days := sorted(set(existing_dates).intersection(distinct_dates(affected_dates))):
        remaining = {
            kind: df.filter("NOT erased").select(*kind.schema.names)
            for kind, df in marked_tables.items()
        }
        write_operations(warehouse, remaining, *days)


@materialization_scope()
def erase(storage: StorageLayout, organization: str) -> None:
    """Delete an organization's events from the raw lake, staging, the warehouse and the quarantine.

    A row is deleted if its organization matches (ignoring ASCII case and surrounding spaces), or if it has none
    and its id is exclusive to this organization. Only affected dates are rewritten. The ids are checkpointed
    first and staging is purged last, so an interrupted erasure can be completed by rerunning it.
    """
    spark = storage.spark
    warehouse = storage.warehouse
    warehouse.create_tables()
    source_tables = [
        (storage.raw, "data.id"),
        *((storage.staging(kind), kind.id_column) for kind in EVENT_TYPES),
    ]
    derived_tables = [
        (storage.rejected_events, "data.id"),
        *((warehouse.folder(k.table), k.id_column) for k in EVENT_TYPES),
    ]
    other_folders = [
        storage.rejected_lines,
        storage.update_outline,
        warehouse.folder(POSITION_TABLE),
    ]
    for folder in [
        *other_folders,
        *(folder for folder, _ in source_tables + derived_tables),
    ]:
        StagedRewrite(folder).finish()

    org_hash = hashlib.sha256(organization.encode()).hexdigest()
    checkpoint = SnapshotTable(
        spark,
        f"{storage.progress_path}/erasure-{org_hash}",
        "own_id string, is_own boolean",
    )
    # Derived tables must not affect id ownership, so keep their ids only where a missing organization requires a lookup.
    derived_refs = _find_id_references(organization, derived_tables).withColumn(
        "id", when(isnull("organization_id"), col("id"))
    )
    references = materialize(
        union_all(
            [_find_id_references(organization, source_tables), derived_refs]
        ).distinct()
    )
    if checkpoint.last_step() != "begun":
        checkpoint.replace(_find_exclusive_ids(organization, references), "begun")
    erasure = _Erasure(organization, Lookup.of(checkpoint.read(), ["own_id"]))
    staged = {
        kind: erasure.marked(storage.staging(kind).read(), kind.id_column)
        for kind in EVENT_TYPES
    }
    update_refs = erasure.marked(
        references.filter(col("folder") == storage.staging(UPDATE).path), "id"
    )
    _restate_positions(
        storage,
        staged[UPDATE],
        update_refs.filter("erased").selectExpr("id AS vehicle_id").distinct(),
    )
    _rebuild_operations(storage, staged)

    locations = (
        erasure.marked(references, "id")
        .filter("erased")
        .select(*_LOCATION_COLUMNS)
        .distinct()
        .collect()
    )

    def delete_from_folder(folder: DatePartitionedFolder, id_column: str) -> None:
        folder_locations = [
            location for location in locations if location.folder == folder.path
        ]
        _delete_marked_rows(
            folder, partial(erasure.marked, id_column=id_column), folder_locations
        )

    _delete_organization_lines(storage.rejected_lines, organization)
    for tables in (derived_tables, source_tables):
        run_concurrently(
            spark, [partial(delete_from_folder, folder, key) for folder, key in tables]
        )
    warehouse.refresh()
    checkpoint.empty("finished")


def _count_rows_and_ids(storage: StorageLayout) -> DataFrame:
    tables = {"raw_events": (storage.raw.read(), "data.id")}
    tables |= {
        kind.table: (storage.warehouse.read(kind.table), kind.id_column)
        for kind in EVENT_TYPES
    }
    tables[POSITION_TABLE] = storage.warehouse.read(POSITION_TABLE), "vehicle_id"
    all_rows = union_all(
        table.selectExpr(f"'{name}' AS table_name", "date", f"{key} AS id")
        for name, (table, key) in tables.items()
    )
    return all_rows.groupBy("table_name", "date").agg(
        count("*").alias("rows"), count_distinct("id").alias("ids")
    )


def erase_organization(
    spark: SparkSession,
    data_dir: str,
    organization: str = "org-quillbeck",
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Erase an offboarded organization from ``storage``, and return before and after row counts per table and date.

    If ``storage`` is omitted, this is a dry run on a temporary copy of the tables in ``data_dir``.
    """
    if storage is None:
        storage = StorageLayout.temporary(spark)
        storage.warehouse.create_tables()
        storage.raw.overwrite_partitions(
            read_table(spark, data_dir, "raw_events").filter(col("event") != "")
        )
        load_history(storage, read_event_tables(spark, data_dir))
        vehicle_position_data(spark, data_dir, storage)
    storage.warehouse.create_tables()
    before = materialize(
        _count_rows_and_ids(storage).selectExpr(
            "table_name", "date", "rows AS rows_before"
        )
    )
    erase(storage, organization)
    after = _count_rows_and_ids(storage).withColumnsRenamed(
        {"rows": "rows_after", "ids": "ids_after"}
    )
    return before.join(after, ["table_name", "date"], "left").fillna(0)
