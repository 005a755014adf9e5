"""Tests for compaction, retention and erasure: rewritten data, untouched files and crash recovery."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetwake.operators.frames import create_local_df
from fleetwake.plans import compact_update_files, compaction
from fleetwake.plans.compaction import compact_updates
from fleetwake.plans.daily import write_analytics
from fleetwake.plans.erasure import erase, erase_organization
from fleetwake.plans.normalize import load_history
from fleetwake.plans.positions import vehicle_position_data
from fleetwake.plans.retention import expire_old_positions
from fleetwake.quality import infer_missing_duty_events
from fleetwake.schemas import OPERATION_TABLE, POSITION_TABLE, UPDATE
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.rewrites import StagedRewrite
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import read_event_tables, read_table, read_updates
from tests.brute_force import haversine
from tests.comparing import (
    assert_same_rows,
    with_read_counter,
    list_parquet_files,
    run_reference_query,
    rows_of,
)
from tests.made_up import write_tables

FIRST, SECOND, THIRD = (date(2019, 5, day) for day in (1, 2, 3))


@contextmanager
def _crash_during_rewrite(monkeypatch, folder: DatePartitionedFolder):
    """Crash a rewrite of ``folder`` at the worst point: after clearing a partition but before writing its new rows."""
    original_publish = StagedRewrite.publish

    def failing_publish(rewrite: StagedRewrite):
        # Background jobs from other tests also call this patched method.
        if rewrite.folder.path != folder.path:
            return original_publish(rewrite)
        staged_df = rewrite.saved_rows()
        folder.replace_partition(staged_df.limit(0), staged_df.first().date)
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        patch.setattr(StagedRewrite, "publish", failing_publish)
        yield


@pytest.fixture
def updates(spark, odd_dir, storage) -> DatePartitionedFolder:
    storage.staging(UPDATE).overwrite_partitions(
        read_updates(spark, odd_dir).repartition(3)
    )
    return storage.staging(UPDATE)


def test_compaction_preserves_rows_in_few_sorted_files_and_is_idempotent(
    spark, storage, updates, monkeypatch
):
    expected = updates.read().toArrow()
    with _crash_during_rewrite(monkeypatch, updates):
        compact_updates(updates, rows_per_file=100)
    file_stats = compact_update_files(
        spark, storage.staging_path, rows_per_file=100
    ).collect()
    assert_same_rows(updates.read(), expected)
    for day in updates.dates():
        parts = [
            pq.read_table(path).to_pylist()
            for path in sorted(list_parquet_files(updates.partition_path(day)))
        ]
        rows = [row for part in parts for row in part]
        sort_keys = [
            [
                (row[column] is not None, row[column])
                for column in ("vehicle_id", "updated_at")
            ]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys) and len(parts) < 2 * -(
            -len(sort_keys) // 100
        )
        assert all(0 < len(part) <= 100 for part in parts)
        assert sorted(row.row_count for row in file_stats if row.date == day) == sorted(
            map(len, parts)
        )

    compacted_files = list_parquet_files(updates.path)
    assert compact_updates(updates, rows_per_file=100) == []
    for marker_file in Path(updates.path).rglob("_compact-*"):
        marker_file.unlink()
    assert (
        compact_updates(updates, rows_per_file=100) == []
        and list_parquet_files(updates.path) == compacted_files
    )


def test_compaction_of_empty_table_returns_no_files(spark, tmp_path):
    (tmp_path / UPDATE.table).mkdir()
    assert compact_update_files(spark, str(tmp_path)).isEmpty()


def test_compaction_aborts_on_row_loss_and_preserves_original_files(
    spark, updates, monkeypatch
):
    original_files = list_parquet_files(updates.path)
    monkeypatch.setattr(
        compaction, "_arranged", lambda df, rows_per_file: df.distinct()
    )
    with pytest.raises(RuntimeError, match="not hold the same rows"):
        compact_updates(updates)
    StagedRewrite(updates).finish()
    assert original_files <= list_parquet_files(updates.path)


def test_incremental_expiry_after_crash_matches_single_run(
    spark, odd_dir, updates, tmp_path, monkeypatch
):
    def expire(day: int):
        return expire_old_positions(
            spark, "", date(2019, 5, day), updates.path, str(tmp_path / "archive")
        )

    unexpired_files = list_parquet_files(updates.partition_path(date(2019, 5, 25)))
    expected = run_reference_query(odd_dir, "expire_old_positions")
    with _crash_during_rewrite(monkeypatch, updates):
        expire(22)
    assert_same_rows(expire(22), expected)
    assert updates.read().filter("date < '2019-05-22'").count() < 30
    assert_same_rows(expire(25).drop("rows_left"), expected.drop_columns("rows_left"))
    assert (
        list_parquet_files(updates.partition_path(date(2019, 5, 25))) == unexpired_files
    )


def test_erasure_covers_every_layer_and_recomputes_analytics(
    spark, storage, tmp_path, monkeypatch
):
    def make_update_row(
        vehicle_id: str, day: date, hour: int, org_id: str | None
    ) -> tuple:
        return (
            vehicle_id,
            datetime(2019, 5, day.day, hour),
            52.0,
            13.0 + hour,
            day,
            org_id,
        )

    duty_rows = [
        ("leaver-van", datetime(2019, 5, 1, 9), FIRST, None),
        ("shared", datetime(2019, 5, 1, 9), FIRST, "north"),
    ]
    data_dir = write_tables(
        tmp_path,
        update_events=[
            *(
                make_update_row("shared", FIRST, hour, org_id)
                for hour, org_id in enumerate(("north", " LEAVER ", None), 1)
            ),
            *(
                make_update_row("leaver-van", SECOND, 1, None),
                make_update_row("other", THIRD, 1, "north"),
            ),
        ],
        create_events=[
            (
                "p",
                None,
                datetime(2019, 5, 1, 8),
                datetime(2019, 5, 1, 12),
                FIRST,
                "north",
            )
        ],
        register_events=duty_rows,
        deregister_events=duty_rows,
        raw_events=[
            ("ping", None, None, "Leaver", {"id": "leaver-van"}, FIRST),
            ("update", *[None] * 4, FIRST),
        ],
    )
    storage.warehouse.create_tables()
    storage.raw.overwrite_partitions(read_table(spark, data_dir, "raw_events"))
    load_history(storage, read_event_tables(spark, data_dir))
    for day in (FIRST, SECOND):
        write_analytics(storage, day)
    unaffected_files = {
        path
        for path in list_parquet_files(tmp_path / "storage")
        if path.parent.name == f"date={THIRD}"
    }

    with _crash_during_rewrite(monkeypatch, storage.staging(UPDATE)):
        erase(storage, "leaver")
    erase(storage, "leaver")
    for path in list_parquet_files(tmp_path / "storage"):
        assert "leaver" not in str(pq.ParquetFile(path).read().to_pylist()).lower()
    assert unaffected_files <= list_parquet_files(tmp_path / "storage")
    assert rows_of(storage.raw.read(), "event") == {("update",): 1}
    assert rows_of(storage.warehouse.read(OPERATION_TABLE), "vehicle_id") == {
        ("shared",): 1
    }
    assert rows_of(storage.warehouse.read(UPDATE.table), "vehicle_id") == {
        ("shared",): 2,
        ("other",): 1,
    }
    distances = sorted(
        row.driven_meters for row in storage.warehouse.read(POSITION_TABLE).collect()
    )
    assert distances == pytest.approx([0, haversine((52, 14), (52, 16))])


def _load_vehicle_positions(storage: StorageLayout, data_dir: str) -> None:
    storage.warehouse.create_tables()
    storage.raw.overwrite_partitions(read_table(storage.spark, data_dir, "raw_events"))
    load_history(storage, read_event_tables(storage.spark, data_dir))
    vehicle_position_data(storage.spark, data_dir, storage)


def test_erasure_does_not_rescan_tables_to_list_affected_partitions(
    spark, storage, tmp_path, monkeypatch
):
    org_ids = ("leaver", "north")
    update_rows = [
        (f"{org_id}-van", datetime(2019, 5, 1, 8), 52.0, 13.0, FIRST, org_id)
        for org_id in org_ids
    ]
    events = [
        ("update", None, None, org_id, {"id": f"{org_id}-van"}, FIRST)
        for org_id in org_ids
    ]
    _load_vehicle_positions(
        storage, write_tables(tmp_path, update_events=update_rows, raw_events=events)
    )
    folders = [
        storage.raw,
        storage.staging(UPDATE),
        *map(storage.warehouse.folder, (UPDATE.table, POSITION_TABLE)),
    ]
    rows_read = {folder.path: spark.sparkContext.accumulator(0) for folder in folders}
    original_read = DatePartitionedFolder._read

    def read_with_counter(folder: DatePartitionedFolder, paths: list[str]):
        df = original_read(folder, paths)
        return (
            with_read_counter(df, rows_read[folder.path])
            if folder.path in rows_read
            else df
        )

    monkeypatch.setattr(DatePartitionedFolder, "_read", read_with_counter)
    erase(storage, "leaver")
    raw_scans, staging_scans, warehouse_scans, position_scans = (
        acc.value / len(org_ids) for acc in rows_read.values()
    )
    # A raw-layer read has two branches, and the counter prevents each from pruning the other's partitions.
    assert (raw_scans / 2, staging_scans, warehouse_scans, position_scans) == (
        2,
        4,
        2,
        1,
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_erasure_handles_duplicates_missing_ids_and_whole_partitions(
    request, session, tmp_path
):
    erased_org_id = "org-quillbeck"
    long_name = "x" * 300
    assignments = [
        ("own", erased_org_id, FIRST),
        (None, erased_org_id, FIRST),
        (None, None, FIRST),
        ("", erased_org_id, FIRST),
    ]
    assignments += [("shared", org_id, FIRST) for org_id in (erased_org_id, "", None)]
    assignments += [
        ("own", None, SECOND),
        ("", None, SECOND),
        (None, " ORG-Quillbeck ", THIRD),
        ("unowned", None, THIRD),
    ]
    update_rows = [
        (vehicle_id, datetime(2019, 5, day.day), 52.0, 13.0, day, org_id)
        for vehicle_id, org_id, day in 2 * assignments
    ]
    events = [
        ("update", None, None, org_id, {"id": vehicle_id}, day)
        for vehicle_id, org_id, day in 2 * assignments
    ]
    events += [
        (name, None, None, erased_org_id, None, THIRD) for name in ("ping", long_name)
    ]
    events += [
        (long_name, None, None, org_id, None, FIRST)
        for org_id in (erased_org_id, "north")
    ]
    data_dir = write_tables(tmp_path, update_events=update_rows, raw_events=events)
    storage = StorageLayout.under(
        request.getfixturevalue(session), str(tmp_path / "storage")
    )
    _load_vehicle_positions(storage, data_dir)

    sizes_df = erase_organization(storage.spark, data_dir, erased_org_id, storage)
    assert_same_rows(sizes_df, run_reference_query(data_dir, "erase_organization"))
    assert rows_of(storage.staging(UPDATE).read(), "vehicle_id") == {
        (None,): 2,
        ("shared",): 4,
        ("unowned",): 2,
    }
    assert rows_of(storage.raw.read(), "event") == {("update",): 8, (long_name,): 1}

    files_before_rerun = {
        path
        for path in list_parquet_files(tmp_path / "storage")
        if "date=" in str(path)
    }
    erase(storage, erased_org_id)
    assert {
        path
        for path in list_parquet_files(tmp_path / "storage")
        if "date=" in str(path)
    } == files_before_rerun


def test_erasure_removes_rows_present_only_in_warehouse_or_quarantine(
    spark, storage, tmp_path
):
    assignments = [
        ("van", "leaver", FIRST),
        ("van", None, SECOND),
        ("van", "north", SECOND),
    ]
    update_rows = [
        (vehicle_id, None, None, None, day, org_id)
        for vehicle_id, org_id, day in assignments
    ]
    events = [
        ("ping", None, None, org_id, {"id": vehicle_id}, day)
        for vehicle_id, org_id, day in assignments
    ]
    data_dir = write_tables(tmp_path, update_events=update_rows, raw_events=events)
    # Synthetic data: truncated JSON lines.
    lines = [
        ("key", 1, f'{{"organization_id": "{org_id}", "da', "malformed", THIRD)
        for org_id in ("leaver", "north")
    ]
    storage.warehouse.create_tables()
    storage.staging(UPDATE).overwrite_partitions(
        read_updates(spark, data_dir).filter(f"date = '{FIRST}'")
    )
    storage.warehouse.overwrite_dates(UPDATE.table, read_updates(spark, data_dir))
    storage.rejected_events.overwrite_partitions(
        read_table(spark, data_dir, "raw_events").selectExpr("*", "'' reason")
    )
    storage.rejected_lines.overwrite_partitions(
        create_local_df(spark, lines, storage.rejected_lines.schema.toDDL())
    )

    erase(storage, "leaver")
    for df in (storage.warehouse.read(UPDATE.table), storage.rejected_events.read()):
        assert rows_of(df, "organization_id") == {("north",): 1}
    assert rows_of(storage.rejected_lines.read()) == {lines[1]: 1}


def test_completed_duty_tables_contain_only_latest_inference_results(spark, tmp_path):
    shift_updates = [
        ("van", datetime(2019, 5, 1, 8, minute), None, None, SECOND, "north")
        for minute in (0, 10)
    ]
    late_registers = [("van", datetime(2019, 5, 1, 7), THIRD, "north")]
    for registers, expected in (
        ([], (datetime(2019, 5, 1, 8), SECOND, True)),
        (late_registers, (late_registers[0][1], THIRD, False)),
    ):
        data_dir = write_tables(
            tmp_path / str(len(registers)),
            update_events=shift_updates,
            register_events=registers,
        )
        infer_missing_duty_events(spark, data_dir, str(tmp_path))
        completed_df = spark.read.parquet(str(tmp_path / "completed_register_events"))
        assert rows_of(completed_df, "registed_at", "date", "inferred") == {expected: 1}
