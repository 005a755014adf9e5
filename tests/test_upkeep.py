"""Test jobs that modify stored tables: what they overwrite, what they preserve and how they resume."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
import pytest

from fleetwake.analytics import export_daily_tracks
from fleetwake.operators.frames import create_local_df
from fleetwake.plans import (
    load_warehouse_tables,
    merge_vehicle_state,
    state,
    vehicle_position_data,
    vehicle_position_day,
)
from fleetwake.plans.positions import (
    build_update_summary,
    get_reports_with_predecessors,
    write_update_summary,
    write_staged_positions,
)
from fleetwake.plans.restatement import restate_distances
from fleetwake.plans.stored_queries import write_query_result
from fleetwake.quality.drift import (
    flatten_drifting_payloads,
    read_update_payloads,
    stage_update_payloads,
)
from fleetwake.schemas import (
    DEREGISTER,
    POSITION_TABLE,
    REGISTER,
    UPDATE,
    WAREHOUSE_TABLE_SCHEMAS,
)
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.objects import LineTableSource
from fleetwake.sources.scratch import (
    materialization_scope,
    materialize,
    release,
    create_scratch_folder,
)
from fleetwake.sources.snapshots import SnapshotTable
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import read_period_events, read_updates
from tests.comparing import (
    assert_same_rows,
    list_parquet_files,
    run_reference_query,
    rows_of,
)
from tests.made_up import write_tables

FIRST, SECOND, THIRD = (date(2019, 5, day) for day in (1, 2, 3))
POSITION_REPORTS = [
    (
        "van",
        datetime(2019, 5, day, 8, minute),
        52.0 + day,
        13.0 + minute,
        date(2019, 5, day),
        None,
    )
    for day in (1, 2, 3)
    for minute in (0, 1)
]


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialization_scope_cleans_up_only_its_own_tables(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    before_dir = get_data_dir(materialize(spark.range(1)))
    with materialization_scope():
        scoped_dir = get_data_dir(materialize(spark.range(1)))
        assert scoped_dir.exists()
    after_dir = get_data_dir(materialize(spark.range(1)))
    assert [path.exists() for path in (before_dir, scoped_dir, after_dir)] == [
        True,
        False,
        True,
    ]


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "given"))
    tables = [materialize(spark.range(1)), spark.read.parquet(str(tmp_path / "given"))]
    paths = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
    release(*tables)
    assert [path.exists() for path in paths] == [False, True]


def test_failed_write_leaves_snapshot_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for step in range(3):
        table.replace(table.read().union(spark.range(step, step + 1)), f"step-{step}")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(5).selectExpr("if(id < 4, id, raise_error('disk full')) AS id"),
            "step-3",
        )
    assert (table.last_step(), sorted(rows_of(table.read()))) == (
        "step-2",
        [(0,), (1,), (2,)],
    )


def _write_staging(storage: StorageLayout, event_type, rows: list[tuple]) -> None:
    storage.staging(event_type).overwrite_partitions(
        create_local_df(storage.spark, rows, event_type.schema.toDDL())
    )


def test_merge_resumes_after_last_merged_date(spark, storage, tmp_path):
    output_dir = tmp_path / "state"
    storage_root = str(tmp_path / "storage")
    _write_staging(storage, UPDATE, POSITION_REPORTS[:4])
    merge_vehicle_state(spark, storage_root, str(output_dir))
    _write_staging(storage, UPDATE, POSITION_REPORTS[4:])
    data_dir = write_tables(tmp_path / "all", update_events=POSITION_REPORTS)
    assert_same_rows(
        merge_vehicle_state(spark, storage_root, str(output_dir)),
        run_reference_query(data_dir, "merge_vehicle_state"),
    )
    assert (
        max(marker.name for marker in output_dir.rglob("_version-*"))
        == f"_version-{3:012d}-{THIRD}"
    )


def test_reprocessed_date_is_merged_again(spark, storage, tmp_path):
    def merge_and_get_status() -> str:
        return (
            merge_vehicle_state(
                spark, str(tmp_path / "storage"), str(tmp_path / "state")
            )
            .first()
            .status
        )

    _write_staging(storage, REGISTER, [("van", datetime(2019, 5, 1, 8), FIRST, None)])
    _write_staging(storage, UPDATE, POSITION_REPORTS[2:4])
    assert merge_and_get_status() == "registered"
    _write_staging(storage, DEREGISTER, [("van", datetime(2019, 5, 1, 9), FIRST, None)])
    assert merge_and_get_status() == "deregistered"


def test_merging_late_or_replayed_dates_preserves_newer_state(spark, tmp_path):
    creates = [
        ("p", datetime(2019, 5, 1, 9), None, None, FIRST, "new"),
        ("p", datetime(2019, 5, 1, 7), None, None, THIRD, "old"),
    ]
    deletes = [("p", datetime(2019, 5, 1, 8), None, None, SECOND, None)]
    data_dir = write_tables(tmp_path, create_events=creates, delete_events=deletes)
    changes_df = state.build_period_changes(*read_period_events(spark, data_dir))
    table = SnapshotTable(spark, str(tmp_path / "state"), state.PERIOD_STATE_SCHEMA)
    for run_date in (FIRST, SECOND, THIRD, SECOND):
        state.merge_date(table, changes_df, state.merge_period_state, run_date)
        assert rows_of(table.read(), "status", "organization_id") == {
            ("active", "new"): 1
        }
    assert table.last_step() == "2019-05-03"


def test_warehouse_reload_overwrites_only_staged_partitions(spark, storage, tmp_path):
    load_warehouse_tables(
        spark,
        write_tables(tmp_path / "first", update_events=POSITION_REPORTS[:4]),
        storage,
    ).collect()
    loaded_df = load_warehouse_tables(
        spark,
        write_tables(tmp_path / "second", update_events=POSITION_REPORTS[3:]),
        storage,
    )
    assert sorted(rows_of(loaded_df, "date", "row_count")) == [
        (FIRST, 2),
        (SECOND, 1),
        (THIRD, 2),
    ]
    assert all(
        spark.catalog.tableExists(storage.warehouse.full_name(table))
        for table in WAREHOUSE_TABLE_SCHEMAS
    )


def test_position_load_is_idempotent_and_daily_run_overwrites_only_its_partition(
    spark, storage, tmp_path
):
    data_dir = write_tables(tmp_path / "all", update_events=POSITION_REPORTS)
    vehicle_position_data(spark, data_dir, storage)
    assert_same_rows(
        vehicle_position_data(spark, data_dir, storage),
        run_reference_query(data_dir, "vehicle_position_data"),
    )
    untouched_files = {
        path
        for path in list_parquet_files(storage.warehouse_path)
        if path.parent.name != f"date={SECOND}"
    }

    vehicle_position_day(
        spark,
        write_tables(tmp_path / "fewer", update_events=POSITION_REPORTS[:2]),
        SECOND,
        storage,
    )
    assert rows_of(storage.warehouse.read(POSITION_TABLE), "date") == {
        (FIRST,): 2,
        (THIRD,): 2,
    }
    assert untouched_files <= list_parquet_files(storage.warehouse_path)
    assert rows_of(
        vehicle_position_data(spark, str(tmp_path / "fewer"), storage), "date"
    ) == {(FIRST,): 2}


@pytest.mark.parametrize("day", [22, 26])
def test_daily_run_needs_only_summaries_of_distant_dates(spark, odd_dir, storage, day):
    updates_df = read_updates(spark, odd_dir)
    run_date = date(2019, 5, day)
    storage.warehouse.create_tables([POSITION_TABLE])
    # The latest dates exist only as summaries, and the earliest only in staging.
    storage.staging(UPDATE).overwrite_partitions(
        updates_df.filter("date < '2019-05-29'")
    )
    write_update_summary(storage, updates_df.filter("date > '2019-05-21'"))
    write_staged_positions(storage, run_date)
    expected = run_reference_query(odd_dir, "vehicle_position_data").filter(
        pc.field("date") == run_date
    )
    assert_same_rows(storage.warehouse.read(POSITION_TABLE), expected)


def test_late_report_selects_only_neighbouring_history(spark):
    def make_report(vehicle_id: str, day: int, minute: int, run_date: date) -> tuple:
        return (
            vehicle_id,
            datetime(2019, 5, day, 8) + timedelta(minutes=minute),
            52.0,
            13.0,
            run_date,
            None,
        )

    history = [
        make_report(vehicle_id, day.day, minute, day)
        for vehicle_id in "ab"
        for day in (FIRST, SECOND)
        for minute in range(120)
    ]
    updates_df = create_local_df(
        spark,
        [*history, make_report("a", 1, 30, THIRD), make_report("b", 3, 0, THIRD)],
        UPDATE.schema.toDDL(),
    )
    lookback_df = get_reports_with_predecessors(
        updates_df, THIRD, build_update_summary(updates_df), [FIRST, SECOND, THIRD]
    ).filter(f"date < '{THIRD}'")
    assert sorted(
        (vehicle_id, f"{time:%d %H:%M}")
        for vehicle_id, time in rows_of(lookback_df, "vehicle_id", "updated_at")
    ) == [
        *(
            ("a", time)
            for time in ("01 08:29", "01 08:30", "01 08:59", "01 09:59", "02 09:59")
        ),
        ("b", "02 09:59"),
    ]


def test_tables_can_be_written_and_reopened_under_relative_path(spark, tmp_path):
    root = os.path.relpath(tmp_path / "root")
    vehicle_position_data(
        spark,
        write_tables(tmp_path, update_events=POSITION_REPORTS),
        StorageLayout.under(spark, root),
    )
    assert list_parquet_files(tmp_path / "root/warehouse" / POSITION_TABLE)
    reopened_warehouse = StorageLayout.under(spark, root).warehouse
    reopened_warehouse.create_tables()
    assert reopened_warehouse.read(POSITION_TABLE).count() == len(POSITION_REPORTS)


def test_restatement_updates_only_distances_outside_tolerance(spark, tmp_path):
    schema = "vehicle_id string, date date, driven_meters double"
    stored_df = create_local_df(
        spark, [("a", FIRST, 10.0), ("b", FIRST, 20.0), ("a", SECOND, 30.0)], schema
    )
    current_df = create_local_df(
        spark, [("a", FIRST, 15.0), ("b", FIRST, 20.5), ("a", SECOND, 31.0)], schema
    )
    table = DatePartitionedFolder(spark, str(tmp_path), stored_df.schema)
    table.overwrite_partitions(stored_df)
    untouched_files = list_parquet_files(table.partition_path(SECOND))
    assert rows_of(restate_distances(table, current_df)) == {
        ("a", FIRST, 10.0, 15.0): 1
    }
    assert rows_of(table.read()) == {
        ("a", FIRST, 15.0): 1,
        ("b", FIRST, 20.0): 1,
        ("a", SECOND, 30.0): 1,
    }
    assert list_parquet_files(table.partition_path(SECOND)) == untouched_files


def test_stored_query_overwrites_only_run_date_partition_or_appends(
    spark, storage, tmp_path
):
    storage.warehouse.create_database()
    table = storage.warehouse.full_name("counts")
    query_file = tmp_path / "query.sql"
    spark.sql(
        f"CREATE TABLE {table} (date date, label string, day int) USING parquet PARTITIONED BY (date)"
    )
    query_file.write_text(
        "SELECT day(:date) AS day, '{x}' AS label, explode(array(:date, DATE '2019-05-03')) AS date"
    )
    for run_date in (FIRST, SECOND, SECOND):
        write_query_result(spark, query_file, table, run_date)
    write_query_result(spark, query_file, table, FIRST, append=True)
    assert rows_of(spark.table(table)) == {
        ("{x}", 1, FIRST): 2,
        ("{x}", 2, SECOND): 1,
        ("{x}", 1, THIRD): 1,
    }


def test_exports_tracks_as_geojson_features_partitioned_by_day(spark, tmp_path):
    export_daily_tracks(
        spark,
        write_tables(tmp_path, update_events=POSITION_REPORTS[:3]),
        str(tmp_path / "tracks"),
    )
    (output_file,) = (tmp_path / "tracks").rglob("part-*.json")
    assert output_file.parent.name == "event_day=2019-05-01"
    assert json.loads(output_file.read_text()) == {
        "type": "Feature",
        "geometry": {"type": "LineString", "coordinates": [[13.0, 53.0], [14.0, 53.0]]},
        "properties": {
            "vehicle_id": "van",
            "points": 2,
            "started_at": "2019-05-01T08:00:00.000000Z",
            "ended_at": "2019-05-01T08:01:00.000000Z",
        },
    }


def test_merges_payload_schemas_across_date_partitions(spark, tmp_path):
    payloads = {
        FIRST: {"speed": 3, "seats": 4, "tags": ["a"]},
        SECOND: {"speed": "fast", "Speed": True, "fuel": {"left": 0.5}},
    }
    lines = [
        (f"data/{day}.jsonl", json.dumps({"event": "update", "data": data}))
        for day, data in payloads.items()
    ]
    source = LineTableSource(
        create_local_df(spark, lines, "object_key string, line string")
    )
    for run_date in (FIRST, SECOND, THIRD):
        stage_update_payloads(source, str(tmp_path), run_date)
    staged_df = read_update_payloads(spark, str(tmp_path)).drop(
        "event_at", "organization_id", "other_values"
    )
    assert staged_df.columns == [
        "date",
        "Speed",
        "fuel.left",
        "seats",
        "speed#2",
        "tags",
    ]
    assert sorted(staged_df.collect()) == [
        (FIRST, None, None, 4.0, "3.0", '["a"]'),
        (SECOND, True, 0.5, None, "fast", None),
    ]


def test_flattening_caps_column_count_without_losing_payload_paths(spark, tmp_path):
    payloads = [{"id": "van", "seen": {f"beacon{i}": i}} for i in range(3000)]
    lines = [
        (
            f"data/2019-06-0{1 + i % 2}",
            i,
            datetime(2019, 6, 1),
            json.dumps({"event": "update", "data": data}),
        )
        for i, data in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, event_lines=lines)
    output_dir = str(tmp_path / "flat")
    report_df = flatten_drifting_payloads(spark, data_dir, output=output_dir)
    assert_same_rows(
        report_df, run_reference_query(data_dir, "flatten_drifting_payloads")
    )
    staged_df = spark.read.parquet(f"{output_dir}/date=2019-06-02")
    assert len(staged_df.columns) == 203
    assert staged_df.filter("other_values['seen.beacon999'] = '999'").count() == 1
