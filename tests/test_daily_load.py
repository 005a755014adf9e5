"""Tests for the daily load from JSON Lines files, using synthetic events with hand-computed expected results."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from fleetwake.operators.frames import create_local_df
from fleetwake.plans import daily, normalize
from fleetwake.plans.daily import ANALYTICS, backfill, run_day
from fleetwake.plans.ingest import MalformedDeliveryError, ingest_day
from fleetwake.plans.normalize import normalize_events, replace_event_partitions
from fleetwake.schemas import (
    OPERATION_TABLE,
    POSITION_TABLE,
    REGISTER,
    UPDATE,
    WAREHOUSE_TABLE_SCHEMAS,
)
from fleetwake.sources.objects import JsonLinesSource
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import read_table
from tests.brute_force import haversine
from tests.comparing import (
    assert_same_rows,
    with_read_counter,
    list_parquet_files,
    run_reference_query,
    rows_of,
)
from tests.made_up import write_tables

FIRST, SECOND, THIRD = (date(2019, 6, day) for day in (1, 2, 3))


def _event_json(event_name: str, event_id: str, event_at: str, **data) -> str:
    envelope = {
        "event": event_name,
        "on": "x",
        "at": f"2019-06-{event_at}",
        "organization_id": "north",
    }
    return json.dumps({**envelope, "data": {"id": event_id, **data}})


def _period_json(event_name: str, period_id: str, start: str, finish: str) -> str:
    return _event_json(
        event_name,
        period_id,
        "01T06:00:00Z",
        start=f"2019-06-{start}",
        finish=f"2019-06-{finish}",
    )


def _duty_json_lines(
    vehicle_id: str, registered_at: str, deregistered_at: str
) -> list[str]:
    return [
        _event_json("register", vehicle_id, registered_at),
        _event_json("deregister", vehicle_id, deregistered_at),
    ]


def _position_json(event_at: str, lat: float, lng: float) -> str:
    return _event_json("update", "van", event_at, location={"lat": lat, "lng": lng})


FIRST_DAY = [
    _period_json("create", "morning", "01T08:00:00.9Z", "01T12:00:00Z"),
    _period_json("create", "night", "01T22:00:00Z", "02T02:00:00Z"),
    _period_json("create", "withdrawn", "01T00:00:00Z", "01T23:00:00Z"),
    _period_json("delete", "withdrawn", "01T00:00:00Z", "01T23:00:00Z"),
    *_duty_json_lines("at start", "01T08:00:00.1Z", "01T13:00:00Z"),
    *_duty_json_lines("at finish", "01T07:00:00Z", "01T12:00:00.9Z"),
    *_duty_json_lines("encloses", "01T07:00:00Z", "01T13:00:00Z"),
    *_duty_json_lines("twice", "01T09:00:00Z", "01T10:00:00Z"),
    *_duty_json_lines("twice", "01T14:00:00Z", "01T15:00:00Z"),
    _event_json("register", "owl", "01T23:00:00Z"),
    _position_json("01T08:00:00.7Z", 52.0, 13.1),
    _position_json("01T10:00:00.2+02:00", 52.1, 13.0),
    _position_json("01T09:00:00Z", 52.2, 0),
    _position_json("31T09:00:00Z", 1, 1),
    "",
    '{"event": "upd',
]
SECOND_DAY = [
    _event_json("deregister", "owl", "02T01:00:00Z"),
    _period_json("delete", "morning", "01T08:00:00Z", "01T12:00:00Z"),
    _position_json("02T08:00:00Z", 52.3, 13.0),
    _position_json("01T08:30:00Z", 52.0, 13.2),
]


def _write_source_file(base_dir: Path, key: str, lines: list[str]) -> None:
    path = base_dir / key
    content = "\n".join(lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if key.endswith(".gz") else content)


def _source(spark, base_dir: Path) -> JsonLinesSource:
    _write_source_file(base_dir, "data/2019-06-01 a+b%.jsonl", FIRST_DAY)
    _write_source_file(base_dir, "data/2019-06-02/gateway/events.jsonl.gz", SECOND_DAY)
    _write_source_file(base_dir, "tmp/data/2019-06-01.jsonl", FIRST_DAY)
    return JsonLinesSource(spark, str(base_dir))


def _snapshot_storage(storage: StorageLayout) -> dict[str, Counter]:
    folders = [
        storage.raw,
        storage.staging(UPDATE),
        storage.rejected_lines,
        storage.rejected_events,
    ]
    layers = dict(zip(("raw", "staging", "lines", "events"), folders))
    tables = {
        table: rows_of(storage.warehouse.read(table))
        for table in WAREHOUSE_TABLE_SCHEMAS
    }
    return tables | {name: rows_of(folder.read()) for name, folder in layers.items()}


@pytest.fixture
def source(spark, tmp_path) -> JsonLinesSource:
    return _source(spark, tmp_path / "source")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> StorageLayout:
    base_dir = tmp_path_factory.mktemp("loaded")
    storage = StorageLayout.under(spark, str(base_dir / "storage"))
    assert backfill(_source(spark, base_dir / "source"), storage, FIRST, THIRD) == [
        FIRST,
        SECOND,
    ]
    return storage


def test_distances_follow_full_precision_timestamp_order_across_partitions(loaded):
    positions = loaded.warehouse.read(POSITION_TABLE).collect()
    actual = {
        (row.date, row.updated_at, row.lat): row.driven_meters for row in positions
    }
    assert actual == pytest.approx(
        {
            (FIRST, datetime(2019, 6, 1, 8), 52.1): 0,
            (FIRST, datetime(2019, 6, 1, 8), 52.0): haversine(
                (52.1, 13.0), (52.0, 13.1)
            ),
            (FIRST, datetime(2019, 6, 1, 9), 52.2): haversine((52.0, 13.1), (52.2, 0)),
            (SECOND, datetime(2019, 6, 1, 8, 30), 52.0): haversine(
                (52.0, 13.1), (52.0, 13.2)
            ),
            (SECOND, datetime(2019, 6, 2, 8), 52.3): haversine(
                (52.2, 13.0), (52.3, 13.0)
            ),
        }
    )


def test_duty_pair_matches_period_containing_either_endpoint(loaded):
    start = datetime(2019, 6, 1, 8)
    noon = datetime(2019, 6, 1, 12)
    assert rows_of(loaded.warehouse.read(OPERATION_TABLE)) == {
        (FIRST, "at start", "morning", start, noon): 1,
        (FIRST, "at finish", "morning", start, noon): 1,
        (FIRST, "twice", "morning", start, datetime(2019, 6, 1, 10)): 2,
        (FIRST, "twice", "morning", start, noon): 1,
    }


def test_malformed_lines_and_invalid_timestamps_are_quarantined(loaded):
    lines = rows_of(
        loaded.rejected_lines.read(), "date", "object_key", "line", "reason"
    )
    assert lines == {
        (FIRST, "data/2019-06-01 a+b%.jsonl", '{"event": "upd', "not_json"): 1
    }
    events = rows_of(
        loaded.rejected_events.read(), "date", "event", "event_at", "reason"
    )
    assert events == {(FIRST, "update", "2019-06-31T09:00:00Z", "bad_time"): 1}


def test_fractional_seconds_are_preserved_in_staging_and_truncated_in_warehouse(loaded):
    assert {
        ts.microsecond for (ts,) in rows_of(loaded.staging(UPDATE).read(), "updated_at")
    } == {0, 200000, 700000}
    assert {
        ts.microsecond
        for (ts,) in rows_of(loaded.warehouse.read(UPDATE.table), "updated_at")
    } == {0}


def test_date_without_source_files_writes_nothing(source, storage, tmp_path):
    assert not run_day(source, storage, THIRD)
    assert not (tmp_path / "storage").exists()


def test_daily_run_is_idempotent_until_new_events_arrive(source, storage, loaded):
    for run_date in (FIRST, FIRST, SECOND):
        assert run_day(source, storage, run_date)
    assert _snapshot_storage(storage) == _snapshot_storage(loaded)

    daily.write_analytics(storage, FIRST)
    operations_df = storage.warehouse.read(OPERATION_TABLE)
    assert rows_of(operations_df) == {
        (FIRST, "owl", "night", datetime(2019, 6, 1, 22), datetime(2019, 6, 2, 1)): 1
    }

    delete_event = _period_json("delete", "night", "01T22:00:00Z", "02T02:00:00Z")
    _write_source_file(Path(source.path), "data/2019-06-01-late.jsonl", [delete_event])
    run_day(source, storage, FIRST)
    assert storage.warehouse.read(OPERATION_TABLE).isEmpty()


def test_interrupted_backfill_resumes_from_persisted_files_only(
    source, storage, loaded
):
    assert backfill(
        source, storage, FIRST, THIRD, lambda *step: step == (SECOND, ANALYTICS)
    ) == [FIRST]
    assert rows_of(storage.warehouse.read(POSITION_TABLE), "date") == {(FIRST,): 3}
    files_before = list_parquet_files(Path(storage.raw_path).parent)

    reopened_storage = replace(storage, database=f"{storage.database}_again")
    assert backfill(source, reopened_storage, FIRST, THIRD) == [FIRST, SECOND]
    assert files_before < list_parquet_files(Path(storage.raw_path).parent)
    assert _snapshot_storage(reopened_storage) == _snapshot_storage(loaded)


def test_failing_event_load_is_attempted_three_times_and_blocks_analytics(
    source, storage, monkeypatch
):
    attempts = Counter()

    def flaky_normalize_events(target_storage, event_name, run_date, strict):
        # Background jobs from other tests also call this patched function.
        if target_storage is storage:
            attempts[event_name] += 1
            if event_name == "register" and attempts[event_name] <= 5:
                raise OSError("storage is away")
        return normalize_events(target_storage, event_name, run_date, strict=strict)

    monkeypatch.setattr(daily, "normalize_events", flaky_normalize_events)
    with pytest.raises(OSError, match="storage is away"):
        backfill(source, storage, FIRST, SECOND)
    assert attempts == {
        "create": 1,
        "delete": 1,
        "register": 3,
        "deregister": 1,
        "update": 1,
    }
    assert storage.warehouse.read(POSITION_TABLE).isEmpty()
    assert not storage.raw.holds(SECOND)

    assert backfill(source, storage, FIRST, FIRST) == [FIRST]
    assert storage.warehouse.read(OPERATION_TABLE).count() == 5


def test_strict_ingest_with_malformed_line_writes_nothing(source, storage, tmp_path):
    with pytest.raises(MalformedDeliveryError, match="1 malformed"):
        ingest_day(source, storage, FIRST, strict=True)
    assert not (tmp_path / "storage").exists()


def test_strict_load_with_invalid_timestamp_writes_nothing(source, storage):
    ingest_day(source, storage, FIRST)
    with pytest.raises(
        ValueError, match="1 update events of 2019-06-01 have unreadable times"
    ):
        normalize_events(storage, "update", FIRST, strict=True)
    assert not storage.staging(UPDATE).holds()


def test_raw_layer_preserves_event_types_that_are_invalid_partition_names(
    spark, storage, tmp_path
):
    names = ["x" * 249, "/" * 83, "..", " "]
    names += [
        "x" * 250,
        "/" * 84,
        "é" * 125,
        "a\0",
        "__HIVE_DEFAULT_PARTITION__",
        "sha256-",
    ]
    _write_source_file(
        tmp_path,
        "data/2019-06-01.jsonl",
        [json.dumps({"event": name}) for name in names],
    )
    ingest_day(JsonLinesSource(spark, str(tmp_path)), storage, FIRST)
    assert rows_of(storage.raw.read(), "event") == Counter(zip(names))
    assert storage.rejected_lines.read().isEmpty()


def test_source_reads_hidden_files_but_skips_markers_and_checksums(spark, tmp_path):
    keys = [
        f"data/2019-06-01/{name}"
        for name in ("a.json", "_b.json", ".c.json.gz", "_in/-d", "e/.f/g", "_h=1")
    ]
    for key in [
        *keys,
        "data/2019-06-01/_SUCCESS",
        "data/2019-06-01/.old.crc",
        "data/2019-06-02/_only.json",
    ]:
        _write_source_file(tmp_path, key, [key])
    source = JsonLinesSource(spark, str(tmp_path))
    assert rows_of(source.lines_of(FIRST), "object_key", "line") == Counter(
        zip(keys, keys)
    )
    assert (
        source.lines_of(SECOND).count() == 1
        and source.delivered().count() == len(keys) + 1
    )


def test_undeclared_fields_are_stored_in_raw_and_staging_but_not_warehouse(
    spark, storage, tmp_path
):
    drifted_event = _event_json(
        "update", "van", "01T08:00:00Z", battery=87, location={"a/b": [True]}
    )
    lines = [drifted_event, _position_json("01T09:00:00Z", 1, 1)]
    undeclared = '{"/data/battery":87,"/data/location/a~1b":[true]}'
    _write_source_file(tmp_path, "data/2019-06-01.jsonl", lines)
    storage.warehouse.create_tables([UPDATE.table])
    ingest_day(JsonLinesSource(spark, str(tmp_path)), storage, FIRST)
    normalize_events(storage, "update", FIRST)
    for folder in (storage.raw, storage.staging(UPDATE)):
        assert rows_of(folder.read(), "undeclared") == {(undeclared,): 1, (None,): 1}
    assert (
        "undeclared"
        not in spark.table(storage.warehouse.full_name(UPDATE.table)).columns
    )


def test_reload_preserves_existing_data_for_types_without_valid_events(
    spark, source, storage, tmp_path
):
    storage.warehouse.create_tables()
    ingest_day(source, storage, FIRST)
    assert normalize_events(storage, "update", FIRST)
    paths = [
        storage.raw.partition_path(FIRST, "create"),
        storage.staging_path,
        storage.warehouse_path,
    ]
    files_before = [list_parquet_files(path) for path in paths]

    _write_source_file(
        tmp_path / "again",
        "data/2019-06-01.jsonl",
        [_position_json("32T00:00:00Z", 1, 1)],
    )
    ingest_day(JsonLinesSource(spark, str(tmp_path / "again")), storage, FIRST)
    assert not normalize_events(storage, "update", FIRST)
    assert [list_parquet_files(path) for path in paths] == files_before
    assert rows_of(storage.raw.read(), "event")["update",] == 1
    assert storage.rejected_lines.read().isEmpty()


def _raw_event_row(
    event_name: str, event_id: str | None, event_at: str | None, day: date
) -> tuple:
    return (
        event_name,
        "x",
        event_at,
        "north",
        {"id": event_id, "location": {"lat": 1.0, "lng": 1.0}},
        day,
    )


def test_routing_scans_raw_events_once_for_all_non_update_types(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: every date and event type includes an invalid timestamp.
    names = ("update", "register")
    timestamps = ("2019-06-01T08:00:00Z", "noon")
    events = [
        _raw_event_row(name, "van", ts, day)
        for name in names
        for ts in timestamps
        for day in (FIRST, SECOND, THIRD)
    ]
    data_dir = write_tables(tmp_path, raw_events=events)
    rows_read = spark.sparkContext.accumulator(0)

    def read_with_counter(session, input_dir: str, name: str):
        df = read_table(session, input_dir, name)
        return with_read_counter(df, rows_read) if input_dir == data_dir else df

    monkeypatch.setattr(normalize, "read_table", read_with_counter)
    assert_same_rows(
        replace_event_partitions(spark, data_dir),
        run_reference_query(data_dir, "replace_event_partitions"),
    )
    # One scan to list dates, one for all non-update types, and two per date for updates (staging and quarantine).
    assert rows_read.value == (1 + 1 + 3 * 2) * len(events)


def test_routing_handles_duplicates_nulls_and_dates_without_valid_events(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: invalid timestamps.
    invalid_rows = [("van", "noon", FIRST), (None, "", SECOND), (None, "", SECOND)]
    valid_rows = [
        *2 * [("van", "2019-06-01T08:00:00.5Z", FIRST)],
        (None, None, THIRD),
        ("", None, THIRD),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_events=[
            _raw_event_row(name, *row)
            for name in ("update", "register", "Update", "")
            for row in invalid_rows + valid_rows
        ],
        update_events=[("old", None, None, None, day, None) for day in (FIRST, SECOND)],
        register_events=[("old", None, day, None) for day in (FIRST, SECOND)],
    )
    storage = StorageLayout.under(spark.newSession(), str(tmp_path / "storage"))
    original_temporary = StorageLayout.temporary
    monkeypatch.setattr(
        StorageLayout,
        "temporary",
        lambda session: (
            storage if session is storage.spark else original_temporary(session)
        ),
    )

    assert_same_rows(
        replace_event_partitions(storage.spark, data_dir),
        run_reference_query(data_dir, "replace_event_partitions"),
    )
    expected_staged = {
        ("van", FIRST): 2,
        ("old", SECOND): 1,
        (None, THIRD): 1,
        ("", THIRD): 1,
    }
    for event_type in (UPDATE, REGISTER):
        assert (
            rows_of(storage.staging(event_type).read(), "vehicle_id", "date")
            == expected_staged
        )
    assert rows_of(
        storage.update_outline.read(), "vehicle_id", "date"
    ) == dict.fromkeys(expected_staged, 1)
    quarantined = rows_of(
        storage.rejected_events.read(), "event", "data.id", "event_at", "date", "reason"
    )
    assert quarantined == Counter(
        (name, *row, "bad_time")
        for name in ("update", "register")
        for row in invalid_rows
    )


def test_multi_date_load_clears_quarantine_for_corrected_dates(
    spark, storage, tmp_path
):
    def write_raw_events(event_at: str | None) -> None:
        events = [
            _raw_event_row("register", "van", event_at, day)
            for day in (FIRST, SECOND, THIRD)
        ]
        data_dir = write_tables(tmp_path / str(event_at), raw_events=events)
        storage.raw.overwrite_partitions(read_table(spark, data_dir, "raw_events"))

    storage.warehouse.create_tables([REGISTER.table])
    # Synthetic data: an invalid timestamp.
    write_raw_events("noon")
    assert normalize_events(storage, "register", [FIRST, SECOND, THIRD]) == []
    write_raw_events(None)
    assert normalize_events(storage, "register", [FIRST, THIRD, date(2019, 6, 4)]) == [
        FIRST,
        THIRD,
    ]
    assert rows_of(storage.warehouse.read(REGISTER.table), "date") == {
        (FIRST,): 1,
        (THIRD,): 1,
    }
    assert rows_of(storage.rejected_events.read(), "date") == {(SECOND,): 1}


def test_unknown_event_types_and_missing_columns_are_rejected(spark, storage):
    with pytest.raises(ValueError, match="unknown event type 'Update'"):
        normalize_events(storage, "Update", FIRST)
    schema = "event string, event_on string, event_at string, organization_id string, data struct<id: string>"
    with pytest.raises(ValueError, match="data.location.lat"):
        normalize_events(storage, "update", FIRST, create_local_df(spark, [], schema))
