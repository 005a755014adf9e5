"""End-to-end CLI tests, from synthetic source files to a saved report."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fleetwake.cli import main
from fleetwake.jobs import JOBS
from fleetwake.plans.stored_queries import UPDATES_PER_VEHICLE
from tests.brute_force import haversine
from tests.comparing import rows_of


@pytest.fixture
def source(tmp_path) -> str:
    events = [
        {
            "event": "update",
            "at": f"2019-06-01T08:0{minute}:00Z",
            "data": {"id": "van", "location": location},
        }
        for minute, location in enumerate(
            ({"lat": 52, "lng": 13.0}, {"lat": 52, "lng": 13.01})
        )
    ]
    (tmp_path / "source/data").mkdir(parents=True)
    (tmp_path / "source/data/2019-06-01.jsonl").write_text(
        "\n".join(map(json.dumps, events))
    )
    return str(tmp_path / "source")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_runs_individual_steps_and_saves_report_from_staging(
    spark, source, tmp_path, capsys
):
    storage_args = ["--root", str(tmp_path / "root"), "--database", "from_command_line"]
    main(["run-day", "2019-06-02", "--source", source, *storage_args], spark)
    main(["ingest", "2019-06-01", "--strict", "--source", source, *storage_args], spark)
    main(["normalize", "update", "2019-06-01", *storage_args], spark)
    main(["analyze", "2019-06-01", *storage_args], spark)
    assert capsys.readouterr().out.splitlines() == ["no input", "loaded", "loaded"]
    assert spark.table("from_command_line.vehicle_position_data").count() == 2

    main(
        [
            "write-query",
            str(UPDATES_PER_VEHICLE),
            "counts",
            "2019-06-01",
            *storage_args,
        ],
        spark.newSession(),
    )
    assert rows_of(
        spark.table("from_command_line.counts"), "vehicle_id", "updates"
    ) == {("van", 2): 1}

    report_path = str(tmp_path / "report")
    main(
        [
            "job",
            "daily_driven_distance",
            "--data",
            str(tmp_path / "root/staging"),
            "--save",
            report_path,
        ],
        spark,
    )
    assert spark.read.parquet(report_path).first().driven_meters == pytest.approx(
        haversine((52, 13.0), (52, 13.01))
    )
    main(
        ["job", "stream_latest_positions", "--data", str(tmp_path / "root/staging")],
        spark,
    )
    assert "13.01" in capsys.readouterr().out


def test_follow_ingests_each_source_object_once(spark, source, tmp_path):
    Path(source, "data/2019-06-02").mkdir()
    Path(source, "data/2019-06-02/_hidden.json").write_text(
        '{"event": "register", "data": {"id": "van"}}'
    )
    storage_args = ["--root", str(tmp_path / "root"), "--raw", str(tmp_path / "lake")]
    for _ in range(2):
        main(
            ["follow", "--source", source, *storage_args, "--database", "followed"],
            spark,
        )
    events = rows_of(spark.read.parquet(str(tmp_path / "lake")), "event", "data.id")
    assert events == {("update", "van"): 2, ("register", "van"): 1}


def test_staging_path_can_be_outside_root(spark, source, tmp_path):
    storage_args = [
        "--root",
        str(tmp_path / "root"),
        "--staging",
        str(tmp_path / "flat"),
        "--database",
        "apart",
    ]
    main(["ingest", "2019-06-01", "--source", source, *storage_args], spark)
    main(["normalize", "update", "2019-06-01", *storage_args], spark)
    assert spark.read.parquet(str(tmp_path / "flat/update_events")).count() == 2
    assert not (tmp_path / "root/staging").exists()


def test_jobs_run_on_deployment_source_and_root_directories(spark, source, tmp_path):
    root = str(tmp_path / "root")
    source_data_dir = Path(source, "data")
    (source_data_dir / "2019-06-02.jsonl").write_text(
        (source_data_dir / "2019-06-01.jsonl").read_text()
    )
    (source_data_dir / "2019-06-04.jsonl").write_text("not JSON")
    main(
        [
            "run-day",
            "2019-06-01",
            "--source",
            source,
            "--root",
            root,
            "--database",
            "installed",
        ],
        spark,
    )
    expected_counts = {
        ("source_delivery_report", source): 6,
        ("quarantine_bad_lines", source): 1,
        ("discover_event_schema", source): 7,
        ("redelivered_objects", source): 1,
        ("ingest_all_or_nothing", source): 4,
        ("stream_ingest_source_lines", source): 2,
        ("reconcile_raw_with_tables", root): 5,
        ("deduplicate_raw_events", root): 2,
        ("catalog_raw_lake", root): 1,
        ("stream_route_events", root): 2,
        ("merge_vehicle_state", root): 1,
    }

    def run_and_count_rows(job: str, data_dir: str) -> int:
        main(["job", job, "--data", data_dir, "--save", str(tmp_path / job)], spark)
        return spark.read.parquet(str(tmp_path / job)).count()

    with ThreadPoolExecutor(max_workers=5) as pool:
        assert (
            dict(
                zip(
                    expected_counts,
                    pool.map(run_and_count_rows, *zip(*expected_counts)),
                )
            )
            == expected_counts
        )
