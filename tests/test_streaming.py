"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetwake import streaming
from fleetwake.jobs import JOBS
from fleetwake.session import BATCH_BYTES_CONF
from fleetwake.sources import files
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.loading import ingest_continuously, route_continuously
from fleetwake.streaming.running import run_foreach_batch
from tests.comparing import assert_same_rows, run_reference_query, rows_of
from tests.made_up import generate_edge_case_tables, write_table, write_tables

STREAMED_TABLES = ("event_lines", "raw_events", "register_events", "update_events")
TABLES = generate_edge_case_tables(seed=2)


def _delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in [last_commit, *commits_dir.glob(f".{last_commit.name}.*")]:
            path.unlink()


def _run_batches_with_restart(spark, job: str, folder: Path):
    """Run ``job`` on a random third of the input, simulate a crash, then restart with the rest as two batches."""
    landing_dir = folder / "landing"
    output_dir = folder / "output"
    for name in ("create_events", "delete_events"):
        write_table(landing_dir / f"{name}.parquet", name, TABLES[name])

    def write_input_batch(batch_id: int) -> None:
        for name in STREAMED_TABLES:
            shuffled = random.Random(0).sample(TABLES[name], len(TABLES[name]))
            write_table(
                landing_dir / name / f"{batch_id}.parquet", name, shuffled[batch_id::3]
            )

    write_input_batch(0)
    JOBS[job](spark, str(landing_dir), str(output_dir))
    _delete_last_commit(output_dir)
    write_input_batch(1)
    write_input_batch(2)
    result = JOBS[job](spark, str(landing_dir), str(output_dir)).toArrow()
    assert all(
        (commits_dir / "2").exists() for commits_dir in output_dir.rglob("commits")
    )
    return result


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "1")
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            job: pool.submit(
                _run_batches_with_restart, session, job, tmp_path_factory.mktemp(job)
            )
            for job in streaming.__all__
        }


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_matches_reference_after_out_of_order_batches_and_restart(
    name, interrupted_runs, tmp_path
):
    assert_same_rows(
        interrupted_runs[name].result(),
        run_reference_query(write_tables(tmp_path, **TABLES), name),
    )


def test_batch_failure_terminates_stream(spark, odd_dir, tmp_path):
    session = spark.newSession()
    failing_df = stream_table(session, odd_dir, "update_events").filter(
        "raise_error(vehicle_id) IS NULL"
    )
    with pytest.raises(StreamingQueryException):
        run_foreach_batch(
            failing_df,
            lambda batch_df, batch_id: batch_df.count(),
            str(tmp_path),
            interval="1 second",
        )
    assert not session.streams.active


@pytest.mark.parametrize(
    ("load", "name"),
    [(ingest_continuously, "event_lines"), (route_continuously, "raw_events")],
)
def test_streaming_load_reads_each_input_row_once(spark, storage, tmp_path, load, name):
    write_table(tmp_path / f"{name}.parquet", name, TABLES[name])
    source_df = stream_table(spark, str(tmp_path), name)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    load(source_df.mapInArrow(count_rows, source_df.schema), storage)
    assert rows_read.value == len(TABLES[name])


def test_batch_does_not_read_distant_date_partitions(spark, tmp_path):
    def run_batch(name: str, *timestamps: datetime) -> None:
        reports = [
            ("van", ts, 52 + ts.day / 100, 13.0, ts.date(), None) for ts in timestamps
        ]
        write_table(
            tmp_path / f"update_events/{name}.parquet", "update_events", reports
        )
        streaming.stream_driven_distance(spark, str(tmp_path), str(tmp_path / "output"))

    run_batch("history", *(datetime(2019, 5, day, 8) for day in (1, 2, 3)))
    distant_date = date(2019, 5, 1)
    for partition in (
        f"day={(distant_date - date(1970, 1, 1)).days}",
        f"date={distant_date}",
    ):
        partition_files = list((tmp_path / "output").rglob(f"{partition}/**/*.parquet"))
        assert partition_files
        for path in partition_files:
            # Corrupt the file so that any batch that reads it fails.
            path.write_bytes(b"not Parquet")
    run_batch("late", datetime(2019, 5, 3, 8, 30))
    assert (
        spark.read.parquet(str(tmp_path / "output/result/date=2019-05-03"))
        .first()
        .positions
        == 2
    )


def test_stored_sessions_are_correct_after_each_batch_across_midnight(spark, tmp_path):
    def to_ts(minute: int) -> datetime:
        return datetime(2019, 5, 2) + timedelta(minutes=minute)

    def run_batch(*minutes: int) -> list[tuple]:
        reports = [
            ("van", to_ts(minute), None, None, date(2019, 5, 2), None)
            for minute in minutes
        ]
        write_table(
            tmp_path / f"update_events/from{minutes[0]}.parquet",
            "update_events",
            reports,
        )
        streaming.stream_reporting_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        sessions_df = spark.read.parquet(str(tmp_path / "output/result"))
        return sorted(
            rows_of(
                sessions_df, "first_at", "last_at", "updates", "silence_seconds"
            ).elements()
        )

    assert run_batch(-8, 8) == [
        (to_ts(-8), to_ts(-8), 1, 960),
        (to_ts(8), to_ts(8), 1, None),
    ]
    assert run_batch(1) == [(to_ts(-8), to_ts(8), 3, None)]
    assert run_batch(9008, 18) == [
        (to_ts(-8), to_ts(18), 4, 8990 * 60),
        (to_ts(9008), to_ts(9008), 1, None),
    ]


def test_append_once_is_idempotent_after_partial_commit(spark, tmp_path, monkeypatch):
    df = spark.range(6, numPartitions=3).selectExpr("id", "DATE '2019-05-01' AS date")
    folder = DatePartitionedFolder(spark, str(tmp_path), df.schema)
    original_put_in_place = files.put_in_place

    def fail_after_first_file(session, source_path: str, path: str) -> None:
        original_put_in_place(session, source_path, path)
        # Background jobs from other tests also call this patch, so fail only for this test's paths.
        if path.startswith(str(tmp_path)):
            raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "put_in_place", fail_after_first_file)
        folder.append_once(df, 0)
    for batch_id in (0, 0, 1):
        folder.append_once(df, batch_id)
    assert rows_of(folder.read(), "id") == {(row_id,): 2 for row_id in range(6)}
