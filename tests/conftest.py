"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fleetwake.jobs import JOBS
from fleetwake.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF, build_session
from fleetwake.sources.storage import StorageLayout
from tests.made_up import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that forces large-scale code paths on small data: most keys are hot and broadcasts are disabled.

    It also disables cross joins and uses a time zone with a half-hour offset and daylight saving time.
    """
    session = spark.newSession()
    settings = {
        HOT_KEY_ROWS_CONF: "40",
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def storage(spark, tmp_path) -> StorageLayout:
    return StorageLayout.under(spark, str(tmp_path / "storage"))


@pytest.fixture
def data_dir(request, data: str) -> str:
    """Return the dataset directory selected by the test's ``data`` parameter."""
    return request.getfixturevalue(f"{data}_dir")


@pytest.fixture(scope="session", autouse=True)
def _running_jobs(request, spark, strained_spark):
    """Submit the jobs that the selected tests need. Query planning dominates small jobs, so they run concurrently."""

    def run_job(job: str, session: SparkSession, input_dir: str) -> pa.Table:
        return JOBS[job](session, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (job, data): pool.submit(
                run_job,
                job,
                strained_spark if data == "odd" else spark,
                request.getfixturevalue(f"{data}_dir"),
            )
            for job, data in dict.fromkeys(
                (case["job"], case["data"]) for case in cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(_running_jobs, job: str, data: str) -> pa.Table:
    """Return the output of the test's ``job`` on its ``data``. The edge-case dataset runs in ``strained_spark``."""
    return _running_jobs[job, data].result()
