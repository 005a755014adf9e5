"""Spark session setup and accessors for the library's configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.fleetwake.hotKeyRows"
TASK_ROWS_CONF = "spark.fleetwake.taskRows"
BROADCAST_BYTES_CONF = "spark.fleetwake.broadcastBytes"
BATCH_BYTES_CONF = "spark.fleetwake.batchBytes"

_MAX_CONCURRENT_STEPS = 10
_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_DEFAULTS = {
    _DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily load generates more classes than the default cache size of 100, and the next day's load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

T = TypeVar("T")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the library's jobs. Master and sizing come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("fleetwake")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in an externally created session. The last value for a key is used."""
    spark.conf.set(_DUPLICATE_JSON_KEYS_CONF, "true")


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows each task sorts, regardless of table size."""
    return int(spark.conf.get(TASK_ROWS_CONF, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 1024**2)))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum total file size, in bytes, of a streaming micro-batch."""
    return int(spark.conf.get(BATCH_BYTES_CONF, str(1024**4)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently and return their results in input order.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
