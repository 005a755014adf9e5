"""Release resources between steps so a long job only needs the disk and memory of its largest step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count

from fleetwake.llm.hashing import pieces
from fleetwake.sources.scratch import materialize, materialize_with_metric

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = Lock()


def _release_memory() -> None:
    """Return unused memory to the OS. Python processes are reused across steps, and allocators retain freed memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The setting is session-wide, so only the enabling thread resets it."""
    with _SHUFFLE_CLEANUP_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SHUFFLE_CLEANUP_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    _release_memory()
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` like :func:`settle` and also return its row count."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metric(df, count("*"))


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch in small chunks, sized by the first column."""

    def run(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in pieces(columns[0])
            ]
        )
        _release_memory()
        return result

    return arrow_udf(run, return_type)
