"""Scratch storage in the checkpoint directory shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetwake.sources.files import TemporaryFolder

_ACTIVE_SCOPE: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri(), "fleetwake").path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return TemporaryFolder(
        spark, _get_checkpoint_root(spark), f"fleetwake-{purpose}"
    ).path


@contextmanager
def materialization_scope() -> Iterator[None]:
    """On exit, delete files this thread materialized in the scope, so long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_ACTIVE_SCOPE.reset, _ACTIVE_SCOPE.set(scope))
        yield


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back.

    This truncates the lineage in a way that tolerates executor loss. It also lets multiple consumers
    reuse one computation, each with its own column and partition pruning.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), "fleetwake-interim")
    if scope := _ACTIVE_SCOPE.get():
        scope.callback(folder.remove)
    df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return a small aggregate ``metric`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove()
