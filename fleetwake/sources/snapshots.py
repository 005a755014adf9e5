"""A state table that is replaced atomically with a full snapshot."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwake.operators.frames import create_empty_df
from fleetwake.sources import files


@dataclass(frozen=True)
class SnapshotTable:
    """A table that alternates between two Parquet folders, so the next snapshot can be built from the current one.

    A commit marker, written last, makes a snapshot current and records the step that produced it.
    A write that fails before the marker leaves the table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: str

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame before the first commit."""
        version, _ = self._current()
        if not version:
            return create_empty_df(self.spark, StructType.fromDDL(self.columns))
        return self.spark.read.schema(self.columns).parquet(self._folder(version))

    def last_step(self) -> str | None:
        """Return the ``step`` of the latest commit."""
        return self._current()[1]

    def replace(
        self,
        df: DataFrame,
        step: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit ``df`` as a new snapshot tagged with ``step``. Abort if ``validate`` raises on the written data."""
        version = self._current()[0] + 1
        df.write.mode("overwrite").parquet(self._folder(version))
        if validate:
            validate(
                self.spark.read.schema(self.columns).parquet(self._folder(version))
            )
        files.touch(
            self.spark, f"{self._folder(version)}/_version-{version:012d}-{step}"
        )

    def empty(self, step: str) -> None:
        """Truncate the table, clearing both the current and previous snapshots."""
        for _ in range(2):
            self.replace(
                create_empty_df(self.spark, StructType.fromDDL(self.columns)), step
            )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{('even', 'odd')[version % 2]}"

    def _current(self) -> tuple[int, str | None]:
        markers = [
            path.name
            for path in files.glob_paths(self.spark, f"{self.path}/*/_version-*")
        ]
        if not markers:
            return 0, None
        _, version, step = max(markers).split("-", 2)
        return int(version), step
