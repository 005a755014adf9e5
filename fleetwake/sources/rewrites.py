"""Recoverable partition overwrites for jobs that read and rewrite the same partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, isnull, lit, struct

from fleetwake.operators.frames import union_all
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.snapshots import SnapshotTable

_UNFINISHED, _FINISHED = "unfinished", "finished"

Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class StagedRewrite:
    """A partition rewrite that stages the new rows first, so the overwrite can be retried safely.

    ``arrange`` controls how the staged rows are laid out across tasks and output files.
    """

    folder: DatePartitionedFolder
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df
    rows_per_file: int = 0

    def saved_step(self) -> str | None:
        """Return the ``step`` of the last successful :meth:`save`."""
        return self._saved.last_step()

    def save(
        self,
        df: DataFrame,
        partitions_df: DataFrame,
        step: str,
        validate: Validator = lambda df: None,
    ) -> None:
        """Stage ``df`` to replace the partitions in ``partitions_df``. Abort if ``validate`` raises on staged rows."""
        targets_df = partitions_df.select(
            *self.folder.partition_by, lit(True).alias("only_names_partition")
        ).distinct()
        data_df = df.select(*self.folder.schema.names).to(self.folder.schema)
        self._saved.replace(
            union_all([data_df, targets_df]),
            step,
            lambda staged_df: validate(self._content(staged_df)),
        )

    def saved_rows(self) -> DataFrame:
        """Return the rows staged by the last successful :meth:`save`."""
        return self._content(self._saved.read())

    def publish(self) -> list[date | int]:
        """Overwrite partitions with the staged rows, truncate targets with no rows, and return all affected days."""
        partition_cols = self.folder.partition_by
        staged_df = self.saved_rows()
        observation = Observation()
        # Parquet statistics let this filter skip files that contain no partition marker rows.
        target_partitions = set(
            self._saved.read()
            .filter("only_names_partition")
            .select(*partition_cols)
            .collect()
        )
        if not target_partitions and staged_df.isEmpty():
            return []
        # Avoid building and hashing a struct per row when there is only one partition column.
        partition_key = (
            struct(*partition_cols)
            if len(partition_cols) > 1
            else col(partition_cols[0])
        )
        output_df = self.arrange(staged_df).observe(
            observation, collect_set(partition_key).alias("partitions")
        )
        self.folder.overwrite_partitions(
            output_df, maxRecordsPerFile=str(self.rows_per_file)
        )
        written_partitions = {
            values if len(partition_cols) > 1 else (values,)
            for values in observation.get["partitions"]
        }
        for day in {day for day, *_ in target_partitions - written_partitions}:
            self.folder.replace_partition(
                staged_df.filter(col(partition_cols[0]) == day), day
            )
        return list({day for day, *_ in target_partitions | written_partitions})

    def run(
        self,
        df: DataFrame,
        partitions_df: DataFrame,
        validate: Validator = lambda df: None,
    ) -> None:
        """Rewrite the given partitions with ``df``. Call :meth:`finish` before reading the folder to build ``df``."""
        self.save(df, partitions_df, _UNFINISHED, validate)
        self.finish()

    def finish(self) -> None:
        """Complete an interrupted :meth:`run`, if any, and clear its staged rows."""
        if self.saved_step() == _UNFINISHED:
            self.publish()
            self._saved.empty(_FINISHED)

    @property
    def _saved(self) -> SnapshotTable:
        schema_ddl = (
            f"{self.folder.schema.toNullable().toDDL()}, only_names_partition boolean"
        )
        return SnapshotTable(
            self.folder.spark, f"{self.folder.path}/_rewrite", schema_ddl
        )

    @staticmethod
    def _content(staged_df: DataFrame) -> DataFrame:
        return staged_df.filter(isnull("only_names_partition")).drop(
            "only_names_partition"
        )
