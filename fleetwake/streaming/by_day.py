"""Streaming state stored as Parquet and partitioned by event day.

Updates can arrive days late and must not be dropped, so no watermark could evict state and a state store would
grow without bound. With day partitions, old state only costs storage: each batch reads the log for the hours it
affects and the results for those days. Days and hours are integers because a device clock can report any year.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    lit,
)
from pyspark.sql.types import StructType

from fleetwake.operators.frames import union_all
from fleetwake.operators.skew import Lookup
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.rewrites import StagedRewrite
from fleetwake.sources.scratch import materialize, materialize_with_metric
from fleetwake.sources.snapshots import SnapshotTable

# Parquet skips pages that contain none of the requested hours, so small pages minimize unnecessary reads.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

CombineFunction = Callable[[DataFrame, DataFrame], DataFrame]
"""A function that merges the existing rows of the affected days with changes and returns their new rows."""


def day_from_hour() -> Column:
    """Convert the ``hour`` column to a day number."""
    return floor(col("hour") / 24).cast("int")


def upsert_by(*keys: str) -> CombineFunction:
    """Return a combine function that upserts changes into the existing rows by ``keys``."""
    return lambda existing_df, changes_df: union_all(
        [
            existing_df.join(changes_df.select(*keys), list(keys), "left_anti"),
            changes_df,
        ]
    )


class HourLog:
    """A row log partitioned by day and batch and sorted by ``hour``. A retried batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._columns = schema.names
        log_schema = StructType([*schema]).add("day", "integer").add("batch", "long")
        self._folder = DatePartitionedFolder(spark, path, log_schema, ("day", "batch"))

    def read(self) -> DataFrame:
        """Read all logged rows."""
        return self._folder.read().select(*self._columns)

    def add(self, batch_df: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Log a batch and return its union with rows from earlier batches that match on ``key`` and ``hour``."""
        batch_df, history_df = self._with_earlier(batch_df, batch_id)
        self._append(batch_df, batch_id)
        if history_df is None:
            return batch_df
        affected_keys = Lookup.of(
            batch_df.select(key, "hour").distinct(), [key, "hour"]
        )
        return batch_df.unionByName(
            materialize(affected_keys.join(history_df, "left_semi"))
        )

    def add_new(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate rows within the batch and against earlier batches, then log and return the new rows."""
        batch_df, history_df = self._with_earlier(batch_df.distinct(), batch_id)
        new_df = (
            batch_df
            if history_df is None
            else materialize(batch_df.subtract(history_df))
        )
        self._append(new_df, batch_id)
        return new_df

    def _with_earlier(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        batch_df, hours = materialize_with_metric(
            batch_df.select(*self._columns), collect_set("hour")
        )
        if not hours or not self._folder.holds():
            return batch_df, None
        log_df = self._folder.read_dates({hour // 24 for hour in hours})
        history_df = log_df.filter(
            f"batch < {batch_id} AND hour IN ({', '.join(map(str, hours))})"
        )
        return batch_df, history_df.select(*self._columns)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumns(
            {"day": day_from_hour(), "batch": lit(batch_id)}
        ).hint("rebalance", "day")
        self._folder.overwrite_partitions(
            output_df.sortWithinPartitions("day", "batch", "hour"),
            **_SMALL_PAGE_OPTIONS,
        )


@dataclass(frozen=True)
class DailyTable:
    """A result table partitioned by its last column and updated exactly once per batch.

    New rows for the affected days are staged under the batch ID and then published to the table.
    A batch retried after a failure reuses the staged rows and only repeats the publish step.
    """

    spark: SparkSession
    path: str
    columns: str

    def read(self, days: Iterable[date | int] | None = None) -> DataFrame:
        """Read the given day partitions, or the whole table by default."""
        return self._folder.read() if days is None else self._folder.read_dates(days)

    def change(
        self, changes_df: DataFrame, combine: CombineFunction, batch_id: int
    ) -> list[date | int]:
        """Merge one batch of changes into the table and return the affected days."""
        rewrite, (day_col,) = StagedRewrite(self._folder), self._folder.partition_by
        if rewrite.saved_step() != str(batch_id):
            changes_df, days = materialize_with_metric(changes_df, collect_set(day_col))
            rewrite.save(
                combine(self.read(days), changes_df).hint("rebalance", day_col),
                changes_df,
                str(batch_id),
            )
        return rewrite.publish()

    @property
    def _folder(self) -> DatePartitionedFolder:
        schema = StructType.fromDDL(self.columns)
        return DatePartitionedFolder(
            self.spark, f"{self.path}/result", schema, (schema.names[-1],)
        )


class DailyVehicleTable(DailyTable):
    """A daily table that indexes the days on which each vehicle has data, to look up adjacent rows across any gap."""

    def change(
        self, changes_df: DataFrame, combine: CombineFunction, batch_id: int
    ) -> list[date | int]:
        days = super().change(changes_df, combine, batch_id)
        unchanged_df = self._calendar.read().withColumn(
            "days", array_except("days", lit(days).cast("array<int>"))
        )
        updated_df = (
            StagedRewrite(self._folder)
            .saved_rows()
            .groupBy("vehicle_id")
            .agg(collect_set("day").alias("days"))
        )
        index_df = (
            unchanged_df.union(updated_df)
            .groupBy("vehicle_id")
            .agg(flatten(collect_list("days")).alias("days"))
        )
        self._calendar.replace(index_df, str(batch_id))
        return days

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows for each ``vehicle_id`` and ``day``, plus that vehicle's previous and next days with data."""
        days_expr = "array(array_max(filter(days, d -> d < day)), day, array_min(filter(days, d -> d > day)))"
        vehicle_days_df = (
            keys_df.select("vehicle_id", "day")
            .distinct()
            .join(self._calendar.read(), "vehicle_id")
        )
        join_keys_df = (
            vehicle_days_df.selectExpr("vehicle_id", f"explode({days_expr}) AS day")
            .dropna()
            .distinct()
        )
        join_keys_df, days = materialize_with_metric(join_keys_df, collect_set("day"))
        return self.read(days).join(join_keys_df, join_keys_df.columns, "left_semi")

    @property
    def _calendar(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.path}/calendar", "vehicle_id string, days array<int>"
        )
