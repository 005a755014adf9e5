"""Partitioned Parquet folders with partition overwrites and idempotent appends."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha2, when
from pyspark.sql.types import StringType, StructField, StructType

from fleetwake.operators.frames import create_empty_df
from fleetwake.schemas import UNDECLARED_FIELD
from fleetwake.sources import files

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DIGEST_PREFIX = "sha256-"
# Folder names are limited to 255 bytes, and each character that Spark escapes takes three bytes.
_INVALID_PARTITION_VALUE_SQL = rf"""
    contains(event, char(0)) OR event IN ('', '{_HIVE_DEFAULT_PARTITION}') OR startswith(event, '{_DIGEST_PREFIX}')
    OR (octet_length(event) > 80
        AND octet_length('event=' || event) + 2 * regexp_count(event, r'[\p{{Cntrl}}"#%\x27*/:=?\\{{\[\]^]') > 255)
"""


@dataclass(frozen=True)
class DatePartitionedFolder:
    """A Parquet folder whose first partition column is a date or a day number."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("date",)

    def partition_path(self, *values: date | int | str) -> str:
        """Return the path for the given leading partition values."""
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )

    def holds(self, *values: date | int | str) -> bool:
        """Return whether the path for the given leading partition values exists."""
        return files.exists(self.spark, self.partition_path(*values))

    def dates(self) -> list[date]:
        """List the run dates that have a partition, in ascending order."""
        date_strings = [
            path.name.partition("=")[2]
            for path in files.glob_paths(self.spark, self.partition_path("*"))
        ]
        return [
            date.fromisoformat(value)
            for value in date_strings
            if value != _HIVE_DEFAULT_PARTITION
        ]

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self._read([self.path] if self.holds() else [])

    def read_dates(self, days: Iterable[date | int]) -> DataFrame:
        """Read the given date partitions without listing any others."""
        return self._read([self.partition_path(day) for day in days if self.holds(day)])

    def read_as_stored(self, *values: date | str) -> DataFrame:
        """Read the partition with the given leading values, inferring the schema from its files."""
        return self.spark.read.option("basePath", self.path).parquet(
            self.partition_path(*values)
        )

    def overwrite_partitions(self, rows: DataFrame, **options: str) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving all others untouched.

        Each task writes one file per output partition it has rows for, so shuffled data should
        be rebalanced by the partition columns first.
        """
        writer = (
            self._to_stored(rows)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **options)
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def replace_partition(self, rows: DataFrame, *values: date | int | str) -> None:
        """Overwrite the given partition with ``rows``. Empty input truncates the partition."""
        partition_df = rows.withColumns(dict(zip(self.partition_by, map(lit, values))))
        self._replace(self.partition_path(*values), partition_df, len(values))

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once, even if the call is interrupted at any point and retried.

        Files are fully staged in a hidden folder first. A retry only moves the files that are still staged.
        """
        staging_dir = f"{self.path}/_outbox"
        if not files.exists(self.spark, f"{staging_dir}/_batch-{batch_id}"):
            self._replace(staging_dir, rows, 0)
            files.touch(self.spark, f"{staging_dir}/_batch-{batch_id}")
        for part_file in files.list_files_recursive(self.spark, staging_dir, "*=*"):
            files.put_in_place(
                self.spark, f"{staging_dir}/{part_file}", f"{self.path}/{part_file}"
            )

    @property
    def stored_schema(self) -> StructType:
        """The storage schema, including partition columns."""
        return self.schema

    def _replace(self, path: str, rows: DataFrame, depth: int) -> None:
        writer = (
            self._to_stored(rows)
            .drop(*self.partition_by[:depth])
            .write.option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*self.partition_by[depth:]).parquet(path, mode="overwrite")

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        if (
            UNDECLARED_FIELD.name in self.schema.names
            and UNDECLARED_FIELD.name not in rows.columns
        ):
            rows = rows.withColumn(
                UNDECLARED_FIELD.name, lit(None).cast(UNDECLARED_FIELD.dataType)
            )
        return rows.select(*self.schema.names)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.stored_schema)
        reader = self.spark.read.schema(self.stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.stored_schema.names)


@dataclass(frozen=True)
class EventPartitionedFolder(DatePartitionedFolder):
    """A Parquet folder partitioned by run date and event type, supporting arbitrary type names.

    Names that are not valid partition values are hashed, and the original is stored in the ``full_event`` column.
    """

    partition_by: tuple[str, ...] = ("date", "event")

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField("full_event", StringType())])

    @staticmethod
    def with_full_names(stored_df: DataFrame) -> DataFrame:
        """Replace hashed ``event`` values with the original names and drop ``full_event``."""
        return stored_df.withColumn("event", coalesce("full_event", "event")).drop(
            "full_event"
        )

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        full_event = when(expr(_INVALID_PARTITION_VALUE_SQL), col("event"))
        partition_value = coalesce(
            concat(lit(_DIGEST_PREFIX), sha2(full_event, 256)), "event"
        )
        return (
            super()
            ._to_stored(rows)
            .withColumns({"event": partition_value, "full_event": full_event})
        )

    def _read(self, paths: list[str]) -> DataFrame:
        # Read unhashed partitions separately so ``event`` stays a plain partition column and supports pruning.
        stored_df = super()._read(paths)
        is_digest = col("event").startswith(_DIGEST_PREFIX).eqNullSafe(True)
        return (
            stored_df.filter(~is_digest)
            .drop("full_event")
            .union(self.with_full_names(stored_df.filter(is_digest)))
        )
