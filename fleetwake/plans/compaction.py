"""Compact the update table's small files into a few files per date partition, sorted by vehicle and time."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from fleetwake.functions.times import is_on_dates
from fleetwake.operators.frames import distinct_dates, union_all
from fleetwake.schemas import UPDATE
from fleetwake.sources import files
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.rewrites import StagedRewrite

_SORT_COLUMNS = ("vehicle_id", "updated_at")
_DATES_PER_BATCH = 32


def _select_row_positions(rows: DataFrame) -> DataFrame:
    return rows.select(
        "date",
        "_metadata.file_name",
        "_metadata.row_index",
        struct(*_SORT_COLUMNS).alias("place"),
    )


def get_file_ranges(rows: DataFrame) -> DataFrame:
    """Return each file's ``row_count``, ``first`` and ``last`` sort keys, and ``file_no``, its rank by those keys per date."""
    bounds = [
        min_by("place", "row_index").alias("first"),
        max_by("place", "row_index").alias("last"),
    ]
    file_ranges = (
        _select_row_positions(rows)
        .groupBy("date", "file_name")
        .agg(F.count("*").alias("row_count"), *bounds)
    )
    window = Window.partitionBy("date").orderBy("first", "last", "file_name")
    return file_ranges.withColumns(
        {"file_no": row_number().over(window), "last_before": lag("last").over(window)}
    )


def _find_dates_to_compact(rows: DataFrame, rows_per_file: int) -> list[date]:
    """Return the dates that have too many files, or files that are oversized, overlapping or unsorted."""
    too_many_files = F.count("*") >= 2 * ceil(F.sum("row_count") / rows_per_file)
    oversized_or_overlapping = expr(
        f"any(row_count > {rows_per_file} OR coalesce(last_before > first, false))"
    )
    needs_rewrite = dict(
        get_file_ranges(rows)
        .groupBy("date")
        .agg(too_many_files | oversized_or_overlapping)
        .collect()
    )
    # Check row order only for the remaining dates, whose files are known to be bounded in size.
    to_check = _select_row_positions(
        rows.filter(
            is_on_dates(
                "date", [day for day in needs_rewrite if not needs_rewrite[day]]
            )
        )
    )
    previous = lag("place").over(
        Window.partitionBy("date", "file_name").orderBy("row_index")
    )
    unsorted_dates = distinct_dates(
        to_check.withColumn("previous", previous).filter("previous > place")
    )
    return sorted(
        [*unsorted_dates, *(day for day in needs_rewrite if needs_rewrite[day])]
    )


def _arranged(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Range-partition and sort each date, one partition per target file. Each yields at most one undersized file."""
    row_counts = rows.groupBy("date").count().collect()
    # Salt the sort key so that a large group of tied rows can be split across partitions.
    salted = rows.withColumn(
        "number", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    repartitioned = [
        salted.filter(col("date") == day).repartitionByRange(
            math.ceil(count / rows_per_file), *_SORT_COLUMNS, "number"
        )
        for day, count in row_counts
    ]
    return (
        union_all(repartitioned)
        .drop("number")
        .sortWithinPartitions("date", *_SORT_COLUMNS)
    )


def _compute_checksums(rows: DataFrame) -> Mapping[date, tuple]:
    checksum = F.sum(xxhash64(to_json(struct("*")), *rows.columns).cast("decimal(28)"))
    return dict(rows.groupBy("date").agg(struct(F.count("*"), checksum)).collect())


def _require_same_rows(old: DataFrame, new: DataFrame) -> None:
    if _compute_checksums(old) != _compute_checksums(new):
        raise RuntimeError(
            "the compacted files do not hold the same rows; the old ones were kept"
        )


def compact_updates(
    table: DatePartitionedFolder, rows_per_file: int = 100_000
) -> list[date]:
    """Compact the partitions of an update table that need it, and return their dates.

    A partition of n rows ends up with fewer than ``2 * ceil(n / rows_per_file)`` files. The sorted rows are staged and
    validated against the originals before replacing them. A marker keyed on the file names lets later runs skip it.
    """

    def get_marker_path(day: date) -> str:
        names = [
            path.name
            for path in files.glob_paths(
                table.spark, f"{table.partition_path(day)}/[^_.]*"
            )
        ]
        return f"{table.partition_path(day)}/_compact-{hashlib.sha256(f'{rows_per_file}{names}'.encode()).hexdigest()}"

    repartition_and_sort = partial(_arranged, rows_per_file=rows_per_file)
    rewrite = StagedRewrite(table, repartition_and_sort, rows_per_file)
    rewrite.finish()
    unmarked_dates = [
        day
        for day in table.dates()
        if not files.exists(table.spark, get_marker_path(day))
    ]
    dates_to_compact = (
        _find_dates_to_compact(table.read_dates(unmarked_dates), rows_per_file)
        if unmarked_dates
        else []
    )
    for start in range(0, len(dates_to_compact), _DATES_PER_BATCH):
        old = table.read_dates(dates_to_compact[start : start + _DATES_PER_BATCH])
        rewrite.run(repartition_and_sort(old), old, partial(_require_same_rows, old))
    for day in unmarked_dates:
        files.touch(table.spark, get_marker_path(day))
    return dates_to_compact


def compact_update_files(
    spark: SparkSession, data_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Compact the ``update_events`` staging folder in place, and return per-file statistics."""
    folder = DatePartitionedFolder(
        spark, f"{data_dir}/{UPDATE.table}", UPDATE.staged_schema
    )
    compact_updates(folder, rows_per_file)
    compacted = spark.read.schema(folder.schema).parquet(folder.path)
    return get_file_ranges(compacted).selectExpr(
        *("date", "file_no", "row_count"),
        *("first.vehicle_id AS first_vehicle_id", "first.updated_at AS first_at"),
        *("last.vehicle_id AS last_vehicle_id", "last.updated_at AS last_at"),
    )
