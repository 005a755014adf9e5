"""Position report retention: roll up expired run dates into daily totals without changing later distances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when
from pyspark.sql.types import StructType

from fleetwake.functions.times import day_of, is_on_dates
from fleetwake.operators.frames import distinct_dates, sum_or_zero, union_all
from fleetwake.operators.skew import repeat_rows
from fleetwake.plans.positions import (
    meters_from_previous,
    compute_position_distances,
    build_position_timeline,
)
from fleetwake.schemas import UNDECLARED_FIELD, UPDATE
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.rewrites import StagedRewrite
from fleetwake.sources.scratch import (
    materialization_scope,
    materialize,
    create_scratch_folder,
)
from fleetwake.sources.tables import read_updates

ARCHIVE_SCHEMA = "vehicle_id string, date date, positions bigint, driven_meters double"


@materialization_scope()
def expire_positions(
    table: DatePartitionedFolder, archive: DatePartitionedFolder, cutoff: date
) -> None:
    """Archive vehicle-day totals for run dates before ``cutoff``, then delete their rows from ``table``.

    A position is retained if a later distance may depend on it: it has no successor, or the successor's run date or
    timestamp is on or after the cutoff. Each date is archived only once, before any of its rows are deleted, so an
    interrupted run is safe to retry.
    """
    rewrite = StagedRewrite(table)
    is_expired = col("date") < cutoff
    rewrite.finish()
    stored = table.read()
    positions = build_position_timeline(
        stored, "organization_id", UNDECLARED_FIELD.name
    ).with_neighbours(following=True)
    should_retain = isnull("next") | (
        greatest("next.date", day_of("next.updated_at")) >= cutoff
    )
    # Among duplicate reports, all but the last have an identical report as their successor.
    retained_count = should_retain.cast("int") + when(
        day_of("updated_at") >= cutoff, col("copies") - 1
    ).otherwise(0)
    retained_row = when(retained_count > 0, struct(*stored.columns)).alias("row")
    subtotals = (
        positions.filter(is_expired)
        .groupBy("vehicle_id", "date", retained_row)
        .agg(
            F.sum("copies").alias("positions"),
            F.sum(meters_from_previous("previous")).alias("driven_meters"),
            F.sum(retained_count).alias("staying"),
        )
    )
    subtotals = materialize(subtotals)
    unarchived = subtotals.filter(~is_on_dates("date", archive.dates())).groupBy(
        "vehicle_id", "date"
    )
    totals = unarchived.agg(
        *[F.sum(name).alias(name) for name in ("positions", "driven_meters")]
    )
    archive.overwrite_partitions(totals.hint("rebalance", "date"))

    row_deltas = [
        stored.filter(is_expired).selectExpr("date", "1 AS rows"),
        subtotals.selectExpr("date", "-staying AS rows"),
    ]
    delete_counts = (
        union_all(row_deltas).groupBy("date").agg(F.sum("rows").alias("rows"))
    )
    needs_rewrite = is_on_dates(
        "date", distinct_dates(delete_counts.filter("rows > 0"))
    )
    retained = repeat_rows(
        subtotals.filter(needs_rewrite).select("row.*", "staying"), "staying"
    )
    rewrite.run(retained.hint("rebalance", "date"), stored.filter(needs_rewrite))


def expire_old_positions(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2019, 5, 22),
    table: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Expire old run dates in the update table at ``table`` and return totals and remaining row counts per vehicle-day.

    Totals for expired dates are written to the ``archive`` folder. If neither path is given, this is a dry run on a
    copy of ``update_events``.
    """
    if bool(table) != bool(archive):
        raise ValueError("name both the table and its archive, or neither")
    updates = DatePartitionedFolder(
        spark, table or create_scratch_folder(spark, "updates"), UPDATE.staged_schema
    )
    totals = DatePartitionedFolder(
        spark,
        archive or create_scratch_folder(spark, "archive"),
        StructType.fromDDL(ARCHIVE_SCHEMA),
    )
    if not table:
        updates.overwrite_partitions(read_updates(spark, data_dir))
    expire_positions(updates, totals, cutoff)
    is_unarchived = ~is_on_dates("date", totals.dates())
    remaining = compute_position_distances(updates.read()).select(
        *("vehicle_id", "date", col("copies").alias("rows_left")),
        when(is_unarchived, col("copies")).alias("positions"),
        when(is_unarchived, col("driven_meters")).alias("driven_meters"),
    )
    aggregations = [
        sum_or_zero(name).alias(name)
        for name in ("positions", "driven_meters", "rows_left")
    ]
    return (
        union_all([totals.read(), remaining])
        .groupBy("vehicle_id", "date")
        .agg(*aggregations)
    )
