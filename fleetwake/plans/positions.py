"""Build the position table: each position report with the distance in meters from the vehicle's previous report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, least, lit, struct, when

from fleetwake.functions.geo import has_finite_coordinates, haversine_sql
from fleetwake.functions.times import day_of, is_on_dates, truncate_time_columns
from fleetwake.operators.frames import (
    distinct_dates,
    create_empty_df,
    sum_or_zero,
    union_all,
)
from fleetwake.operators.skew import HotKeys, Lookup, repeat_rows, estimate_row_bytes
from fleetwake.operators.timeline import Timeline
from fleetwake.schemas import POSITION_TABLE, UPDATE, WAREHOUSE_TABLE_SCHEMAS
from fleetwake.sources.scratch import (
    materialization_scope,
    materialize,
    materialize_with_metric,
)
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import read_updates
from fleetwake.sources.warehouse import Warehouse

POSITION_ORDER = ("updated_at", "lat", "long", "date")


def _is_usable_position() -> Column:
    return (
        expr("vehicle_id IS NOT NULL AND updated_at IS NOT NULL")
        & has_finite_coordinates()
    )


def filter_usable_positions(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep reports with a vehicle ID, a timestamp and finite coordinates. Duplicates and GPS jumps are not removed."""
    return updates.filter(_is_usable_position()).select(
        "vehicle_id", *POSITION_ORDER, *extra_columns
    )


def build_position_timeline(updates: DataFrame, *extra_columns: str) -> Timeline:
    """Order each vehicle's usable reports by time, breaking ties by coordinates, date and ``extra_columns``."""
    return Timeline.of(
        filter_usable_positions(updates, *extra_columns),
        HotKeys.find(updates, "vehicle_id"),
    )


def meters_from_previous(previous: str) -> Column:
    """Return the haversine distance in meters from the position in struct column ``previous`` to the current row.

    A previous coordinate that is null or exactly 0 is treated as unknown and falls back to the current row's value.
    """
    return expr(
        haversine_sql(
            *(
                f"if({previous}.{axis} != 0, {previous}.{axis}, {axis})"
                for axis in ("lat", "long")
            )
        )
    )


def compute_position_distances(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the usable reports with a ``driven_meters`` column that can be summed directly.

    Each row represents ``copies`` identical reports, and its distance is the total for all of them.
    """
    with_previous = build_position_timeline(updates, *extra_columns).with_neighbours()
    return with_previous.withColumn(
        "driven_meters", meters_from_previous("previous")
    ).drop("previous")


def get_latest_positions(updates: DataFrame) -> DataFrame:
    """Return each vehicle's latest usable report, the only state that later reports need from ``updates``."""
    latest = (
        filter_usable_positions(updates)
        .groupBy("vehicle_id")
        .agg(F.max(struct(*POSITION_ORDER)).alias("last"))
    )
    return materialize(latest.select("vehicle_id", "last.*"))


def build_update_summary(updates: DataFrame) -> DataFrame:
    """Summarize each run date as every vehicle's latest same-day report plus all reports timestamped on other days.

    Unusable reports produce null placeholder rows, so every date in ``updates`` appears in the summary.
    """
    report = when(_is_usable_position(), struct("updated_at", "lat", "long"))
    off_date_report = when(day_of("updated_at") != col("date"), report)
    summary = updates.groupBy("vehicle_id", "date", off_date_report).agg(
        F.max(report).alias("report")
    )
    return summary.select("vehicle_id", "report.*", "date")


def _build_off_date_minute_masks(reports: DataFrame) -> DataFrame:
    """Encode the ``minutes`` that have a report as one bitmask per hour, per vehicle and ``day`` other than the run date."""
    minute_sets = reports.groupBy("vehicle_id", "day").agg(
        expr("collect_set(60 * hour(updated_at) + minute(updated_at)) at")
    )
    mask = "aggregate(filter(at, m -> m DIV 60 = h), 0L, (bits, m) -> bits | shiftleft(1L, m % 60))"
    return minute_sets.selectExpr(
        "vehicle_id", "day", f"transform(sequence(0, 23), h -> {mask}) AS minutes"
    )


def get_reports_with_predecessors(
    updates: DataFrame,
    run_date: date,
    outline: DataFrame | None = None,
    loaded: Sequence[date] = (),
) -> DataFrame:
    """Return the usable reports for ``run_date`` plus their candidate predecessors from other dates.

    A late-arriving report sorts among historical ones. All historical reports in the same minute are needed, but
    only the vehicle's latest from each interval between such minutes. Given ``outline``, the update summary of the
    ``loaded`` dates, a date is read in full only if a late report is timestamped on it, and only for that vehicle.
    """

    def prepare_reports(df: DataFrame) -> DataFrame:
        return filter_usable_positions(df).withColumn("day", day_of("updated_at"))

    new_reports = prepare_reports(updates.filter(col("date") == run_date))
    day = col("day")
    minute_masks = _build_off_date_minute_masks(new_reports.filter(day != run_date))
    metrics = struct(
        sum_or_zero(estimate_row_bytes(minute_masks)),
        collect_set(when(is_on_dates("day", loaded), day)),
    )
    minute_masks, (size_bytes, dates_to_scan) = materialize_with_metric(
        minute_masks, metrics
    )
    mask_lookup = Lookup(minute_masks, ["vehicle_id", "day"], size_bytes)
    history = [
        mask_lookup.join(
            prepare_reports(
                (updates if outline is None else outline).filter(
                    col("date") != run_date
                )
            ),
            "left",
        )
    ]
    if dates_to_scan:
        history.append(
            mask_lookup.join(
                prepare_reports(updates.filter(is_on_dates("date", dates_to_scan)))
            )
        )
    min_day_lookup = Lookup(
        minute_masks.groupBy("vehicle_id").agg(F.min("day").alias("earliest")),
        ["vehicle_id"],
        size_bytes,
    )

    mask = "minutes[hour(updated_at)]"
    report = struct(*POSITION_ORDER)
    interval_keys = [
        when(day >= least("earliest", lit(run_date)), day),
        expr(
            f"64 * hour(updated_at) + bit_count(shiftright({mask}, minute(updated_at)))"
        ),
        when(
            (day == run_date) | expr(f"bit_get({mask}, minute(updated_at)) = 1"), report
        ),
    ]
    latest = (
        min_day_lookup.join(union_all(history), "left")
        .groupBy("vehicle_id", *interval_keys)
        .agg(F.max(report).alias("last"))
    )
    return union_all(
        [new_reports.drop("day"), materialize(latest.select("vehicle_id", "last.*"))]
    )


def _expand_duplicates(distances: DataFrame) -> DataFrame:
    """Return the ``copies - 1`` duplicates of each row with zero distance, as the first occurrence holds the distance."""
    return repeat_rows(
        distances.withColumns({"copies": col("copies") - 1, "driven_meters": lit(0.0)}),
        "copies",
    )


def build_position_rows(updates: DataFrame) -> DataFrame:
    """Build the position table rows for all of ``updates``, rebalanced by date for writing."""
    distances = truncate_time_columns(compute_position_distances(updates))
    return union_all(
        [distances.hint("rebalance", "date"), _expand_duplicates(distances)]
    )


@materialization_scope()
def write_positions(
    warehouse: Warehouse,
    updates: DataFrame,
    run_date: date,
    outline: DataFrame | None = None,
    loaded: Sequence[date] = (),
) -> None:
    """Overwrite one run date of the position table. ``updates`` must hold all loaded reports at full time precision."""
    reports = get_reports_with_predecessors(updates, run_date, outline, loaded)
    distances = truncate_time_columns(
        compute_position_distances(reports).filter(col("date") == run_date)
    )
    warehouse.replace_date(
        POSITION_TABLE, run_date, union_all([distances, _expand_duplicates(distances)])
    )


def write_update_summary(storage: StorageLayout, staged: DataFrame) -> None:
    """Overwrite the update summary for the dates in ``staged`` to keep it in sync with staging."""
    storage.update_outline.overwrite_partitions(
        build_update_summary(staged).hint("rebalance", "date")
    )


def write_staged_positions(storage: StorageLayout, run_date: date) -> None:
    """Overwrite one run date of the position table from staging, which has the sub-second precision needed for ordering.

    Dates staged by other means have no stored summary, so their full staged data is used instead.
    """
    staging = storage.staging(UPDATE)
    summary_folder = storage.update_outline
    staged = staging.read()
    summary = union_all(
        [
            summary_folder.read(),
            staged.filter(~is_on_dates("date", summary_folder.dates())),
        ]
    )
    write_positions(storage.warehouse, staged, run_date, summary, staging.dates())


def vehicle_position_data(
    spark: SparkSession, data_dir: str, storage: StorageLayout | None = None
) -> DataFrame:
    """Rebuild the position table from all of ``update_events`` and return it."""
    warehouse = (storage or StorageLayout.temporary(spark)).warehouse
    warehouse.create_tables([POSITION_TABLE])
    updates = read_updates(spark, data_dir)
    existing_dates = warehouse.dates(POSITION_TABLE)
    warehouse.overwrite_dates(POSITION_TABLE, build_position_rows(updates))
    if existing_dates:
        for stale_date in set(existing_dates).difference(
            distinct_dates(filter_usable_positions(updates))
        ):
            warehouse.replace_date(
                POSITION_TABLE,
                stale_date,
                create_empty_df(spark, WAREHOUSE_TABLE_SCHEMAS[POSITION_TABLE]),
            )
    return warehouse.read(POSITION_TABLE)


def vehicle_position_day(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2019, 5, 22),
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Load and return one partition of the position table, using only data available as of ``run_date``."""
    warehouse = (storage or StorageLayout.temporary(spark)).warehouse
    warehouse.create_tables([POSITION_TABLE])
    write_positions(
        warehouse,
        read_updates(spark, data_dir).filter(col("date") <= run_date),
        run_date,
    )
    return warehouse.read(POSITION_TABLE).filter(col("date") == run_date)
