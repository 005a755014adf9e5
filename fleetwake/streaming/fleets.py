"""Streaming aggregations per organization and operating period, with exact distinct vehicle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, window

from fleetwake.analytics.periods import index_by_organization, get_active_periods
from fleetwake.functions.times import hour_number
from fleetwake.operators.frames import sum_or_zero, union_all
from fleetwake.sources.scratch import materialize, create_scratch_folder
from fleetwake.sources.tables import read_period_events, stream_table
from fleetwake.streaming.by_day import DailyTable, HourLog, day_from_hour
from fleetwake.streaming.running import run_foreach_batch

_WINDOW_TOTALS_SCHEMA = "organization_id string, window_start timestamp_ntz, updates bigint, vehicles bigint, day int"
_PERIOD_TOTALS_SCHEMA = "operating_period_id string, updates bigint, vehicles bigint, last_update_at timestamp_ntz, day int"


def _add_to_totals(
    table: DailyTable, reports: DataFrame, keys: list[str], batch_id: int
) -> None:
    """Merge a micro-batch of ``reports`` into the totals grouped by ``keys``. Each group belongs to one ``hour``.

    A vehicle is counted once per group, when it first appears in the deduplication log for these keys.
    """
    last_update = F.max("last_update_at").alias("last_update_at")
    per_vehicle = reports.withColumnRenamed("updated_at", "last_update_at").groupBy(
        *keys, "hour", "vehicle_id"
    )
    counts = materialize(per_vehicle.agg(count("*").alias("updates"), last_update))
    vehicle_keys = counts.select(*keys, "hour", "vehicle_id")
    new_vehicles = HourLog(
        table.spark, f"{table.path}/log", vehicle_keys.schema
    ).add_new(vehicle_keys, batch_id)

    def merge_totals(*dfs: DataFrame) -> DataFrame:
        totals = [sum_or_zero(name).alias(name) for name in ("updates", "vehicles")]
        return union_all(dfs).groupBy(*keys, "day").agg(*totals, last_update)

    deltas = [
        df.withColumn("day", day_from_hour())
        for df in (counts, new_vehicles.withColumn("vehicles", lit(1)))
    ]
    table.change(merge_totals(*deltas), merge_totals, batch_id)


def stream_active_vehicles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return report and vehicle counts per organization in 15-minute windows sliding by 5 minutes."""
    output = output or create_scratch_folder(spark, "active-vehicles")
    result = DailyTable(spark, output, _WINDOW_TOTALS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        windowed = batch.withColumn(
            "window_start", window("updated_at", "15 minutes", "5 minutes").start
        )
        with_hour = windowed.withColumn("hour", hour_number("window_start"))
        _add_to_totals(result, with_hour, ["organization_id", "window_start"], batch_id)

    reports = stream_table(spark, data_dir, "update_events").select(
        "organization_id", "vehicle_id", "updated_at"
    )
    run_foreach_batch(reports.dropna(), process_batch, output, interval)
    return result.read().drop("day")


def stream_period_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return running report totals per active operating period, matched by organization and time.

    The periods are read once, when the job starts.
    """
    output = output or create_scratch_folder(spark, "period-activity")
    result = DailyTable(spark, output, _PERIOD_TOTALS_SCHEMA)
    periods = index_by_organization(
        get_active_periods(*read_period_events(spark, data_dir))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        matched = periods.join(batch, "updated_at").withColumn(
            "hour", hour_number("start")
        )
        _add_to_totals(result, matched, ["operating_period_id"], batch_id)

    reports = stream_table(spark, data_dir, "update_events").select(
        "organization_id", "vehicle_id", "updated_at"
    )
    run_foreach_batch(reports.dropna(), process_batch, output, interval)
    return result.read().drop("day")
