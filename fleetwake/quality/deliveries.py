"""Source delivery checks: volume, duplicate objects, late arrivals and invalid lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from fleetwake.functions.times import dates_between, day_of, truncate_time_columns
from fleetwake.operators.frames import (
    create_local_df,
    repartition_to_cores,
    sum_or_zero,
    union_all,
    with_column_no_inline,
)
from fleetwake.operators.intervals import IntervalIndex
from fleetwake.operators.skew import Lookup
from fleetwake.plans.ingest import parse_lines
from fleetwake.plans.normalize import rejection_reason, union_event_tables
from fleetwake.plans.operations import exclude_deleted_periods
from fleetwake.plans.positions import build_position_timeline
from fleetwake.schemas import (
    CREATE,
    DELETE,
    DEREGISTER,
    REGISTER,
    REJECTED_LINE_SCHEMA,
    UPDATE,
)
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.objects import parse_key_date, is_late_arrival, open_source
from fleetwake.sources.scratch import materialize, create_scratch_folder
from fleetwake.sources.tables import EventTables, read_event_tables


def source_delivery_report(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 5, 31),
    last: date = date(2019, 6, 5),
) -> DataFrame:
    """Count the objects, lines and bytes delivered per run date, reporting gaps and late-arriving objects."""
    lines = open_source(spark, data_dir).delivered()
    objects = lines.groupBy("object_key").agg(
        count("*").alias("lines"),
        F.sum(octet_length("line")).alias("bytes"),
        F.max("landed_at").alias("landed_at"),
    )
    objects_in_range = objects.withColumn("date", parse_key_date()).filter(
        col("date").between(first, last)
    )
    date_spine = create_local_df(spark, zip(dates_between(first, last)), "date date")
    by_date = union_all([date_spine, objects_in_range]).groupBy("date")
    return by_date.agg(
        (count("object_key") > 0).alias("has_input"),
        count("object_key").alias("objects"),
        sum_or_zero("lines").alias("line_count"),
        sum_or_zero("bytes").alias("line_bytes"),
        count_if(is_late_arrival(col("date"))).alias("late_objects"),
        F.max("landed_at").alias("last_landed_at"),
    )


def redelivered_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source objects that duplicate an earlier object under a different key, causing duplicate events.

    Objects are compared by a 128-bit fingerprint of their lines and line numbers. Line order is ignored
    when line numbers are missing. The first object to land is treated as the original.
    """
    lines = open_source(spark, data_dir).delivered()
    hash_sums = [
        F.sum(xxhash64(lit(seed), "line_no", "line").cast("decimal(28)"))
        for seed in (0, 1)
    ]
    content_aggs = [
        count("*").alias("line_count"),
        struct(*hash_sums).alias("fingerprint"),
    ]
    objects = materialize(
        lines.groupBy("object_key").agg(
            F.max("landed_at").alias("landed_at"), *content_aggs
        )
    )
    join_keys = ["line_count", "fingerprint"]
    original_key = min_by("object_key", struct("landed_at", "object_key")).alias(
        "original_key"
    )
    originals = (
        objects.groupBy(*join_keys)
        .agg(original_key, count("*").alias("deliveries"))
        .filter("deliveries > 1")
    )
    duplicates = (
        Lookup.of(originals, join_keys)
        .join(objects)
        .filter("object_key != original_key")
    )
    return duplicates.select("object_key", "landed_at", "line_count", "original_key")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write delivered lines that cannot be loaded into an event table to a quarantine table, and return it.

    The rejection reason is the first match among not_json, wrong_type, no_event, unknown_event and bad_time.
    """
    parsed = parse_lines(repartition_to_cores(open_source(spark, data_dir).delivered()))
    classified = with_column_no_inline(
        parsed, "verdict", coalesce("reason", rejection_reason())
    )
    rejected = classified.dropna(subset="verdict").withColumns(
        {"reason": col("verdict"), "date": parse_key_date()}
    )
    quarantine = DatePartitionedFolder(
        spark,
        output or create_scratch_folder(spark, "quarantine"),
        REJECTED_LINE_SCHEMA,
    )
    quarantine.overwrite_partitions(rejected.hint("rebalance", "date"))
    return quarantine.read().drop("date")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of lag in days from event time to delivery, which shows how far back to reprocess."""
    events = union_event_tables(read_event_tables(spark, data_dir)).dropna(
        subset="event_at"
    )
    lag_counts = events.groupBy(
        "table_name", datediff("date", day_of("event_at")).alias("lag_days")
    ).agg(count("*").alias("events"), count_distinct("id").alias("distinct_ids"))
    # There is one row per table and lag_days value, so the date range bounds the window partition size.
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("events").over(table_window.orderBy("lag_days")) / F.sum(
        "events"
    ).over(table_window)
    return lag_counts.withColumn("cumulative_share", cumulative_share)


def _count_late_duty_events(tables: EventTables) -> DataFrame:
    """For each ``date``, count late-arriving duty events that can form a pair matching one of its periods."""
    periods = truncate_time_columns(
        exclude_deleted_periods(tables[CREATE], tables[DELETE]).select(
            "date", "start", "finish"
        )
    ).distinct()
    duty_events = truncate_time_columns(
        union_event_tables(
            {event_type: tables[event_type] for event_type in (REGISTER, DEREGISTER)}
        )
    )
    group_keys = ["id", (col("table_name") == REGISTER.table).alias("is_register")]
    event_counts = duty_events.groupBy(
        *group_keys, "event_at", col("date").alias("delivered")
    ).count()
    in_period = (
        IntervalIndex(periods, "start", "finish")
        .join(event_counts, "event_at")
        .drop("start", "finish")
    )
    in_period = materialize(in_period.distinct())
    # An event within a period pairs with every opposite event for the same vehicle, regardless of that event's time.
    counterpart_keys = in_period.selectExpr(
        "date", "id", "NOT is_register AS is_register"
    ).distinct()
    delivery_counts = event_counts.groupBy("id", "is_register", "delivered").agg(
        F.sum("count").alias("count")
    )
    unmatched = in_period.groupBy(*counterpart_keys.columns, "delivered").agg(
        F.sum("count").alias("count")
    )
    unmatched = unmatched.join(counterpart_keys, counterpart_keys.columns, "left_anti")
    events = union_all(
        [counterpart_keys.join(delivery_counts, ["id", "is_register"]), unmatched]
    )
    return events.filter("delivered > date")


def stale_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run dates that should be reprocessed because late-arriving data has made their analytics stale.

    ``withdrawn_periods`` counts periods first deleted on a later date. ``late_duty_events`` counts late events that
    fall within one of the date's periods, or whose vehicle has an opposite event that does (e.g. an overnight shift).
    ``displaced_positions`` counts positions whose preceding position was delivered on a later date.
    """
    tables = read_event_tables(spark, data_dir)
    first_deletes = (
        tables[DELETE]
        .groupBy("operating_period_id")
        .agg(F.min("date").alias("delivered"))
    )
    deleted_periods = (
        tables[CREATE]
        .select("operating_period_id", "date")
        .distinct()
        .join(first_deletes, "operating_period_id")
    )
    displaced_positions = (
        build_position_timeline(tables[UPDATE])
        .with_neighbours()
        .filter("previous.date > date")
    )
    findings = union_all(
        [
            deleted_periods.filter("delivered > date").selectExpr(
                "date", "1 AS withdrawn_periods"
            ),
            _count_late_duty_events(tables).selectExpr(
                "date", "count AS late_duty_events"
            ),
            displaced_positions.selectExpr("date", "1 AS displaced_positions"),
        ]
    )
    return findings.groupBy("date").agg(
        *[sum_or_zero(name).alias(name) for name in findings.columns[1:]]
    )
