"""Event table checks: completeness against the raw lake, invalid values and invalid event sequences."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    when,
)

from fleetwake.analytics.duty import OFF, ON, duty_timeline
from fleetwake.functions.geo import has_valid_coordinates
from fleetwake.functions.times import is_on_dates, truncate_time_columns
from fleetwake.operators.frames import (
    distinct_dates,
    create_local_df,
    sum_or_zero,
    union_all,
)
from fleetwake.plans.normalize import union_event_tables, table_rows
from fleetwake.schemas import CREATE, DELETE, EVENT_TYPES, UPDATE
from fleetwake.sources.tables import read_duty_events, read_event_tables, read_table


def reconcile_raw_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, raw-only and table-only rows for each event table and each date in the raw lake.

    Rows are compared as multisets on all columns, with timestamps truncated to seconds. Raw-only rows indicate
    a missing or partial load, and table-only rows indicate stale data.
    """
    raw = read_table(spark, data_dir, "raw_events")
    run_dates = distinct_dates(raw)
    expected = union_event_tables(
        {event_type: table_rows(raw, event_type) for event_type in EVENT_TYPES}
    )
    actual = union_event_tables(read_event_tables(spark, data_dir)).filter(
        is_on_dates("date", run_dates)
    )
    combined = union_all(
        [
            expected.withColumn("is_raw", lit(True)),
            actual.withColumn("is_raw", lit(False)),
        ]
    )
    by_row = truncate_time_columns(combined).groupBy(*actual.columns)
    row_counts = by_row.agg(
        count_if("is_raw").alias("in_raw"), count_if(~col("is_raw")).alias("in_table")
    )
    expected_partitions = create_local_df(
        spark,
        product(run_dates, [event_type.table for event_type in EVENT_TYPES]),
        "date date, table_name string",
    )
    matched_count = least("in_raw", "in_table")
    by_partition = union_all([expected_partitions, row_counts]).groupBy(
        "date", "table_name"
    )
    return by_partition.agg(
        sum_or_zero(matched_count).alias("matched"),
        sum_or_zero(col("in_raw") - matched_count).alias("only_raw"),
        sum_or_zero(col("in_table") - matched_count).alias("only_table"),
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid payloads and rows missing an id, time or organization, per table and run date."""
    events = union_event_tables(read_event_tables(spark, data_dir))
    table_name = col("table_name")
    has_valid_payload = (
        when(table_name == UPDATE.table, has_valid_coordinates())
        .when(
            table_name.isin(CREATE.table, DELETE.table), col("start") <= col("finish")
        )
        .otherwise(True)
    )
    occurrences = col("copies")
    metrics = {
        "row_count": occurrences,
        "missing_id": when(coalesce("id", lit("")) == "", occurrences),
        "missing_time": when(col("event_at").isNull(), occurrences),
        "missing_organization": when(
            coalesce("organization_id", lit("")) == "", occurrences
        ),
        "repeated": occurrences - 1,
        "bad_payload": when(has_valid_payload, 0).otherwise(occurrences),
    }
    distinct_events = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    aggregations = [sum_or_zero(metric).alias(name) for name, metric in metrics.items()]
    return distinct_events.groupBy("table_name", "date").agg(*aggregations)


def registration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that break the on/off duty sequence: double_register, stray_deregister and left_open."""
    events = duty_timeline(*read_duty_events(spark, data_dir)).with_neighbours(
        following=True
    )
    is_register = col("kind") == ON
    was_on_duty = coalesce("previous.kind", lit(OFF)) == ON
    anomalies = array(
        when(is_register & was_on_duty, "double_register"),
        when(~is_register & ~was_on_duty, "stray_deregister"),
        when(is_register & col("next").isNull(), "left_open"),
    )
    previous_at = col("previous.event_at").alias("previous_at")
    labeled_events = events.select(
        "vehicle_id", "event_at", explode(anomalies).alias("anomaly"), previous_at
    )
    return labeled_events.dropna(subset="anomaly")
