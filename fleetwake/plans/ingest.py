"""Ingest the source's JSON lines into the raw lake without modifying values or dropping fields."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    input_file_name,
    lit,
    when,
)

from fleetwake.functions.documents import undeclared_members, with_json_fields
from fleetwake.functions.times import dates_between
from fleetwake.operators.frames import create_local_df, sum_or_zero, union_all
from fleetwake.schemas import PAYLOAD_COLUMNS, SOURCE_EVENT_SCHEMA, UNDECLARED_FIELD
from fleetwake.session import run_concurrently
from fleetwake.sources.objects import Source, parse_key_date, open_source
from fleetwake.sources.scratch import (
    materialization_scope,
    materialize,
    materialize_with_metric,
)
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import read_table

NOT_JSON = "not_json"
WRONG_TYPE = "wrong_type"
NO_EVENT = "no_event"


class MalformedDeliveryError(ValueError):
    """Raised when a strict ingest finds lines that are not JSON objects matching the event schema."""

    def __init__(self, run_date: date, malformed_lines: int):
        super().__init__(
            f"the delivery of {run_date} has {malformed_lines} malformed lines"
        )
        self.malformed_lines = malformed_lines


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into raw event columns, adding a rejection ``reason`` for invalid lines.

    ``reason`` is null for a valid event: a single JSON object that matches the event schema and has an event type.
    Timestamps are not validated at this stage, and unknown event types are accepted.
    """
    parsed = with_json_fields(lines.filter("trim(line) != ''"), SOURCE_EVENT_SCHEMA)
    reason = expr(
        f"""CASE WHEN NOT is_object THEN '{NOT_JSON}' WHEN NOT fits THEN '{WRONG_TYPE}'
                 WHEN coalesce(event, '') = '' THEN '{NO_EVENT}' END"""
    )
    undeclared = undeclared_members(SOURCE_EVENT_SCHEMA).alias(UNDECLARED_FIELD.name)
    events = parsed.select(
        *lines.columns, reason.alias("reason"), *SOURCE_EVENT_SCHEMA.names, undeclared
    )
    return events.withColumnsRenamed({"on": "event_on", "at": "event_at"})


def ingest_day(
    source: Source, storage: StorageLayout, run_date: date, strict: bool = False
) -> bool:
    """Load one run date into the raw lake, and return whether the source had objects for it.

    Only partitions for event types present in the delivery are overwritten. Rejected lines overwrite
    the date's quarantine partition. With ``strict``, a malformed line raises
    :class:`MalformedDeliveryError` before anything is written.
    """
    lines = source.lines_of(run_date)
    if lines is None:
        return False
    is_rejected = col("reason").isNotNull()
    is_malformed = col("reason").isin(NOT_JSON, WRONG_TYPE)
    quarantine_columns = {name: when(is_rejected, col(name)) for name in lines.columns}
    parsed = parse_lines(lines).withColumns(quarantine_columns)
    with materialization_scope():
        parsed, (num_rejected, num_malformed) = materialize_with_metric(
            parsed, array(*map(count_if, (is_rejected, is_malformed)))
        )
        if strict and num_malformed:
            raise MalformedDeliveryError(run_date, num_malformed)
        events = parsed.filter(~is_rejected).withColumn("date", lit(run_date))
        writes = [partial(storage.raw.overwrite_partitions, events)]
        if num_rejected or storage.rejected_lines.holds(run_date):
            rejected_lines = parsed.filter(is_rejected).hint("rebalance")
            writes.append(
                partial(
                    storage.rejected_lines.replace_partition, rejected_lines, run_date
                )
            )
        run_concurrently(storage.spark, writes)
    return True


def flatten_raw_events(raw_events: DataFrame) -> DataFrame:
    """Flatten the raw event payload into one column per field, leaving values unchanged."""
    payload = [col(field).alias(name) for name, field in PAYLOAD_COLUMNS.items()]
    return raw_events.select(
        "date", "event", "event_on", "event_at", "organization_id", *payload
    )


def ingest_source_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 4),
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Ingest a range of run dates from the source and return all events in the raw lake."""
    source, storage = open_source(spark, data_dir), storage or StorageLayout.temporary(
        spark
    )
    run_concurrently(
        spark,
        [
            partial(ingest_day, source, storage, run_date)
            for run_date in dates_between(first, last)
        ],
    )
    return flatten_raw_events(storage.raw.read())


def ingest_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 4),
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Ingest each run date only if it has no malformed lines, and return a status report per date.

    The status is ``loaded``, ``failed`` or ``no_input``. A failed date does not block the others.
    """
    source, storage = open_source(spark, data_dir), storage or StorageLayout.temporary(
        spark
    )

    def try_ingest(run_date: date) -> tuple[date, str, int]:
        try:
            return (
                run_date,
                (
                    "loaded"
                    if ingest_day(source, storage, run_date, strict=True)
                    else "no_input"
                ),
                0,
            )
        except MalformedDeliveryError as error:
            return run_date, "failed", error.malformed_lines

    days = dates_between(first, last)
    results = run_concurrently(
        spark, [partial(try_ingest, run_date) for run_date in days]
    )
    line_counts = (
        source.delivered().groupBy("object_key").agg(count("*").alias("lines"))
    )
    metrics = [
        create_local_df(
            spark, results, "date date, status string, malformed_lines bigint"
        ),
        line_counts.select(parse_key_date().alias("date"), "lines"),
        storage.raw.read_dates(days).groupBy("date").agg(count("*").alias("rows")),
    ]
    return (
        union_all(metrics)
        .filter(col("date").between(first, last))
        .groupBy("date")
        .agg(
            F.max("status").alias("status"),
            sum_or_zero("lines").alias("line_count"),
            F.max("malformed_lines").alias("malformed_lines"),
            sum_or_zero("rows").alias("rows_written"),
        )
    )


def replace_raw_partitions(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 5, 31),
    last: date = date(2019, 6, 1),
) -> DataFrame:
    """Ingest redelivered dates into a lake seeded with ``raw_events``, and return per-partition statistics.

    ``written`` is true for partitions whose files were created or replaced by the ingest.
    """
    source = open_source(spark, data_dir)
    storage = StorageLayout.temporary(spark)
    lake = storage.raw
    lake.overwrite_partitions(
        read_table(spark, data_dir, "raw_events").filter(col("event") != "")
    )

    def group_by_partition() -> GroupedData:
        return (
            lake.read().withColumn("file", input_file_name()).groupBy("date", "event")
        )

    before = materialize(group_by_partition().agg(F.min("file").alias("old_file")))
    run_concurrently(
        spark,
        [
            partial(ingest_day, source, storage, run_date)
            for run_date in dates_between(first, last)
        ],
    )
    after = group_by_partition().agg(
        count("*").alias("row_count"),
        count_distinct("data.id").alias("distinct_ids"),
        F.min("file").alias("file"),
    )
    joined = after.join(before, ["date", "event"], "left")
    return joined.withColumn("written", ~col("file").eqNullSafe(col("old_file"))).drop(
        "file", "old_file"
    )
