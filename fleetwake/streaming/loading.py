"""Streaming versions of the loading steps: ingestion, routing and deduplication.

Each job stores its checkpoint alongside its output and resumes from it on restart.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from fleetwake.functions.times import hour_number
from fleetwake.plans.ingest import parse_lines
from fleetwake.plans.normalize import (
    rejection_reason,
    union_event_tables,
    with_table_columns,
)
from fleetwake.schemas import EVENT_TYPES
from fleetwake.session import run_concurrently
from fleetwake.sources.folders import DatePartitionedFolder
from fleetwake.sources.objects import JsonLinesSource, parse_key_date, open_source
from fleetwake.sources.scratch import materialize, create_scratch_folder
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.by_day import HourLog
from fleetwake.streaming.running import run_foreach_batch

_REJECTED = "rejected"


def _split_by_target(batch: DataFrame, target: Column) -> Callable[[str], DataFrame]:
    """Materialize a batch and return a function that filters it by ``target``. Rows with a ``reason`` go to ``_REJECTED``."""
    routed = materialize(
        batch.withColumn("target", when(isnull("reason"), target).otherwise(_REJECTED)),
        "target",
    )
    return lambda name: routed.filter(col("target") == name)


def _append_all(
    spark: SparkSession,
    writes: list[tuple[DatePartitionedFolder, DataFrame]],
    batch_id: int,
) -> None:
    run_concurrently(
        spark, [partial(folder.append_once, df, batch_id) for folder, df in writes]
    )


def ingest_continuously(
    lines: DataFrame,
    storage: StorageLayout,
    interval: str | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Stream source lines into the raw lake, partitioned by their object's run date, and quarantine invalid lines."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows_for = _split_by_target(batch, lit("raw"))
        writes = [
            (storage.raw, rows_for("raw")),
            (storage.rejected_lines, rows_for(_REJECTED)),
        ]
        _append_all(storage.spark, writes, batch_id)
        after_batch()

    dated = lines.withColumn("date", parse_key_date()).dropna(subset="date")
    parsed = parse_lines(dated).withColumn(
        "line", when(isnotnull("reason"), col("line"))
    )
    run_foreach_batch(
        parsed, process_batch, f"{storage.progress_path}/ingest", interval
    )


def ingest_source_stream(
    source: JsonLinesSource, storage: StorageLayout, interval: str | None = None
) -> None:
    """Ingest a source folder's objects as they arrive, scanning for hidden files at startup and after each batch."""
    copies_dir = f"{storage.progress_path}/hidden-objects"
    source.copy_hidden(copies_dir)
    ingest_continuously(
        source.stream(copies_dir),
        storage,
        interval,
        partial(source.copy_hidden, copies_dir),
    )


def route_continuously(
    raw: DataFrame, storage: StorageLayout, interval: str | None = None
) -> None:
    """Stream raw events into the five staging folders, quarantining unknown types and unparseable timestamps."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows_for = _split_by_target(
            batch.withColumn("reason", rejection_reason()), col("event")
        )
        writes = [
            (storage.staging(kind), with_table_columns(rows_for(kind.name), kind))
            for kind in EVENT_TYPES
        ]
        _append_all(
            storage.spark,
            [*writes, (storage.rejected_events, rows_for(_REJECTED))],
            batch_id,
        )

    run_foreach_batch(raw, process_batch, f"{storage.progress_path}/routing", interval)


def stream_ingest_source_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest source files as they arrive and return row and distinct ID counts per raw lake partition."""
    storage = StorageLayout.under(
        spark, output or create_scratch_folder(spark, "ingest")
    )
    if isinstance(source := open_source(spark, data_dir), JsonLinesSource):
        ingest_source_stream(source, storage, interval)
    else:
        ingest_continuously(
            stream_table(spark, data_dir, "event_lines"), storage, interval
        )
    partitions = storage.raw.read().groupBy("date", "event")
    return partitions.agg(
        count("*").alias("row_count"), count_distinct("data.id").alias("distinct_ids")
    )


def stream_route_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route ``raw_events`` into staging as its files arrive and return the union of all five tables."""
    storage = StorageLayout.under(
        spark, output or create_scratch_folder(spark, "routing")
    )
    route_continuously(stream_table(spark, data_dir, "raw_events"), storage, interval)
    staged = union_event_tables(
        {kind: storage.staging(kind).read() for kind in EVENT_TYPES}
    )
    return staged.select(
        "table_name",
        "id",
        "event_at",
        "start",
        "finish",
        "lat",
        "long",
        "date",
        "organization_id",
    )


def stream_deduplicate_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated position reports to ``output``, no matter how late a duplicate arrives.

    The output is the only state: each batch is deduplicated against the rows already written for the same hours.
    """
    output = output or create_scratch_folder(spark, "distinct-updates")
    columns = ["vehicle_id", "updated_at", "lat", "long"]
    updates = stream_table(spark, data_dir, "update_events").dropna(
        subset=["vehicle_id", "updated_at"]
    )
    reports = updates.select(*columns, hour_number("updated_at").alias("hour"))
    dedup_log = HourLog(spark, f"{output}/result", reports.schema)
    run_foreach_batch(reports, dedup_log.add_new, output, interval)
    return dedup_log.read().select(*columns)
