"""Batch and streaming readers for the Parquet tables in a data directory.

Tables are stored as ``<name>.parquet`` or, as in staging, ``<name>/``. The directory can also be a deployment
root, in which case event tables are read from ``staging/`` and ``raw_events`` from the ``raw/`` lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetwake.operators.frames import create_empty_df
from fleetwake.schemas import (
    EVENT_TYPES,
    INPUT_TABLE_SCHEMAS,
    LAKE_EVENT_SCHEMA,
    EventType,
)
from fleetwake.session import get_max_batch_bytes
from fleetwake.sources import files
from fleetwake.sources.folders import EventPartitionedFolder

EventTables = dict[EventType, DataFrame]

_LAKE, _STAGING = "raw", "staging/"


def _resolve_table_name(spark: SparkSession, data_dir: str, name: str) -> str:
    for relative_path in (f"{name}.parquet", name):
        if files.exists(spark, f"{data_dir}/{relative_path}"):
            return relative_path
    if name == "raw_events":
        return _LAKE
    return (
        f"{_STAGING}{name}"
        if files.exists(spark, f"{data_dir}/{_STAGING}") and name != "event_lines"
        else name
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, written_at: bool = False
) -> DataFrame:
    """Read table ``name``, optionally adding the file modification time in epoch microseconds as ``written_at``."""
    schema = INPUT_TABLE_SCHEMAS[name]
    relative_path = _resolve_table_name(spark, data_dir, name)
    path = f"{data_dir}/{relative_path}"
    if relative_path == _LAKE and files.exists(spark, path):
        df = EventPartitionedFolder(spark, path, LAKE_EVENT_SCHEMA).read()
    elif relative_path.startswith(_STAGING) and not files.exists(spark, path):
        return create_empty_df(
            spark,
            StructType([*schema]).add("written_at", "long") if written_at else schema,
        )
    else:
        df = spark.read.schema(schema).parquet(path).select(*schema.names)
    return (
        df.withColumn("written_at", unix_micros("_metadata.file_modification_time"))
        if written_at
        else df
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes any backlog in size-limited micro-batches."""
    # The default maxFileAge skips files modified more than a week before the newest file seen.
    return spark.readStream.option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    ).option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream existing and new files from the same table as :func:`read_table`."""
    relative_path = _resolve_table_name(spark, data_dir, name)
    schema = (
        EventPartitionedFolder(spark, data_dir, LAKE_EVENT_SCHEMA).stored_schema
        if relative_path == _LAKE
        else INPUT_TABLE_SCHEMAS[name]
    )
    if files.is_file(spark, f"{data_dir}/{relative_path}"):
        # The file stream source only accepts a single file if its path is a glob.
        relative_path = f"{{{relative_path}}}"
    # Put potential partition columns last, where Spark places them once it discovers partitions.
    read_schema = StructType(
        sorted(
            schema,
            key=lambda field: field.name if field.name in ("date", "event") else "",
        )
    )
    df = (
        create_file_stream_reader(spark)
        .schema(read_schema)
        .parquet(f"{data_dir}/{relative_path}")
        .select(*schema.names)
    )
    return EventPartitionedFolder.with_full_names(df) if relative_path == _LAKE else df


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the position updates from ``data_dir``."""
    return read_table(spark, data_dir, "update_events")


def read_period_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the create and delete events from ``data_dir``."""
    return read_table(spark, data_dir, "create_events"), read_table(
        spark, data_dir, "delete_events"
    )


def read_duty_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the register and deregister events from ``data_dir``."""
    return read_table(spark, data_dir, "register_events"), read_table(
        spark, data_dir, "deregister_events"
    )


def read_event_tables(spark: SparkSession, data_dir: str) -> EventTables:
    """Read all five event tables from ``data_dir``, keyed by event type."""
    return {
        event_type: read_table(spark, data_dir, event_type.table)
        for event_type in EVENT_TYPES
    }
