"""Raw data lake maintenance: catalog table registration and deduplication of redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from fleetwake.functions.times import is_on_dates
from fleetwake.operators.frames import distinct_dates
from fleetwake.plans.ingest import flatten_raw_events
from fleetwake.sources.folders import DatePartitionedFolder, EventPartitionedFolder
from fleetwake.sources.scratch import create_scratch_folder
from fleetwake.sources.storage import StorageLayout
from fleetwake.sources.tables import read_table
from fleetwake.sources.warehouse import register_folder


def register_lake(lake: EventPartitionedFolder, table: str) -> None:
    """Register the lake as an external catalog table, or recover new partitions if the table already exists.

    The schema is inferred from the files. Only partition columns keep their declared types, since a directory name
    does not say whether ``007`` is a string. Event types that are not valid directory names are in ``full_event``.
    """
    spark = lake.spark
    if spark.catalog.tableExists(table):
        spark.catalog.recoverPartitions(table)
        return
    file_schema = lake.read_as_stored().schema if lake.dates() else lake.stored_schema
    schema = StructType(
        [
            lake.schema[field.name] if field.name in lake.partition_by else field
            for field in file_schema
        ]
    )
    register_folder(
        DatePartitionedFolder(spark, lake.path, schema, lake.partition_by), table
    )


def partition_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Count rows, distinct IDs, organizations and events with a location per partition of a registered raw lake."""
    query = """
        SELECT date, coalesce(full_event, event) AS event, count(*) AS row_count,
               count(DISTINCT data.id) AS distinct_ids, count(DISTINCT organization_id) AS organizations,
               count(data.location.lat, data.location.lng) AS with_location
        FROM IDENTIFIER(:table)
        GROUP BY 1, 2
    """
    return spark.sql(query, {"table": table})


def catalog_raw_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``raw_events`` to a lake, register it in the catalog and return its partition statistics.

    The table is registered before the latest date is written, so that date is added by partition recovery,
    as in a nightly run.
    """
    storage = StorageLayout.temporary(spark)
    storage.warehouse.create_database()
    table = storage.warehouse.full_name("raw_events")
    events = read_table(spark, data_dir, "raw_events").filter(col("event") != "")
    is_latest_date = is_on_dates("date", distinct_dates(events)[-1:])
    for batch in (events.filter(~is_latest_date), events.filter(is_latest_date)):
        storage.raw.overwrite_partitions(batch)
        register_lake(storage.raw, table)
    return partition_statistics(spark, table)


def deduplicate_raw_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate ``raw_events`` and write each event under its first delivery date, with its count in ``copies``.

    Events have no unique ID, so rows are duplicates if they match on every column except ``date``.
    """
    flat_df = flatten_raw_events(read_table(spark, data_dir, "raw_events"))
    deduped = flat_df.groupBy(*flat_df.drop("date").columns).agg(
        F.min("date").alias("date"), count("*").alias("copies")
    )
    folder = EventPartitionedFolder(
        spark, output or create_scratch_folder(spark, "distinct-events"), deduped.schema
    )
    folder.overwrite_partitions(deduped.hint("rebalance", *folder.partition_by))
    return folder.read()
