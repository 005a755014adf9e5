"""Storage locations for a deployment: raw lake, staging, quarantine, warehouse and progress markers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import SparkSession

from fleetwake.schemas import (
    LAKE_EVENT_SCHEMA,
    REJECTED_EVENT_SCHEMA,
    REJECTED_LINE_SCHEMA,
    UPDATE_SUMMARY_SCHEMA,
    EventType,
)
from fleetwake.sources.folders import DatePartitionedFolder, EventPartitionedFolder
from fleetwake.sources.scratch import create_scratch_folder
from fleetwake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StorageLayout:
    """Storage paths for the layers of the daily load. Each layer can use a separate bucket."""

    spark: SparkSession
    raw_path: str
    staging_path: str
    quarantine_path: str
    warehouse_path: str
    progress_path: str
    database: str

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, database: str | None = None
    ) -> StorageLayout:
        """Create a layout with all layers under ``root``. ``database`` defaults to a unique generated name."""
        layer_paths = [
            f"{root}/{layer}"
            for layer in ("raw", "staging", "quarantine", "warehouse", "progress")
        ]
        return cls(spark, *layer_paths, database or f"fleetwake_{uuid4().hex}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> StorageLayout:
        """Create an empty layout in a scratch folder that is deleted on application exit."""
        return cls.under(spark, create_scratch_folder(spark, "storage"))

    def with_lakes(
        self, raw_path: str | None, staging_path: str | None
    ) -> StorageLayout:
        """Return a copy with the raw and staging paths overridden where provided."""
        return replace(
            self,
            raw_path=raw_path or self.raw_path,
            staging_path=staging_path or self.staging_path,
        )

    @property
    def raw(self) -> EventPartitionedFolder:
        """The raw lake: events as delivered, partitioned by run date and event type."""
        return EventPartitionedFolder(self.spark, self.raw_path, LAKE_EVENT_SCHEMA)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse catalog tables."""
        return Warehouse(self.spark, self.database, self.warehouse_path)

    @property
    def rejected_lines(self) -> DatePartitionedFolder:
        """Quarantined source lines, with their raw text and rejection reason."""
        return DatePartitionedFolder(
            self.spark, f"{self.quarantine_path}/lines", REJECTED_LINE_SCHEMA
        )

    @property
    def rejected_events(self) -> EventPartitionedFolder:
        """Quarantined raw events that were not loaded into any table, with their rejection reason."""
        return EventPartitionedFolder(
            self.spark, f"{self.quarantine_path}/events", REJECTED_EVENT_SCHEMA
        )

    @property
    def update_outline(self) -> DatePartitionedFolder:
        """The small subset of each date's staged position updates that nightly runs for distant dates may need."""
        return DatePartitionedFolder(
            self.spark, f"{self.staging_path}/update_outline", UPDATE_SUMMARY_SCHEMA
        )

    def staging(self, event_type: EventType) -> DatePartitionedFolder:
        """Return a type's staging folder: flat, typed events with full-precision timestamps and undeclared fields."""
        return DatePartitionedFolder(
            self.spark,
            f"{self.staging_path}/{event_type.table}",
            event_type.staged_schema,
        )
