"""Jobs that write tables: the daily pipeline, its individual steps, and table maintenance."""

from fleetwake.plans.compaction import compact_update_files
from fleetwake.plans.daily import (
    backfill_days,
    daily_run,
    rerun_day_after_late_objects,
    resume_stopped_backfill,
)
from fleetwake.plans.erasure import erase_organization
from fleetwake.plans.ingest import (
    ingest_all_or_nothing,
    ingest_source_days,
    replace_raw_partitions,
)
from fleetwake.plans.lake import catalog_raw_lake, deduplicate_raw_events
from fleetwake.plans.normalize import (
    load_warehouse_tables,
    normalize_create_events,
    normalize_delete_events,
    normalize_deregister_events,
    normalize_register_events,
    normalize_update_events,
    replace_event_partitions,
)
from fleetwake.plans.operations import (
    refresh_operation_metadata,
    vehicle_operation_metadata,
)
from fleetwake.plans.positions import vehicle_position_data, vehicle_position_day
from fleetwake.plans.recovery import recover_undeclared_fields
from fleetwake.plans.restatement import restate_distance_after_late_rows
from fleetwake.plans.retention import expire_old_positions
from fleetwake.plans.state import merge_operating_periods, merge_vehicle_state

__all__ = [
    "backfill_days",
    "catalog_raw_lake",
    "compact_update_files",
    "daily_run",
    "deduplicate_raw_events",
    "erase_organization",
    "expire_old_positions",
    "ingest_all_or_nothing",
    "ingest_source_days",
    "load_warehouse_tables",
    "merge_operating_periods",
    "merge_vehicle_state",
    "normalize_create_events",
    "normalize_delete_events",
    "normalize_deregister_events",
    "normalize_register_events",
    "normalize_update_events",
    "recover_undeclared_fields",
    "refresh_operation_metadata",
    "replace_event_partitions",
    "replace_raw_partitions",
    "rerun_day_after_late_objects",
    "restate_distance_after_late_rows",
    "resume_stopped_backfill",
    "vehicle_operation_metadata",
    "vehicle_position_data",
    "vehicle_position_day",
]
