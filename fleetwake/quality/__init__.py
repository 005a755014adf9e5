"""Data quality audits for source deliveries and tables."""

from fleetwake.quality.audits import (
    event_quality_report,
    reconcile_raw_with_tables,
    registration_anomalies,
)
from fleetwake.quality.deliveries import (
    late_event_report,
    quarantine_bad_lines,
    redelivered_objects,
    source_delivery_report,
    stale_run_dates,
)
from fleetwake.quality.drift import discover_event_schema, flatten_drifting_payloads
from fleetwake.quality.missing_duty import infer_missing_duty_events
from fleetwake.quality.trackers import (
    position_spikes,
    tracker_fault_report,
    vehicle_id_variants,
)

__all__ = [
    "discover_event_schema",
    "event_quality_report",
    "flatten_drifting_payloads",
    "infer_missing_duty_events",
    "late_event_report",
    "position_spikes",
    "quarantine_bad_lines",
    "reconcile_raw_with_tables",
    "redelivered_objects",
    "registration_anomalies",
    "source_delivery_report",
    "stale_run_dates",
    "tracker_fault_report",
    "vehicle_id_variants",
]
