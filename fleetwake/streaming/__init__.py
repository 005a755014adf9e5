"""Streaming jobs that incrementally update stored results as files arrive, without dropping late data."""

from fleetwake.streaming.fleets import stream_active_vehicles, stream_period_activity
from fleetwake.streaming.loading import (
    stream_deduplicate_updates,
    stream_ingest_source_lines,
    stream_route_events,
)
from fleetwake.streaming.vehicles import (
    stream_driven_distance,
    stream_first_position_after_register,
    stream_latest_positions,
    stream_reporting_sessions,
)

__all__ = [
    "stream_active_vehicles",
    "stream_deduplicate_updates",
    "stream_driven_distance",
    "stream_first_position_after_register",
    "stream_ingest_source_lines",
    "stream_latest_positions",
    "stream_period_activity",
    "stream_reporting_sessions",
    "stream_route_events",
]
