"""Reports on distance, duty, movement and places, computed from the five event tables."""

from fleetwake.analytics.distance import (
    daily_driven_distance,
    organization_distance_rollup,
    top_vehicles_by_distance,
    vehicle_odometer,
)
from fleetwake.analytics.duty import (
    duty_session_distance,
    on_duty_fleet_timeline,
    positions_by_duty_status,
    vehicle_duty_sessions,
    vehicle_organization_history,
)
from fleetwake.analytics.estimates import (
    approx_area_covered,
    approx_busiest_cells,
    approx_daily_speed_quantiles,
    approx_weekly_active_vehicles,
)
from fleetwake.analytics.fleet_size import plan_minimum_fleet
from fleetwake.analytics.lines import recurring_stop_sequences
from fleetwake.analytics.movement import (
    origin_destination_flows,
    speed_by_hour,
    vehicle_daily_utilization,
    vehicle_legs,
    vehicle_stops,
    vehicle_trips,
)
from fleetwake.analytics.neighbours import nearest_backup_vehicles, vehicle_encounters
from fleetwake.analytics.periods import (
    active_operating_periods,
    average_distance_per_period,
    operating_period_distance,
    period_staffing,
    positions_outside_periods,
    session_period_overlap,
)
from fleetwake.analytics.places import (
    connected_service_areas,
    frequent_stop_places,
    position_heatmap,
    standby_points,
    travel_time_from_depots,
)
from fleetwake.analytics.routes import similar_daily_routes
from fleetwake.analytics.tracks import (
    export_daily_tracks,
    resample_tracks_per_minute,
    simplify_daily_tracks,
    speed_gated_daily_distance,
)

__all__ = [
    "active_operating_periods",
    "approx_area_covered",
    "approx_busiest_cells",
    "approx_daily_speed_quantiles",
    "approx_weekly_active_vehicles",
    "average_distance_per_period",
    "connected_service_areas",
    "daily_driven_distance",
    "duty_session_distance",
    "export_daily_tracks",
    "frequent_stop_places",
    "nearest_backup_vehicles",
    "on_duty_fleet_timeline",
    "operating_period_distance",
    "organization_distance_rollup",
    "origin_destination_flows",
    "period_staffing",
    "plan_minimum_fleet",
    "position_heatmap",
    "positions_by_duty_status",
    "positions_outside_periods",
    "recurring_stop_sequences",
    "resample_tracks_per_minute",
    "session_period_overlap",
    "similar_daily_routes",
    "simplify_daily_tracks",
    "speed_by_hour",
    "speed_gated_daily_distance",
    "standby_points",
    "top_vehicles_by_distance",
    "travel_time_from_depots",
    "vehicle_daily_utilization",
    "vehicle_duty_sessions",
    "vehicle_encounters",
    "vehicle_legs",
    "vehicle_odometer",
    "vehicle_organization_history",
    "vehicle_stops",
    "vehicle_trips",
]
