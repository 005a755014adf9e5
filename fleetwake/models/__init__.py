"""Prediction and profiling models trained on the event tables."""

from fleetwake.models.predictions import (
    forecast_daily_distance,
    predict_duty_length,
    predict_leg_speed,
    predict_next_stop,
)
from fleetwake.models.profiles import (
    score_unusual_vehicle_days,
    segment_vehicles_by_usage,
)

__all__ = [
    "forecast_daily_distance",
    "predict_duty_length",
    "predict_leg_speed",
    "predict_next_stop",
    "score_unusual_vehicle_days",
    "segment_vehicles_by_usage",
]
