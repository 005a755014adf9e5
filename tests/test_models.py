"""Evaluate models on held-out days against simple baselines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from fleetwake.jobs import JOBS
from fleetwake.models import score_unusual_vehicle_days
from tests.comparing import assert_same_rows, index_by_key, run_reference_query
from tests.made_up import generate_edge_case_tables, write_tables

# (regression job, baseline query, target unit, maximum ratio of model MAE to baseline MAE)
REGRESSION_MODEL_CASES = [
    ("predict_leg_speed", "leg_speed_baseline", "mps", 1.05),
    ("forecast_daily_distance", "daily_distance_baseline", "meters", 1.1),
    ("predict_duty_length", "duty_length_baseline", "seconds", 1.2),
]


def _mean_absolute_error(table, unit: str) -> float:
    return np.abs(
        table[f"actual_{unit}"].to_numpy() - table[f"predicted_{unit}"].to_numpy()
    ).mean()


def _accuracy(table) -> float:
    matches = [
        table[f"actual_{axis}"].to_numpy() == table[f"predicted_{axis}"].to_numpy()
        for axis in ("row", "col")
    ]
    return np.logical_and(*matches).mean()


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize(
    ("job", "baseline"),
    [
        *(case[:2] for case in REGRESSION_MODEL_CASES),
        ("predict_next_stop", "next_stop_baseline"),
    ],
)
def test_every_held_out_row_gets_a_prediction(result, data_dir, baseline):
    prediction_cols = [
        column for column in result.column_names if column.startswith("predicted_")
    ]
    assert result.num_rows
    assert_same_rows(
        result.drop_columns(prediction_cols),
        run_reference_query(data_dir, baseline).drop_columns(prediction_cols),
    )
    assert all(
        np.isfinite(result[column].to_numpy()).all() for column in prediction_cols
    )


@pytest.mark.parametrize("data", ["sample"])
@pytest.mark.parametrize(("job", "baseline", "unit", "ratio"), REGRESSION_MODEL_CASES)
def test_regression_mae_is_within_tolerance_of_baseline(
    result, data_dir, baseline, unit, ratio
):
    assert (result[f"predicted_{unit}"].to_numpy() > 0).all()
    assert _mean_absolute_error(result, unit) <= ratio * _mean_absolute_error(
        run_reference_query(data_dir, baseline), unit
    )


@pytest.mark.parametrize(("job", "data"), [("predict_next_stop", "sample")])
def test_next_stop_accuracy_is_within_tolerance_of_baseline(result, data_dir):
    assert _accuracy(result) >= 0.8 * _accuracy(
        run_reference_query(data_dir, "next_stop_baseline")
    )


@pytest.mark.parametrize("data", ["odd"])
@pytest.mark.parametrize(
    "job", [*(case[0] for case in REGRESSION_MODEL_CASES), "predict_next_stop"]
)
def test_no_data_leakage_from_held_out_days(job, result, spark, tmp_path):
    def is_null_or_before_cutoff(row: tuple) -> bool:
        return row[1] is None or row[1] < datetime(2019, 5, 27)

    tables = generate_edge_case_tables(seed=1)
    table_names = ("update_events", "register_events", "deregister_events")
    filtered_tables = {
        name: list(filter(is_null_or_before_cutoff, tables[name]))
        for name in table_names
    }
    rerun_result = JOBS[job](spark, write_tables(tmp_path, **filtered_tables)).toArrow()
    key_cols = result.column_names[:2]
    prediction_cols = [
        column for column in result.column_names if column.startswith("predicted_")
    ]
    expected = index_by_key(result, *key_cols)
    actual = index_by_key(rerun_result, *key_cols)
    assert actual
    for key, row in actual.items():
        assert [row[column] for column in prediction_cols] == pytest.approx(
            [expected[key][column] for column in prediction_cols]
        )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("job", ["segment_vehicles_by_usage"])
def test_segments_explain_at_least_forty_percent_of_feature_variance(result, data_dir):
    assert_same_rows(
        result.drop_columns("segment"), run_reference_query(data_dir, "usage_profiles")
    )
    pdf = result.to_pandas()
    assert set(pdf.segment) <= set(range(5))
    features = pdf[["active_days", "morning_share", "weekend_share"]].assign(
        far=np.log1p(pdf.meters_per_day / 1000)
    )
    scaled_features = ((features - features.mean()) / features.std()).fillna(0)
    residuals = scaled_features - scaled_features.groupby(pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.6 * (
        scaled_features**2
    ).to_numpy().sum()


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("job", ["score_unusual_vehicle_days"])
def test_every_vehicle_day_with_continuous_updates_gets_a_score(result, data_dir):
    legs = run_reference_query(data_dir, "vehicle_legs").to_pylist()
    vehicle_days = {
        (leg["vehicle_id"], leg["updated_at"].date())
        for leg in legs
        if leg["seconds"] <= 600
    }
    assert index_by_key(result, "vehicle_id", "event_day").keys() == vehicle_days
    assert np.isfinite(result["score"].to_numpy()).all()


def test_injected_anomalies_get_the_highest_scores(spark, tmp_path):
    rng = random.Random(5)
    anomaly_types = [
        "distance",
        "hours",
        "night_driving",
        "off_duty_driving",
        "area",
        "position_jumps",
    ]
    updates, registers, deregisters = [], [], []
    for vehicle_id in anomaly_types:
        for day in range(1, 13):
            anomaly = vehicle_id if day == 9 else None
            start = datetime(2019, 5, day, 1 if anomaly == "night_driving" else 8)
            lat = 53.0 if anomaly == "area" else 52.5
            lat_step = rng.uniform(0.0009, 0.0011)
            registers.append((vehicle_id, start, start.date(), "north"))
            deregistered_at = start + timedelta(
                minutes=0 if anomaly == "off_duty_driving" else 700
            )
            deregisters.append((vehicle_id, deregistered_at, start.date(), "north"))
            for minute in range(600 if anomaly == "hours" else 150):
                lat_offset = (
                    (minute < 150)
                    * abs(minute % 10 - 5)
                    * lat_step
                    * (4 if anomaly == "distance" else 1)
                )
                lat_jump = (
                    0.2 if anomaly == "position_jumps" and minute % 10 == 5 else 0
                )
                updated_at = start + timedelta(minutes=minute)
                updates.append(
                    (
                        vehicle_id,
                        updated_at,
                        lat + lat_offset + lat_jump,
                        13.4,
                        start.date(),
                        None,
                    )
                )
    data_dir = write_tables(
        tmp_path,
        update_events=updates,
        register_events=registers,
        deregister_events=deregisters,
    )
    flagged_rows = (
        score_unusual_vehicle_days(spark, data_dir).where("score > 4").collect()
    )
    assert {row.event_day.day for row in flagged_rows} == {9}
    assert {row.vehicle_id: row.main_reason for row in flagged_rows} == {
        name: name for name in anomaly_types
    }
