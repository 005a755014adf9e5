"""Train models on data before a split date and return predictions alongside actuals from that date onward."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    date_add,
    expr,
    floor,
    hour,
    least,
    lit,
    struct,
    when,
)

from fleetwake.analytics.duty import duty_sessions
from fleetwake.analytics.movement import (
    MAX_PLAUSIBLE_MPS,
    is_moving,
    journeys,
    build_legs,
)
from fleetwake.functions.geo import map_cell
from fleetwake.functions.times import dates_between, day_of, is_weekend, seconds_between
from fleetwake.models.effects import MedianFactorModel
from fleetwake.operators.frames import sum_or_zero
from fleetwake.operators.skew import Lookup
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_duty_events, read_updates

SPLIT_DATE = date(2019, 5, 25)

# Pseudo-counts that weight the prior against a vehicle's own sparse observations.
_MIN_HABIT_DAYS = 3
_MIN_FLEET_JOURNEYS = 20

_ORIGIN = ["from_row", "from_col"]
_DESTINATION = ["to_row", "to_col"]


def _train_test_split(
    df: DataFrame, start_col: str, end_col: str, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows ending before ``split_date`` and rows starting on or after it. Rows spanning it are dropped."""
    df = materialize(df)
    cutoff = lit(split_date).cast("timestamp_ntz")
    return df.filter(col(end_col) < cutoff), df.filter(col(start_col) >= cutoff)


def predict_leg_speed(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict the speed of each driven leg from its start time, start location and vehicle, for use in ETAs."""
    is_driven = col("seconds").between(10, 300) & col("speed_mps").between(
        2, MAX_PLAUSIBLE_MPS
    )
    legs = (
        build_legs(read_updates(spark, data_dir))
        .filter(is_driven)
        .selectExpr(
            "vehicle_id",
            "previous.updated_at AS started_at",
            "updated_at",
            "previous.lat",
            "previous.long",
            "speed_mps",
        )
    )
    features = [
        hour("started_at").alias("hour"),
        is_weekend("started_at").alias("weekend"),
        *map_cell(100),
    ]
    train_df, test_df = _train_test_split(
        legs.select("*", *features).drop("lat", "long"),
        "started_at",
        "updated_at",
        split_date,
    )
    groupings = {
        ("hour",): 2,
        ("vehicle_id",): 30,
        ("hour", "weekend"): 50,
        ("cell_row", "cell_col"): 100,
    }
    predictions = MedianFactorModel.fit(
        train_df, "speed_mps", groupings, default=8.0
    ).predict(test_df)
    return predictions.selectExpr(
        "vehicle_id",
        "started_at",
        "speed_mps AS actual_mps",
        "predicted AS predicted_mps",
    )


def predict_duty_length(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict duty session duration at registration time, for sessions lasting one minute to twelve hours."""
    sessions = duty_sessions(*read_duty_events(spark, data_dir)).withColumns(
        {
            "actual_seconds": seconds_between("started_at", "ended_at"),
            "shift": floor(hour("started_at") / 4),
        }
    )
    valid_sessions = sessions.filter(col("actual_seconds").between(60, 12 * 3600))
    train_df, test_df = _train_test_split(
        valid_sessions, "started_at", "ended_at", split_date
    )
    groupings = {
        ("organization_id",): 50,
        ("vehicle_id",): 0,
        ("vehicle_id", "shift"): 5,
    }
    predictions = MedianFactorModel.fit(
        train_df, "actual_seconds", groupings, default=4 * 3600.0
    ).predict(test_df)
    return predictions.selectExpr(
        "vehicle_id", "started_at", "actual_seconds", "predicted AS predicted_seconds"
    )


def forecast_daily_distance(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    training_days: int = 10,
    horizon_days: int = 4,
) -> DataFrame:
    """Forecast each vehicle's daily distance for ``horizon_days`` days starting at ``split_date``.

    The forecast is the vehicle's mean distance per active day, weighted by its probability of being active on that
    day type (weekday or weekend). The weight is sharpened toward 0 or 1 because daily activity is binary.
    """
    train_dates = dates_between(
        split_date - timedelta(training_days), split_date - timedelta(1)
    )
    test_dates = dates_between(split_date, split_date + timedelta(horizon_days - 1))
    day, meters = col("event_day"), col("meters")
    legs = (
        build_legs(read_updates(spark, data_dir))
        .filter(is_moving())
        .withColumn("event_day", day_of("updated_at"))
    )
    daily = (
        legs.filter(day.between(train_dates[0], test_dates[-1]))
        .groupBy("vehicle_id", day)
        .agg(F.sum(meters).alias("meters"))
    )
    is_train = day < split_date
    stats = daily.groupBy("vehicle_id").agg(
        avg(when(is_train, meters)).alias("usual_meters"),
        count_if(is_train & is_weekend("event_day")).alias("weekend_days"),
        count_if(is_train & ~is_weekend("event_day")).alias("week_days"),
        array(
            *[sum_or_zero(when(day == test_date, meters)) for test_date in test_dates]
        ).alias("actual"),
    )
    horizon_df = stats.dropna(subset="usual_meters").selectExpr(
        "*", "posexplode(actual) AS (offset, actual_meters)"
    )

    day_type_counts = Counter(train_date.weekday() >= 5 for train_date in train_dates)
    active_days = when(is_weekend("event_day"), col("weekend_days")).otherwise(
        col("week_days")
    )
    total_days = when(is_weekend("event_day"), day_type_counts[True]).otherwise(
        day_type_counts[False]
    )
    prior = (col("weekend_days") + col("week_days")) / len(train_dates)
    active_prob = (active_days + _MIN_HABIT_DAYS * prior) / (
        total_days + _MIN_HABIT_DAYS
    )
    forecast = (
        col("usual_meters") * active_prob**2 / (active_prob**2 + (1 - active_prob) ** 2)
    )
    test_df = horizon_df.withColumn("event_day", date_add(lit(split_date), "offset"))
    return test_df.select(
        "vehicle_id", "event_day", "actual_meters", forecast.alias("predicted_meters")
    )


def _build_top_destination_lookup(
    scores: DataFrame, keys: list[str], output_col: str
) -> Lookup:
    """Build a lookup of the destination with the highest ``score`` per key, as a struct that sorts best first."""
    top_destination = F.min(struct((-col("score")).alias("rank"), *_DESTINATION))
    return Lookup.of(scores.groupBy(*keys).agg(top_destination.alias(output_col)), keys)


def predict_next_stop(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict the map cell where a departing vehicle will stop next.

    A destination's score is the vehicle's journey count to it from this origin, plus its weighted fleet-wide share.
    The fleet prior dominates until the vehicle has enough history. An unseen origin is predicted as its own next stop.
    """
    train_df, test_df = _train_test_split(
        journeys(read_updates(spark, data_dir)), "left_at", "arrived_at", split_date
    )
    route_keys = _ORIGIN + _DESTINATION
    share = col("count") / F.sum("count").over(Window.partitionBy(*_ORIGIN))
    fleet_scores = Lookup.of(
        train_df.groupBy(*route_keys)
        .count()
        .select(*route_keys, (_MIN_FLEET_JOURNEYS * share).alias("score")),
        route_keys,
    )
    vehicle_scores = fleet_scores.join(
        train_df.groupBy("vehicle_id", *route_keys).count()
    ).withColumn("score", expr("score + count"))

    test_df = _build_top_destination_lookup(
        fleet_scores.table, _ORIGIN, "of_fleet"
    ).join(test_df, "left")
    test_df = _build_top_destination_lookup(
        vehicle_scores, ["vehicle_id", *_ORIGIN], "of_vehicle"
    ).join(test_df, "left")
    return test_df.withColumn("best", least("of_fleet", "of_vehicle")).selectExpr(
        "vehicle_id",
        "left_at",
        "to_row AS actual_row",
        "to_col AS actual_col",
        "coalesce(best.to_row, from_row) AS predicted_row",
        "coalesce(best.to_col, from_col) AS predicted_col",
    )
