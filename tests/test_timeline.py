"""Test that slicing a hot key distributes its rows without changing results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fleetwake.operators.frames import create_local_df
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import SLICE_COLUMN, Timeline
from tests.comparing import rows_of

_RNG = random.Random(2)
# Values change rarely, so that runs and the gaps between marked rows are longer than a slice.
TRACKS = {
    key: [
        (time, (time // 700) % 3 if _RNG.random() < 0.98 else 9)
        for time in sorted(_RNG.sample(range(3000), size))
    ]
    for key, size in (("hot", 600), ("warm", 150), ("cold", 30), ("single", 1))
}


@pytest.fixture(scope="module", params=["plain", "sliced", "pre-aggregated"])
def timeline(spark, request) -> Timeline:
    rows = [
        (key, time, value + offset)
        for key, track in TRACKS.items()
        for time, value in track
        for offset in (1, 0)
    ]
    if request.param == "pre-aggregated":
        rows += [rows[600]] * 500
    df = create_local_df(spark, rows, "key string, time int, value int")
    hot_keys = HotKeys.above(10_000 if request.param == "plain" else 80, df, "key")
    timeline = Timeline.of(df, hot_keys, distinct_on=["time"])
    assert bool(hot_keys and timeline.cuts.coincide) == (
        request.param == "pre-aggregated"
    )
    return timeline


def test_with_neighbours_adds_previous_and_next_rows(timeline):
    actual = rows_of(
        timeline.with_neighbours(following=True), "key", "previous", "time", "next"
    )
    assert actual == Counter(
        (key, previous_row, row[0], next_row)
        for key, track in TRACKS.items()
        for previous_row, row, next_row in zip(
            [None, *track], track, [*track[1:], None]
        )
    )


def test_finds_previous_and_next_marked_rows(timeline):
    marked_times = {
        key: [time for time, value in track if value == 9]
        for key, track in TRACKS.items()
    }
    key_times = [(key, time) for key, track in TRACKS.items() for time, _ in track]
    assert rows_of(
        timeline.with_latest(mark=col("value") == 9), "key", "time", "mark.time"
    ) == Counter(
        (key, time, max((ts for ts in marked_times[key] if ts < time), default=None))
        for key, time in key_times
    )
    assert rows_of(
        timeline.with_upcoming(mark=col("value") == 9), "key", "time", "mark.time"
    ) == Counter(
        (key, time, min((ts for ts in marked_times[key] if ts > time), default=None))
        for key, time in key_times
    )


def test_running_sum(timeline):
    actual = rows_of(
        timeline.with_running("total", F.sum, col("value")).rows(),
        "key",
        "time",
        "total",
    )
    assert actual == Counter(
        (key, time, total)
        for key, track in TRACKS.items()
        for (time, _), total in zip(track, accumulate(value for _, value in track))
    )


def test_runs_merge_across_slices_and_support_running_aggregates(timeline):
    runs = timeline.runs(
        expr("value = previous.value"),
        {"begin": (F.min, "time"), "size": (F.sum, lit(1))},
    )
    expected = Counter()
    for key, track in TRACKS.items():
        track_runs = [list(run) for _, run in groupby(track, lambda row: row[1])]
        expected.update(
            (key, run[0][0], len(run), run_number)
            for run_number, run in enumerate(track_runs, 1)
        )
    assert rows_of(runs.with_running("number", F.sum, lit(1)).rows()) == expected


def test_keep_filter_applies_to_single_row_runs(timeline):
    aggs = {"begin": (F.min, "time"), "size": (F.sum, lit(1))}
    runs = timeline.runs(
        expr("time DIV 6 = previous.time DIV 6"),
        aggs,
        keep=expr("size > 1 OR begin % 3 = 0"),
    )
    expected = Counter()
    for key, track in TRACKS.items():
        track_runs = [list(run) for _, run in groupby(track, lambda row: row[0] // 6)]
        expected.update(
            (key, run[0][0], len(run))
            for run in track_runs
            if len(run) > 1 or run[0][0] % 3 == 0
        )
    assert rows_of(runs.rows()) == expected


def test_slice_size_stays_bounded_with_duplicate_rows_and_timestamps(spark):
    df = spark.range(90_000).selectExpr(
        "'hot' AS key",
        "if(id % 3 = 0, id, 500) AS time",
        "if(id % 3 = 1, 0, id) AS value",
    )
    sliced_df = Timeline.of(df, HotKeys.above(4000, df, "key")).sliced
    slice_sizes_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    max_slice_rows, total_rows = slice_sizes_df.agg(
        F.max("rows"), F.sum("copies")
    ).first()
    assert max_slice_rows < 4000
    assert total_rows == 90_000
