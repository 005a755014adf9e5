"""Tests for timestamp and distance functions, strict JSON parsing, and the Python kernels that run on executors."""

from __future__ import annotations

import math
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from fleetwake.functions.geo import haversine_sql
from fleetwake.functions.kernels import find_local_components, douglas_peucker_mask
from fleetwake.functions.times import parse_time, seconds_between, truncate_to_second
from fleetwake.operators.frames import create_local_df
from fleetwake.plans.ingest import parse_lines
from tests.brute_force import connected_components, max_simplification_error

TIMESTAMP_CASES = {
    "2019-06-01T08:00:00": datetime(2019, 6, 1, 8),
    "2019-06-01T08:00:00.25Z": datetime(2019, 6, 1, 8, 0, 0, 250000),
    "2019-06-01T08:00:00.9999999999Z": datetime(2019, 6, 1, 8, 0, 0, 999999),
    "2019-06-01T01:00:00+02:00": datetime(2019, 5, 31, 23),
    "2019-06-01T08:00:00.5-00:30": datetime(2019, 6, 1, 8, 30, 0, 500000),
    "2020-03-08T02:30:00Z": datetime(2020, 3, 8, 2, 30),
    "2020-02-29T00:00:00Z": datetime(2020, 2, 29),
    "2019-02-29T00:00:00Z": None,
    "2019-06-01T24:00:00Z": None,
    "2019-06-01T23:59:60Z": None,
    "2019-06-01T08:00:00+02:60": None,
    "2019-06-01T08:00:00+0200": None,
    "2019-06-01T08:00:00.Z": None,
    "2019-06-01T08:00:00Z\n": None,
    "2019-06-01 08:00:00": None,
    "0000-01-01T00:00:00Z": None,
    "2019-06-01": None,
    "now": None,
    "": None,
}

# Synthetic lines, most of them deliberately malformed, mapped to their expected rejection reason.
JSON_LINE_CASES = {
    '{"event": "x"}': None,
    ' \t{"extra": [1, {}], "event": "x", "data": {}}\r': None,
    '{"event": 1, "event": "x"}': None,
    '{"\\u0065vent": "x", "on": null, "data": {"location": {"lat": 1, "lng": -1.5e1}}}': None,
    '{"event": "x"} {"event": "x"}': "not_json",
    '{"event": "x"}, 1]': "not_json",
    '{"event": "x"}]': "not_json",
    '{"event": "x",}': "not_json",
    "{'event': 'x'}": "not_json",
    '{"event": "x", "n": NaN}': "not_json",
    '{"event": "x", "n": 01}': "not_json",
    '{"event": "x"': "not_json",
    '[{"event": "x"}]': "not_json",
    '"{}"': "not_json",
    "null": "not_json",
    "\t": "not_json",
    '{"event": true}': "wrong_type",
    '{"event": "x", "at": 1559376000}': "wrong_type",
    '{"event": "x", "data": []}': "wrong_type",
    '{"event": "x", "data": "null"}': "wrong_type",
    '{"event": "x", "data": {"id": {}}}': "wrong_type",
    '{"event": "x", "data": {"location": 0}}': "wrong_type",
    '{"event": "x", "data": {"location": {"lat": "52.5"}}}': "wrong_type",
    '{"Event": "x"}': "no_event",
    '{"event": ""}': "no_event",
    '{"event": null}': "no_event",
}


def test_timestamps_are_parsed_strictly_and_converted_to_utc(strained_spark):
    df = create_local_df(strained_spark, zip(TIMESTAMP_CASES), "text string")
    assert dict(df.select("text", parse_time("text")).collect()) == TIMESTAMP_CASES


def test_pre_epoch_timestamps_are_floored_to_the_second(strained_spark):
    earlier = datetime(1969, 12, 31, 23, 59, 58, 750000)
    later = datetime(1970, 1, 1, 0, 0, 1)
    df = create_local_df(
        strained_spark, [(earlier, later)], "earlier timestamp_ntz, later timestamp_ntz"
    )
    actual = df.select(
        truncate_to_second("earlier"), seconds_between("earlier", "later")
    ).first()
    assert actual == (earlier.replace(microsecond=0), 2.25)


def test_haversine_handles_coordinate_edge_cases(spark):
    meters_per_degree = math.pi * 6_371_000 / 180
    cases = {
        (52.5, 13.4, 52.5, 13.4): 0,
        (0.0, 179.5, 0.0, -179.5): meters_per_degree,
        (89.5, 0.0, 89.5, 180.0): meters_per_degree,
        (12.0, 20.0, -12.0, -160.0): 180 * meters_per_degree,
        (91.0, 181.0, 89.0, 1.0): 0,
        (None, 1.0, 1.0, 1.0): None,
    }
    pairs_df = create_local_df(spark, cases, "a double, b double, c double, d double")
    actual = [
        meters for (meters,) in pairs_df.select(expr(haversine_sql(*"abcd"))).collect()
    ]
    assert actual == pytest.approx(list(cases.values()), abs=0.5)


def test_parse_lines_requires_single_valid_json_object_matching_schema(spark):
    lines_df = create_local_df(spark, zip([*JSON_LINE_CASES, "", "   "]), "line string")
    assert (
        dict(parse_lines(lines_df).select("line", "reason").collect())
        == JSON_LINE_CASES
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_nodes_map_to_minimum_node_in_connected_component(edges):
    sources, targets = zip(*edges)
    actual = find_local_components(
        pa.table({"source": sources, "target": targets})
    ).to_pydict()
    components = connected_components(sources + targets, edges)
    assert dict(zip(*actual.values())) == {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1),
        min_size=2,
    )
)
def test_douglas_peucker_drops_only_points_within_tolerance(polylines):
    batch = pa.array(
        polylines, pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))
    )
    for polyline, keep_mask in zip(
        polylines[1:], douglas_peucker_mask(batch[1:]).to_pylist(), strict=True
    ):
        assert max_simplification_error(polyline, keep_mask) <= 1 + 1e-9
