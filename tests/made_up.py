"""Small synthetic input tables for tests, covering ties, gaps and boundary values."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwake.schemas import INPUT_TABLE_SCHEMAS

_VEHICLES = ["busy"] * 5 + ["a", "A", " a", "", "ü", "\U0001f690", "～", None]
_ORGANIZATIONS = ["north"] * 4 + ["NORTH", "süd", "", None]
# Locations near the antimeridian, (0, 0) and the North Pole, plus one ordinary location.
_TOWNS = [(-16.5, 179.998), (0.001, -0.001), (89.9985, 30.0), (52.5, 13.4)]
_DAYS = [datetime(2019, 5, day) for day in (21, 22, 22, 23, 25, 26, 29)]
_BAD_TIMESTAMPS = [
    datetime(1, 1, 1, 0, 10),
    datetime(1969, 12, 31, 23, 59, 58, 500000),
    datetime(2020, 3, 8, 2, 30),
    datetime(9999, 12, 31, 23, 45),
    None,
]
_BAD_COORDINATES = [
    (0.0, 0.0),
    (0.0, 13.4),
    (52.5, 0.0),
    (91.0, 181.0),
    (None, 1.0),
    (math.nan, 1.0),
    (1.0, math.inf),
]


def write_table(path: Path, name: str, rows: Sequence[Sequence]) -> None:
    schema = INPUT_TABLE_SCHEMAS[name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in INPUT_TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


class _FleetGenerator(random.Random):
    def sometimes(self, default, *alternatives, chance=0.06):
        return self.choice(alternatives) if self.random() < chance else default

    def moment(self) -> datetime:
        """Sample a timestamp from a coarse grid so events often coincide with each other and with period boundaries."""
        hours = self.choice([0, 8, 8.5, 9, 12, 23.75])
        fraction = self.choice([0, 0, 0.25, 0.999999])
        return self.choice(_DAYS) + timedelta(hours=hours, seconds=fraction)

    def delivered(self, event_time: datetime) -> date:
        return event_time.date() + timedelta(self.sometimes(0, 1, 2, 3, chance=0.15))

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 10)
        )
        self.shuffle(rows)
        return rows

    def period_event(self, num_ids: int) -> tuple:
        event_time, start = self.moment(), self.moment()
        finish = start + timedelta(
            hours=self.choice([0, 0.5, 1, 4, 30, -1, 24 * 40, 24 * 30_000])
        )
        timestamps = [
            self.sometimes(value, None) for value in (event_time, start, finish)
        ]
        period_id = self.sometimes(f"p{self.randrange(num_ids)}", None, "")
        return (
            period_id,
            *timestamps,
            self.delivered(event_time),
            self.choice(_ORGANIZATIONS),
        )

    def duty_event(self) -> tuple:
        event_time = self.moment()
        reported_time = self.sometimes(event_time, *_BAD_TIMESTAMPS)
        return (
            self.choice(_VEHICLES),
            reported_time,
            self.delivered(event_time),
            self.choice(_ORGANIZATIONS),
        )

    def drive(self) -> Iterator[tuple]:
        vehicle_id = self.choice(_VEHICLES)
        org_id = self.choice(_ORGANIZATIONS)
        event_time = self.moment()
        (lat, long), step_degrees = self.choice(_TOWNS), 0.0
        for _ in range(25):
            coords = self.sometimes(
                (round(lat, 6), round((long + 180) % 360 - 180, 6)),
                *_BAD_COORDINATES,
                *_TOWNS,
            )
            reported_time = self.sometimes(event_time, *_BAD_TIMESTAMPS, chance=0.02)
            yield vehicle_id, reported_time, *coords, self.delivered(
                event_time
            ), self.sometimes(org_id, *_ORGANIZATIONS)
            event_time += timedelta(
                seconds=self.sometimes(
                    60, 0, 0.5, 180, 300, 600, 600.000001, chance=0.3
                )
            )
            step_degrees = self.sometimes(
                step_degrees, 0.0, 0.00005, 0.002, 0.004, chance=0.3
            )
            lat = lat - step_degrees * self.uniform(-0.2, 1)
            long = long + step_degrees * self.uniform(0.5, 1)

    def written(self, timestamp: datetime) -> str | None:
        text = timestamp.isoformat() + self.choice(["Z", "Z", "", "+02:00", "-00:30"])
        return self.sometimes(
            text,
            None,
            "n/a",
            "2019-02-30T10:00:00Z",
            "2019-06-01 10:00:00",
            "2019-06-01T24:00:00Z",
        )

    def event(self) -> dict:
        event_type = self.choice(
            ["create", "delete", "register", "deregister", "update", "update", "update"]
        )
        start = self.moment()
        data = {"id": self.choice(_VEHICLES)}
        if event_type in ("create", "delete"):
            bounds = {
                "start": self.written(start),
                "finish": self.written(start + timedelta(hours=4)),
            }
            data = {"id": f"p{self.randrange(150)}", **bounds}
        if event_type == "update":
            location = {
                "lat": self.sometimes(self.uniform(52, 53), 0, None),
                "lng": self.uniform(13, 14),
                "at": "?",
            }
            data["location"] = self.sometimes(location, None)
        return {
            "event": self.sometimes(
                event_type,
                "Update",
                "007",
                "a/b=c %41",
                "é",
                "",
                "long" * 75,
                chance=0.05,
            ),
            "on": "vehicle",
            "at": self.written(self.moment()),
            "organization_id": self.choice(_ORGANIZATIONS),
            "data": self.sometimes(data, None),
        }

    def line(self, malformed: bool) -> str:
        event = self.event()
        extras = [
            {"note": "x"},
            {"Note": 1},
            {"note": {"a.b": [1], "a": {"b": True}}},
            {"date": 7},
            {"a `b`": None},
        ]
        if event["data"]:
            event["data"] |= self.sometimes({}, *extras, chance=0.2)
        text = self.sometimes(json.dumps(event), "", "  ", "{}", chance=0.03)
        # These lines are intentionally malformed.
        bad_lines = [
            text[:20],
            text + "x",
            "[1]",
            "7",
            "null",
            '{"event": 1}',
            '{"event": "update", "data": "x"}',
        ]
        return self.sometimes(text, *bad_lines) if malformed else text

    def objects(self) -> Iterator[tuple]:
        date_prefixes = [
            "data/2019-05-31",
            "data/2019-06-01",
            "data/2019-06-02",
            "data/2019-06-04",
        ]
        for prefix in (*date_prefixes, "tmp/data/2019-06-01", "data/2019-02-30"):
            for landed_at in (datetime(2019, 6, 2, 0, 59, 59), datetime(2019, 6, 2, 1)):
                for line_number in range(1, 60):
                    line = self.line(malformed=not prefix.endswith("02"))
                    yield f"{prefix}-{landed_at.hour}.jsonl", line_number, landed_at, line
                    if prefix.endswith("04") and landed_at.hour:
                        yield f"{prefix}-again.jsonl", line_number, landed_at, line
                        yield f"{prefix}-reversed.jsonl", 60 - line_number, landed_at, line


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all seven input tables, skewed so that one vehicle sends over a third of the events."""
    gen = _FleetGenerator(seed)
    lake_dates = [date(2019, 5, 29), date(2019, 5, 31)]
    tables = {
        "create_events": [gen.period_event(80) for _ in range(100)],
        "delete_events": [gen.period_event(100) for _ in range(20)],
        "register_events": [gen.duty_event() for _ in range(120)],
        "deregister_events": [gen.duty_event() for _ in range(120)],
        "update_events": [update for _ in range(90) for update in gen.drive()],
        "raw_events": [
            (*gen.event().values(), gen.choice(lake_dates)) for _ in range(300)
        ],
    }
    return {
        "event_lines": list(gen.objects()),
        **{name: gen.with_repeats(rows) for name, rows in tables.items()},
    }
