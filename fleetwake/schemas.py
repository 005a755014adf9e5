"""Schemas for the source events, the raw lake and the seven warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()
_DATE = DateType()

_PAYLOAD_SCHEMA = _build_schema(
    id=_TEXT,
    start=_TEXT,
    finish=_TEXT,
    location=_build_schema(lat=_NUMBER, lng=_NUMBER, at=_TEXT),
)

SOURCE_EVENT_SCHEMA = _build_schema(
    event=_TEXT, on=_TEXT, at=_TEXT, organization_id=_TEXT, data=_PAYLOAD_SCHEMA
)
SOURCE_LINE_SCHEMA = _build_schema(
    object_key=_TEXT, line_no=LongType(), landed_at=_TIME, line=_TEXT
)
RAW_EVENT_SCHEMA = _build_schema(
    event=_TEXT,
    event_on=_TEXT,
    event_at=_TEXT,
    organization_id=_TEXT,
    data=_PAYLOAD_SCHEMA,
    date=_DATE,
)
REJECTED_LINE_SCHEMA = _build_schema(
    object_key=_TEXT, line_no=LongType(), line=_TEXT, reason=_TEXT, date=_DATE
)

# Event fields outside the declared schema, as a JSON object keyed by JSON Pointer. Null if there are none.
UNDECLARED_FIELD = StructField("undeclared", _TEXT)
LAKE_EVENT_SCHEMA = StructType([*RAW_EVENT_SCHEMA, UNDECLARED_FIELD])
REJECTED_EVENT_SCHEMA = StructType([*LAKE_EVENT_SCHEMA, StructField("reason", _TEXT)])

# Maps each flattened payload column to its field path in a raw event.
PAYLOAD_COLUMNS = {
    "id": "data.id",
    "start": "data.start",
    "finish": "data.finish",
    "lat": "data.location.lat",
    "lng": "data.location.lng",
    "location_at": "data.location.at",
}


@dataclass(frozen=True)
class EventType:
    """An event type and the schema of its table."""

    name: str
    id_column: str
    time_column: str
    has_period: bool = False
    has_location: bool = False

    @property
    def table(self) -> str:
        return f"{self.name}_events"

    @property
    def times(self) -> dict[str, str]:
        """Mapping of the table's timestamp columns to their raw source fields."""
        period_columns = (
            {"start": "data.start", "finish": "data.finish"} if self.has_period else {}
        )
        return {self.time_column: "event_at", **period_columns}

    @property
    def coordinates(self) -> dict[str, str]:
        """Mapping of the table's coordinate columns to their raw source fields."""
        return (
            {"lat": "data.location.lat", "long": "data.location.lng"}
            if self.has_location
            else {}
        )

    @property
    def schema(self) -> StructType:
        return _build_schema(
            **{self.id_column: _TEXT},
            **dict.fromkeys(self.times, _TIME),
            **dict.fromkeys(self.coordinates, _NUMBER),
            date=_DATE,
            organization_id=_TEXT,
        )

    @property
    def staged_schema(self) -> StructType:
        """The table's staging schema, which also retains undeclared fields."""
        return StructType([*self.schema, UNDECLARED_FIELD])


# The misspellings "registed_at" and "deregisted_at" are kept because warehouse users query these names.
CREATE = EventType("create", "operating_period_id", "created_at", has_period=True)
DELETE = EventType("delete", "operating_period_id", "deleted_at", has_period=True)
REGISTER = EventType("register", "vehicle_id", "registed_at")
DEREGISTER = EventType("deregister", "vehicle_id", "deregisted_at")
UPDATE = EventType("update", "vehicle_id", "updated_at", has_location=True)
EVENT_TYPES = (CREATE, DELETE, REGISTER, DEREGISTER, UPDATE)

_EVENT_TABLE_SCHEMAS = {
    event_type.table: event_type.schema for event_type in EVENT_TYPES
}

INPUT_TABLE_SCHEMAS = {
    "event_lines": SOURCE_LINE_SCHEMA,
    "raw_events": RAW_EVENT_SCHEMA,
    **_EVENT_TABLE_SCHEMAS,
}

UPDATE_SUMMARY_SCHEMA = _build_schema(
    vehicle_id=_TEXT, updated_at=_TIME, lat=_NUMBER, long=_NUMBER, date=_DATE
)

POSITION_TABLE = "vehicle_position_data"
OPERATION_TABLE = "vehicle_operation_metadata"

WAREHOUSE_TABLE_SCHEMAS = {
    **_EVENT_TABLE_SCHEMAS,
    POSITION_TABLE: _build_schema(
        date=_DATE,
        vehicle_id=_TEXT,
        updated_at=_TIME,
        lat=_NUMBER,
        long=_NUMBER,
        driven_meters=_NUMBER,
    ),
    OPERATION_TABLE: _build_schema(
        date=_DATE,
        vehicle_id=_TEXT,
        operating_period_id=_TEXT,
        operation_start=_TIME,
        operation_finish=_TIME,
    ),
}


def get_event_type(name: str) -> EventType:
    """Look up an event type by exact name. Raises ``ValueError`` if the name is unknown."""
    for event_type in EVENT_TYPES:
        if event_type.name == name:
            return event_type
    raise ValueError(
        f"unknown event type {name!r}; expected one of {[event_type.name for event_type in EVENT_TYPES]}"
    )
