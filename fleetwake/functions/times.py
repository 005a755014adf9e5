"""Arithmetic on ``timestamp_ntz`` values in UTC. Arguments are column names or SQL expressions.

Spark's built-in truncation and epoch functions depend on the session time zone. These expressions use
intervals instead, so results are the same in every session.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def seconds(amount: int) -> Column:
    """Return an interval of ``amount`` seconds."""
    return expr(f"INTERVAL {amount} SECOND")


def parse_time(text: str) -> Column:
    """Parse ``yyyy-mm-ddThh:mm:ss``, with optional fractional seconds and offset, to UTC. Return null if invalid."""
    # The cast validates the date and the offset, but does not apply the offset.
    local_ts = f"try_cast({text} AS timestamp_ntz)"
    offset = f"try_cast(substr({text}, -6) AS interval hour to minute)"
    utc_ts = (
        f"if(substr({text}, -6, 1) IN ('+', '-'), {local_ts} - {offset}, {local_ts})"
    )
    return expr(f"if({text} RLIKE r'{_ISO_TIME}', {utc_ts}, NULL)")


def _second_number_sql(timestamp: str) -> str:
    return f"bigint(cast({timestamp} - {_ORIGIN} AS interval second))"


def second_number(timestamp: str) -> Column:
    """Return the number of whole seconds since 0000-01-01 00:00:00."""
    return expr(_second_number_sql(timestamp))


def second_number_to_time(total_seconds: str | int) -> Column:
    """Convert seconds since 0000-01-01 00:00:00 to a timestamp. Inverse of :func:`second_number`."""
    return expr(f"{_ORIGIN} + INTERVAL 1 SECOND * ({total_seconds})")


def truncate_to_second(timestamp: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return second_number_to_time(_second_number_sql(timestamp))


def truncate_time_columns(df: DataFrame) -> DataFrame:
    """Truncate every ``timestamp_ntz`` column to whole seconds to match the warehouse's precision."""
    return df.withColumns(
        {
            name: truncate_to_second(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )


def seconds_between_sql(start: str, end: str) -> str:
    """Build SQL for the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return f"double(cast(cast({end} - {start} AS interval second) AS decimal(18, 6)))"


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return expr(seconds_between_sql(start, end))


def day_of(timestamp: str) -> Column:
    """Return the UTC date."""
    return expr(f"date({timestamp})")


def day_number(timestamp: str) -> Column:
    """Return UTC days since the Unix epoch. Unlike a date, this is safe in Python and directory names for any year."""
    return unix_date(day_of(timestamp))


def hour_number(timestamp: str) -> Column:
    """Return UTC hours since the Unix epoch."""
    return 24 * day_number(timestamp) + expr(f"hour({timestamp})")


def is_weekend(timestamp: str) -> Column:
    """Check whether the UTC date is a Saturday or a Sunday."""
    return expr(f"weekday(date({timestamp})) >= 5")


def is_on_dates(timestamp: str, dates: Iterable[date]) -> Column:
    """Check whether a date, or the UTC date of a timestamp, is in ``dates``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"date({timestamp}) IN ({date_literals})" if date_literals else "false")


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
