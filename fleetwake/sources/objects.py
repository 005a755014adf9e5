"""Readers for source JSON Lines objects, whose keys start with ``data/`` followed by the run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    parse_url,
    replace,
    substr,
    substring,
    url_decode,
    when,
)

from fleetwake.operators.frames import union_all
from fleetwake.session import allow_duplicate_json_keys
from fleetwake.sources import files
from fleetwake.sources.scratch import create_scratch_folder
from fleetwake.sources.tables import create_file_stream_reader, read_table

KEY_PREFIX = "data/"

_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def is_in_delivery(run_date: date | None = None) -> Column:
    """Return a predicate matching lines in the delivery for ``run_date``, or in any delivery if omitted."""
    return col("object_key").startswith(f"{KEY_PREFIX}{run_date or ''}")


def extract_key_date_string() -> Column:
    """Extract the ten characters of ``object_key`` expected to contain the run date."""
    return substring("object_key", len(KEY_PREFIX) + 1, 10)


def parse_key_date() -> Column:
    """Parse the run date from ``object_key``, returning null if the key has no valid date."""
    return when(
        is_in_delivery()
        & extract_key_date_string().rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"),
        extract_key_date_string().try_cast("date"),
    )


def is_late_arrival(run_date: Column) -> Column:
    """Return a predicate matching objects that missed the nightly run at 01:00 on the day after ``run_date``."""
    return col("landed_at") >= run_date.cast("timestamp_ntz") + expr(
        "INTERVAL 25 HOURS"
    )


class Source(Protocol):
    """A source of lines with the columns ``object_key``, ``line_no``, ``landed_at`` and ``line``."""

    def delivered(self) -> DataFrame:
        """Return the lines from all deliveries."""

    def lines_of(self, run_date: date) -> DataFrame | None:
        """Return the lines delivered for ``run_date``, or ``None`` if nothing was delivered."""


@dataclass(frozen=True)
class LineTableSource:
    """A source whose objects were already split into one row per line."""

    lines: DataFrame

    def delivered(self) -> DataFrame:
        return self.lines.filter(is_in_delivery())

    def lines_of(self, run_date: date) -> DataFrame | None:
        lines_df = self.lines.filter(is_in_delivery(run_date))
        return None if lines_df.isEmpty() else lines_df


@dataclass(frozen=True)
class JsonLinesSource:
    """A source backed by a bucket or folder of plain or compressed JSON Lines files.

    ``line_no`` is null because large files are read in parallel splits. ``landed_at`` is the object's
    modification time. Spark's readers skip names starting with ``_`` or ``.``, so these hidden objects are read
    from renamed copies; only success markers and checksum files are excluded.
    """

    spark: SparkSession
    path: str

    def delivered(self) -> DataFrame:
        return self._read(KEY_PREFIX)

    def lines_of(self, run_date: date) -> DataFrame | None:
        pattern = f"{KEY_PREFIX}{run_date}*"
        return (
            self._read(pattern)
            if files.glob_exists(self.spark, f"{self.path}/{pattern}")
            else None
        )

    def stream(self, copy_dir: str) -> DataFrame:
        """Stream lines as objects land. Hidden objects appear once :meth:`copy_hidden` adds them to ``copy_dir``."""
        files.ensure_folder(self.spark, f"{copy_dir}/{KEY_PREFIX}")
        return union_all(
            self._lines(
                create_file_stream_reader(self.spark).text(
                    f"{root}/{KEY_PREFIX}", recursiveFileLookup=True
                ),
                root,
            )
            for root in (self.path, copy_dir)
        )

    def copy_hidden(self, copy_dir: str, pattern: str = KEY_PREFIX) -> None:
        """Copy hidden objects missing from ``copy_dir``, prefixing each path segment under ``data/`` with ``-``."""
        for key in self._hidden_keys(pattern):
            copy_path = f"{copy_dir}/{key.replace('/', '/-')}"
            if not files.exists(self.spark, copy_path):
                files.copy_file(self.spark, f"{self.path}/{key}", copy_path)

    def _hidden_keys(self, pattern: str) -> list[str]:
        hidden_keys = []
        while files.glob_exists(self.spark, f"{self.path}/{pattern}"):
            hidden_keys += files.list_files_recursive(
                self.spark, self.path, f"{pattern}/[_.]*"
            )
            pattern += "/[^_.]*"
        return [
            str(key)
            for key in hidden_keys
            if key.name != "_SUCCESS" and key.suffix != ".crc"
        ]

    def _read(self, pattern: str) -> DataFrame:
        dfs = [
            self._lines(
                self.spark.read.text(
                    f"{self.path}/{pattern}", recursiveFileLookup=True
                ),
                self.path,
            )
        ]
        if self._hidden_keys(pattern):
            copy_dir = create_scratch_folder(self.spark, "hidden-objects")
            self.copy_hidden(copy_dir, pattern)
            dfs.append(
                self._lines(
                    self.spark.read.text(copy_dir, recursiveFileLookup=True), copy_dir
                )
            )
        return union_all(dfs)

    def _lines(self, text_df: DataFrame, root: str) -> DataFrame:
        encoded_path = parse_url("_metadata.file_path", lit("PATH"))
        file_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        key = substr(
            file_path, lit(len(files.absolute_path(self.spark, root).rstrip("/")) + 2)
        )
        if root == self.path:
            # Spark does read some hidden names, such as those with "=". Exclude them, as their copies are read too.
            text_df = text_df.filter(~key.rlike("/[_.]"))
        else:
            key = replace(key, lit("/-"), lit("/"))
        return text_df.select(
            key.alias("object_key"),
            lit(None).cast("bigint").alias("line_no"),
            expr(
                f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({_MODIFICATION_TIME_COLUMN}) AS landed_at"
            ),
            col("value").alias("line"),
        )


def open_source(spark: SparkSession, data_dir: str) -> Source:
    """Open the JSON Lines source if ``data_dir`` contains ``data/``, otherwise its ``event_lines`` table.

    Also configures the session to allow duplicate keys in the source JSON.
    """
    allow_duplicate_json_keys(spark)
    has_objects = files.exists(spark, f"{data_dir}/{KEY_PREFIX}")
    return (
        JsonLinesSource(spark, data_dir)
        if has_objects
        else LineTableSource(read_table(spark, data_dir, "event_lines"))
    )
