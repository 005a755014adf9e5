"""Helpers for comparing job output with DuckDB reference results computed from the same files."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from fleetwake.expected import expected_sql
from fleetwake.schemas import INPUT_TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, expected_sql(name))


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    """Convert a column to a list. Temporal values become strings, since Python cannot represent years 0 and 10000."""
    return (
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
    ).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding errors cannot change the order."""
    sort_fields = sorted(
        (field for field in table.schema if not pa.types.is_nested(field.type)),
        key=_is_floating_point,
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*map(_to_comparable_values, sorted_table.columns)))


def _is_floating_point(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order but counting duplicates."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row} in place of {expected_row}"
    assert actual.num_rows == expected.num_rows


def index_by_key(table: pa.Table, *key_columns: str) -> dict[tuple, dict]:
    """Return the rows indexed by ``key_columns``, which must form a unique key."""
    rows = {tuple(row[name] for name in key_columns): row for row in table.to_pylist()}
    assert len(rows) == table.num_rows
    return rows


def rows_of(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every scan adds the number of rows read to the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def list_parquet_files(folder: str | Path) -> set[Path]:
    """List the Parquet files under a folder recursively. File names change on every write."""
    return set(Path(folder).rglob("part-*.parquet"))
