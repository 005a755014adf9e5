"""Small helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode_outer, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates, oldest first. Not for event days: bad clocks can exceed Python's date range."""
    return sorted(run_date for (run_date,) in df.select("date").distinct().collect())


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so downstream filters do not inline and recompute it."""
    return df.withColumn(name, explode_outer(array(expr)))


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with far fewer files than cores. Use before work that costs much more than the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * len(df.inputFiles()) > num_cores
        else df.repartition(num_cores, *df.columns)
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(column), lit(0))
