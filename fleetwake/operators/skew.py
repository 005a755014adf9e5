"""Hot key detection, and skew-aware joins and row expansion."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from fleetwake.operators.frames import create_local_df, sum_or_zero
from fleetwake.session import (
    broadcast_bytes,
    hot_key_rows,
    get_shuffle_partitions,
    get_rows_per_task,
)
from fleetwake.sources.scratch import materialize_with_metric

SALT_COLUMN = "_salt"
MAX_HOT_KEYS = 10_000
MAX_SPLITS = 16_384

# A single task processes this many rows in about the time it would take to split them.
_SMALL_TASK_ROWS = 1_000_000


def _count_keys(
    df: DataFrame, columns: Sequence[str], threshold: int
) -> tuple[dict[int, int], int]:
    """Return row counts by key hash for the largest keys above ``threshold``, and the total row count."""
    observation = Observation()
    key_counts = (
        df.groupBy(xxhash64(*columns))
        .count()
        .observe(observation, sum_or_zero("count").alias("total"))
    )
    top_keys = (
        key_counts.filter(f"count > {threshold}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    try:
        return dict(top_keys), observation.get["total"]
    except Py4JJavaError:
        if top_keys:
            raise
        # When Spark knows a table is tiny, it prunes a stage with no output along with its observation.
        return {}, 0


def _get_min_partitions(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def repartition_by_row_count(
    df: DataFrame, row_count: int, *partition_cols: str
) -> DataFrame:
    """Repartition by ``partition_cols`` into enough partitions for ``row_count``, the current or expected size."""
    spark = df.sparkSession
    return df.repartition(
        max(
            _get_min_partitions(spark), math.ceil(row_count / get_rows_per_task(spark))
        ),
        *partition_cols,
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, identified by hash, with their row counts.

    The list only selects between two exact strategies for a key, so neither its size limit nor a hash
    collision can affect results. An unlisted key holds at most 1/MAX_HOT_KEYS of the rows.
    ``table_rows`` is the row count across all keys, hot or not.
    """

    columns: tuple[str, ...]
    counts: dict[int, int]
    threshold: int
    table_rows: int

    @classmethod
    def above(cls, threshold: int, df: DataFrame, *columns: str) -> HotKeys:
        """Find keys with more than ``threshold`` rows, reading only the key columns and shuffling only counts."""
        key_counts, table_rows = _count_keys(df, columns, threshold)
        return cls(columns, key_counts, threshold, table_rows)

    @classmethod
    def find(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Find keys that would cause stragglers: those too large for one task, regardless of the size of ``df``.

        A key that one task can process quickly is split only if it holds more than an eighth of the rows.
        """
        min_threshold = hot_key_rows(df.sparkSession)
        key_counts, table_rows = _count_keys(df, columns, min_threshold)
        threshold = max(min_threshold, min(_SMALL_TASK_ROWS, table_rows // 8))
        return cls(
            columns,
            {key: count for key, count in key_counts.items() if count > threshold},
            threshold,
            table_rows,
        )

    @classmethod
    def for_pairing(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Find hot keys for a many-to-many join.

        The cost per key is the product of both sides' row counts, which adaptive query execution (AQE)
        cannot detect from shuffle sizes, so the threshold is much lower than usual.
        """
        return cls.above(2 * math.isqrt(hot_key_rows(df.sparkSession)), df, *columns)

    def __bool__(self) -> bool:
        return bool(self.counts)

    @property
    def total_rows(self) -> int:
        return sum(self.counts.values())

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        return xxhash64(*self.columns).isin(list(self.counts)) if self else lit(False)

    def pieces(self, row_count: int) -> int:
        """Return the number of splits for ``row_count`` rows that keeps each split well below the threshold."""
        return min(math.ceil(4 * row_count / self.threshold), MAX_SPLITS)

    def spread(self, df: DataFrame, row_count: int, *partition_cols: str) -> DataFrame:
        """Repartition a subset of the table with ``row_count`` rows by ``partition_cols`` to bound the rows per task.

        AQE coalesces partitions by compressed size, but sorts and aggregations need many times that in memory.
        Partitioning is left to AQE only if the table is small enough that one task per core stays within the bound.
        """
        spark = df.sparkSession
        if self.table_rows <= _get_min_partitions(spark) * get_rows_per_task(spark):
            return df
        return repartition_by_row_count(df, row_count, *partition_cols)

    def deal_out(self, df: DataFrame) -> DataFrame:
        """Add a salt that distributes each hot key's rows across its splits, and is 0 for other keys.

        The salt is a hash of the row, so it is deterministic across task retries.
        """
        return self._with_salt(
            df, lambda num_splits: pmod(F.hash(*df.columns), num_splits)
        )

    def copy_out(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once for every salt value that :meth:`deal_out` can assign."""
        return self._with_salt(
            df, lambda num_splits: explode(sequence(lit(0), num_splits - 1))
        )

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if not self:
            return df.withColumn(SALT_COLUMN, lit(0))
        split_counts = [(key, self.pieces(count)) for key, count in self.counts.items()]
        splits = broadcast(
            create_local_df(df.sparkSession, split_counts, "_key bigint, _pieces int")
        )
        joined = df.join(splits, xxhash64(*self.columns) == col("_key"), "left")
        return joined.select(
            *df.columns, salt_fn(coalesce("_pieces", lit(1))).alias(SALT_COLUMN)
        )


def join_where(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra condition, keeping the left side's key columns."""
    if where is None:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, where], how
    ).drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``hot_keys.columns``, salting the left side to distribute each hot key across several tasks.

    The key's right rows are replicated for every salt value, which is valid for inner, left, semi and anti joins.
    """
    if not hot_keys:
        return join_where(left, right, hot_keys.columns, how, where)
    join_keys = [*hot_keys.columns, SALT_COLUMN]
    salted_left = hot_keys.deal_out(left).repartition(
        get_shuffle_partitions(left.sparkSession), *join_keys
    )
    return join_where(
        salted_left, hot_keys.copy_out(right), join_keys, how, where
    ).drop(SALT_COLUMN)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, StructType, ArrayType))
    ]
    length_exprs = [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_cols
    ]
    return expr(" + ".join([str(8 * (len(df.columns) + 1)), *length_exprs]))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and its measured size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize ``table`` and measure its size in the same pass."""
        table, size_bytes = materialize_with_metric(
            table, sum_or_zero(estimate_row_bytes(table))
        )
        return cls(table, keys, size_bytes)

    def join(
        self, df: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Join ``df`` to the table, using a broadcast join if the table is small and a salted shuffle join otherwise."""
        if self.size <= broadcast_bytes(df.sparkSession):
            return join_where(df, broadcast(self.table), self.keys, how, where)
        return salted_join(df, self.table, HotKeys.find(df, *self.keys), how, where)


def repeat_rows(
    df: DataFrame, count_col: str, expected_rows: int | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, splitting large counts across tasks.

    Pass ``expected_rows`` to keep a small result in few partitions, and therefore few output files.
    """
    chunk_size = hot_key_rows(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if expected_rows is not None:
        num_partitions = min(num_partitions, 1 + expected_rows // chunk_size)
    chunks = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0, {count_col}, {chunk_size})) AS _done"
    )
    partitioned = chunks.repartition(num_partitions, *chunks.columns)
    repeated = partitioned.selectExpr(
        "*",
        f"explode(array_repeat(true, int(least({count_col} - _done, {chunk_size})))) AS _copy",
    )
    return repeated.drop(count_col, "_done", "_copy")
