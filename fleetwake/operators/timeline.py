"""Skew-aware ordered window operations that spread each hot key across multiple tasks.

A non-hot key uses a plain window: one shuffle and one sort. The rows of a hot key are range-partitioned
into contiguous *slices* of roughly equal size, and the same window runs per slice. Values needed from
other slices are joined in from a summary table with one row per slice.

The task count scales with the table size, so memory per task stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_json,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fleetwake.operators.frames import union_all, with_column_no_inline
from fleetwake.operators.skew import MAX_SPLITS, HotKeys
from fleetwake.session import hot_key_rows

SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 16
_FULL_PRECISION_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

Aggregate = Callable[[Column | str], Column]
"""An aggregate function that can be applied to its own partial results: sum, min or max."""

AggregateSpecs = Mapping[str, tuple[Aggregate, Column | str]]
"""Mapping of output column name to (aggregate function, input column)."""

_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.min: least,
    F.max: greatest,
}


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def first_in_run(column: str) -> tuple[Aggregate, Column]:
    """Return an aggregate spec for :meth:`Timeline.runs` that takes ``column`` from a run's first row."""
    return F.max, when(col("starts_run"), col(column))


def _global_sort_key(keys: Sequence[str], sort_columns: Sequence[str]) -> Column:
    """Build a sort key that orders rows across all keys: the key hash, then ``sort_columns``."""
    fields = [xxhash64(*keys), *map(col, sort_columns)]
    return struct(*[field.alias(f"field{index}") for index, field in enumerate(fields)])


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split hot keys into slices, stored as JSON strings in ascending order.

    The boundaries are quantiles of a bounded sample, so slices adapt to bursts in the data. They are embedded
    in the plan as literals, so task retries are deterministic. The choice of boundaries never affects the result.
    """

    places: Sequence[str]
    layout: StructType

    @classmethod
    def sample(
        cls, df: DataFrame, hot_keys: HotKeys, sort_columns: Sequence[str]
    ) -> SliceBoundaries:
        """Compute boundaries by sampling the leading ``sort_columns`` of the hot-key rows in ``df``."""
        # Slices are hash-partitioned across tasks, so they must be small to balance the load.
        small_slice_count = min(
            hot_keys.total_rows // hot_key_rows(df.sparkSession), MAX_SPLITS
        )
        sample_size = (
            max(hot_keys.pieces(hot_keys.total_rows), small_slice_count)
            * _SAMPLES_PER_SLICE
        )
        sort_keys = df.select(
            _global_sort_key(hot_keys.columns, sort_columns).alias("place")
        )
        sampled = sort_keys.sample(
            min(1.0, sample_size / hot_keys.total_rows), seed=1
        ).limit(2 * sample_size)
        ordered = (
            sampled.sortWithinPartitions("place")
            .select(to_json("place", _FULL_PRECISION_JSON_OPTIONS))
            .collect()
        )
        return cls(
            [bound for (bound,) in ordered[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]],
            sort_keys.schema[0].dataType,
        )

    @property
    def coincide(self) -> bool:
        """Whether any boundaries are duplicates, which indicates a large group of tied rows that cannot be split."""
        return len(set(self.places)) < len(self.places)

    def with_slice(
        self, df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
    ) -> DataFrame:
        """Add each row's slice number: the count of boundaries at or before it, found by binary search.

        The number is non-decreasing in ``sort_columns``, whose types must match the sampled columns or a prefix of them.
        """
        schema = ArrayType(self.layout[: 1 + len(sort_columns)])
        bounds = from_json(
            lit(f"[{','.join(self.places)}]"), schema, _FULL_PRECISION_JSON_OPTIONS
        )

        def advance(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(bounds, index + stride) <= col("_place"), index + stride
            ).otherwise(index)

        strides = lit(
            [2**power for power in range(len(self.places).bit_length(), -1, -1)]
        )
        with_sort_key = with_column_no_inline(
            df, "_place", _global_sort_key(keys, sort_columns)
        )
        return with_sort_key.withColumn(
            SLICE_COLUMN, F.aggregate(strides, lit(0), advance)
        ).drop("_place")


@dataclass(frozen=True)
class _CrossSliceColumn:
    """A window column plus the aggregate of ``value`` to merge in from slices that precede it in ``direction``."""

    over: Callable[[WindowSpec], Column]
    aggregate: Aggregate
    value: Column
    direction: Callable[[str], Column] = asc


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered by all non-key columns from left to right, nulls first.

    ``sliced`` holds the hot-key rows, if any, with their slice number. Keys must be non-null.
    """

    keys: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(
        cls, df: DataFrame, hot_keys: HotKeys, distinct_on: Sequence[str] = ()
    ) -> Timeline:
        """Build a timeline from ``df``, keyed by the columns of ``hot_keys``.

        If given, ``distinct_on`` names the leading sort columns to deduplicate on, keeping the first
        row of each group. Otherwise every row counts, and the timeline gets a trailing ``copies``
        column: the number of identical input rows that each row represents.
        """
        keys = hot_keys.columns
        sort_columns = [name for name in df.columns if name not in keys]

        def deduplicate_or_add_copies(
            subset: DataFrame, *partition_by: str
        ) -> DataFrame:
            if not distinct_on:
                return subset.withColumn("copies", lit(1).cast("bigint"))
            dedup_key = struct(*distinct_on)
            is_duplicate = (
                lag(dedup_key)
                .over(Window.partitionBy(*partition_by).orderBy(*sort_columns))
                .eqNullSafe(dedup_key)
            )
            return (
                subset.withColumn("_repeat", is_duplicate)
                .filter("NOT _repeat")
                .drop("_repeat")
            )

        def pre_aggregate(subset: DataFrame) -> DataFrame:
            if not distinct_on:
                return subset.groupBy(*subset.columns).agg(count("*").alias("copies"))
            first_rows = subset.groupBy(*distinct_on, *keys).agg(
                F.min(struct(*sort_columns)).alias("_first")
            )
            return first_rows.select(*keys, "_first.*")

        def repartition_by_key(subset: DataFrame) -> DataFrame:
            return hot_keys.spread(
                subset, hot_keys.table_rows - hot_keys.total_rows, *keys
            )

        def repartition_by_slice(subset: DataFrame) -> DataFrame:
            return hot_keys.spread(
                bounds.with_slice(subset, keys, range_columns),
                hot_keys.total_rows,
                SLICE_COLUMN,
                *keys,
            )

        if not hot_keys:
            return cls(keys, deduplicate_or_add_copies(repartition_by_key(df), *keys))
        hot_rows = df.filter(hot_keys.matches())
        range_columns = distinct_on or sort_columns
        bounds = SliceBoundaries.sample(hot_rows, hot_keys, range_columns)
        if bounds.coincide:
            sliced = repartition_by_slice(pre_aggregate(hot_rows))
        else:
            sliced = deduplicate_or_add_copies(
                repartition_by_slice(hot_rows), SLICE_COLUMN, *keys
            )
        return cls(
            keys,
            deduplicate_or_add_copies(
                repartition_by_key(df.filter(~hot_keys.matches())), *keys
            ),
            sliced,
            bounds,
        )

    def rows(self) -> DataFrame:
        """Return all rows, in no particular order."""
        return (
            self.ordinary
            if self.sliced is None
            else union_all([self.ordinary, self.sliced.drop(SLICE_COLUMN)])
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply ``func``, which may filter rows or add, drop and rename columns, but must preserve keys and ordering."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            sliced=None if self.sliced is None else func(self.sliced),
        )

    def with_neighbours(self, following: bool = False) -> DataFrame:
        """Add a ``previous`` struct, and ``next`` if ``following`` is set: the key's adjacent row, or null."""
        return union_all(self._neighbours(following)).drop(SLICE_COLUMN)

    def with_latest(self, **conditions: Column) -> DataFrame:
        """Add one struct per keyword: the key's closest preceding row that matches the condition, or null.

        Applied to the union of two tables, this is an as-of join.
        """
        return self._with_closest(conditions, asc, F.max)

    def with_upcoming(self, **conditions: Column) -> DataFrame:
        """Add one struct per keyword: the key's closest following row that matches the condition, or null."""
        return self._with_closest(conditions, desc, F.min)

    def with_running(self, name: str, aggregate: Aggregate, value: Column) -> Timeline:
        """Add column ``name``: the running aggregate of ``value`` per key, including the current row."""
        running = _CrossSliceColumn(
            lambda window: aggregate(value).over(_cumulative_frame(window)),
            aggregate,
            value,
        )
        ordinary, *sliced = self._windowed({name: running})
        return replace(self, ordinary=ordinary, sliced=sliced[0] if sliced else None)

    def runs(
        self,
        continues_run: Column,
        agg_specs: AggregateSpecs,
        following: bool = False,
        keep: Column | None = None,
    ) -> Timeline:
        """Group consecutive rows into maximal runs (gaps and islands), returning a timeline of keys and aggregates.

        A row extends the previous row's run when ``continues_run`` is true. That condition and the aggregate
        inputs can reference the columns of :meth:`with_neighbours`; the inputs can also reference ``starts_run``.
        The first entry of ``agg_specs`` must yield the run's first value of the leading sort column.
        ``keep`` filters runs on their aggregates. A single-row run needs no aggregation to be evaluated,
        so it is filtered early and uses no aggregation memory unless it passes.
        """
        keep = lit(True) if keep is None else keep
        starts_run = ~coalesce(col("previous").isNotNull() & continues_run, lit(False))
        values = [value for _, value in agg_specs.values()]
        aggregates = [
            aggregate(name).alias(name) for name, (aggregate, _) in agg_specs.items()
        ]

        def aggregate_runs(
            df: DataFrame, window: WindowSpec, *extra_keys: str
        ) -> DataFrame:
            run_id = F.sum(col("starts_run").cast("int")).over(
                _cumulative_frame(window)
            )
            # The last row of a slice is never treated as a singleton, as its run may continue in the next slice.
            is_singleton = col("starts_run") & lead("starts_run", default=False).over(
                window
            )
            numbered = df.withColumn("starts_run", starts_run).withColumns(
                {"_run": run_id, "_alone": is_singleton}
            )
            group_keys = [*extra_keys, *self.keys, "_run"]
            inputs = numbered.select(*group_keys, "_alone", *values).toDF(
                *group_keys, "_alone", *agg_specs
            )
            return (
                inputs.filter(~col("_alone") | keep)
                .groupBy(*group_keys)
                .agg(*aggregates)
            )

        ordinary, *sliced = self._neighbours(following)
        runs = replace(
            self,
            ordinary=aggregate_runs(ordinary, self._per_key).filter(keep).drop("_run"),
        )
        if not sliced:
            return runs
        merged_runs = self._stitch(
            aggregate_runs(sliced[0], self._per_slice, SLICE_COLUMN), agg_specs, keep
        )
        return replace(
            runs,
            sliced=self.cuts.with_slice(merged_runs, self.keys, list(agg_specs)[:1]),
        )

    @cached_property
    def _order(self) -> list[str]:
        return [name for name in self.ordinary.columns if name not in self.keys]

    @cached_property
    def _row(self) -> Column:
        return struct(*self._order)

    @cached_property
    def _per_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self._order)

    @cached_property
    def _per_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(*self._order)

    def _with_closest(
        self,
        conditions: Mapping[str, Column],
        direction: Callable,
        aggregate: Aggregate,
    ) -> DataFrame:
        def closest_match(condition: Column) -> _CrossSliceColumn:
            row = when(condition, self._row)
            order = list(map(direction, self._order))
            latest = last(row, ignorenulls=True)
            return _CrossSliceColumn(
                lambda window: latest.over(_preceding_frame(window.orderBy(order))),
                aggregate,
                row,
                direction,
            )

        return union_all(
            self._windowed(
                {name: closest_match(cond) for name, cond in conditions.items()}
            )
        ).drop(SLICE_COLUMN)

    def _neighbours(self, following: bool) -> list[DataFrame]:
        columns = {"previous": _CrossSliceColumn(lag(self._row).over, F.max, self._row)}
        if following:
            columns["next"] = _CrossSliceColumn(
                lead(self._row).over, F.min, self._row, desc
            )
        return self._windowed(columns)

    def _windowed(self, columns: Mapping[str, _CrossSliceColumn]) -> list[DataFrame]:
        """Return the non-hot rows and, if present, the sliced rows, each with the window ``columns`` added."""
        ordinary = self.ordinary.withColumns(
            {name: column.over(self._per_key) for name, column in columns.items()}
        )
        if self.sliced is None:
            return [ordinary]
        carry_exprs, merge_exprs = [], {}
        for name, column in columns.items():
            preceding_slices = _preceding_frame(
                Window.partitionBy(*self.keys).orderBy(column.direction(SLICE_COLUMN))
            )
            carry_exprs.append(
                column.aggregate(column.aggregate(column.value))
                .over(preceding_slices)
                .alias(name)
            )
            merge_exprs[name] = _MERGE_FUNCTIONS[column.aggregate](
                col(name), col(f"_carried.{name}")
            )
        carry_over = self.sliced.groupBy(SLICE_COLUMN, *self.keys).agg(
            struct(*carry_exprs).alias("_carried")
        )
        per_slice = self.sliced.withColumns(
            {name: column.over(self._per_slice) for name, column in columns.items()}
        )
        return [
            ordinary,
            per_slice.join(carry_over, [SLICE_COLUMN, *self.keys], "left")
            .withColumns(merge_exprs)
            .drop("_carried"),
        ]

    def _stitch(
        self, partial_runs: DataFrame, agg_specs: AggregateSpecs, keep: Column
    ) -> DataFrame:
        """Merge the partial aggregates of runs that cross slice boundaries.

        Run 0 of a slice continues an earlier run, and its last run may extend into the next slice. Only these
        two go to the key's shared window partition; all other runs are complete and stay partitioned by slice.
        """
        run_id = col("_run")
        is_complete = (run_id > 0) & (
            run_id < F.max(run_id).over(Window.partitionBy(SLICE_COLUMN, *self.keys))
        )
        tagged = partial_runs.withColumn(
            "_lane", when(is_complete, col(SLICE_COLUMN))
        ).filter(col("_lane").isNull() | keep)
        merge_window = _cumulative_frame(
            Window.partitionBy(*self.keys, "_lane").orderBy(SLICE_COLUMN, run_id)
        )
        numbered = tagged.withColumn("_joined", count_if(run_id > 0).over(merge_window))
        aggregates = [
            aggregate(name).alias(name) for name, (aggregate, _) in agg_specs.items()
        ]
        return (
            numbered.groupBy(*self.keys, "_lane", "_joined")
            .agg(*aggregates)
            .filter(keep)
            .drop("_lane", "_joined")
        )
