"""Point-in-interval and interval-overlap range joins, implemented as equi-joins on time buckets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, least, lit, struct

from fleetwake.functions.times import second_number, second_number_to_time
from fleetwake.operators.frames import sum_or_zero, union_all
from fleetwake.operators.skew import Lookup, estimate_row_bytes
from fleetwake.sources.scratch import materialize_with_metric

# Bucket widths in seconds: about an hour, twelve days and eight years.
_BUCKET_WIDTHS = (2**12, 2**20, 2**28)
_BUCKET_KEYS = ("_width", "_bucket")


def _bucket_intervals(intervals: DataFrame, start: str, finish: str) -> DataFrame:
    """Explode each interval into the buckets it overlaps, using the smallest width that keeps the bucket count low."""
    width_expr = "CASE WHEN _last - _first < {1} THEN {0} WHEN _last - _first < {2} THEN {1} ELSE {2} END".format(
        *_BUCKET_WIDTHS
    )
    return (
        intervals.filter(f"{start} <= {finish}")
        .withColumns({"_first": second_number(start), "_last": second_number(finish)})
        .selectExpr("*", f"{width_expr} AS _width")
        .selectExpr(
            "*", "explode(sequence(_first div _width, _last div _width)) AS _bucket"
        )
    )


def _bucket_points(
    points: DataFrame, time_col: str, widths: Iterable[int]
) -> DataFrame:
    """Explode each point into one row per width, with the bucket that contains it."""
    exploded = points.withColumn("_second", second_number(time_col)).withColumn(
        "_width", explode(lit(list(widths)))
    )
    return exploded.withColumn("_bucket", expr("_second div _width")).drop("_second")


class IntervalIndex:
    """An index of closed intervals, keyed by the time buckets they overlap.

    Each interval uses the smallest width at which it overlaps at most about 256 buckets, so one spanning
    decades costs no more than one spanning days. A timestamp falls in one bucket per width and each
    interval has a single width, so joins produce no duplicate matches. Intervals with null or
    inverted bounds are treated as empty, and null keys never match.

    Creating the index materializes ``intervals`` and measures their size. They are broadcast only if small.
    """

    def __init__(
        self, intervals: DataFrame, start: str, finish: str, keys: Sequence[str] = ()
    ):
        self._start, self._finish = start, finish
        bucketed = _bucket_intervals(intervals, start, finish)
        metrics = struct(
            F.min("_first"),
            F.max("_last"),
            collect_set("_width"),
            sum_or_zero(estimate_row_bytes(bucketed)),
        )
        self._filed, (min_second, max_second, widths, size_bytes) = (
            materialize_with_metric(bucketed, metrics)
        )
        self._lookup = Lookup(
            self._filed.drop("_first", "_last"), [*keys, *_BUCKET_KEYS], size_bytes
        )
        self._first = min_second or 0
        self._last = max_second or 0
        self._widths = sorted(widths) or _BUCKET_WIDTHS[:1]

    @property
    def lower_bound(self) -> Column:
        """A constant timestamp at or just before the earliest interval start."""
        return second_number_to_time(self._first)

    @property
    def upper_bound(self) -> Column:
        """A constant timestamp just after the latest interval end."""
        return second_number_to_time(self._last + 1)

    def join(self, points: DataFrame, time_col: str) -> DataFrame:
        """Join each point to every interval with matching keys that contains its ``time_col``."""
        within_bounds = points.filter(
            col(time_col).between(self.lower_bound, self.upper_bound)
        )
        return self._match(within_bounds, time_col, self._widths, "inner")

    def outside(self, points: DataFrame, time_col: str) -> DataFrame:
        """Return the points whose ``time_col`` is not in any interval with matching keys."""
        for width in self._widths:
            points = self._match(points, time_col, [width], "left_anti")
        return points

    def overlapping(self, spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Join each span to every overlapping interval with matching keys.

        Either the span starts within the interval, or the interval starts later, within the span.
        A span with a null ``end_col`` is open-ended.
        """
        intervals = self._filed.filter("_bucket = _first div _width").drop(
            "_first", "_last", *_BUCKET_KEYS
        )
        interval_starts = _bucket_points(intervals, self._start, _BUCKET_WIDTHS)
        bucketed_spans = _bucket_intervals(
            spans.withColumn("_end", least(end_col, self.upper_bound)),
            start_col,
            "_end",
        )
        later_matches = Lookup(
            interval_starts, self._lookup.keys, len(_BUCKET_WIDTHS) * self._lookup.size
        ).join(
            bucketed_spans,
            where=expr(f"{self._start} > {start_col} AND {self._start} <= _end"),
        )
        return union_all(
            [
                self.join(spans, start_col),
                later_matches.drop("_end", "_first", "_last", *_BUCKET_KEYS),
            ]
        )

    def _match(
        self, points: DataFrame, time_col: str, widths: Iterable[int], how: str
    ) -> DataFrame:
        in_interval = expr(
            f"{self._start} <= {time_col} AND {time_col} <= {self._finish}"
        )
        return self._lookup.join(
            _bucket_points(points, time_col, widths), how, in_interval
        ).drop(*_BUCKET_KEYS)
