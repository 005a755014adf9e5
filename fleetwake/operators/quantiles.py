"""Exact quantiles of very large groups, without sorting a group or collecting it into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    first,
    floor,
    inline,
    lit,
    struct,
    when,
)

from fleetwake.operators.frames import sum_or_zero
from fleetwake.operators.skew import Lookup, estimate_row_bytes
from fleetwake.sources.scratch import materialize_with_metric, release

_NUM_BINS = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one column per quantile q: the value at ascending rank ceil(q * n) in each group of n finite values.

    Each pass builds a histogram of the search range and narrows it to the bin containing the target rank, until
    one value remains. This takes about one pass over ``df`` per factor of 4096 in group size, and each pass
    shuffles only counts. Keys must not be null.
    """
    group_stats = df.groupBy(*keys).agg(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        count("*").alias("size"),
    )
    target_ranks = [
        struct(
            lit(name).alias("name"),
            expr(
                f"(size * {quantile.numerator} - 1) DIV {quantile.denominator} + 1 rank"
            ),
        )
        for name, quantile in quantiles.items()
    ]
    search_ranges = materialized = group_stats.select(
        *keys, inline(array(*target_ranks)), "low", "high"
    )
    is_unresolved = col("low") < col("high")
    while True:
        previous, (materialized, unresolved_bytes) = (
            materialized,
            materialize_with_metric(
                search_ranges,
                sum_or_zero(when(is_unresolved, estimate_row_bytes(search_ranges))),
            ),
        )
        release(previous)
        if not unresolved_bytes:
            return (
                materialized.groupBy(*keys)
                .pivot("name", list(quantiles))
                .agg(first("low"))
            )
        search_ranges = materialized.filter(~is_unresolved).union(
            _narrow_search_ranges(
                df,
                keys,
                value_col,
                Lookup(materialized.filter(is_unresolved), keys, unresolved_bytes),
            )
        )


def _narrow_search_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str, search_ranges: Lookup
) -> DataFrame:
    """Narrow each search range to the bin containing its target rank, and make the rank relative to that bin."""
    low = col("low")
    high = col("high")
    rank = col("rank")
    in_range = search_ranges.join(df).filter(col(value_col).between(low, high))
    bins = in_range.groupBy(
        *keys, "name", "rank", floor((col(value_col) - low) / (high - low) * _NUM_BINS)
    ).agg(
        count("*").alias("size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys, "name").orderBy("low")
    ) - col("size")
    target_bins = bins.withColumn("rank", rank - preceding_count).filter(
        rank.between(1, col("size"))
    )
    return target_bins.select(*search_ranges.table.columns)
