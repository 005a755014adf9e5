"""Multiplicative regression for positive targets, using group medians for robustness to outliers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, log, rint

from fleetwake.operators.skew import Lookup

_LOG_SCALE_FACTOR = 1000


def _median_log(ratio: Column) -> Column:
    """Return the median log, quantized to 0.1% so that even large groups have few distinct values."""
    return F.median(rint(log(ratio) * _LOG_SCALE_FACTOR)) / _LOG_SCALE_FACTOR


@dataclass(frozen=True)
class MedianFactorModel:
    """Predicts the global median times one learned factor per grouping. Unseen groups default to a factor of 1."""

    median: float
    factors: tuple[Lookup, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        groupings: Mapping[tuple[str, ...], float],
        default: float,
    ) -> MedianFactorModel:
        """Fit each grouping's factors sequentially on the residuals of the previous groupings.

        ``groupings`` maps group keys to a smoothing constant: the row count at which a group's median gets half weight.
        This shrinks the factors of small groups toward 1. The model predicts ``default`` if ``train_df`` is empty.
        """
        (log_median,) = train_df.agg(_median_log(col(target_col))).first()
        model = cls(default if log_median is None else math.exp(log_median))
        for keys, smoothing in groupings.items():
            weight = count("*") / (count("*") + smoothing)
            factor = exp(weight * _median_log(col(target_col) / col("predicted")))
            factors = Lookup.of(
                model.predict(train_df).groupBy(*keys).agg(factor.alias("factor")), keys
            )
            model = replace(model, factors=(*model.factors, factors))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to ``df``."""
        df = df.withColumn("predicted", lit(self.median))
        for factors in self.factors:
            joined = factors.join(df, "left")
            df = joined.withColumn(
                "predicted", expr("predicted * coalesce(factor, 1)")
            ).drop("factor")
        return df
