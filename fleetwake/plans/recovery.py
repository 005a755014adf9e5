"""Recover source fields that are not in the declared schema, using only the raw lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, pandas_udf

from fleetwake.functions.kernels import list_scalars
from fleetwake.operators.frames import distinct_dates
from fleetwake.plans.ingest import ingest_day
from fleetwake.plans.normalize import BAD_TIME, rejection_reason, with_table_columns
from fleetwake.plans.positions import write_update_summary
from fleetwake.schemas import EVENT_TYPES, UNDECLARED_FIELD, UPDATE
from fleetwake.session import run_concurrently
from fleetwake.sources.objects import parse_key_date, open_source
from fleetwake.sources.storage import StorageLayout

_SCALARS_SCHEMA = "array<struct<path: string, json_type: string, text_value: string, number_value: double>>"


def restage(storage: StorageLayout, run_dates: Sequence[date]) -> None:
    """Overwrite ``run_dates`` in all five staging folders from the raw lake, including undeclared fields."""
    raw = storage.raw.read_dates(run_dates)
    writes = [
        (storage.staging(kind), with_table_columns(raw, kind).where("readable"))
        for kind in EVENT_TYPES
    ]
    rejected = raw.withColumn("reason", rejection_reason()).where(
        col("reason") == BAD_TIME
    )
    writes.append((storage.rejected_events, rejected))
    run_concurrently(
        storage.spark,
        [partial(folder.overwrite_partitions, df) for folder, df in writes],
    )
    write_update_summary(storage, storage.staging(UPDATE).read_dates(run_dates))


def extract_undeclared_values(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode lake or staging rows to one row per undeclared string, number or boolean, with its JSON Pointer as ``path``."""
    scalars = inline(pandas_udf(list_scalars, _SCALARS_SCHEMA)(UNDECLARED_FIELD.name))
    return df.dropna(subset=UNDECLARED_FIELD.name).select(*extra_columns, scalars)


def recover_undeclared_fields(
    spark: SparkSession,
    data_dir: str,
    raw: str | None = None,
    staging: str | None = None,
    storage: StorageLayout | None = None,
) -> DataFrame:
    """Ingest every delivered run date, stage it from the lake and return all undeclared field values.

    ``raw`` and ``staging`` override the paths of those layers in ``storage``.
    """
    source, storage = open_source(spark, data_dir), (
        storage or StorageLayout.temporary(spark)
    ).with_lakes(raw, staging)
    object_keys = source.delivered().select("object_key").distinct()
    run_dates = distinct_dates(
        object_keys.select(parse_key_date().alias("date")).dropna()
    )
    run_concurrently(
        spark,
        [partial(ingest_day, source, storage, run_date) for run_date in run_dates],
    )
    restage(storage, run_dates)
    return extract_undeclared_values(
        storage.raw.read(), "date", "event", "event_at", "data.id"
    )
