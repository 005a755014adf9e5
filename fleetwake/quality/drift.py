"""Schema drift: discover the fields the source actually sends, and stage payloads with schema evolution.

Documents are grouped by schema first, so only one sample per schema needs to be inspected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    pandas_udf,
    parse_json,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType

from fleetwake.functions.documents import (
    is_object,
    json_objects,
    member_at,
    with_json_fields,
)
from fleetwake.functions.kernels import list_members, list_values
from fleetwake.functions.times import dates_between
from fleetwake.operators.frames import create_empty_df, repartition_to_cores, union_all
from fleetwake.schemas import SOURCE_EVENT_SCHEMA, UPDATE
from fleetwake.session import run_concurrently
from fleetwake.sources import files
from fleetwake.sources.objects import Source, extract_key_date_string, open_source
from fleetwake.sources.scratch import (
    materialization_scope,
    materialize,
    create_scratch_folder,
)

PAYLOAD_PATH_KEY = "payload_path"
OTHER_VALUES_COLUMN = "other_values"

_ENVELOPE_SCHEMA = f"date date, event_at string, organization_id string, {OTHER_VALUES_COLUMN} map<string, string>"
_SQL_TYPES = {"number": "double", "boolean": "boolean"}


def _summarize_variant_schemas(
    df: DataFrame, variant_col: str, json_col: str, *group_cols: Column
) -> DataFrame:
    """Count ``rows`` and list ``members`` per group and schema of ``variant_col``, parsed from ``json_col``."""
    list_members_udf = pandas_udf(
        list_members, "array<struct<keys: array<string>, json_type: string>>"
    )
    by_schema = df.groupBy(*group_cols, schema_of_variant(variant_col))
    return by_schema.agg(
        F.count("*").alias("rows"),
        list_members_udf(any_value(json_col)).alias("members"),
    )


def discover_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and JSON type per event type, with its line count and first-seen date."""
    documents = json_objects(
        repartition_to_cores(open_source(spark, data_dir).delivered())
    )
    event_variant = try_variant_get("document", "$.event", "variant")
    event_name = when(
        schema_of_variant(event_variant) == "STRING", event_variant.cast("string")
    ).otherwise("(none)")
    schemas = _summarize_variant_schemas(
        documents,
        "document",
        "line",
        event_name.alias("event"),
        extract_key_date_string().alias("day"),
    )

    def to_field(member: Column) -> Column:
        return struct(
            array_join(member["keys"], ".").alias("path"),
            member["json_type"].alias("json_type"),
        )

    fields = schemas.select(
        "event", "day", "rows", inline(array_distinct(transform("members", to_field)))
    )
    return fields.groupBy("event", "path", "json_type").agg(
        F.sum("rows").alias("line_count"), F.min("day").alias("first_day")
    )


def _assign_column_names(paths: Iterable[str]) -> dict[str, str]:
    """Map paths to unique column names, adding a numeric suffix on collision. Spark's names are case-insensitive."""
    names = {}
    used_names = {"", *StructType.fromDDL(_ENVELOPE_SCHEMA).names}
    for path in sorted(paths):
        candidates = (f"{path}#{suffix}" if suffix > 1 else path for suffix in count(1))
        names[path] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[path].lower())
    return names


def _alias_payload_columns(columns_by_path: dict[str, Column]) -> list[Column]:
    """Alias each column with a unique name and store its original path in the column metadata."""
    return [
        columns_by_path[path].alias(name, metadata={PAYLOAD_PATH_KEY: path})
        for path, name in _assign_column_names(columns_by_path).items()
    ]


def _common_type(sql_types: set[str]) -> str:
    return min(sql_types) if len(sql_types) == 1 else "string"


def _extract_leaf_values(leaves: Sequence[Row]) -> dict[str, Column]:
    """Extract a column for each path in ``payload``. Arrays and paths with mixed JSON types are cast to string."""
    leaves_by_path = defaultdict(list)
    for leaf in leaves:
        leaves_by_path[".".join(leaf["keys"])].append(leaf)
    columns_by_path = {}
    for path, path_leaves in leaves_by_path.items():
        sql_type = _common_type(
            {_SQL_TYPES.get(leaf.json_type, "string") for leaf in path_leaves}
        )
        members = [
            member_at("payload", keys)
            for keys in sorted({tuple(leaf["keys"]) for leaf in path_leaves})
        ]
        columns_by_path[path] = coalesce(
            *[when(~is_object(member), member.try_cast(sql_type)) for member in members]
        )
    return columns_by_path


def _extract_other_values(excluded_paths: Iterable[str]) -> Column:
    """Build a path-to-string map of the values in the payload ``text`` that have no dedicated column."""
    entries = pandas_udf(list_values, "array<struct<path: string, text: string>>")(
        "text"
    )
    return map_from_entries(
        F.filter(entries, lambda entry: ~entry["path"].isin(list(excluded_paths)))
    )


def stage_update_payloads(
    source: Source, folder: str, run_date: date, max_columns: int = 200
) -> None:
    """Overwrite a run date's partition in ``folder`` with its updates, flattened to one column per payload path.

    Payloads keyed by id have an unbounded number of paths, so only the ``max_columns`` most populated get a column.
    The remaining values are stored in the ``other_values`` map, which is null for dates within the limit.
    """
    lines = source.lines_of(run_date)
    if lines is None:
        return
    updates = with_json_fields(lines, SOURCE_EVENT_SCHEMA).where(
        col("fits") & (col("event") == UPDATE.name)
    )
    json_payloads = updates.selectExpr(
        "at AS event_at",
        "organization_id",
        "to_json(variant_get(document, '$.data')) AS text",
    )
    with materialization_scope():
        payloads = materialize(json_payloads).withColumn("payload", parse_json("text"))
        members = _summarize_variant_schemas(
            payloads.dropna(subset="text"), "payload", "text"
        ).select("rows", inline("members"))
        leaves = members.where(~col("json_type").isin("object", "null"))
        paths = leaves.groupBy(array_join("keys", ".").alias("path"))
        paths = paths.agg(
            F.sum("rows").alias("rows"),
            collect_set(struct("keys", "json_type")).alias("leaves"),
        )
        top_paths = paths.orderBy(desc("rows"), "path").limit(max_columns + 1).collect()
        columns_by_path = _extract_leaf_values(
            [leaf for path in top_paths[:max_columns] for leaf in path.leaves]
        )
        other_values = (
            _extract_other_values(columns_by_path)
            if len(top_paths) > max_columns
            else lit(None).cast("map<string, string>")
        )
        flattened = payloads.select(
            "event_at",
            "organization_id",
            other_values.alias(OTHER_VALUES_COLUMN),
            *_alias_payload_columns(columns_by_path),
        )
        flattened.write.mode("overwrite").parquet(f"{folder}/date={run_date}")


def _payload_fields(df: DataFrame) -> dict[str, StructField]:
    return {
        field.metadata[PAYLOAD_PATH_KEY]: field
        for field in df.schema
        if PAYLOAD_PATH_KEY in field.metadata
    }


def _column_or_null(field: StructField | None) -> Column:
    return (
        lit(None) if field is None else col("`" + field.name.replace("`", "``") + "`")
    )


def read_update_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Union all partitions in ``folder``, filling missing columns with null and casting conflicting types to string."""
    partition_names = [
        path.name for path in files.glob_paths(spark, f"{folder}/date=*")
    ]
    readers = [
        partial(spark.read.option("basePath", folder).parquet, f"{folder}/{name}")
        for name in partition_names
    ]
    partition_dfs = run_concurrently(spark, readers)
    fields_per_partition = [_payload_fields(df) for df in partition_dfs]
    types = {
        path: _common_type(
            {
                fields[path].dataType.simpleString()
                for fields in fields_per_partition
                if path in fields
            }
        )
        for path in set().union(*fields_per_partition)
    }
    envelope = StructType.fromDDL(_ENVELOPE_SCHEMA)
    aligned = [
        df.select(
            *envelope.names,
            *_alias_payload_columns(
                {
                    path: _column_or_null(fields.get(path)).cast(types[path])
                    for path in types
                }
            ),
        )
        for df, fields in zip(partition_dfs, fields_per_partition)
    ]
    return (
        reduce(DataFrame.union, aligned)
        if aligned
        else create_empty_df(spark, envelope)
    )


def flatten_drifting_payloads(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 4),
    output: str | None = None,
) -> DataFrame:
    """Stage updates for a range of run dates without a fixed schema, and count populated rows per column and date."""
    source = open_source(spark, data_dir)
    folder = output or create_scratch_folder(spark, "payloads")
    run_concurrently(
        spark,
        [
            partial(stage_update_payloads, source, folder, day)
            for day in dates_between(first, last)
        ],
    )
    staged = read_update_payloads(spark, folder)
    fields = _payload_fields(staged)
    non_null_counts = map_from_arrays(
        lit(list(fields)),
        array(*[F.count(_column_or_null(field)) for field in fields.values()]),
    )
    daily_stats = staged.groupBy("date").agg(
        F.count("*").alias("rows"),
        non_null_counts.cast("map<string, bigint>").alias("filled"),
    )
    daily_stats = materialize(daily_stats)
    counts = [
        daily_stats.select("date", explode("filled").alias("column_name", "count")),
        staged.select(
            "date",
            explode(map_keys(OTHER_VALUES_COLUMN)).alias("column_name"),
            lit(1).alias("count"),
        ),
    ]
    daily_counts = (
        union_all(counts)
        .groupBy("column_name", "date")
        .agg(F.sum("count").alias("count"))
    )
    column_stats = daily_counts.groupBy("column_name").agg(
        expr("map_from_entries(collect_list((date, count))) AS filled")
    )
    row_counts = create_map(
        *[
            lit(value)
            for row in daily_stats.select("date", "rows").collect()
            for value in row
        ]
    )
    report = column_stats.select(
        "*", explode(row_counts.cast("map<date, bigint>")).alias("date", "row_count")
    )
    return report.selectExpr(
        "date", "column_name", "row_count", "coalesce(filled[date], 0) AS filled_rows"
    )
