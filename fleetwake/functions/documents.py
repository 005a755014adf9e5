"""Strict JSON parsing using the ``variant`` type.

``from_json`` is too permissive to validate a feed: it ignores text after the first value and coerces
numbers and objects to strings. A variant preserves each value's JSON type, so the type can be validated.
Objects with duplicate keys parse only if the session allows them, as this library's session does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    map_from_entries,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from fleetwake.operators.frames import with_column_no_inline

# The parser stops after one value. Wrapping the input as [line, checksum] forces it to consume the whole line,
# and the checksum is the second element only if the line contains exactly one value.
_PARSE_PAIR_SQL = "try_parse_json(concat('[', line, ',', xxhash64(line), ']'))"
_HAS_ONE_VALUE_SQL = "try_variant_get(_pair, '$[1]', 'bigint') = xxhash64(line)"
_DOCUMENT_SQL = "variant_get(_pair, '$[0]') AS document"


def _with_parsed_pair(lines_df: DataFrame) -> DataFrame:
    return with_column_no_inline(lines_df, "_pair", expr(_PARSE_PAIR_SQL))


def json_objects(lines_df: DataFrame) -> DataFrame:
    """Keep rows whose ``line`` is exactly one valid JSON object, and add it as the variant column ``document``."""
    objects_df = _with_parsed_pair(lines_df).filter(
        f"{_HAS_ONE_VALUE_SQL} AND try_variant_get(_pair, '$[0]', 'struct<>') IS NOT NULL"
    )
    return objects_df.select(*lines_df.columns, expr(_DOCUMENT_SQL))


def _with_variant_leaves(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return VariantType()
    return StructType(
        [
            StructField(field.name, _with_variant_leaves(field.dataType))
            for field in data_type
        ]
    )


def _type_checks_sql(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        # Casting a non-object to a struct returns null, which is valid only if the value was missing or null.
        yield f"(_leaves{path} IS NOT NULL OR try_variant_get(_pair, '$[0]{path}', 'string') IS NULL)"
        for field in data_type:
            yield from _type_checks_sql(field.dataType, f"{path}.{field.name}")
    else:
        # Type name prefixes: VOID, plus either STRING or BIGINT, DECIMAL and DOUBLE.
        allowed_prefixes = (
            "'VO', 'ST'"
            if isinstance(data_type, StringType)
            else "'VO', 'BI', 'DE', 'DO'"
        )
        yield f"(left(schema_of_variant(_leaves{path}), 2) IN ({allowed_prefixes})) IS NOT FALSE"


def _cast_sql(data_type: DataType, value_sql: str) -> str:
    if not isinstance(data_type, StructType):
        return f"try_cast({value_sql} AS {data_type.simpleString()})"
    fields_sql = ", ".join(
        f"{_cast_sql(field.dataType, f'{value_sql}.{field.name}')} AS `{field.name}`"
        for field in data_type
    )
    return f"if({value_sql} IS NULL, NULL, struct({fields_sql}))"


def with_json_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line`` against a ``schema`` of strings, doubles and structs, adding one column per field.

    ``is_object`` is true if the line is exactly one valid JSON object. ``fits`` also requires every schema field
    to be missing, null or of the expected JSON type. Extra fields are allowed and can be read from ``document``.
    """
    variant_schema = _with_variant_leaves(schema).simpleString()
    leaves = when(
        expr(_HAS_ONE_VALUE_SQL), try_variant_get("_pair", "$[0]", variant_schema)
    )
    return with_column_no_inline(_with_parsed_pair(lines_df), "_leaves", leaves).select(
        *lines_df.columns,
        *[
            expr(_cast_sql(field.dataType, f"_leaves.{field.name}")).alias(field.name)
            for field in schema
        ],
        col("_leaves").isNotNull().alias("is_object"),
        expr(" AND ".join(["_leaves IS NOT NULL", *_type_checks_sql(schema)])).alias(
            "fits"
        ),
        expr(_DOCUMENT_SQL),
    )


def _undeclared_entries_sql(
    schema: StructType, keys: tuple[str, ...] = ()
) -> Iterator[str]:
    entries = f"map_entries(try_variant_get(document, '{'.'.join(['$', *keys])}', 'map<string, variant>'))"
    undeclared = f"filter({entries}, member -> member.key NOT IN ({', '.join(map(repr, schema.names))}))"
    pointer = f"'{'/'.join(['', *keys, ''])}' || replace(replace(member.key, '~', '~0'), '/', '~1')"
    yield f"coalesce(transform({undeclared}, member -> struct({pointer}, member.value)), array())"
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _undeclared_entries_sql(field.dataType, (*keys, field.name))


def _declared_quote_counts_sql(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield f"if({prefix}`{field.name}` IS NULL, 0, {4 if isinstance(field.dataType, StringType) else 2})"
        if isinstance(field.dataType, StructType):
            yield from _declared_quote_counts_sql(
                field.dataType, f"{prefix}`{field.name}`."
            )


def undeclared_members(schema: StructType) -> Column:
    """Return the members not declared in ``schema`` as a JSON object keyed by JSON Pointer, or null if there are none.

    Use after :func:`with_json_fields`. Most lines have no quotes beyond those of their declared fields and are skipped.
    """
    quote_count = """octet_length(line) - octet_length(replace(line, '"'))"""
    may_have_undeclared = expr(
        f"{quote_count} > {' + '.join(_declared_quote_counts_sql(schema))}"
    )
    wrapped_entries = expr(
        f"array(concat({', '.join(_undeclared_entries_sql(schema))}))"
    )
    as_json = transform(
        wrapped_entries,
        lambda entries: when(size(entries) > 0, to_json(map_from_entries(entries))),
    )
    return when(may_have_undeclared, as_json[0])


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Never returns null."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def member_at(column: str, keys: Sequence[str]) -> Column:
    """Extract the nested variant at the path ``keys`` in ``column``. Keys may contain any characters."""
    value = col(column)
    for key in keys:
        if key.isascii() and key.isidentifier():
            value = try_variant_get(value, f"$.{key}", "variant")
        else:
            value = try_variant_get(value, "$", "map<string, variant>")[key]
    return value
