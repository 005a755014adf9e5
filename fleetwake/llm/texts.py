"""What all operators on documents share: how a text is read, and how findings get back to its rows.

Findings are filed under a digest of the text, not under ``doc_id``. Copies are so worked on once,
and null or repeated ids cannot mix up the findings of different texts.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_KEY_BYTES = 12


def sanitize_text(column: str = "text") -> Column:
    """The text in ``column``: empty for null, and with U+FFFD in place of bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_key() -> Column:
    """A digest of ``text`` that is long enough to tell trillions of texts apart."""
    # Known not to be null, the digest is not computed a second time for the null filter of a join.
    return coalesce(
        unhex(substring(sha2(sanitize_text(), 256), 1, 2 * _KEY_BYTES)), lit(b"")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``key`` and ``text`` of every row."""
    return docs.select(text_key().alias("key"), sanitize_text().alias("text"))


def unused_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that no column of ``rows`` has."""
    taken = {name.lower() for name in rows.columns}
    return next(name for number in count() if (name := f"_{stem}{number}") not in taken)


def join_text_results(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Join ``findings``, one row per ``key``, to ``docs`` as one struct column, and give that column's name.

    The struct is null for a text without findings. Findings grow with the corpus, so they are never broadcast.
    They should be a settled table: adaptive execution can then split a large group of copies over many tasks.
    """
    key = unused_column_name(docs, "key")
    found = unused_column_name(docs, "found")
    packed = findings.select(
        col("key").alias(key), F.struct(*findings.drop("key").columns).alias(found)
    )
    return (
        docs.withColumn(key, text_key())
        .join(packed.hint("merge"), key, "left")
        .drop(key),
        found,
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, computing it once."""
    name = unused_column_name(rows, "fields")
    packed = rows.withColumn(name, struct)
    return packed.withColumns(
        {field: packed[name][field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
