"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetwake.operators.frames import create_local_df

# Names that the operators use for temporary columns. Input columns with these names must pass through unchanged.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "size",
    "start",
    "words",
    "row",
    "kind",
    "_key0",
    "_found0",
    "_fields0",
    "a.b",
)
BLANK_TEXTS = (None, "", " \n\t ")


class TextGenerator(random.Random):
    def words(self, count: int, vocabulary: int = 50_000) -> list[str]:
        return [f"w{self.randrange(vocabulary)}" for _ in range(count)]

    def text(self, count: int, vocabulary: int = 50_000) -> str:
        return " ".join(self.words(count, vocabulary))

    def edited(self, words: Sequence[str], num_edits: int) -> list[str]:
        """Return a copy of ``words`` with random substitutions, deletions and insertions."""
        words = list(words)
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + self.randrange(2)] = self.words(self.randrange(2))
        return words


def create_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple[int | None, str | None]],
    *output_cols: str,
) -> DataFrame:
    """Create a three-partition DataFrame with placeholder values in ``CONFLICTING_COLUMNS`` and ``output_cols``."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_cols)}
    )


def collect_and_check(
    df: DataFrame, input_rows: Sequence[tuple] | None = None
) -> list[dict]:
    """Collect an operator's output, asserting that the conflicting columns and any ``input_rows`` are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    output_rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)
    assert input_rows is None or Counter(
        (row["doc_id"], row["text"]) for row in output_rows
    ) == Counter(input_rows)
    return output_rows


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and append blank texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *BLANK_TEXTS, *BLANK_TEXTS]))
    return [*rows, rows[0], (1, texts[2]), (None, texts[3])]
