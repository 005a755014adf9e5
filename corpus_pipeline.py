"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII replacement, tokenization.

Each stage consumes the output of the previous one. ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.llm.decontamination import drop_contaminated
from fleetwake.llm.jaccard import drop_near_duplicates
from fleetwake.llm.pii import replace_personal_data
from fleetwake.llm.queries import (
    read_corpus_table,
    get_surrogate_secret,
    with_token_digests,
)
from fleetwake.llm.steps import settle
from fleetwake.llm.toxicity import drop_toxic, fit_toxicity
from fleetwake.sources.scratch import release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for modified documents."""
    return replace_personal_data(
        docs, get_surrogate_secret(spark), count_as=None, length_in="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count, and digests of the ids and decoded text for each ``doc_id``."""
    return with_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", pseudonymize),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = settle(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
