"""Operator tests on the sample corpus against reference SQL and held-out labels, plus an end-to-end pipeline test."""

from __future__ import annotations

import hashlib
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetwake.expected import expected_sql
from fleetwake.llm import queries
from fleetwake.llm.steps import settle
from fleetwake.llm.texts import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import TextGenerator


def _run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "repeated_passages", "similar_documents"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        _run_sql(sample_dir, expected_sql(name)),
    )


def test_token_digests_match_tokenizers_library(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    accuracy_sql = "SELECT avg((lang_pred = lang)::INT) FROM found JOIN documents USING (doc_id) WHERE held_out"
    predictions = queries.document_languages(spark, sample_dir).toArrow()
    assert _run_sql(sample_dir, accuracy_sql, found=predictions)[0][0].as_py() > 0.97


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    metrics_sql = """
        SELECT avg(toxic) FILTER (predicted = 1) AS precision, avg(predicted) FILTER (toxic = 1) AS recall
        FROM found JOIN labels USING (doc_id) WHERE held_out
    """
    (metrics,) = _run_sql(
        sample_dir,
        metrics_sql,
        found=queries.toxicity_scores(spark, sample_dir).toArrow(),
    ).to_pylist()
    assert metrics["precision"] > 0.85 and metrics["recall"] > 0.7


def test_pipeline_applies_every_stage(spark, tmp_path):
    gen = TextGenerator(1)
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    question = gen.text(30)
    texts = {
        doc_id: gen.text(100) + " snurk" * 3 * (doc_id % 5 == 0)
        for doc_id in range(200)
    }
    # The toxic word and the email address are fictitious.
    texts |= {
        201: texts[1],
        202: f"{texts[2]} more",
        203: f"{gen.text(80)} {question}",
        204: None,
    }
    texts[206] = f"{gen.text(50)} someone@example.org"
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(150)
        ],
        "benchmark": [{"item_id": 1, "text": question}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    encoded = {
        row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert sorted(encoded) == [doc_id for doc_id in range(200) if doc_id % 5] + [
        204,
        206,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pseudonymized_text = tokenizer.decode(encoded.pop(206).ids)
    assert "@" in pseudonymized_text and not re.search(
        "someone|example", pseudonymized_text
    )
    assert all(
        row.ids == tokenizer.encode(texts[doc_id] or "").ids
        for doc_id, row in encoded.items()
    )


def test_settle_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert settle(session.range(10).repartition(2)).count() == 10
    assert session.conf.get(config_key) == "false"
