"""Tests for the toxicity factorization machine on synthetic text, with placeholder words for insults and groups."""

from __future__ import annotations

import numpy as np
import pytest

from fleetwake.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from fleetwake.operators.frames import create_local_df
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    collect_and_check,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Each word is equally frequent in toxic and non-toxic texts, so only pairwise interactions separate the classes.
WORD_PAIR_LABELS = {
    ("blarg", "zuns"): 1,
    ("blarg", "quix"): 0,
    ("frob", "zuns"): 0,
    ("frob", "quix"): 1,
}


def _make_labelled_texts(
    gen: TextGenerator, texts_per_pair: int, vocabulary: int
) -> dict[str, int]:
    return {
        " ".join(gen.sample([*pair, *gen.words(20, vocabulary)], 22)): toxic
        for pair, toxic in WORD_PAIR_LABELS.items()
        for _ in range(texts_per_pair)
    }


def _fit(spark, partitions: int = 3, vocabulary: int = 150, **fit_kwargs):
    examples = _make_labelled_texts(TextGenerator(1), 200, vocabulary)
    labels = [
        *enumerate(examples.values()),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (10**6, 1),
    ]
    docs_df = create_documents_df(
        spark, list(enumerate(examples)), "toxic"
    ).repartition(partitions)
    return fit_toxicity(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), steps=500, **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return _fit(spark)


def _accuracy(spark, model, vocabulary: int = 150) -> float:
    held_out = _make_labelled_texts(TextGenerator(2), 50, vocabulary)
    scored = collect_and_check(
        create_documents_df(spark, list(enumerate(held_out))).withColumn(
            "score", toxicity_score(model)
        )
    )
    return np.mean([(row["score"] >= 0.5) == held_out[row["text"]] for row in scored])


def test_factors_learn_interactions_that_linear_weights_cannot(spark, model):
    assert _accuracy(spark, model) > 0.97
    assert _accuracy(spark, _fit(spark, rank=0)) < 0.65


def test_learns_interactions_with_large_vocabulary(spark):
    assert _accuracy(spark, _fit(spark, vocabulary=20_000), vocabulary=20_000) > 0.97


def test_partitioning_does_not_change_the_model(spark, model):
    assert np.array_equal(_fit(spark, partitions=5).factors, model.factors)


def test_scores_full_text_and_edge_case_rows(spark):
    gen = TextGenerator(3)

    def make_text(num_words: int, toxic: int) -> str:
        insults = [
            f"snurk{gen.choice('aeiou')}{gen.randrange(10**6)}"
            for _ in range(toxic * (2 + num_words // 50))
        ]
        return " ".join(gen.words(num_words, vocabulary=500) + insults)

    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(2000)]
    train_df = create_documents_df(
        spark,
        [
            (doc_id, make_text(gen.randrange(20, 200), toxic))
            for doc_id, toxic in labels
        ],
    )
    model = fit_toxicity(
        train_df,
        create_local_df(spark, labels, LABEL_SCHEMA),
        max_examples=400,
        steps=500,
    )
    rows = with_edge_case_rows(
        [
            make_text(num_words, toxic)
            for num_words in (30, 300, 150_000)
            for toxic in (0, 1)
        ]
    )
    docs_df = create_documents_df(spark, rows)
    assert all(
        0 <= score <= 1 for (score,) in docs_df.select(toxicity_score(model)).collect()
    )
    collect_and_check(
        drop_toxic(docs_df, model),
        [row for row in rows if "snurk" not in (row[1] or "")],
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = create_documents_df(
        spark, [(1, "some words"), (2, "some more words"), (3, None)]
    )
    model = fit_toxicity(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), steps=100
    )
    assert drop_toxic(docs_df, model).count() == 3
    assert drop_toxic(create_documents_df(spark, []), model).isEmpty()
