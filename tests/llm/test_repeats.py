"""Tests for seed-and-extend repeat detection against a brute-force sliding-window count."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetwake.llm.repeats import with_repeats_removed
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    collect_and_check,
    with_edge_case_rows,
)


def _tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def _assert_matches_brute_force(
    spark, rows, window_size: int, seed_words: int
) -> list[dict]:
    def sliding_windows(words):
        return [
            words[start : start + window_size]
            for start in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        window for _, text in rows for window in sliding_windows(_tokenize(text))
    )
    actual = collect_and_check(
        with_repeats_removed(
            create_documents_df(spark, rows, "repeats", "n_words"),
            window_size,
            seed_words,
        ),
        rows,
    )
    for row in actual:
        words = _tokenize(row["text"])
        starts = [
            start
            for start, window in enumerate(sliding_windows(words))
            if counts[window] > 1
        ]
        covered = {start + offset for start in starts for offset in range(window_size)}
        assert [
            index
            for span in row["repeats"]
            for index in range(span["start"], span["end"])
        ] == sorted(covered)
        assert all(span["end"] not in covered for span in row["repeats"])
        assert (row["n_words"], row["n_removed"]) == (len(words), len(covered))
        assert _tokenize(row["kept_text"]) == tuple(
            word for index, word in enumerate(words) if index not in covered
        )
    return actual


def test_removes_shared_passages_near_duplicates_and_periodic_repeats(strained_spark):
    gen = TextGenerator(1)
    passage, base = gen.words(80), gen.words(700)
    texts = [gen.text(60) for _ in range(6)]
    for _ in range(120):
        start = gen.randrange(30)
        length = gen.choice([20, 34, 35, 36, 50])
        texts.append(
            " ".join(
                gen.words(gen.randrange(30))
                + passage[start : start + length]
                + gen.words(5)
            )
        )
    texts += ["\n".join(gen.edited(base, 12)) for _ in range(6)]
    texts += [
        " ".join(gen.words(period) * count)
        for period, count in ((1, 35), (1, 36), (1, 400), (7, 6), (40, 2))
    ]
    texts += [
        f"{gen.text(40_000)} {' '.join(base[:35])} {gen.text(40_000)}",
        " ".join(base[:90]).upper(),
    ]
    _assert_matches_brute_force(
        strained_spark, with_edge_case_rows([*texts, "é\xa0b", "é\xa0b"]), 35, 12
    )


@pytest.mark.parametrize("seed_words", [2, 9])
def test_ignores_short_seed_matches_with_small_vocabulary(spark, seed_words):
    gen = TextGenerator(2)
    rows = with_edge_case_rows(
        [gen.text(gen.randrange(5, 120), vocabulary=3) for _ in range(60)]
    )
    actual = _assert_matches_brute_force(spark, rows, 9, seed_words)
    assert sum(0 < row["n_removed"] < row["n_words"] for row in actual) > 30


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a  b\nx y z c\td"), (2, "x y z"), (3, " e  f ")]
    actual = (
        with_repeats_removed(create_documents_df(spark, rows), 3, 2)
        .select("doc_id", "kept_text")
        .collect()
    )
    assert dict(actual) == {1: "a  b\nc\td", 2: "", 3: " e  f "}


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(create_documents_df(spark, [])).isEmpty()
