"""Tests for language identification on synthetic languages."""

from __future__ import annotations

import random

import pytest

from fleetwake.llm.language import fit_dictionaries, with_language
from fleetwake.operators.frames import create_local_df
from tests.llm.corpus import create_documents_df, collect_and_check, with_edge_case_rows

SYLLABLES = {
    "aa": "ka ri to mu na shi zen wa ko".split(),
    "bb": "sch ung ei ver lich tz au ge keit".split(),
    "cc": "ра ни сто вы ко ль же по ция".split(),
}
RNG = random.Random(1)


def _make_text(language: str, num_words: int) -> str:
    return " ".join(
        "".join(RNG.choices(SYLLABLES[language], k=RNG.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (language, _make_text(language, 60))
        for language in SYLLABLES
        for _ in range(80)
    ]
    rows += [rows[100]] * 200 + [(None, "no language"), ("dd", None), ("ee", "123")]
    return fit_dictionaries(
        create_local_df(spark, rows, "lang string, text string"), snippets=50
    )


def test_dictionaries_are_size_bounded_and_require_alphabetic_text(dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(
        40 * 256 < len(content.decode()) <= 50 * 257
        for content in dictionaries.values()
    )


def test_rare_language_uses_all_text_and_one_long_text_fills_snippet_budget(spark):
    rare_text = _make_text("aa", 500)
    rows = [("aa", rare_text)] + [("bb", _make_text("bb", 5000))] * 30
    fitted = fit_dictionaries(
        create_local_df(spark, rows, "lang string, text string"), snippets=50
    )
    assert sorted(fitted["aa"].decode().replace(" ", "")) == sorted(
        rare_text.replace(" ", "")
    )
    assert 48 * 256 < len(fitted["bb"]) <= 50 * 257


def test_detects_language_of_unseen_text_regardless_of_case_and_length(
    spark, dictionaries
):
    expected = {
        _make_text(language, num_words): language
        for language in SYLLABLES
        for num_words in (8, 30, 300)
    }
    expected |= {
        text.upper().replace(" ", "!! "): language
        for text, language in expected.items()
    }
    expected[_make_text("aa", 2000) + " " + _make_text("bb", 100_000)] = "bb"
    rows = with_edge_case_rows([*expected, "12 + 3 = 15"])
    for row in collect_and_check(
        with_language(
            create_documents_df(spark, rows, "language", "margin"), dictionaries
        ),
        rows,
    ):
        assert (
            row["language"] == row["best_language"] == expected.get(row["text"], "und")
        )
        assert (
            0.9 < row["confidence"] <= 1
            if row["text"] in expected
            else row["confidence"] == row["margin"] == 0
        )


def test_low_margin_is_undetermined_and_ties_resolve_to_most_frequent_language(
    spark, dictionaries
):
    (row,) = collect_and_check(
        with_language(
            create_documents_df(spark, [(1, "ελληνικά που κανένα λεξικό δεν ξέρει")]),
            dictionaries,
        )
    )
    assert (row["language"], row["best_language"], row["margin"]) == ("und", "bb", 0)
    assert row["confidence"] == pytest.approx(1 / 3)


def test_language_is_undetermined_without_training_data(spark):
    empty_dictionaries = fit_dictionaries(
        create_local_df(spark, [], "lang string, text string")
    )
    assert (
        with_language(create_documents_df(spark, [(1, "words")]), empty_dictionaries)
        .first()
        .language
        == "und"
    )
    assert with_language(create_documents_df(spark, []), empty_dictionaries).isEmpty()
