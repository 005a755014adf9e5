"""Test spaced-seed decontamination against a brute-force search over all alignments."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import pytest

from fleetwake.llm import decontamination
from fleetwake.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    with_contamination,
)
from fleetwake.operators.frames import create_local_df
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    collect_and_check,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"


def _tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def _find_overlap_positions(text: str | None, item: str | None) -> set[int]:
    if 4 <= len(item_words := _tokenize(item)) < 10:
        words = _tokenize(text)
        starts = [
            start
            for start in range(len(words))
            if words[start : start + len(item_words)] == item_words
        ]
        return {start + offset for start in starts for offset in range(len(item_words))}
    item_positions = defaultdict(list)
    diagonals = defaultdict(list)
    for pos, word in enumerate(_tokenize(item)):
        item_positions[word].append(pos)
    for pos, word in enumerate(_tokenize(text)):
        for item_pos in item_positions.get(word, ()):
            diagonals[item_pos - pos].append(pos)
    spans = [
        span for matches in diagonals.values() for span in zip(matches, matches[9:])
    ]
    return {
        pos
        for first, last in spans
        if last - first < 13
        for pos in range(first, last + 1)
    }


def _assert_matches_brute_force(
    spark, texts: list[str], items: list[tuple], seeds: SpacedSeeds
) -> None:
    rows = with_edge_case_rows(texts)
    flagged_df = with_contamination(
        create_documents_df(spark, rows, "contaminated"),
        create_local_df(spark, items, ITEM_SCHEMA),
        seeds,
    )
    for row in collect_and_check(flagged_df, rows):
        overlaps = [
            (item_id, positions)
            for item_id, item in items
            if (positions := _find_overlap_positions(row["text"], item))
        ]
        assert row["contaminated"] == bool(overlaps)
        assert row["overlap_words"] == sorted(
            set().union(*(positions for _, positions in overlaps))
        )
        assert row["benchmark_item"] == min(
            {item_id for item_id, _ in overlaps} - {None}, default=None
        )


@pytest.mark.parametrize(
    ("session", "crowd"), [("spark", 64), ("strained_spark", 64), ("strained_spark", 0)]
)
def test_finds_all_overlaps_without_false_positives(request, session, crowd):
    spark = request.getfixturevalue(session)
    generator = TextGenerator(1)
    long_item = generator.words(200)
    short_item = generator.words(13)
    items = [
        (5, " ".join(long_item)),
        (3, " ".join(long_item[50:90])),
        (8, " ".join(short_item)),
        (7, " ".join(short_item)),
    ]
    items += [
        (9, generator.text(10)),
        (10, generator.text(9)),
        (11, None),
        (None, generator.text(20)),
        (12, "ça va " * 9),
    ]

    def replace_words(words: list[str], positions) -> str:
        return " ".join(
            "other" if pos in positions else word for pos, word in enumerate(words)
        )

    texts = [
        replace_words(short_item, positions) for positions in combinations(range(13), 3)
    ]
    texts += [
        f"{generator.text(70)} {replace_words(short_item, generator.sample(range(13), 4))}"
        for _ in range(20)
    ]
    for prefix_len in range(0, 99, 7):
        texts.append(
            f"{generator.text(prefix_len)} {replace_words(long_item, generator.sample(range(200), 70))} {generator.text(9)}"
        )
    texts += [text for _, text in items if text] + [
        "!! ".join(long_item[:15]).upper(),
        "«ÇA» va — " * 6,
    ]
    texts += [
        f"{generator.text(100_000)} {' '.join(long_item[-12:])}",
        " ".join(short_item[:7]),
        " ".join(short_item[7:]),
    ]
    _assert_matches_brute_force(spark, texts, items, SpacedSeeds(crowd=crowd))


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    generator = TextGenerator(2)
    boilerplate = "which of these is the best answer to"
    items = [
        (item_id, f"{generator.text(5)} {boilerplate} {generator.text(5)}")
        for item_id in range(100)
    ]
    texts = [
        f"{generator.text(9)} {boilerplate} {generator.text(9)}" for _ in range(100)
    ]
    texts += [
        f"{generator.text(9)} {boilerplate} {generator.text(3)} {' '.join(item.split()[-2:])}"
        for _, item in items[:5]
    ]
    texts += [
        f"{' '.join(item.split()[:2])} {generator.text(3)} {boilerplate}"
        for _, item in items[5:10]
    ] + [items[10][1]]
    candidate_counts = []
    original_verify = decontamination._verified

    def verify_spy(candidates, seeds):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, seeds)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    _assert_matches_brute_force(spark, texts, items, SpacedSeeds())
    assert 0 < sum(candidate_counts) < len(texts)


def test_short_items_require_exact_match_and_warning_counts_skipped_items(spark):
    generator = TextGenerator(3)
    items = [(length, generator.text(length)) for length in range(12)]
    texts = [
        f"{generator.text(20)} {item.upper()}! {generator.text(5)} {item}"
        for _, item in items
    ]
    texts += [item.partition(" ")[2] for _, item in items] + [
        f"{items[11][1]} {items[5][1]}"
    ]
    with pytest.warns(UserWarning, match="too short to test: 3"):
        _assert_matches_brute_force(spark, texts, items, SpacedSeeds())


def test_drops_only_contaminated_rows_in_cjk_text(spark):
    question = "下列哪一个城市是法国的首都并且位于塞纳河畔"
    docs = create_documents_df(
        spark,
        [
            (1, f"练习：{question.replace('法', '德')}？"),
            (2, "今天天气很好"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs, create_local_df(spark, [(1, question)], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_and_check(clean_df)) == [2, 3]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a " * 20)]),
            create_local_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )
    assert drop_contaminated(
        create_documents_df(spark, []),
        create_local_df(spark, [(1, "a " * 20)], ITEM_SCHEMA),
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))
