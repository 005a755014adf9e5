"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from fleetwake.llm.components import connected_components
from fleetwake.llm.jaccard import drop_near_duplicates, with_similarity_class
from fleetwake.llm.shingles import ShingleSpace
from fleetwake.operators.frames import create_local_df
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    collect_and_check,
    with_edge_case_rows,
)


def _shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def _find_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations([index for index, shingles in enumerate(sets) if shingles], 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def _connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    components = [{index} for index in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def _make_texts() -> list[str]:
    gen = TextGenerator(1)
    texts = [gen.text(gen.randrange(1, 90)) for _ in range(30)]
    for length, cluster_size, max_edits in (
        (150, 130, 7),
        (60, 15, 3),
        (400, 12, 20),
        (12, 8, 2),
        (20_000, 2, 300),
    ):
        base = gen.words(length)
        texts += [
            " ".join(gen.edited(base, gen.randrange(max_edits)))
            for _ in range(cluster_size)
        ]
    chain, boilerplate = gen.words(400), gen.text(60)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{boilerplate} {gen.text(gen.randrange(25))}" for _ in range(60)]
    texts += [gen.text(gen.randrange(1, 40), vocabulary=2) for _ in range(60)]
    boundary = gen.words(23)
    return [
        *texts,
        " ".join(boundary),
        " ".join(boundary[:20]),
        " ".join(boundary[4:]),
        "A b",
        "a\nB",
        "É b",
        "é b",
    ]


@pytest.mark.parametrize(
    ("session", "width", "similarity", "sizes"),
    [
        ("spark", 4, "0.85", {}),
        ("strained_spark", 3, "0.6", {"tile_shingles": 45_000, "cell_bits": 4}),
    ],
)
def test_components_and_link_counts_match_brute_force(
    request, session, width, similarity, sizes
):
    rows = with_edge_case_rows(_make_texts())
    docs_df = create_documents_df(
        request.getfixturevalue(session), rows, "n_links", "component_id"
    )
    actual = collect_and_check(
        with_similarity_class(docs_df, width, float(similarity), **sizes), rows
    )
    shingle_sets = [_shingles(row["text"], width) for row in actual]
    edges = _find_similar_pairs(shingle_sets, Fraction(similarity))
    assert [row["n_shingles"] for row in actual] == list(map(len, shingle_sets))
    assert [row["n_links"] for row in actual] == np.bincount(
        np.ravel(edges), minlength=len(actual)
    ).tolist()
    for row, members in zip(actual, _connected_components(len(actual), edges)):
        assert row["component_id"] == min(
            {actual[member]["doc_id"] for member in members} - {None}
        )


def test_deduplication_keeps_one_document_per_component(spark):
    rows = with_edge_case_rows(_make_texts())
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    components = _connected_components(
        len(rows),
        _find_similar_pairs([_shingles(text, 5) for _, text in rows], Fraction("0.8")),
    )
    min_ids = [
        min({rows[member][0] for member in members} - {None})
        for members in set(map(frozenset, components))
    ]
    assert sorted(
        row["doc_id"] for row in collect_and_check(deduplicated_df)
    ) == sorted(min_ids)


def test_recursive_partitioning_emits_each_pair_once():
    texts = _make_texts()
    space = ShingleSpace(2, Fraction("0.8"))
    all_indices = np.arange(len(texts))
    edges = np.concatenate(
        list(space.links(list(space.sets(pa.array(texts))), all_indices, all_indices)),
        axis=1,
    )
    pairs = sorted((a, b) for a, b in edges.T.tolist() if a < b)
    assert pairs == _find_similar_pairs(
        [_shingles(text, 2) for text in texts], space.similarity
    )


def test_connected_components_of_graph_too_large_for_one_task(spark):
    nodes = random.Random(1).sample(range(10_000), 150)
    path = nodes[:60]
    star = nodes[60:148]
    pair = nodes[148:]
    edges = [*pairwise(path), *((star[0], leaf) for leaf in star), pair, pair]
    labels_df = connected_components(
        create_local_df(spark, edges, "source bigint, target bigint"), edges_per_task=40
    )
    assert sorted(labels_df.collect()) == sorted(
        (node, min(component)) for component in (path, star, pair) for node in component
    )


def test_empty_input_returns_no_rows(spark):
    assert with_similarity_class(create_documents_df(spark, [])).isEmpty()
