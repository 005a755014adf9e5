"""Test word-table BPE encoding against running the tokenizers library on full texts."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fleetwake.llm import bpe
from fleetwake.llm.texts import resolve_tokenizer_path
from fleetwake.operators.frames import create_local_df
from fleetwake.session import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    collect_and_check,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *(
        "It's",
        "we'LL",
        "ΟΔΟΣ",
        "İstanbul",
        "é",
        "́",
        "J̌",
        "ﬁn",
        "東京",
        "\U0001f690",
        "3.14",
        "x" * 300,
    ),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "\x00",
        "\x1c",
        "​",
        "᠎",
        "?!",
        "'",
    ),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x85", "\xa0", " ", " ", "　"),
]
TEXT_GENERATOR = TextGenerator(1)
ROWS = with_edge_case_rows(
    ["".join(TEXT_GENERATOR.choices(TEXT_FRAGMENTS, k=40)) for _ in range(150)]
    + [TEXT_GENERATOR.text(250_000, 3000)]
)


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 40_000),
        ("byte_bpe_50k.json", 2**25),
    ],
)
def test_encode_and_decode_match_tokenizers_library(spark, name, broadcast_bytes):
    session = spark.newSession()
    path = resolve_tokenizer_path(name)
    session.conf.set(BROADCAST_BYTES_CONF, broadcast_bytes)
    tokenizer = Tokenizer.from_file(path)
    encoded = bpe.encode(
        create_documents_df(session, ROWS, "ids", "decoded", "word", "position"), path
    )
    for row in collect_and_check(bpe.decode(encoded, path), ROWS):
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
        assert name.startswith("word") or row["decoded"] == (row["text"] or "")


def test_word_table_has_one_row_per_distinct_word(spark):
    table = bpe.build_word_table(
        create_documents_df(spark, [(1, "a b b"), (2, "a b")]),
        resolve_tokenizer_path("word_bpe_49k.json"),
    )
    assert sorted(table.select("word", "count").collect()) == [(" b", 3), ("a", 2)]


def test_decode_skips_null_and_unknown_ids(spark):
    ids = create_local_df(
        spark, [(None,), ([],), ([None, 0, 10**6, 1],)], "ids array<int>"
    )
    assert sorted(
        text
        for _, text in bpe.decode(
            ids, resolve_tokenizer_path("word_bpe_49k.json")
        ).collect()
    ) == ["", "", '! "']


def test_invalid_utf8_becomes_replacement_character(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    # This text is intentionally invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("cast(X'61FF62' AS string) AS text")
    assert bpe.decode(bpe.encode(invalid_df, path), path).first().decoded == "a�b"


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    assert bpe.decode(bpe.encode(create_documents_df(spark, []), path), path).isEmpty()


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "prefixed.json"))
