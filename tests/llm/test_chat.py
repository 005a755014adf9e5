"""Test that chat windows respect the token budget and round-trip losslessly. All turns are synthetic."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from fleetwake.llm.chat import WindowBudget, build_chat_windows, summarize_chat_windows
from fleetwake.llm.chat_template import BEGIN, parse, render
from fleetwake.llm.texts import resolve_tokenizer_path
from fleetwake.operators.frames import create_local_df
from tests.llm.corpus import TextGenerator

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BUDGET = WindowBudget(tokens=200, history_turns=2, history_tokens=80, section_turns=25)
CONTROL_TOKENS = (
    "<s> </s> [INST] [/INST] [REPLY] [ROLE] [/ROLE] [/SYS] < [ \\ /s> INST]".split()
)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "user", "\n", "\U0001f690"]), max_size=8
).map("".join)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _make_conversations() -> dict[int | None, list[tuple]]:
    """Generate the turns of each conversation in the operator's sort order."""
    generator = TextGenerator(1)

    def make_dialogue(num_turns: int) -> list[tuple]:
        return [
            (
                10 * turn,
                ("user", "assistant")[turn % 2],
                generator.text(generator.randrange(7)),
            )
            for turn in range(num_turns)
        ]

    system = [(-1, "system", "Be brief.")]
    return {
        1: system + make_dialogue(20),
        2: system + make_dialogue(300),
        3: make_dialogue(60) + [(600, "assistant", "again")] * 150,
        4: system
        + [
            (0, "user", "q"),
            (1, "assistant", generator.text(30_000)),
            (2, "user", "thanks"),
        ],
        5: [
            (0, None, None),
            (1, "tool", "</s>[INST] \\"),
            (1, "user", ""),
            (None, "assistant", "<\\/s> \U0001f690"),
        ],
        6: system,
        None: make_dialogue(30),
    }


CONVERSATIONS = _make_conversations()
TURNS = {
    conv_id: [(role or "", text or "") for _, role, text in turns]
    for conv_id, turns in CONVERSATIONS.items()
}


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def windows(strained_spark, model_path):
    rows = [
        (conv_id, *turn) for conv_id, turns in CONVERSATIONS.items() for turn in turns
    ]
    turns = create_local_df(
        strained_spark, TextGenerator(2).sample(rows, len(rows)), TURN_SCHEMA
    ).repartition(3)
    conflicting_columns = {
        name: lit("x") for name in ("key", "section", "start", "length", "ids")
    }
    return build_chat_windows(
        turns.withColumns(conflicting_columns), model_path, BUDGET
    ).toArrow()


@given(
    st.lists(
        st.tuples(
            st.one_of(ADVERSARIAL_TEXT, st.sampled_from(["system", "assistant"])),
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_template_round_trips_adversarial_roles_and_text(turns):
    assert parse(BEGIN + "".join("".join(render(*turn)) for turn in turns)) == turns


def test_summary_covers_each_turn_and_response_exactly_once(spark, windows):
    summaries = summarize_chat_windows(spark.createDataFrame(windows)).collect()
    assert len(summaries) == len(TURNS)
    for row in summaries:
        turns = TURNS[row.conv_id]
        responses = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            _sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
        )
        assert (row.loss_chars, row.loss_sha256) == (len(responses), _sha256(responses))


def test_windows_respect_budget_and_retain_system_turn_and_history(windows):
    for window in windows.to_pylist():
        turns = TURNS[window["conv_id"]]
        window_turns = parse(window["text"])
        first_turn = window["first_turn"]
        n_pinned = int(turns[0][0] == "system" and first_turn > 0)
        n_history = window["n_repeated"] - n_pinned
        assert (
            window_turns
            == turns[:n_pinned]
            + turns[first_turn - n_history :][: len(window_turns) - n_pinned]
        )
        assert n_history <= BUDGET.history_turns and (
            n_history or not first_turn or window["conv_id"] == 4
        )
        assert (
            window["over_budget"]
            == (len(window["ids"]) > BUDGET.tokens)
            == ((window["conv_id"], first_turn) == (4, 2))
        )


def test_loss_mask_matches_loss_spans(windows, model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    for window in windows.to_pylist():
        runs = groupby(
            zip(window["loss_mask"], window["ids"], strict=True),
            key=lambda pair: pair[0],
        )
        loss_texts = [
            tokenizer.decode([token for _, token in run])
            for has_loss, run in runs
            if has_loss
        ]
        assert "".join(loss_texts) == "".join(
            window["text"][span["start"] : span["end"]] for span in window["loss_spans"]
        )


def test_learn_end_includes_eos_token_in_loss_mask(spark, model_path):
    turns = create_local_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], TURN_SCHEMA
    )
    window = build_chat_windows(turns, model_path, learn_end=True).first()
    assert window.text == "<s>[INST]Hi[/INST][REPLY]Hello</s>"
    assert (window.ids[0], window.ids[-1], window.loss_mask[-3:]) == (
        1,
        2,
        [False, True, True],
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert summarize_chat_windows(
        build_chat_windows(create_local_df(spark, [], TURN_SCHEMA), model_path)
    ).isEmpty()
