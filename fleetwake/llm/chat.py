"""Split conversations into training windows that fit a token budget.

A window is a sequence of whole turns, found by binary search over the prefix sums of their token counts. It starts
with the conversation's system turn and a limited amount of preceding history. These repeated turns are context only:
each assistant message contributes to the loss in exactly one window.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from fleetwake.llm.chat_template import (
    ASSISTANT,
    BEGIN,
    END,
    SYSTEM,
    parse,
    render,
    unescape,
)
from fleetwake.llm.hashing import pieces
from fleetwake.llm.steps import settle, materialize_and_count
from fleetwake.llm.texts import text_key, sanitize_text
from fleetwake.operators.skew import HotKeys
from fleetwake.operators.timeline import Timeline
from fleetwake.session import get_shuffle_partitions

_TURN_SORT_COLUMNS = ("lacks_turn", "turn", "role", "key")
_OUTPUT_BATCH_ROWS = 128
_WINDOW_SCHEMA = """first_turn bigint, n_repeated int, text string, loss_spans array<struct<start: int, end: int>>,
    ids array<int>, loss_mask array<boolean>, over_budget boolean"""
_DIGEST_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_windows bigint"""


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total ``tokens`` and on the turns and tokens of history it may repeat.

    A window boundary is also forced every ``section_turns`` turns, so very long conversations can be split across tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 4096


class _Turn:
    """A rendered turn, holding its three template parts as text and as token ids."""

    def __init__(
        self, position: int, role: str, text: str, tokenizer: SentencePieceProcessor
    ):
        self.position = position
        self.role = role
        self.parts = render(role, text)
        self.ids = [
            [tokenizer.eos_id()] if part == END else tokenizer.encode(part)
            for part in self.parts
        ]
        self.tokens = sum(map(len, self.ids))


def _split_into_windows(
    turns: list[_Turn], first_new: int, budget: WindowBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the context turns and new turns of each window, covering ``turns`` from index ``first_new`` onward."""
    token_offsets = [0, *accumulate(turn.tokens for turn in turns)]
    has_system = turns[0].position == 0 and turns[0].role == SYSTEM
    while first_new < len(turns):
        n_system_turns = int(has_system and first_new > 0)
        available_tokens = budget.tokens - 1 - token_offsets[n_system_turns]
        history_tokens = max(
            0, min(budget.history_tokens, available_tokens - turns[first_new].tokens)
        )
        start = max(
            n_system_turns,
            first_new - budget.history_turns,
            bisect_left(token_offsets, token_offsets[first_new] - history_tokens),
        )
        end = max(
            first_new + 1,
            bisect_right(token_offsets, token_offsets[start] + available_tokens) - 1,
        )
        if end < len(turns):
            # Move a trailing prompt to the next window so that it stays with its response.
            end = next(
                (
                    i + 1
                    for i in reversed(range(first_new, end))
                    if turns[i].role == ASSISTANT
                ),
                end,
            )
        yield turns[:n_system_turns] + turns[start:first_new], turns[first_new:end]
        first_new = end


def _build_window(
    context_turns: list[_Turn],
    new_turns: list[_Turn],
    bos_id: int,
    budget: WindowBudget,
    learn_end: bool,
) -> dict:
    text_parts = [BEGIN]
    char_offset = len(BEGIN)
    loss_spans = []
    ids = [bos_id]
    loss_mask = [False]
    for i, turn in enumerate(context_turns + new_turns):
        is_target = i >= len(context_turns) and turn.role == ASSISTANT
        for part, part_ids, has_loss in zip(
            turn.parts, turn.ids, (False, is_target, is_target and learn_end)
        ):
            if has_loss:
                loss_spans.append(
                    {"start": char_offset, "end": char_offset + len(part)}
                )
            text_parts.append(part)
            char_offset += len(part)
            ids += part_ids
            loss_mask += [has_loss] * len(part_ids)
    metadata = {
        "first_turn": new_turns[0].position,
        "n_repeated": len(context_turns),
        "over_budget": len(ids) > budget.tokens,
    }
    return metadata | {
        "text": "".join(text_parts),
        "loss_spans": loss_spans,
        "ids": ids,
        "loss_mask": loss_mask,
    }


def _apply_per_group(
    df: DataFrame,
    group_keys: list[str],
    order_col: str,
    output_ddl: str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
) -> DataFrame:
    """Stream each group's rows through ``func``, sorted by ``order_col``. Each group must be in a single partition."""
    schema = StructType(
        [
            StructField("conv_id", df.schema["conv_id"].dataType),
            *StructType.fromDDL(output_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for chunk in pieces(batch["text"])
            for row in batch[chunk].to_pylist()
        )
        results = (
            result
            for _, group in groupby(records, itemgetter(*group_keys))
            for result in func(group)
        )
        while output_rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.sortWithinPartitions(*group_keys, order_col).mapInArrow(
        process_partition, schema
    )


def _number_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Assign turn positions for conversations that fit in one section."""
    partitioned_df = turns_df.repartition(
        get_shuffle_partitions(turns_df.sparkSession), "conv_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    )
    numbered_df = partitioned_df.withColumn("end", row_number)
    return numbered_df.selectExpr(
        "conv_id", "0 AS section", "end - 1 AS start", "end", "role", "text"
    )


def _split_long_conversations(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Number the turns of long conversations and assign each to its section and any that may need it as context.

    Duplicate rows may be collapsed into one row covering positions ``start`` to ``end`` (exclusive).
    """
    sort_keys_df = turns_df.select("conversation", *_TURN_SORT_COLUMNS, "length")
    timeline = Timeline.of(
        sort_keys_df, HotKeys.find(sort_keys_df, "conversation")
    ).with_running("end", F.sum, col("copies"))
    texts_df = settle(turns_df.select("key", "text").dropDuplicates(["key"]))
    numbered_df = (
        timeline.rows().join(texts_df, "key").withColumn("start", expr("end - copies"))
    )
    context_end = f"if(start = 0 AND role = '{SYSTEM}', length, least(length, end + {budget.history_turns}))"
    section_size = budget.section_turns
    section_sql = f"explode(sequence(start DIV {section_size}, ({context_end} - 1) DIV {section_size})) AS section"
    exploded_df = numbered_df.selectExpr(
        "conversation.conv_id", section_sql, "start", "end", "role", "text"
    )
    return exploded_df.repartition(
        get_shuffle_partitions(turns_df.sparkSession), "conv_id", "section"
    )


def build_chat_windows(
    turns_df: DataFrame,
    model_path: str,
    budget: WindowBudget = WindowBudget(),
    learn_end: bool = False,
) -> DataFrame:
    """Format ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) with the SentencePiece model at ``model_path``.

    Returns one row per training window:

    - ``conv_id`` and ``first_turn``: the conversation and the zero-based position of the window's first new turn.
    - ``n_repeated``: the number of context-only turns before the first new turn.
    - ``text`` and ``loss_spans``: the formatted turns and the code point ranges of the new assistant messages.
    - ``ids`` and ``loss_mask``: the token-level equivalents. With ``learn_end``, the loss includes response end markers.
    - ``over_budget``: turns are never truncated or dropped, so one that does not fit alongside the system turn
      gets its own window with this flag set.

    A null role or text is treated as empty, and null ids form one conversation. Turns are ordered by ``turn`` (nulls
    last), role and text hash; duplicates are preserved. Other columns are ignored, and empty input gives empty output.
    """
    model_bc = turns_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    tokenizer_cache: list[SentencePieceProcessor] = []

    def build_section_windows(rows: Iterator[dict]) -> Iterator[dict]:
        if not tokenizer_cache:
            tokenizer_cache.append(SentencePieceProcessor(model_proto=model_bc.value))
        turns = []
        for row in rows:
            section_start = row["section"] * budget.section_turns
            end = min(row["end"], section_start + budget.section_turns)
            positions = range(
                max(row["start"], section_start - budget.history_turns), end
            )
            system_positions = (
                [0]
                if row["start"] == 0 and row["role"] == SYSTEM and 0 not in positions
                else []
            )
            turns += [
                _Turn(position, row["role"], row["text"], tokenizer_cache[0])
                for position in [*system_positions, *positions]
            ]
        for context_turns, new_turns in _split_into_windows(
            turns, sum(turn.position < section_start for turn in turns), budget
        ):
            yield {"conv_id": row["conv_id"]} | _build_window(
                context_turns, new_turns, tokenizer_cache[0].bos_id(), budget, learn_end
            )

    def format_sections(df: DataFrame) -> DataFrame:
        return _apply_per_group(
            df, ["conv_id", "section"], "start", _WINDOW_SCHEMA, build_section_windows
        )

    turns_df = turns_df.select(
        *(
            "conv_id",
            struct("conv_id").alias("conversation"),
            "turn",
            isnull("turn").alias("lacks_turn"),
        ),
        *(
            sanitize_text("role").alias("role"),
            text_key().alias("key"),
            sanitize_text().alias("text"),
        ),
    )
    lengths_df = turns_df.groupBy("conversation").agg(count("*").alias("length"))
    long_convs_df, n_long_convs = materialize_and_count(
        lengths_df.where(col("length") > budget.section_turns)
    )
    if not n_long_convs:
        return format_sections(_number_short_conversations(turns_df))
    short_convs_df = _number_short_conversations(
        turns_df.join(long_convs_df, "conversation", "left_anti")
    )
    return format_sections(short_convs_df).union(
        format_sections(
            _split_long_conversations(
                turns_df.join(long_convs_df, "conversation"), budget
            )
        )
    )


def _digest_conversation(windows: Iterator[dict]) -> Iterator[dict]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        new_turns = parse(window["text"])[window["n_repeated"] :]
        target_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(target_text.encode())
        for metric, increment in zip(
            totals, (len(new_turns), len(target_text), len(window["text"]), 1)
        ):
            totals[metric] += increment
    yield totals | {
        "conv_id": window["conv_id"],
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def summarize_chat_windows(windows: DataFrame) -> DataFrame:
    """Parse and summarize :func:`build_chat_windows` output per conversation, to validate an export against its source.

    ``turns_sha256`` hashes the role and text of the ``n_turns`` new turns, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` unescaped code points in the loss spans. ``formatted_chars`` and ``n_windows`` give the
    output size. Hashing is sequential, so a single task streams each conversation, one window at a time.
    """
    partitioned_df = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    ).repartition("conv_id")
    return _apply_per_group(
        partitioned_df, ["conv_id"], "first_turn", _DIGEST_SCHEMA, _digest_conversation
    )
