"""Find and remove repeated passages with seed-and-extend matching.

Each window of ``min_words`` words selects an *anchor*: the seed (a shorter word n-gram) with the minimum hash.
Identical windows select identical anchors, and adjacent windows usually share one, so few are shuffled. A
*self-repeat*, an anchor that repeats an earlier one in the same text, is extended locally and never shuffled.

Among the remaining anchors, a seed's first occurrence is its *leader*. Later occurrences are joined only to the
leader, so the match count is linear in the number of occurrences, and each match is extended in both directions
by comparing the actual words. A window that differs from the leader's may still match another occurrence, so
these windows are compared with each other by 128-bit fingerprint to ensure no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    sort_array,
    struct,
)

from fleetwake.llm.hashing import Words, pieces, run_starts, hash_windows
from fleetwake.llm.steps import settle
from fleetwake.llm.texts import (
    keyed_texts,
    sanitize_text,
    with_struct_fields,
    join_text_results,
)
from fleetwake.operators.frames import union_all
from fleetwake.sources.scratch import release

# Matches between two texts share excerpts if they are on the same diagonal and in the same block of this many words.
_CHAIN_WORDS = 256
_SPAN_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "fingerprint": pa.binary(),
    }
)


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``window_size`` values. Ties go to the leftmost."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _find_self_repeat_offsets(
    hashes: np.ndarray,
    anchors: dict[str, np.ndarray],
    text_starts: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Return each anchor's word distance to the previous equal seed in its text if all its windows match, else 0."""
    order = np.lexsort((anchors["seed"], text_starts))
    offsets = np.zeros_like(text_starts)
    is_repeat = (np.diff(anchors["seed"][order]) == 0) & (
        np.diff(text_starts[order]) == 0
    )
    offsets[order[1:][is_repeat]] = np.diff(anchors["at"][order])[is_repeat]
    offsets[anchors["first"] - offsets < text_starts] = 0
    active = np.flatnonzero(offsets)
    positions = anchors["first"][active]
    while len(active):
        is_match = hashes[positions] == hashes[positions - offsets[active]]
        offsets[active[~is_match]] = 0
        can_extend = is_match & (positions + 1 < anchors["last"][active] + min_words)
        active = active[can_extend]
        positions = positions[can_extend] + 1
    return offsets


def _select_anchors(
    words: Words, min_words: int, seed_words: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the anchors that are not self-repeats, then the runs of windows repeated within their own text."""
    hashes = words.hashes()
    text_indices = words.owners()
    seeds = hash_windows(hashes, range(seed_words))
    windows = np.flatnonzero(
        np.arange(len(text_indices)) + min_words <= words.bounds[1:][text_indices]
    )
    minimizers = _sliding_argmin(seeds, min_words - seed_words + 1)[windows]
    runs = run_starts(minimizers)
    positions = minimizers[runs]
    first = windows[runs]
    last = windows[runs] + np.diff(runs, append=len(minimizers)) - 1
    anchors = {
        "seed": seeds[positions].view(np.int64),
        "at": positions,
        "first": first,
        "last": last,
    }
    offsets = _find_self_repeat_offsets(
        hashes, anchors, words.bounds[text_indices[positions]], min_words
    )
    yield {name: values[offsets == 0] for name, values in anchors.items()}

    coverage_deltas = np.zeros(len(hashes) + 1, dtype=np.int64)
    for boundaries, delta in (
        (first, 1),
        (first - offsets, 1),
        (last + 1, -1),
        (last + 1 - offsets, -1),
    ):
        np.add.at(coverage_deltas, boundaries[offsets > 0], delta)
    repeated = np.flatnonzero(np.cumsum(coverage_deltas))
    runs = run_starts(repeated + text_indices[repeated] - np.arange(len(repeated)))
    yield {
        "first": repeated[runs],
        "last": repeated[runs] + np.diff(runs, append=len(repeated)) - 1,
    }


def _winnow_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's ``seed``, word position (``at``), and the ``first`` and ``last`` windows that select it.

    Rows with a null seed represent windows that are repeated within their own text.
    """
    for batch in batches:
        for chunk in pieces(batch["text"]):
            words = Words(batch["text"][chunk])
            for anchors in _select_anchors(words, min_words, seed_words):
                text_indices = (
                    np.searchsorted(words.bounds, anchors["first"], side="right") - 1
                )
                columns = (
                    dict.fromkeys(
                        ("seed", "at"), pa.nulls(len(text_indices), pa.int64())
                    )
                    | anchors
                )
                columns |= {
                    name: anchors[name] - words.bounds[text_indices]
                    for name in anchors.keys() - {"seed"}
                }
                yield pa.record_batch(
                    {"key": batch["key"][chunk].take(text_indices), **columns}
                )


def _build_seed_chains(anchors: DataFrame, min_words: int) -> DataFrame:
    """Group the ``seeds`` that a text shares with a ``leader`` into chains by relative word offset (``shift``)."""
    seed_stats = anchors.groupBy("seed").agg(
        count("*").alias("holders"), F.min(struct("key", "at")).alias("lead")
    )
    leaders = settle(seed_stats.filter("holders > 1"))
    matches = anchors.join(leaders, "seed").filter("struct(key, at) != lead")
    diagonal = [
        expr("lead.key AS leader"),
        expr("lead.at - at AS shift"),
        expr(f"at DIV {_CHAIN_WORDS} AS part"),
    ]
    chains = matches.groupBy("key", *diagonal).agg(
        F.min("first").alias("start"),
        (F.max("last") + min_words).alias("end"),
        expr(
            "sort_array(collect_set(struct(at, first, last, holders > 2 AS has_others))) AS seeds"
        ),
    )
    chains = settle(
        chains.selectExpr(
            "*",
            "greatest(start + shift, 0) AS leader_start",
            "end + shift AS leader_end",
        )
    )
    release(leaders)
    return chains


def _slice_excerpt_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            excerpts = []
            for row in batch[chunk].to_pylist():
                words = row["text"].encode().split()
                span_excerpts = (
                    (span, b" ".join(words[span["start"] : span["end"]]))
                    for span in row["ranges"]
                )
                excerpts += [
                    {"key": row["key"], **span, "words": excerpt}
                    for span, excerpt in span_excerpts
                ]
            yield pa.RecordBatch.from_pylist(excerpts)


def _extract_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Extract the ``words`` for both sides of every chain, keyed by ``key``, ``start`` and ``end``."""
    ranges = chains.select("key", "start", "end").union(
        chains.select("leader", "leader_start", "leader_end")
    )
    ranges_by_key = ranges.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    texts_with_ranges = texts.dropDuplicates(["key"]).join(ranges_by_key, "key")
    return texts_with_ranges.mapInArrow(
        _slice_excerpt_batches, "key binary, start bigint, end bigint, words binary"
    )


def _extend_chain(chain: dict, min_words: int) -> Iterator[tuple]:
    """Extend a chain's seeds, yielding confirmed repeat spans and fingerprinted spans for unresolved windows."""
    start, shift = chain["start"], chain["shift"]
    words = chain["words"].split()
    # Left-pad the leader's words so that their indices align with this text's.
    leader_words = [None] * (chain["leader_start"] - shift - start) + chain[
        "leader_words"
    ].split()
    limit = min(len(words), len(leader_words))
    low = 0
    high = 0
    for seed in chain["seeds"]:
        if seed["at"] - start >= high:
            low = high = seed["at"] - start
            while low > 0 and words[low - 1] == leader_words[low - 1]:
                low -= 1
            while high < limit and words[high] == leader_words[high]:
                high += 1
            if high - low >= min_words:
                yield chain["key"], start + low, start + high, None
                yield chain["leader"], start + shift + low, start + shift + high, None
        if seed["has_others"]:
            for window in range(seed["first"] - start, seed["last"] - start + 1):
                if not low <= window <= high - min_words:
                    fingerprint = xxhash.xxh3_128_digest(
                        b" ".join(words[window : window + min_words])
                    )
                    yield chain[
                        "key"
                    ], start + window, start + window + min_words, fingerprint


def _extend_chain_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["words"]):
            if spans := [
                span
                for chain in batch[chunk].to_pylist()
                for span in _extend_chain(chain, min_words)
            ]:
                yield pa.record_batch(
                    [list(column) for column in zip(*spans)], schema=_SPAN_SCHEMA
                )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per key."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest = (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("reached", prev_max_end)
    )
    numbered = longest.withColumn(
        "run", count_if(col("start") > col("reached")).over(window_spec)
    )
    merged = numbered.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    winnow = partial(_winnow_batches, min_words=min_words, seed_words=seed_words)
    anchors = settle(
        texts.mapInArrow(
            winnow, "key binary, seed bigint, at bigint, first bigint, last bigint"
        )
    )
    chains = _build_seed_chains(anchors.dropna(subset="seed"), min_words)
    # Exact duplicates share a key, so the join does not pair them. Detect them by their repeated first anchor.
    n_copies = expr("count_if(first = 0 AND seed IS NOT NULL) AS copies")
    text_stats = anchors.groupBy("key").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), n_copies
    )
    known_spans = union_all(
        [text_stats.filter("copies > 1"), anchors.filter("seed IS NULL")]
    )
    known_spans = settle(
        known_spans.selectExpr("key", "first AS start", f"last + {min_words} AS end")
    )
    release(anchors)

    excerpts = settle(_extract_excerpts(texts, chains))
    leader_join_keys = ["leader", "leader_start", "leader_end"]
    leader_excerpts = excerpts.toDF(*leader_join_keys, "leader_words")
    paired = chains.join(excerpts, ["key", "start", "end"]).join(
        leader_excerpts, leader_join_keys
    )
    extend = partial(_extend_chain_batches, min_words=min_words)
    extended = settle(
        paired.mapInArrow(
            extend, "key binary, start bigint, end bigint, fingerprint binary"
        )
    )
    release(chains, excerpts)

    duplicate_fingerprints = settle(
        extended.dropna().groupBy("fingerprint").count().filter("count > 1")
    )
    spans = [
        known_spans,
        extended.filter("fingerprint IS NULL"),
        extended.join(duplicate_fingerprints, "fingerprint", "left_semi"),
    ]
    repeats = settle(_merge_spans(union_all(spans)))
    release(known_spans, extended, duplicate_fingerprints)
    return repeats


def _remove_spans(
    text: bytes, word_starts: np.ndarray, word_ends: np.ndarray, spans: list[dict]
) -> bytes:
    """Remove the words in ``spans`` from the text, keeping the whitespace before each span as the separator."""
    parts, cursor = [], 0
    for span in spans:
        parts.append(text[cursor : word_starts[span["start"]]])
        cursor = (
            word_starts[span["end"]]
            if span["end"] < len(word_starts)
            else word_ends[-1]
        )
    return b"".join([*parts, text[cursor:]]).strip()


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, word_counts = [], []
    for chunk in pieces(texts):
        words, byte_offset = Words(texts[chunk]), 1
        word_counts += np.diff(words.bounds).tolist()
        for i, (text, text_spans) in enumerate(
            zip(texts[chunk].cast(pa.binary()).to_pylist(), spans[chunk].to_pylist())
        ):
            word_slice = slice(words.bounds[i], words.bounds[i + 1])
            starts = words.starts[word_slice] - byte_offset
            cleaned_texts.append(
                _remove_spans(
                    text, starts, starts + words.lengths[word_slice], text_spans
                )
                if text_spans
                else text
            )
            byte_offset += len(text) + 1
    columns = [pa.array(word_counts, pa.int64()), pa.array(cleaned_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "kept_text"])


def with_repeats_removed(
    docs: DataFrame, min_words: int = 35, seed_words: int = 12
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    the first, those within one text and those in duplicate rows. Repeats created by a removal are not detected.
    ``seed_words`` trades off anchor count against spurious matches and never affects the result. Adds:

    - ``repeats``: the maximal removed spans, as zero-based word offsets from ``start`` to ``end`` (exclusive).
    - ``n_words``, ``n_removed``: the total and removed word counts.
    - ``kept_text``: the remaining text. Texts without repeats, such as short ones, are unchanged; null becomes empty.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    joined, result_col = join_text_results(
        docs, _find_repeated_spans(keyed_texts(docs), min_words, seed_words)
    )
    with_spans = joined.withColumn(
        "repeats", coalesce(col(result_col)["spans"], array())
    ).drop(result_col)
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "n_words bigint, kept_text string"
    )
    n_removed = expr(
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start)"
    )
    return with_struct_fields(
        with_spans, remove_spans_udf(sanitize_text(), "repeats")
    ).withColumn("n_removed", n_removed)
