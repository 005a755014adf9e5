"""Detect benchmark passages in training documents, including passages with word substitutions.

A *spaced seed* hashes the words at the 1 positions of a mask and ignores those at the 0 positions. The masks
are chosen so that, wherever the substitutions fall in a window, at least one seed in it avoids them all.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding words.

A seed shared by many items, such as one from a task prompt, is a *hot seed*: joining on it would pair every document
that contains it with every such item. Around hot seeds, both sides are instead hashed with *full* masks, which cover
all the words an overlap requires. These hits need no verification, so items can be aggregated before the join.

An item with fewer words than an overlap requires is hashed whole and matches only where a document contains all of it.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from fleetwake.llm.hashing import Words, pieces, run_starts, hash_windows
from fleetwake.llm.steps import settle, materialize_and_count
from fleetwake.llm.texts import keyed_texts, text_key, sanitize_text, join_text_results
from fleetwake.operators.frames import union_all, with_column_no_inline
from fleetwake.session import broadcast_bytes, get_shuffle_partitions
from fleetwake.sources.scratch import release

# Seeds that start in the same chunk of this many words share one copy of the surrounding words.
_CHUNK_WORDS = 64
_FILTER_BITS_PER_SEED = 2048
_CHUNK_SCHEMA = "key binary, start bigint, words array<bigint>, seeds array<struct<seed: bigint, at: bigint>>"
_SHORT_ITEM_SCHEMA = "key binary, length bigint, seed bigint"
_PHRASE_SCHEMA = f"{_SHORT_ITEM_SCHEMA}, start bigint"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    An overlap is ``window`` aligned words of which at most ``substitutions`` differ. Masks that could miss one are
    rejected. A seed with more than ``crowd`` occurrences in the benchmark is hot, which changes the matching strategy
    but never the result. An item too short for an overlap must match in full and have at least ``shortest_item``
    words, because shorter phrases occur in many texts by chance.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1110111",
        "10110111",
        "11101101",
        "1101000111",
        "1110001011",
    )
    crowd: int = 64
    shortest_item: int = 4

    def __post_init__(self) -> None:
        if not all(mask.startswith("1") for mask in self.masks):
            raise ValueError("a mask begins with 1")
        placements = [
            {start + i for i in offsets}
            for offsets in self.offsets()
            for start in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in placements):
                raise ValueError(
                    f"the masks miss a window in which the words {replaced} are replaced"
                )

    def offsets(self) -> list[list[int]]:
        """Return the offsets of the 1s in each mask."""
        return [
            [offset for offset, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]

    def full_offsets(self) -> list[list[int]]:
        """Return every arrangement of an overlap's minimum number of matching words, as offsets from the first."""
        return [
            [0, *rest]
            for rest in combinations(
                range(1, self.window), self.window - self.substitutions - 1
            )
        ]

    def seeds(
        self, words: Words, hashes: np.ndarray, bloom_filter: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the seeds that fit within one text and pass ``bloom_filter``, and their ascending positions."""
        seed_arrays, position_arrays = [], []
        for mask_index, offsets in enumerate(self.offsets()):
            seeds = hash_windows(hashes, offsets).view(np.int64) + mask_index
            positions = (
                np.arange(len(seeds))
                if bloom_filter is None
                else _probe_bloom_filter(seeds, bloom_filter)
            )
            positions = positions[
                positions + offsets[-1]
                < words.bounds[np.searchsorted(words.bounds, positions, side="right")]
            ]
            seed_arrays.append(seeds[positions])
            position_arrays.append(positions)
        order = np.argsort(np.concatenate(position_arrays), kind="stable")
        return (
            np.concatenate(seed_arrays)[order],
            np.concatenate(position_arrays)[order],
        )

    def stretches(
        self, batches: Iterator[pa.RecordBatch], bloom_filter: np.ndarray | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``seeds`` of keyed texts in chunks, with the surrounding hashed ``words`` from offset ``start``."""
        for batch in batches:
            for batch_slice in pieces(batch["text"]):
                words = Words.normalized(batch["text"][batch_slice])
                hashes = words.hashes()
                seeds, positions = self.seeds(words, hashes, bloom_filter)
                text_indices = (
                    np.searchsorted(words.bounds, positions, side="right") - 1
                )
                text_starts = words.bounds[text_indices]
                bounds = np.append(
                    run_starts(positions - (positions - text_starts) % _CHUNK_WORDS),
                    len(positions),
                )
                first, last = bounds[:-1], bounds[1:] - 1
                starts = np.maximum(positions[first] - self.window, text_starts[first])
                ends = np.minimum(
                    positions[last] + self.window, words.bounds[text_indices[last] + 1]
                )
                chunk_words = [
                    hashes[start:end].view(np.int64) for start, end in zip(starts, ends)
                ]
                chunk_seeds = pa.StructArray.from_arrays(
                    [seeds, positions - np.repeat(starts, np.diff(bounds))],
                    ["seed", "at"],
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"][batch_slice].take(text_indices[first]),
                        "start": starts - text_starts[first],
                        "words": pa.array(chunk_words, pa.list_(pa.int64())),
                        "seeds": pa.ListArray.from_arrays(bounds, chunk_seeds),
                    }
                )


def _probe_bloom_filter(seeds: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that have both bits set in their Bloom filter block."""
    block = blocks[seeds >> 12 & len(blocks) - 1]
    idx = np.flatnonzero(block)
    return idx[
        block[idx] >> (seeds[idx] & 63) & block[idx] >> (seeds[idx] >> 6 & 63) & 1 == 1
    ]


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds. Capping it at the broadcast threshold only adds false positives."""
    max_blocks = min(
        count * _FILTER_BITS_PER_SEED // 64, broadcast_bytes(seeds.sparkSession) // 8
    )
    blocks = np.zeros(2 ** max(0, max_blocks.bit_length() - 1), dtype=np.int64)
    bits = expr(
        "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)))"
    )
    nonzero_blocks = (
        seeds.groupBy(shiftright("seed", 12).bitwiseAND(len(blocks) - 1))
        .agg(bits)
        .toArrow()
    )
    blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return blocks


def _key_by_content(chunks: DataFrame) -> DataFrame:
    """Add a content hash, ``stretch``, so that a chunk shared by many texts is compared only once."""
    return chunks.withColumn(
        "stretch", struct(xxhash64("words", "seeds"), F.hash("words"))
    )


def _verified(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep rows whose ``words`` overlap ``item_words`` at offset ``shift``, adding the word indices as ``covered``."""
    equal_indices = expr(
        "filter(sequence(0, size(words) - 1), i -> words[i] = get(item_words, int(i + shift)))"
    )
    overlap_end = f"get(equal, n + {seeds.window - seeds.substitutions - 1})"
    overlaps = f"transform(equal, (i, n) -> if({overlap_end} - i < {seeds.window}, sequence(i, {overlap_end}), array()))"
    compared = with_column_no_inline(aligned, "equal", equal_indices)
    covered = expr(f"array_distinct(flatten({overlaps}))")
    return with_column_no_inline(compared, "covered", covered).filter(
        "size(covered) > 0"
    )


def _match_on_seeds(
    doc_chunks: DataFrame,
    item_chunks: DataFrame,
    item_seeds: DataFrame,
    seeds: SpacedSeeds,
) -> DataFrame:
    """Join ``doc_chunks`` with ``item_seeds`` and return the verified ``covered`` words with their chunk and item."""
    hits = doc_chunks.select("stretch", inline("seeds")).join(item_seeds, "seed")
    alignments = hits.selectExpr(
        "stretch", "item_stretch", "item_at - at AS shift"
    ).distinct()
    item_words = item_chunks.selectExpr(
        "stretch AS item_stretch", "item_id", "words AS item_words"
    )
    aligned = alignments.join(doc_chunks.drop("seeds"), "stretch").join(
        item_words, "item_stretch"
    )
    return _verified(aligned, seeds).select("stretch", "item_id", "covered")


def _extract_hot_seed_windows(
    chunks: DataFrame, crowded: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each word ``window``, starting at index ``first``, that can contain a hot seed from ``crowded``."""
    max_offset = seeds.window - 1 - min(offsets[-1] for offsets in seeds.offsets())
    occurrences = chunks.select("stretch", inline("seeds")).join(
        crowded, "seed", "left_semi"
    )
    starts = occurrences.selectExpr(
        "stretch",
        f"explode(sequence(int(greatest(at - {max_offset}, 0)), int(at))) AS first",
    )
    joined = starts.distinct().join(chunks.drop("seeds"), "stretch")
    return joined.withColumn(
        "window", F.slice("words", col("first") + 1, seeds.window)
    ).drop("words")


def _explode_full_masks(windows: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode each ``window`` into one row per full mask that fits, with the mask's ``last`` offset and ``seed``."""
    masks = from_json(lit(json.dumps(seeds.full_offsets())), "array<array<int>>")
    # The explode multiplies the row count, so partitions must not be coalesced based on their input size.
    repartitioned = windows.repartition(
        get_shuffle_partitions(windows.sparkSession), xxhash64("window")
    )
    exploded = repartitioned.withColumn("mask", explode(masks)).withColumn(
        "last", array_max("mask")
    )
    masked = exploded.filter("last < size(window)").withColumn(
        "read", expr("transform(mask, i -> window[i])")
    )
    return masked.select(
        *windows.columns,
        "last",
        struct(xxhash64("mask", "read"), F.hash("read")).alias("seed"),
    )


def _match_on_hot_seeds(
    doc_chunks: DataFrame,
    item_chunks: DataFrame,
    crowded: DataFrame,
    seeds: SpacedSeeds,
) -> DataFrame:
    """Find the overlaps that :func:`_match_on_seeds` would find around hot seeds, using only many-to-one joins."""
    min_item_id = F.min("item_id").alias("item_id")
    item_windows = (
        _extract_hot_seed_windows(item_chunks, crowded, seeds)
        .groupBy("window")
        .agg(min_item_id)
    )
    item_seeds = (
        _explode_full_masks(item_windows, seeds).groupBy("seed").agg(min_item_id)
    )
    doc_windows = _extract_hot_seed_windows(doc_chunks, crowded, seeds)
    hits = _explode_full_masks(doc_windows.select("window").distinct(), seeds).join(
        item_seeds, "seed"
    )
    matched_windows = settle(
        hits.groupBy("window").agg(min_item_id, F.max("last").alias("last"))
    )
    covered = expr("sequence(first, first + last) AS covered")
    matches = settle(
        doc_windows.join(matched_windows, "window").select(
            "stretch", "item_id", covered
        )
    )
    release(matched_windows)
    return matches


def _hash_short_items(
    batches: Iterator[pa.RecordBatch], length_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``length`` and whole-text ``seed`` of each keyed text with fewer than ``length_threshold`` words."""
    for batch in batches:
        for batch_slice in pieces(batch["text"]):
            words = Words.normalized(batch["text"][batch_slice])
            hashes = words.hashes()
            lengths = np.diff(words.bounds)
            seeds = np.zeros(len(lengths), np.int64)
            for length in range(1, length_threshold):
                text_indices = np.flatnonzero(lengths == length)
                seeds[text_indices] = hash_windows(hashes, range(length)).view(
                    np.int64
                )[words.bounds[text_indices]]
            hashed = pa.record_batch(
                {"key": batch["key"][batch_slice], "length": lengths, "seed": seeds}
            )
            yield hashed.filter(lengths < length_threshold)


def _extract_candidate_phrases(
    batches: Iterator[pa.RecordBatch], lengths: list[int], bloom_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the word n-grams of keyed texts that have one of the given ``lengths`` and pass ``bloom_filter``."""
    for batch in batches:
        for batch_slice in pieces(batch["text"]):
            words = Words.normalized(batch["text"][batch_slice])
            hashes = words.hashes()
            text_indices = words.owners()
            for length in lengths:
                seeds = hash_windows(hashes, range(length)).view(np.int64)
                positions = _probe_bloom_filter(seeds, bloom_filter)
                positions = positions[
                    text_indices[positions] == text_indices[positions + length - 1]
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"][batch_slice].take(text_indices[positions]),
                        "length": np.full(len(positions), length),
                        "seed": seeds[positions],
                        "start": positions - words.bounds[text_indices[positions]],
                    }
                )


def _match_short_items(
    docs: DataFrame, short_items: DataFrame, min_words: int
) -> list[DataFrame]:
    """Find exact matches of ``short_items``, as ``words`` offsets from ``start``. Return ``[]`` if none is eligible."""
    counts = dict(short_items.groupBy("length").agg(F.sum("copies")).collect())
    if num_skipped := sum(
        count for length, count in counts.items() if 0 < length < min_words
    ):
        warnings.warn(
            f"benchmark items of fewer than {min_words} words, too short to test: {num_skipped}",
            stacklevel=4,
        )
    lengths = [length for length in counts if length >= max(min_words, 1)]
    if not lengths:
        return []
    item_seeds = (
        short_items.filter(col("length").isin(lengths))
        .groupBy("length", "seed")
        .agg(F.min("item_id").alias("item_id"))
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, sum(map(counts.get, lengths)))
    )
    phrases = keyed_texts(docs).mapInArrow(
        lambda batches: _extract_candidate_phrases(
            batches, lengths, bloom_filter.value
        ),
        _PHRASE_SCHEMA,
    )
    matches = phrases.distinct().join(item_seeds, ["length", "seed"])
    return [
        matches.selectExpr(
            "key", "start", "item_id", "sequence(0, int(length) - 1) AS words"
        )
    ]


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each contaminated text's ``key``, smallest matching ``item_id`` and overlapping ``words`` indices."""
    item_texts = benchmark.groupBy(
        text_key().alias("key"), sanitize_text().alias("text")
    )
    item_texts = item_texts.agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("copies")
    )
    min_overlap = seeds.window - seeds.substitutions
    short_items = item_texts.select("key", "text").mapInArrow(
        lambda batches: _hash_short_items(batches, min_overlap), _SHORT_ITEM_SCHEMA
    )
    short_items = settle(short_items.join(item_texts.drop("text"), "key"))
    raw_chunks = item_texts.select("key", "text").mapInArrow(
        lambda batches: seeds.stretches(batches, None), _CHUNK_SCHEMA
    )
    item_chunks = (
        _key_by_content(raw_chunks)
        .join(item_texts.drop("text"), "key")
        .groupBy("stretch")
    )
    item_chunks = settle(
        item_chunks.agg(
            *map(
                expr,
                ["min(item_id) item_id", "first(words) words", "first(seeds) seeds"],
            )
        )
    )
    item_seeds, num_seeds = materialize_and_count(
        item_chunks.select("stretch", inline("seeds")).toDF(
            "item_stretch", "seed", "item_at"
        )
    )
    hot_seeds, num_hot_seeds = materialize_and_count(
        item_seeds.groupBy("seed").count().filter(col("count") > seeds.crowd)
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, num_seeds)
    )

    candidates = keyed_texts(docs).mapInArrow(
        lambda batches: seeds.stretches(batches, bloom_filter.value), _CHUNK_SCHEMA
    )
    candidates = settle(_key_by_content(candidates))
    doc_chunks = settle(
        candidates.select("stretch", "words", "seeds").dropDuplicates(["stretch"])
    )
    if num_hot_seeds:
        regular_seeds = item_seeds.join(hot_seeds, "seed", "left_anti")
        matches = [
            _match_on_seeds(doc_chunks, item_chunks, regular_seeds, seeds),
            _match_on_hot_seeds(doc_chunks, item_chunks, hot_seeds, seeds),
        ]
    else:
        matches = [_match_on_seeds(doc_chunks, item_chunks, item_seeds, seeds)]

    def aggregate_matches(df: DataFrame, group_col: str, word_expr: str) -> DataFrame:
        return df.groupBy(group_col).agg(
            F.min("item_id").alias("item_id"),
            expr(f"collect_set({word_expr}) AS words"),
        )

    covered = union_all(matches).selectExpr(
        "stretch", "item_id", "explode(covered) AS word"
    )
    chunk_matches = settle(aggregate_matches(covered, "stretch", "word"))
    doc_matches = (
        candidates.select("key", "start", "stretch")
        .join(chunk_matches, "stretch")
        .drop("stretch")
    )
    doc_matches = union_all(
        [doc_matches, *_match_short_items(docs, short_items, seeds.shortest_item)]
    )
    overlaps = settle(
        aggregate_matches(
            doc_matches.withColumn("word", explode("words")), "key", "int(start + word)"
        )
    )
    release(
        short_items,
        item_chunks,
        item_seeds,
        hot_seeds,
        candidates,
        doc_chunks,
        *matches,
        chunk_matches,
    )
    return overlaps


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap an item of ``benchmark``, which has ``item_id`` and ``text`` columns.

    By default, an overlap is 13 aligned words of which at least 10 match, ignoring case and punctuation.
    Positions past the end of a text count as mismatches. Items of 4 to 9 words must match in full.
    Shorter items are skipped with a warning that reports their count; texts and items without words never
    match. There are no false negatives, and duplicate rows get the same result. Adds:

    - ``contaminated``: whether the text has an overlap.
    - ``benchmark_item``: the smallest non-null id among the overlapping items, or null if there is none.
    - ``overlap_words``: the sorted, zero-based indices of the words that are part of an overlap.
    """
    joined, result_col = join_text_results(docs, _find_overlaps(docs, benchmark, seeds))
    columns = {
        "contaminated": col(result_col).isNotNull(),
        "benchmark_item": col(result_col)["item_id"],
        "overlap_words": coalesce(sort_array(col(result_col)["words"]), array()),
    }
    return joined.withColumns(columns).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`with_contamination` would flag, leaving the rest unchanged."""
    joined, result_col = join_text_results(
        docs, _find_overlaps(docs, benchmark, seeds).select("key", "item_id")
    )
    return joined.filter(col(result_col).isNull()).drop(result_col)
