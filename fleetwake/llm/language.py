"""Compression-based language identification.

Sample text from each language serves as a raw-content dictionary for Zstandard. A text shares the most
character sequences with the dictionary of its own language, so it compresses best with that dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    xxhash64,
)

from fleetwake.llm.hashing import pieces
from fleetwake.llm.texts import sanitize_text, with_struct_fields
from fleetwake.operators.frames import create_local_df

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 3
# Compress texts in chunks; otherwise a text's own history would soon outweigh any dictionary.
_CHUNK_BYTES = 4096
_ONLY_LETTERS = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase texts and collapse ASCII digits and punctuation, which carry little language signal, to one space."""
    for batch_slice in pieces(texts):
        for text in pc.utf8_lower(texts[batch_slice]).cast(pa.binary()).to_pylist():
            yield b" ".join(text.translate(_ONLY_LETTERS).split())


def _sample_snippets(
    labelled: DataFrame,
    fractions: Mapping[str, float],
    snippet_chars: int,
    char_budget: int,
) -> pa.Table:
    """Sample each language's distinct snippets in hash order, up to ``char_budget`` including one space per snippet.

    Only the lowest hashes, up to the language's entry in ``fractions``, are shuffled. The ``drawn`` column holds
    their total character count before the budget is applied.
    """
    fractions_df = broadcast(
        create_local_df(
            labelled.sparkSession, list(fractions.items()), "lang string, share double"
        )
    )
    snippet = explode(regexp_extract_all("text", lit(f"(?s).{{1,{snippet_chars}}}"), 0))
    all_snippets = labelled.join(fractions_df, "lang").select(
        "lang", "share", snippet.alias("snippet")
    )
    is_sampled = (xxhash64("snippet") / 2.0**64 + 0.5 <= col("share")) & col(
        "snippet"
    ).rlike(r"\p{L}")
    char_count = F.sum(length("snippet") + 1)
    by_language = Window.partitionBy("lang")
    sizes = {
        "filled": char_count.over(by_language.orderBy(xxhash64("snippet"), "snippet")),
        "drawn": char_count.over(by_language),
    }
    sampled = (
        all_snippets.filter(is_sampled).drop("share").distinct().withColumns(sizes)
    )
    return sampled.filter(col("filled") <= char_budget).toArrow().sort_by("filled")


def fit_dictionaries(
    docs: DataFrame,
    snippets: int = 1000,
    total_snippets: int = 100_000,
    snippet_chars: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` with a ``text`` that contains a letter, most frequent first.

    Each language has a character budget, at up to four bytes per character, of ``snippets`` snippets of length
    ``snippet_chars``. The budget is reduced if all languages together would exceed ``total_snippets``.
    Whole texts are split into snippets, and those containing a letter are sampled by hash until the budget is full,
    so a language with less text than its budget uses all of it. Duplicate snippets count once.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    language_stats = labelled.groupBy("lang").agg(
        count("*").alias("count"), F.sum(length("text"))
    )
    char_counts = dict(
        language_stats.orderBy(desc("count"), "lang")
        .limit(total_snippets + 1)
        .drop("count")
        .collect()
    )
    if len(char_counts) > total_snippets:
        raise ValueError(
            f"there are more languages than the {total_snippets} snippets that they are to share"
        )
    char_budget = min(snippets, total_snippets // max(len(char_counts), 1)) * (
        snippet_chars + 1
    )
    snippets_by_language: dict[str, dict[int, bytes]] = {
        language: {} for language in char_counts
    }
    fractions = {
        language: 2 * char_budget / size
        for language, size in char_counts.items()
        if size and char_budget
    }
    while fractions:
        sample = _sample_snippets(labelled, fractions, snippet_chars, char_budget)
        languages = sample["lang"].to_pylist()
        texts = _normalize_texts(sample["snippet"].combine_chunks())
        for language, end_offset, snippet in zip(
            languages, sample["filled"].to_pylist(), texts
        ):
            snippets_by_language[language][end_offset] = snippet
        # Duplicates and text without letters can leave a sample under budget. If so, retry with a larger fraction.
        sampled_chars = dict(zip(languages, sample["drawn"].to_pylist()))
        fractions = {
            lang: 16 * fraction
            for lang, fraction in fractions.items()
            if fraction < 1 and sampled_chars.get(lang, 0) < char_budget
        }
    return {
        language: b" ".join(selected.values())
        for language, selected in snippets_by_language.items()
        if selected
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Short matches provide most of the signal in short texts.
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, min_match=4, write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compute_compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    sizes = np.zeros((len(texts), len(compressors)))
    for row, text in zip(sizes, _normalize_texts(texts)):
        for start in range(0, len(text), _CHUNK_BYTES):
            row += [
                len(compressor.compress(text[start : start + _CHUNK_BYTES]))
                for compressor in compressors
            ]
    return sizes


def _predict_languages(
    sizes: np.ndarray,
    languages: list[str],
    is_classifiable: np.ndarray,
    min_margin: float,
) -> pa.Array:
    sorted_sizes = np.sort(sizes, axis=1)
    margin = (
        1 - sorted_sizes[:, 0] / np.maximum(sorted_sizes[:, 1], 1)
        if len(languages) > 1
        else np.ones(len(sizes))
    )
    best_language = np.where(
        is_classifiable,
        np.array(languages, dtype=object)[sizes.argmin(axis=1)],
        UNDETERMINED,
    )
    columns = {
        "language": pa.array(
            np.where(margin >= min_margin, best_language, UNDETERMINED), pa.string()
        ),
        "best_language": pa.array(best_language, pa.string()),
        "margin": pa.array(is_classifiable * margin),
        "confidence": pa.array(
            is_classifiable / np.exp(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def with_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify each document's language from its full text, without a shuffle. Adds:

    - ``best_language``: the language whose dictionary gives the smallest compressed size; ties go to the first.
    - ``margin``: the relative size reduction over the runner-up, or 1 if there is no runner-up.
    - ``language``: ``best_language``, or ``und`` if the margin is below ``min_margin``.
    - ``confidence``: the best language's probability, from 0 to 1, in a softmax over the negated sizes in bytes.

    Null texts and texts without letters get ``und`` and zero scores, as do all texts if ``dictionaries`` is empty.
    """
    languages = list(dictionaries) or [UNDETERMINED]
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries.get(language, b"") for language in languages]
    )
    is_trained = bool(dictionaries)

    @arrow_udf(
        "language string, best_language string, margin double, confidence double"
    )
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in broadcast_dicts.value]
        for texts in batches:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            yield _predict_languages(
                _compute_compressed_sizes(texts, compressors),
                languages,
                has_letter & is_trained,
                min_margin,
            )

    return with_struct_fields(docs, classify(sanitize_text()))
