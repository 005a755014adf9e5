"""BPE encoding and decoding using a lookup table of the corpus's distinct words.

Spark tasks split the texts into words and count them, so each distinct word is tokenized only once.
The most frequent words, up to the broadcast threshold, are joined to the texts map-side, which keeps hot keys
out of the shuffles. The remaining words go through a shuffle join and are reassembled by position.
Splitting and map-side joins use Arrow arrays, since one Spark row per word or token costs several times more.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    struct,
)
from tokenizers import Tokenizer

from fleetwake.llm.hashing import PADDING, hash_byte_ranges, pieces
from fleetwake.llm.steps import chunked_udf, settle
from fleetwake.llm.texts import (
    text_key,
    sanitize_text,
    unused_column_name,
    join_text_results,
)
from fleetwake.session import broadcast_bytes
from fleetwake.sources.scratch import release

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(128, 0x3001)
    if chr(code_point).isspace()
]
_RARE_WORDS_SCHEMA = "array<struct<position: int, word: string>>"
_PROBE_WORDS = ("It's", " a", "  Probe,", "\n\n12", " of", " the", "\tcuts.", " ")


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words, each including its leading whitespace.

    Whitespace runs are never split, since some vocabularies have tokens for such runs and for space-prefixed words.
    """
    data, text_offsets = _get_bytes_and_offsets(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_space = np.frombuffer(data.translate(_IS_SPACE), bool)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    non_ascii = np.flatnonzero(is_boundary[1:] & (byte_values > 127))
    is_boundary[
        non_ascii[
            np.isin(
                256 * byte_values[non_ascii - 1].astype(int) + byte_values[non_ascii],
                _WIDE_SPACE_ENDS,
            )
        ]
        + 1
    ] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.chunked_array(
            [
                _split_words(batch["text"][chunk]).values
                for chunk in pieces(batch["text"])
            ]
        )
        yield pa.record_batch(pc.value_counts(words).flatten(), names=["word", "count"])


def _get_list_offsets(lists: pa.Array) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def build_word_table(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``.

    Raises ``ValueError`` if the tokenizer encodes a probe text differently as a whole than word by word.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    driver_tokenizer = _load_tokenizer(tokenizer_json)
    if _encode_text(driver_tokenizer, "".join(_PROBE_WORDS)) != [
        token for word in _PROBE_WORDS for token in _encode_text(driver_tokenizer, word)
    ]:
        raise ValueError(
            f"the tokenizer {tokenizer_path} does not encode a text word by word"
        )
    tokenizer_json_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(tokenizer_json_bc.value)
        for words in batches:
            yield pa.array(
                [_encode_text(tokenizer, word) for word in words.to_pylist()],
                pa.list_(pa.int32()),
            )

    counts_df = docs_df.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word string, count bigint"
    )
    return (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", encode_words("word"))
    )


def _fits_broadcast(words_df: DataFrame) -> Column:
    """Build a predicate selecting the most frequent words whose total size fits the broadcast threshold."""
    frequency_bucket = floor(8 * log2("count"))
    bucket_sizes = (
        words_df.groupBy(frequency_bucket)
        .agg(F.sum(8 + octet_length("word") + 4 * F.size("ids")))
        .collect()
    )
    remaining_bytes = broadcast_bytes(words_df.sparkSession)
    for bucket, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = _get_bytes_and_offsets(words)
    return hash_byte_ranges(data + PADDING, offsets[:-1], np.diff(offsets))


class _WordIndex(NamedTuple):
    """Hash index of ``words``, broadcast for the map-side join. Hash collisions are resolved by comparing bytes."""

    words: pa.Array
    ascending: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _WordIndex:
        hashes = _hash_words(words)
        return cls(words, np.sort(hashes), np.argsort(hashes).astype(np.int32))

    def rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the row index of each word, or -1 if it is not found."""
        encoded = words.dictionary_encode()
        hashes = _hash_words(encoded.dictionary)
        row_indices = np.full(len(encoded.dictionary), -1, dtype=np.int32)
        pending = np.argsort(hashes)
        slots = np.searchsorted(self.ascending, hashes[pending])
        while len(pending := pending[slots < len(self.rows)]):
            slots = slots[: len(pending)]
            is_equal = pc.equal(
                self.words.take(self.rows[slots]), encoded.dictionary.take(pending)
            )
            is_equal = is_equal.to_numpy(zero_copy_only=False)
            row_indices[pending[is_equal]] = self.rows[slots[is_equal]]
            is_collision = ~is_equal & (self.ascending[slots] == hashes[pending])
            pending = pending[is_collision]
            slots = slots[is_collision] + 1
        return row_indices[encoded.indices.to_numpy()]


def _pack_word_indices(texts: pa.Array, word_index: _WordIndex) -> pa.Array:
    """Look up each text's words in ``word_index`` and compress the row indices for the shuffle.

    The most frequent words have the smallest indices, so grouping bytes by significance improves compression.
    """
    words = _split_words(texts)
    compressor = zstandard.ZstdCompressor(level=1)
    bytes_per_text = np.split(
        word_index.rows_of(words.values).view(np.uint8).reshape(-1, 4),
        _get_list_offsets(words)[1:-1],
    )
    return pa.array(
        [
            compressor.compress(index_bytes.tobytes(order="F"))
            for index_bytes in bytes_per_text
        ],
        pa.binary(),
    )


def _find_rare_words(texts: pa.Array, word_index: _WordIndex) -> pa.Array:
    """Return the words of each text that are missing from ``word_index``, with their positions."""
    words = _split_words(texts)
    offsets = _get_list_offsets(words)
    rare_indices = np.flatnonzero(word_index.rows_of(words.values) < 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    positions = (rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))).astype(
        np.int32
    )
    rare_words = pa.StructArray.from_arrays(
        [positions, words.values.take(rare_indices)], ["position", "word"]
    )
    return pa.ListArray.from_arrays(rare_offsets, rare_words)


def _assemble_token_ids(
    packed_indices: pa.Array, rare_words: pa.Array, frequent_ids: pa.Array
) -> pa.Array:
    """Assemble each text's token ids from its packed frequent-word indices and its rare words' positions and ids."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(packed), np.uint8).reshape(4, -1)
        for packed in packed_indices.to_pylist()
    ]
    offsets = np.cumsum([0, *(text_planes.shape[1] for text_planes in byte_planes)])
    row_indices = np.frombuffer(np.hstack(byte_planes).tobytes(order="F"), np.int32)
    positions, rare_ids = rare_words.flatten().flatten()
    take_indices = np.arange(len(row_indices))
    take_indices[
        np.repeat(offsets[:-1], np.diff(_get_list_offsets(rare_words))) + positions
    ] = len(row_indices) + np.arange(len(positions))
    ids_per_word = pa.concat_arrays(
        [frequent_ids.take(pa.array(row_indices, mask=row_indices < 0)), rare_ids]
    ).take(take_indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(offsets), ids_per_word.values
    )


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, using the ``tokenizers`` file at ``tokenizer_path``.

    No special tokens are added, and nothing is truncated or padded. A special token's string inside a text is
    encoded as that token. Null or empty text yields no ids, and duplicate rows are preserved.
    """
    words_df = settle(build_word_table(docs_df, tokenizer_path))
    is_frequent = _fits_broadcast(words_df)
    frequent_words = (
        words_df.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    # Broadcast the index as a plain tuple, since broadcasts do not include this package's class definitions.
    word_index_bc = docs_df.sparkSession.sparkContext.broadcast(
        tuple(_WordIndex.of(frequent_words["word"].combine_chunks()))
    )
    frequent_ids_bc = docs_df.sparkSession.sparkContext.broadcast(
        frequent_words["ids"].combine_chunks()
    )
    rare_words_udf = chunked_udf(
        lambda texts: _find_rare_words(texts, _WordIndex(*word_index_bc.value)),
        _RARE_WORDS_SCHEMA,
    )
    pack_indices_udf = chunked_udf(
        lambda texts: _pack_word_indices(texts, _WordIndex(*word_index_bc.value)),
        "binary",
    )
    assemble_ids_udf = chunked_udf(
        lambda packed, rare_words: _assemble_token_ids(
            packed, rare_words, frequent_ids_bc.value
        ),
        "array<int>",
    )

    occurrences_df = docs_df.select(text_key().alias("key"), "text").select(
        "key", inline(rare_words_udf(sanitize_text()))
    )
    rare_ids_df = settle(
        occurrences_df.join(words_df.filter(~is_frequent), "word").select(
            "key", "position", "ids"
        )
    )
    release(words_df)
    rare_by_text_df = settle(
        rare_ids_df.groupBy("key").agg(
            collect_set(struct("position", "ids")).alias("rare")
        )
    )
    release(rare_ids_df)
    indices_col = unused_column_name(docs_df, "rows")
    joined_df, result_col = join_text_results(
        docs_df.withColumn(indices_col, pack_indices_udf(sanitize_text())),
        rare_by_text_df,
    )
    return joined_df.withColumn(
        "ids", assemble_ids_udf(indices_col, col(result_col)["rare"])
    ).drop(indices_col, result_col)


def _build_decode_table(tokenizer_path: str) -> tuple[dict[int, bytes], bytes]:
    """Return a mapping from token id to decoded bytes, and the separator the decoder inserts between tokens."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab = _load_tokenizer(tokenizer_json).get_vocab()
    decoder = json.loads(tokenizer_json)["decoder"]
    if decoder is None:
        return {token_id: token.encode() for token, token_id in vocab.items()}, b" "
    if decoder["type"] != "ByteLevel":
        raise ValueError(f"a decoder of type {decoder['type']} is not supported")
    # Byte-level vocabularies map printable, non-space Latin-1 bytes to themselves, and the rest in order from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return {token_id: token_to_bytes(token) for token, token_id in vocab.items()}, b""


def _decode_token_ids(
    ids: pa.Array, bytes_by_id: pa.Array, separator: bytes
) -> pa.Array:
    """Look up ids in ``bytes_by_id`` and concatenate per text. Null and out-of-range ids map to its empty last row."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = bytes_by_id.take(
        np.where(
            flat_ids < 0,
            len(bytes_by_id) - 1,
            np.minimum(flat_ids, len(bytes_by_id) - 1),
        )
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(_get_list_offsets(ids), token_bytes), b""
    ).to_pylist()
    return pa.array(
        [text[len(separator) :].decode(errors="replace") for text in texts], pa.string()
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text the tokenizer's decoder produces for ``ids``, including special tokens.

    The id-to-bytes lookup table is bounded by the vocabulary size, so it is broadcast to avoid shuffling tokens.
    Null and unknown ids are skipped; a null or empty list decodes to an empty string.
    """
    decode_table, separator = _build_decode_table(tokenizer_path)
    bytes_by_id = [
        separator + decode_table[token_id] if token_id in decode_table else b""
        for token_id in range(max(decode_table) + 2)
    ]
    bytes_by_id_bc = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array(bytes_by_id, pa.binary())
    )
    decode_udf = chunked_udf(
        lambda ids: _decode_token_ids(ids, bytes_by_id_bc.value, separator), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf("ids"))
