"""64-bit hashes of words and word sequences, computed inside tasks on the bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PADDING = b" " * 8

_PIECE_BYTES = 2**19
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], dtype=np.uint64)

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
# Matches a character from a script written without spaces, or non-ASCII punctuation and symbols.
_UNICODE_SPLIT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts or lists, about half a million bytes or elements each, to bound task memory."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _PIECE_BYTES, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def pack_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes at each offset in ``starts`` into an integer. ``data`` must end with ``PADDING``."""
    sliding_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=1)
    return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte range. ``data`` must end with ``PADDING``."""
    hashes = mix64(
        pack_bytes(data, starts, lengths) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, extra_blocks)
    offset = 8 * (
        1
        + np.arange(len(range_indices))
        - np.repeat(np.cumsum(extra_blocks) - extra_blocks, extra_blocks)
    )
    block = pack_bytes(
        data, starts[range_indices] + offset, lengths[range_indices] - offset
    )
    np.add.at(hashes, range_indices, mix64(block ^ mix64(offset.astype(np.uint64))))
    return hashes


def hash_windows(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at ``offsets`` within each sliding window. ``offsets`` must be ascending."""
    num_windows = max(0, len(words) - offsets[-1])
    hashes = np.full(num_windows, len(offsets), dtype=np.uint64)
    for offset in offsets:
        hashes *= _GOLDEN_GAMMA
        hashes += words[offset : offset + num_windows]
    return mix64(hashes)


class Words:
    """The words of several texts, flattened into one sequence. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``lengths`` give each word's byte range in ``data``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NOT_SPACE):
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        offsets = np.frombuffer(
            prefixed.buffers()[1], dtype=np.int32, count=len(texts) + 1
        )
        self.data = prefixed.buffers()[2][: offsets[-1]].to_pybytes() + PADDING
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), dtype=bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, offsets)

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
        return cls(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _UNICODE_SPLIT_PATTERN, r" \1 ")
            ),
            _ALPHANUMERIC,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.lengths)
