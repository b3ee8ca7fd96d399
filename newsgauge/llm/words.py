"""Vectorized tokenization of texts into 64-bit word hashes, with no per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsgauge.llm.arrays import (
    to_byte_buffers,
    ragged_indices,
    mix64,
    lengths_to_offsets,
)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# 2**64 divided by the golden ratio; any large odd multiplier would do.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The ``hashes`` and byte ``lengths`` of all words, and the ``offsets`` of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def not_line_break(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not line feeds, for tokenizing by line."""
    return data != 0x0A


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word bytes in lowercase UTF-8.

    Excludes punctuation and spaces in the ASCII, Latin-1 and General Punctuation ranges.
    """
    mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero(data == 0xE2)
    general = general[data[general + 1] <= 0x81]
    mask[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = False
    return mask


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space
) -> Words:
    """Lowercase each text and hash its words: the runs of bytes that satisfy ``is_word_byte``."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", "\n"
    )
    data, text_offsets = to_byte_buffers(terminated)
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        hash_byte_ranges(data, starts, lengths),
        lengths,
        np.searchsorted(starts, text_offsets),
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LEADING_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunks + remaining.view(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        range_idx, chunk_idx = ragged_indices(n_tail_chunks)
        offset = 8 * (chunk_idx + 1)
        tail_hashes = hash_chunks(
            starts[long_idx][range_idx] + offset, lengths[long_idx][range_idx] - offset
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
    return hashes


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's ``width``-word shingles, including duplicates.

    A text with fewer words, or none, yields a single zero-padded shingle.
    """
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, 1)
    n_pad = np.maximum(width - n_words, 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], n_pad), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for step in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[step : step + len(hashes)]
    text_idx, shingle_idx = ragged_indices(n_shingles)
    return mix64(
        hashes[lengths_to_offsets(n_words + n_pad)[text_idx] + shingle_idx]
    ), lengths_to_offsets(n_shingles)
