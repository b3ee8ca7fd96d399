"""Helpers for broadcasting a tokenizer to the executors and caching per-word results there."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from newsgauge.llm.arrays import to_binary_array, to_byte_buffers
from newsgauge.llm.words import hash_byte_ranges

MAX_TOKENIZER_BYTES = 64 << 20
# Chunk size for tokenization. Larger chunks amortize the cost of cache lookups.
TOKENIZED_BYTES = 1 << 20


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file, which only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class SegmentCache:
    """Memoizes a function that maps text segments to lists of integers.

    The first ``capacity`` segments seen, which include the common ones, are stored in Arrow arrays
    with a hash index, at about 70 bytes each. Other segments are recomputed each time, and hits are
    verified against the segment text, so neither capacity nor hash collisions affect the results.
    """

    _SEGMENTS_PER_CALL = 2000

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[Sequence[int]]],
        capacity: int = 600_000,
    ):
        self._compute, self._capacity = compute, capacity
        # Index 0 is a sentinel: the empty segment, which never occurs. Unused slots point to it.
        self._place_of_slot = np.zeros(8 * capacity, np.int32)
        self._segments = pa.array([b""])
        self._results = pa.array([[]], pa.list_(pa.int32()))

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, is_segment_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts at ``is_segment_start`` and concatenate the segment results for each text."""
        is_boundary = np.append(is_segment_start, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        results = self._look_up(to_binary_array(data, bounds))
        return (
            results.values.to_numpy(),
            results.offsets.to_numpy()[bounds.searchsorted(offsets)],
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary
        data, offsets = to_byte_buffers(distinct)
        slots = hash_byte_ranges(data, offsets[:-1], np.diff(offsets)) % len(
            self._place_of_slot
        )
        cache_idx = self._place_of_slot[slots]
        is_hit = pc.equal(self._segments.take(cache_idx), distinct).to_numpy(
            zero_copy_only=False
        )

        misses = distinct.filter(~is_hit)
        starts = range(0, len(misses), self._SEGMENTS_PER_CALL)
        batches = (
            misses[i : i + self._SEGMENTS_PER_CALL].cast(pa.string()) for i in starts
        )
        computed = [
            pa.array(self._compute(batch.to_pylist()), self._results.type)
            for batch in batches
        ]
        results = pa.concat_arrays([*computed, self._results.take(cache_idx[is_hit])])
        self._remember(misses, results, slots[~is_hit])
        result_idx = (
            np.where(is_hit, len(misses) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )
        return results.take(result_idx[encoded.indices.to_numpy()])

    def _remember(
        self, segments: pa.Array, results: pa.Array, slots: np.ndarray
    ) -> None:
        remaining_capacity = self._capacity + 1 - len(self._segments)
        new_idx = np.flatnonzero(self._place_of_slot[slots] == 0)[:remaining_capacity]
        if len(new_idx):
            self._place_of_slot[slots[new_idx]] = len(self._segments) + np.arange(
                len(new_idx)
            )
            self._segments = pa.concat_arrays([self._segments, segments.take(new_idx)])
            self._results = pa.concat_arrays([self._results, results.take(new_idx)])
            pa.default_memory_pool().release_unused()
