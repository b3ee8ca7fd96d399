"""Pack tokenized documents into training sequences with as little padding as possible.

Uses minimum bin slack (Gupta and Ho, 1999), seeded with the longest piece (Fleszar and Hindi,
2002): each sequence is filled with the best-fitting combination of the remaining lengths, found by
solving subset sum over a bitset. Pieces are hash-partitioned into shards that are packed
independently. That step shuffles only their lengths, and wastes about half a sequence per shard.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsgauge.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    ragged_indices,
    lengths_to_offsets,
)
from newsgauge.llm.corpus import select_columns, select_text
from newsgauge.llm.tasks import (
    Batches,
    build_output_schema,
    map_batches,
    split_batches,
    ship_library,
)
from newsgauge.llm.tokenizer_support import (
    TOKENIZED_BYTES,
    SegmentCache,
    broadcast_tokenizer,
)
from newsgauge.llm.words import not_space
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.scratch import materialize, materialize_counted

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 50_000

# Used to check that a tokenizer ignores whitespace type and the case of a word's first letter,
# and never merges tokens across a space or with trailing punctuation.
_PROBE_TEXT = "The\tU.S. e.g. said:\n\n  It's DONE, isn't it? Yes! Éa İb 12.5; x.com "


class WordEncoder:
    """Encodes texts with a ``tokenizers`` definition, caching by word if that preserves the ids."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = SegmentCache(self._encode_each)
        probe_ids, _ = self._encode_words(pa.array([_PROBE_TEXT]))
        self._word_wise = [probe_ids.tolist()] == self._encode_each([_PROBE_TEXT])

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw_bytes, offsets = to_byte_buffers(texts)
        split_before = ~not_space(raw_bytes)
        data = np.where(split_before, np.uint8(ord(" ")), raw_bytes)
        # A next byte >= 0xCC may start a combining mark that composes with only one letter case.
        is_capital = (
            split_before[:-2] & (data[1:-1] - ord("A") < 26) & (data[2:] < 0xCC)
        )
        data[1:-1][is_capital] += ord("a") - ord("A")
        is_punctuation = np.logical_or.reduce([data[1:] == mark for mark in b".,;:!?"])
        split_before[1:] |= is_punctuation & ((data[:-1] | 0x20) - ord("a") < 26)
        return self._memo.apply(data, offsets, split_before)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, without adding special tokens."""
        if self._word_wise:
            return self._encode_words(texts)
        ids = pa.array(self._encode_each(texts.to_pylist()), pa.list_(pa.int32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> WordEncoder:
    """Return the per-process encoder, so that all tasks in a process share its cache."""
    return WordEncoder(definition)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row, append ``eos_id`` and split every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its
    ``length`` and its token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields one piece with only the EOS token. Long texts are split, never
    truncated. Null ids are preserved, duplicate rows each produce their own pieces, and empty input
    gives empty output. Other columns are ignored.
    """
    text_df = select_text(docs, "doc_id")
    definition_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, TOKENIZED_BYTES):
            ids, offsets = _get_encoder(definition_bc.value).encode(batch["text"])
            with_eos = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
            n_tokens = np.diff(offsets) + 1
            doc_idx, piece_idx = ragged_indices(-(-n_tokens // capacity))
            lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
            columns = {
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
            }
            content = {
                "length": lengths,
                "ids": to_binary_array(with_eos, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_idx)} | columns | content
            )

    fields = "piece int, start long, length long, ids binary"
    return map_batches(
        text_df, tokenize_batches, build_output_schema(text_df, ["doc_id"], fields)
    )


def best_subset_sum(lengths: Iterable[int], capacity: int) -> list[int]:
    """Select the ``lengths`` with the largest sum within ``capacity``, preferring earlier items."""
    history = []
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    for length in lengths:
        if reachable >> capacity:
            break
        history.append((length, reachable))
        reachable |= (reachable << length) & capacity_mask
    subset, remaining = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            subset.append(length)
            remaining -= length
    return subset


def minimum_slack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``.

    Each bin holds the longest remaining item and the subset that best fills the space left.
    """
    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    length_bitset = sum(1 << length for length in indices_by_length)

    def pop_index(length: int) -> int:
        nonlocal length_bitset
        if len(indices_by_length[length]) == 1:
            length_bitset ^= 1 << length
        return indices_by_length[length].pop()

    def iter_lengths_desc(slack: int) -> Iterator[int]:
        candidates = length_bitset & ((2 << slack) - 1)
        while candidates:
            length = candidates.bit_length() - 1
            yield from repeat(
                length, min(len(indices_by_length[length]), slack // length)
            )
            candidates ^= 1 << length

    while length_bitset:
        seed = pop_index(length_bitset.bit_length() - 1)
        slack = capacity - lengths[seed]
        yield [seed, *map(pop_index, best_subset_sum(iter_lengths_desc(slack), slack))]


def pack_pieces(
    pieces: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id", "piece", "start", "ids"),
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets are contiguous from 0, and no sequence exceeds ``capacity``. Sharding is by row, so
    large documents, duplicate rows and null ids cannot cause skew. Pieces of equal length are taken
    in stored order. A length that is null or outside 1 to ``capacity`` raises an error. Empty input
    gives empty output. ``passthrough_cols`` and ``length`` are kept; other columns are ignored.
    """
    length = F.col("length").cast("long")
    length_error = F.raise_error(f"the length of a piece must be from 1 to {capacity}")
    indexed_df, n_pieces = materialize_counted(
        select_columns(pieces, *passthrough_cols, "length").select(
            F.struct(*passthrough_cols).alias("carried"),
            F.when(length.between(1, capacity), length)
            .otherwise(length_error)
            .alias("length"),
            F.monotonically_increasing_id().alias("slot"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("slot")
        row_ids = shard["slot"].to_numpy()
        lengths = shard["length"].to_numpy()
        bins = list(minimum_slack_bins(lengths.tolist(), capacity))
        order = np.concatenate(bins)
        _, pos_in_bin = ragged_indices(np.array([len(members) for members in bins]))
        seeds = np.arange(len(order)) - pos_in_bin
        starts = lengths_to_offsets(lengths[order])[:-1]
        row_ids = row_ids[order]
        return pa.table(
            {
                "slot": row_ids,
                "sequence_id": row_ids[seeds],
                "offset": starts - starts[seeds],
            }
        )

    ship_library(pieces.sparkSession)
    n_shards = max(1, math.ceil(n_pieces / pieces_per_shard))
    assignments_df = materialize(
        indexed_df.selectExpr(
            "slot", "length", f"pmod(xxhash64(slot), {n_shards}) AS shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "slot long, sequence_id long, offset long")
    )
    return lookup_join(indexed_df, assignments_df, "slot").select(
        "carried.*", "length", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output into each sequence's token ``ids`` and source ``pieces``."""
    piece_metadata = F.struct("offset", "length", "doc_id", "piece")
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece_metadata)).alias("pieces"),
    )
