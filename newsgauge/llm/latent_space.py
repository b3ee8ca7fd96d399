"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

The matrix has one row per corpus or benchmark passage and one column per benchmark word, since no
other word can make a passage similar to a benchmark item. It is never materialized: each pass over
the texts multiplies its Gram matrix by a tall-skinny matrix, and only that product is collected
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.arrays import ragged_indices, run_offsets
from newsgauge.llm.tasks import Batches, map_batches, split_batches, sum_over_tasks
from newsgauge.llm.words import Words, alphanumeric, split_words

PASSAGE_WORDS = 32
# Words are hashed to slots, and the benchmark's slots map to at most MAX_COLUMNS columns. This caps
# the broadcast size: 8 MB for the slot index, and 32 MB of word vectors at rank 256.
SLOT_BITS, MAX_COLUMNS = 22, (1 << 15) - 1
OVERSAMPLING = 16


def _hash_slots(words: Words) -> np.ndarray:
    return (words.hashes >> (64 - SLOT_BITS)).view(np.int64)


def sum_rows(
    matrix: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each ragged row of ``indices``."""
    sizes = np.diff(offsets)
    sums = np.zeros((len(sizes), matrix.shape[1]), matrix.dtype)
    by_size = np.argsort(sizes, kind="stable")
    for group in np.split(by_size, run_offsets(sizes[by_size])[1:-1]):
        size = sizes[group[0]] if len(group) else 0
        # Process rows in chunks so the gathered values fit in the CPU cache.
        for start in range(
            0, len(group) if size else 0, chunk_size := 1 + 512 // max(size, 1)
        ):
            rows = group[start : start + chunk_size]
            positions = offsets[rows] + np.arange(size)[:, None]
            sums[rows] = matrix.take(indices[positions], axis=0).sum(axis=0)
    return sums


class Passages(NamedTuple):
    """Each passage's source ``text`` index, word ``bounds`` and ragged matrix ``columns``."""

    text: np.ndarray
    bounds: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray

    def by_column(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the column and passage of each word occurrence, sorted by column, then passage."""
        sorted_keys = np.sort(
            self.columns << 32 | ragged_indices(np.diff(self.offsets))[0]
        )
        return sorted_keys >> 32, sorted_keys & 0xFFFFFFFF


def split_passages(
    words: Words,
    column_of_slot: np.ndarray,
    max_words: int = PASSAGE_WORDS,
    parts: int = 1,
) -> Passages:
    """Split texts evenly into passages of at most ``max_words`` words, then each into ``parts``."""
    n_words = np.diff(words.offsets)
    n_passages = parts * -(-n_words // max_words)
    text_idx, position = ragged_indices(n_passages)
    starts = (
        words.offsets[text_idx] + position * n_words[text_idx] // n_passages[text_idx]
    )
    bounds = np.append(starts, len(words.hashes))
    columns = column_of_slot.take(_hash_slots(words))
    known = np.flatnonzero(columns >= 0)
    return Passages(
        text_idx, bounds, columns[known].astype(np.int64), known.searchsorted(bounds)
    )


@dataclass(frozen=True)
class LatentSpace:
    """A slot-to-column index (-1 if unused) and an IDF-weighted latent vector for each column."""

    column_of_slot: np.ndarray
    word_vectors: np.ndarray

    def embed(
        self, words: Words, max_words: int = PASSAGE_WORDS, parts: int = 1
    ) -> tuple[Passages, np.ndarray]:
        """Split texts into passages and return them with their embeddings."""
        passages = split_passages(words, self.column_of_slot, max_words, parts)
        return passages, sum_rows(self.word_vectors, passages.columns, passages.offsets)


def _build_column_index(items: DataFrame) -> np.ndarray:
    def extract_slots(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"slot": _hash_slots(split_words(batch["text"], alphanumeric))}
            )

    slots = (
        map_batches(items, extract_slots, "slot long")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
    column_of_slot = np.full(1 << SLOT_BITS, -1, np.int16)
    column_of_slot[np.sort(slots)] = np.arange(len(slots)) % MAX_COLUMNS
    return column_of_slot


class _TfidfMatrix:
    """Implicit TF-IDF matrix of all passages. The corpus and benchmark have equal total weight."""

    def __init__(self, texts: DataFrame, column_of_slot: np.ndarray):
        sc = texts.sparkSession.sparkContext
        self._column_of_slot = slots_bc = sc.broadcast(column_of_slot)
        n_columns = int(column_of_slot.max()) + 1

        def count_passages(batch: pa.RecordBatch) -> np.ndarray:
            passages = split_passages(
                split_words(batch["text"], alphanumeric), slots_bc.value
            )
            column, passage = passages.by_column()
            batch_freq = np.bincount(
                column[run_offsets(column, passage)[:-1]], minlength=n_columns
            )
            side_counts = np.bincount(
                batch["side"].to_numpy()[passages.text], minlength=2
            )
            return np.concatenate([side_counts, batch_freq])

        n_by_side, doc_freq = np.split(
            sum_over_tasks(texts, count_passages, (2 + n_columns,)), [2]
        )
        self.idf = 1 + np.log((1 + n_by_side.sum()) / (1 + doc_freq))
        self._side_weights = 1 / np.maximum(n_by_side, 1)

    def gram_times(self, texts: DataFrame, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ matrix``, where A has one row per passage in ``texts``."""
        slots_bc = self._column_of_slot
        idf = self.idf
        side_weights = self._side_weights
        scaled_bc = texts.sparkSession.sparkContext.broadcast(
            (idf[:, None] * matrix).astype("f4")
        )

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            passages = split_passages(
                split_words(batch["text"], alphanumeric), slots_bc.value
            )
            column, passage = passages.by_column()
            runs = run_offsets(column, passage)
            tfidf = np.diff(runs) * idf[column[runs[:-1]]]
            squared_norms = np.bincount(
                passage[runs[:-1]], tfidf**2, len(passages.text)
            )
            weights = side_weights[batch["side"].to_numpy()[passages.text]]
            projections = sum_rows(scaled_bc.value, passages.columns, passages.offsets)
            projections *= (weights / np.maximum(squared_norms, 1)).astype("f4")[
                :, None
            ]
            return sum_rows(
                projections, passage, column.searchsorted(np.arange(len(idf) + 1))
            )

        return idf[:, None] * sum_over_tasks(texts, multiply_batch, matrix.shape)


def fit_latent_space(
    docs: DataFrame, items: DataFrame, rank: int, power_passes: int = 1
) -> LatentSpace | None:
    """Fit the top ``rank`` right singular vectors on the ``text`` column of both DataFrames.

    One pass counts the passages containing each word. The random starting matrix is first
    multiplied by the benchmark's Gram matrix as a cheap warm start, followed by ``power_passes``
    power iterations on the full matrix. The Nyström method recovers the vectors from the last
    product, which saves another pass. Returns None if the benchmark has no words.
    """
    items = items.select("text", F.lit(1).alias("side"))
    texts = docs.select("text", F.lit(0).alias("side")).union(items)
    column_of_slot = _build_column_index(items)
    if column_of_slot.max() < 0:
        return None
    matrix = _TfidfMatrix(texts, column_of_slot)
    initial = np.random.default_rng(0).standard_normal(
        (len(matrix.idf), rank + OVERSAMPLING)
    )
    sketch = matrix.gram_times(items, initial)
    for _ in range(max(power_passes, 1)):
        basis, _ = np.linalg.qr(sketch)
        sketch = matrix.gram_times(texts, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    significant = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = sketch @ (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant]))
    singular_vectors = np.linalg.svd(factor, full_matrices=False)[0][:, :rank]
    word_vectors = np.ascontiguousarray(matrix.idf[:, None] * singular_vectors, "f4")
    return LatentSpace(column_of_slot, word_vectors)
