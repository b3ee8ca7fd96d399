"""Detect documents that quote or paraphrase a benchmark item.

Sliding windows over each document are compared with the passages of each item by cosine similarity
in a latent semantic space. Pairs that are similar or share a word n-gram become candidates, so
verbatim quotes are found regardless of cosine similarity. Candidates are verified using the longest
common subsequence (LCS) of their words and whether the item's answer is also present. Documents are
scanned three times and never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.arrays import ragged_indices, slices_by_weight
from newsgauge.llm.corpus import (
    conform_to_schema,
    select_columns,
    row_key,
    select_text,
    sanitize_text,
    exclude_keys,
)
from newsgauge.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from newsgauge.llm.tasks import (
    ROW_BYTES,
    Batches,
    build_output_schema,
    map_batches,
    split_batches,
)
from newsgauge.llm.words import Words, alphanumeric, shingles, split_words
from newsgauge.operators.columns import union_all
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.scratch import materialize, materialize_with_metrics

# Maximum words in an excerpt: one passage of a long item plus its surrounding context.
EXCERPT_WORDS = 2 * PASSAGE_WORDS
# Number of trailing words used as the answer when an item has none.
CLOSING_WORDS = 4
# Maximum length of a paraphrase, as a multiple of the excerpt length.
MAX_SPAN_RATIO = 2
# A shared n-gram of this length counts as a quote, regardless of the item's length.
LONG_NGRAM_WORDS = 13
SCORE_BATCH_SIZE = 1 << 18
# Hash prefix length for the n-gram prefilter, which rejects most n-grams before the full lookup.
FILTER_BITS = 22


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for candidate selection and leak detection.

    A leak contains ``min_overlap`` of the item's words in order, or ``min_overlap_with_answer``
    plus the answer. For long items, overlap is measured against an excerpt. A shared n-gram of
    ``LONG_NGRAM_WORDS`` words is a leak regardless of overlap. Matches shorter than ``min_words``
    never count, as they can occur by chance. The benchmark is split into blocks of about
    ``block_bytes`` to limit broadcast size; each extra block costs another scan of the documents.
    """

    rank: int = 192
    min_cosine: float = 0.45
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 8
    block_bytes: int = 4 << 20


class LcsMatcher:
    """Bit-parallel longest common subsequence matcher for a fixed sequence of words.

    See Crochemore et al., "A fast and practical bit-vector algorithm", 2001.
    """

    def __init__(self, words: Sequence[Hashable]):
        self.n_words = len(words)
        self._places = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position

    def longest_with(self, other: Sequence[Hashable]) -> int:
        unmatched = full_mask = (1 << self.n_words) - 1
        for word_mask in filter(None, map(self._places.get, other)):
            matching = unmatched & word_mask
            unmatched = ((unmatched + matching) | (unmatched - matching)) & full_mask
        return self.n_words - unmatched.bit_count()


class _Excerpt:
    """A benchmark passage with its surrounding context and the item's answer."""

    def __init__(self, words: np.ndarray, answer: np.ndarray):
        self._all = LcsMatcher(words.tolist())
        self.n_words = len(words)
        self._answer = answer.tobytes()

    def leak_in(
        self, context: np.ndarray, settings: LeakSettings, has_long_ngram: bool
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if ``context`` leaks the excerpt, otherwise None."""
        words = context.tolist()
        has_answer = self._answer in context.tobytes()
        threshold = (
            settings.min_overlap_with_answer if has_answer else settings.min_overlap
        )
        if has_long_ngram:
            threshold = 0
        # The LCS with the full context is an upper bound for any span within it.
        upper_bound = self._all.longest_with(words)
        if upper_bound < settings.min_words or upper_bound / self.n_words < threshold:
            return None
        starts = range(0, len(words), 1 + self.n_words // 4)
        spans = (
            words[start : start + MAX_SPAN_RATIO * self.n_words] for start in starts
        )
        n_common = max(map(self._all.longest_with, spans))
        overlap = n_common / self.n_words
        is_leak = n_common >= settings.min_words and overlap >= threshold
        return (overlap, has_answer) if is_leak else None


def _hash_ngrams(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word position of every full-length n-gram in each text."""
    hashes, offsets = shingles(words, ngram_size)
    text_idx, position = ragged_indices(np.diff(offsets))
    is_complete = (np.diff(words.offsets) >= ngram_size)[text_idx]
    return hashes[is_complete], (words.offsets[text_idx] + position)[is_complete]


class _NgramIndex:
    """Inverted index from benchmark n-grams to the passages in which they start."""

    def __init__(self, words: Words, bounds: np.ndarray, ngram_size: int):
        hashes, starts = _hash_ngrams(words, ngram_size)
        order = np.argsort(hashes)
        self._width = ngram_size
        self._hashes = hashes[order]
        self._passages = bounds.searchsorted(starts[order], "right") - 1
        self._possible = np.zeros(1 << FILTER_BITS, bool)
        self._possible[hashes >> (64 - FILTER_BITS)] = True

    def shared_with(
        self, words: Words, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(segment, passage)`` pairs in which a shared n-gram starts.

        ``bounds`` gives the segment boundaries within ``words``.
        """
        hashes, starts = _hash_ngrams(words, self._width)
        in_filter = self._possible[hashes >> (64 - FILTER_BITS)]
        hashes = hashes[in_filter]
        segments = bounds.searchsorted(starts[in_filter], "right") - 1
        hit_starts = self._hashes.searchsorted(hashes)
        n_hits = self._hashes.searchsorted(hashes, "right") - hit_starts
        for chunk in slices_by_weight(n_hits, SCORE_BATCH_SIZE):
            ngram, hit = ragged_indices(n_hits[chunk])
            pairs = np.unique(
                segments[chunk][ngram] << 32
                | self._passages[hit_starts[chunk][ngram] + hit]
            )
            yield from zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())


class _PassageVectors:
    """Embeddings of the passages selected by ``mask``, prescaled for comparison with windows."""

    def __init__(self, vectors: np.ndarray, mask: np.ndarray):
        self._passages = np.flatnonzero(mask)
        vectors = vectors[mask]
        self._norms = np.maximum(np.linalg.norm(vectors, axis=1), np.float32(1e-6))
        self._scaled = np.ascontiguousarray((vectors / self._norms[:, None] ** 2).T)

    def close_to(
        self, windows: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(window, passage)`` pairs with a cosine similarity of at least ``min_cosine``.

        The window's norm is clamped to at least the passage's norm. Otherwise, a window with only
        one benchmark word would score highly against the items containing that word.
        """
        norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))
        batch_size = 1 + SCORE_BATCH_SIZE // max(len(self._norms), 1)
        for start in range(0, len(windows), batch_size):
            scores = windows[start : start + batch_size] @ self._scaled
            row, col = np.divmod(np.flatnonzero(scores >= min_cosine), scores.shape[1])
            is_match = (
                scores[row, col] * self._norms[col] >= min_cosine * norms[start + row]
            )
            yield from zip(
                (start + row[is_match]).tolist(), self._passages[col[is_match]].tolist()
            )


def _extend_windows(
    windows: np.ndarray, segments: np.ndarray, text_idx: np.ndarray, step: int
) -> np.ndarray:
    """Extend each window with the segment ``step`` positions ahead, if it is in the same text."""
    extended = windows.copy()
    extended[:-step] += segments[step:]
    boundary_idx = np.flatnonzero(text_idx[step:] != text_idx[:-step])
    extended[boundary_idx] = windows[boundary_idx]
    return extended


class _BenchmarkSearcher:
    """Indexes one benchmark block and searches a task's texts for its items."""

    def __init__(self, items: pa.Table, space: LatentSpace, settings: LeakSettings):
        self._space, self._settings = space, settings
        self.item_ids, texts, answers = (
            column.combine_chunks() for column in items.columns
        )
        self._words = split_words(texts, alphanumeric)
        self._answers = split_words(answers, alphanumeric)
        self._passages, vectors = space.embed(self._words)
        n_quarters = np.ceil(4 * np.diff(self._passages.bounds) / PASSAGE_WORDS)
        self._short = _PassageVectors(vectors, n_quarters <= 2)
        self._medium = _PassageVectors(vectors, n_quarters == 3)
        self._all = _PassageVectors(vectors, n_quarters > 0)
        self._runs = _NgramIndex(
            self._words, self._passages.bounds, max(settings.min_words, 1)
        )
        self._long_runs = _NgramIndex(
            self._words, self._passages.bounds, LONG_NGRAM_WORDS
        )
        self._excerpt = lru_cache(4096)(self._make_excerpt)

    def _make_excerpt(self, passage: int) -> _Excerpt:
        item_idx = self._passages.text[passage]
        hashes = self._words.hashes
        item_start, item_end = self._words.offsets[item_idx : item_idx + 2]
        centred_start = (
            self._passages.bounds[passage] - (EXCERPT_WORDS - PASSAGE_WORDS) // 2
        )
        start = max(item_start, min(centred_start, item_end - EXCERPT_WORDS))
        excerpt_slice = slice(start, min(item_end, start + EXCERPT_WORDS))
        answer = self._answers.hashes[
            slice(*self._answers.offsets[item_idx : item_idx + 2])
        ]
        fallback_answer = hashes[item_start:item_end][-CLOSING_WORDS:]
        return _Excerpt(
            hashes[excerpt_slice], answer if len(answer) else fallback_answer
        )

    def _close(
        self, segments: Passages, vectors: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(first segment of window, passage)`` for each similar window and passage.

        Segments are a quarter of a full-length window. Every passage is compared with full-length
        windows. Shorter passages are also compared with windows of about their own length, so that
        surrounding words do not dilute the similarity.
        """
        min_cosine = self._settings.min_cosine
        text_idx = segments.text
        half_windows = _extend_windows(vectors, vectors, text_idx, 1)
        yield from self._short.close_to(half_windows, min_cosine)
        yield from self._medium.close_to(
            _extend_windows(half_windows, vectors, text_idx, 2), min_cosine
        )
        full_windows = _extend_windows(
            half_windows[::2], half_windows[::2], text_idx[::2], 1
        )
        yield from (
            (2 * window, passage)
            for window, passage in self._all.close_to(full_windows, min_cosine)
        )

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, bool]]:
        """Map each leaking ``(text index, item index)`` to its best ``(overlap, has_answer)``."""
        words = split_words(texts, alphanumeric)
        segments, vectors = self._space.embed(words, PASSAGE_WORDS // 2, parts=2)
        text_indices, starts, offsets = map(
            np.ndarray.tolist, (segments.text, segments.bounds, words.offsets)
        )
        long_ngram_matches = set(self._long_runs.shared_with(words, segments.bounds))
        ngram_matches = self._runs.shared_with(words, segments.bounds)

        best_matches: dict[tuple[int, int], tuple[float, bool]] = {}
        for segment, passage in chain(ngram_matches, self._close(segments, vectors)):
            excerpt = self._excerpt(passage)
            text_idx = text_indices[segment]
            segment_start = starts[segment]
            start = max(offsets[text_idx], segment_start - excerpt.n_words)
            end = min(
                offsets[text_idx + 1], segment_start + PASSAGE_WORDS + excerpt.n_words
            )
            has_long_ngram = (segment, passage) in long_ngram_matches
            if match := excerpt.leak_in(
                words.hashes[start:end], self._settings, has_long_ngram
            ):
                pair = text_idx, self._passages.text[passage]
                best_matches[pair] = max(best_matches.get(pair, match), match)
        return best_matches


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    if "answer" not in benchmark.columns:
        benchmark = select_columns(benchmark, "item_id", "text").withColumn(
            "answer", F.lit("")
        )
    items = select_text(benchmark, "item_id", "answer")
    return items.select(
        "item_id", "text", sanitize_text("answer").alias("answer")
    ).distinct()


def _build_searcher_factories(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> list[Callable[[], _BenchmarkSearcher]]:
    """Broadcast each benchmark block and return factories that build the searchers in a task."""
    sc = docs.sparkSession.sparkContext
    total_bytes = F.sum(F.octet_length("text") + F.octet_length("answer") + ROW_BYTES)
    items, metrics = materialize_with_metrics(
        _distinct_items(benchmark), n_bytes=total_bytes
    )
    space = fit_latent_space(select_text(docs), items, settings.rank)
    if space is None:
        return []
    broadcast_space = sc.broadcast(space)

    def make_factory(block: pa.Table) -> Callable[[], _BenchmarkSearcher]:
        broadcast_block = sc.broadcast(block)
        return lambda: _BenchmarkSearcher(
            broadcast_block.value, broadcast_space.value, settings
        )

    n_blocks = math.ceil(metrics["n_bytes"] / settings.block_bytes)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    blocks = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
    return [make_factory(block) for block in blocks if len(block)]


def _run_searches(
    docs: DataFrame,
    benchmark: DataFrame,
    factories: Sequence[Callable[[], _BenchmarkSearcher]],
) -> DataFrame:
    texts = select_text(docs, "doc_id")
    [(_, item_type)] = select_columns(benchmark, "item_id").dtypes
    schema = build_output_schema(
        texts, ["doc_id"], f"item_id {item_type}, overlap double, has_answer boolean"
    )

    def search_partition(
        factory: Callable[[], _BenchmarkSearcher], batches: Batches
    ) -> Batches:
        searcher = factory()
        for batch in split_batches(batches):
            if leaks := searcher.leaks(batch["text"]):
                (text_idx, item_idx), (overlap, has_answer) = zip(*leaks), zip(
                    *leaks.values()
                )
                ids = [
                    batch["doc_id"].take(list(text_idx)),
                    searcher.item_ids.take(list(item_idx)),
                ]
                yield pa.record_batch([*ids, overlap, has_answer], schema.names)

    if not factories:
        return docs.sparkSession.createDataFrame([], schema)
    return union_all(
        map_batches(texts, partial(search_partition, factory), schema)
        for factory in factories
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document ``(doc_id, text)`` and leaked item ``(item_id, text)``.

    The output columns are ``doc_id``, ``item_id``, ``overlap`` and ``has_answer``. The benchmark
    may include an ``answer`` column. Matching ignores case and punctuation.

    Null or empty texts and items never match, and long ones are not truncated. A document that
    leaks several items equally gets a row for each. Null ids are preserved. Duplicate documents
    each produce their own rows, while benchmark items are deduplicated. The result is empty if
    either input is empty. Other columns are ignored.
    """
    return _run_searches(
        docs, benchmark, _build_searcher_factories(docs, benchmark, settings)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the ``DOCUMENTS`` columns of the rows in which ``find_leaks`` detects no leak.

    Leaks from the first benchmark block are filtered map-side, so no text is shuffled however many
    there are. Only leaks from additional blocks are removed with a join.

    Each row is evaluated on its full text regardless of id, so duplicate rows get the same result.
    Retained rows are unchanged, including null, empty and invalid UTF-8 texts. An empty benchmark
    removes nothing, and empty input produces empty output. Other columns are dropped.
    """
    docs = conform_to_schema(docs)
    if not (factories := _build_searcher_factories(docs, benchmark, settings)):
        return docs
    first_factory, *remaining_factories = factories
    if remaining_factories:
        leaks = _run_searches(
            docs.withColumn("doc_id", row_key()), benchmark, remaining_factories
        )
        docs = exclude_keys(docs, row_key(), leaks.select("doc_id"))

    def filter_partition(batches: Batches) -> Batches:
        searcher = first_factory()
        for batch in split_batches(batches):
            is_clean = np.ones(len(batch), bool)
            is_clean[[text_idx for text_idx, _ in searcher.leaks(batch["text"])]] = (
                False
            )
            yield batch.filter(is_clean)

    # Search the sanitized text, but keep null or invalid UTF-8 originals so they can be restored.
    original = F.expr("if(is_valid_utf8(text), NULL, struct(binary(text) AS text))")
    sanitized = docs.withColumns({"original": original, "text": sanitize_text()})
    restored = F.expr("nvl2(original, string(original.text), text)")
    return (
        map_batches(sanitized, filter_partition, sanitized.schema)
        .withColumn("text", restored)
        .drop("original")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum ``overlap`` per document.

    ``find_leaks`` results are aggregated by id, so rows with the same id, including null, get the
    same result.
    """
    join_key = F.struct("doc_id").alias("id")
    leaks_by_doc = materialize(
        find_leaks(docs, benchmark, settings)
        .groupBy(join_key)
        .agg(
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
            F.max("overlap").alias("best"),
        )
    )
    return lookup_join(
        select_columns(docs, "doc_id").select(join_key), leaks_by_doc, "id", "left"
    ).selectExpr(
        "id.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(best, 0D) AS overlap",
    )
