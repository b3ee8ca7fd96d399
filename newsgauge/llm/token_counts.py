"""Compute exact token counts for every prefix of a text under a SentencePiece BPE model.

Truncating an encoding does not give the encoding of the prefix, and a longer prefix can even have
fewer tokens. However, a token sequence is the BPE encoding of its text if and only if every
adjacent pair is the encoding of that pair's text. So each prefix ends in the unique token that is
compatible with the last token of the prefix preceding it, and has one more token than that prefix
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024). With these counts stored, token
budget checks and truncation are array lookups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from newsgauge.llm.arrays import to_byte_buffers, to_list_array
from newsgauge.llm.corpus import select_text
from newsgauge.llm.tasks import map_texts
from newsgauge.llm.tokenizer_support import (
    TOKENIZED_BYTES,
    SegmentCache,
    broadcast_tokenizer,
)

# SentencePiece represents a space with this character and prepends one to every text.
SPACE = "\u2581"
PAIR_CACHE_SIZE = 1 << 19


class PrefixCounter:
    """Counts prefix tokens using dynamic programming.

    Requires a BPE model with byte fallback and no text normalisation.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        probe = " \ufb01  A\u030a\t"
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE):
            raise ValueError(
                "the model rewrites text, so its prefixes are not those of the text"
            )
        token_ids = range(processor.get_piece_size())
        if not any(map(processor.is_byte, token_ids)):
            raise ValueError("the model has no byte fallback")
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._scores = {
            processor.id_to_piece(i).replace(SPACE, " "): processor.get_score(i)
            for i in token_ids
            if not any(is_special(i) for is_special in special_token_checks)
        }
        self._suffixes = {
            token[start:] for token in self._scores for start in range(len(token))
        }
        self._never_adjacent = np.ones((256, 256), bool)
        self._never_adjacent[:, 0x80:0xC0] = False
        for token in map(str.encode, self._scores):
            self._never_adjacent[list(token[:-1]), list(token[1:])] = False
        self._fits = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._memo = SegmentCache(
            lambda segments: list(map(self._increments, segments))
        )

    def _stay_apart(self, prev_token: str, token: str) -> bool:
        """Check that BPE re-encodes the pair as the same tokens. ``prev_token`` may be empty."""
        parts = list(prev_token + token)
        unmergeable = float("-inf")
        while len(parts) > 1:
            scores = [
                self._scores.get(a + b, unmergeable) for a, b in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == unmergeable:
                break
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts == ([prev_token, token] if prev_token else [token])

    def _increments(self, segment: str) -> list[int]:
        """Return the change in prefix token count at each character of the segment."""
        scores = self._scores
        suffixes = self._suffixes
        is_compatible = self._fits
        last_tokens, counts = [""], [0]
        for end, character in enumerate(segment, 1):
            start, token = end - 1, character
            while not (
                (token in scores or start == end - 1)
                and is_compatible(last_tokens[start], token)
            ):
                start -= 1
                token = segment[start:end]
                if start < 0 or token not in suffixes:
                    raise ValueError("the model is not a BPE model")
            last_tokens.append(token)
            counts.append(
                counts[start] + (1 if token in scores else len(token.encode()))
            )
        return [curr - prev for prev, curr in zip(counts, counts[1:])]

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of all n + 1 prefixes of each text of n code points.

        A token cannot span two bytes that are never adjacent in the vocabulary, so texts are split
        at those boundaries. The segments are counted independently, and most are cache hits.
        """
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE, " ")
        data, offsets = to_byte_buffers(
            pc.binary_join_element_wise("", normalized, " ")
        )
        is_segment_start = np.append(True, self._never_adjacent[data[:-1], data[1:]])
        increments, offsets = self._memo.apply(data, offsets, is_segment_start)
        counts = np.cumsum(increments, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - increments[starts], np.diff(offsets))
        # The prepended space's position represents the empty prefix, which has zero tokens.
        counts[starts] = 0
        return to_list_array(counts, offsets)


@lru_cache(maxsize=1)
def _get_counter(model: bytes) -> PrefixCounter:
    """Return a per-process counter, so its caches are reused across that worker's tasks."""
    return PrefixCounter(model)


def count_prefix_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens`` per ``(doc_id, text)`` row.

    ``prefix_tokens[i]`` (zero-based) is the token count of the first i code points, excluding BOS
    and EOS tokens. Special-token strings in the input are treated as plain text.

    Null text is treated as empty and gives ``[0]``. Long text is not truncated. Ties between merges
    are broken leftmost first, as in the model. Rows are processed independently, so null ids and
    duplicate rows are preserved, and empty input gives empty output. Other columns are ignored.
    """
    model = broadcast_tokenizer(docs.sparkSession, model_path)
    return map_texts(
        select_text(docs, "doc_id"),
        lambda texts: {
            "text": texts,
            "prefix_tokens": _get_counter(model.value).counts(texts),
        },
        "text string, prefix_tokens array<int>",
        TOKENIZED_BYTES,
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` code points, or the full text if shorter."""
    counts = F.col("prefix_tokens")
    return counts[F.least(F.lit(n_chars), F.size(counts) - 1)]


def total_tokens() -> Column:
    """Look up the token count of the full text in ``prefix_tokens``."""
    return F.element_at("prefix_tokens", -1)


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix within ``max_tokens``, using ``prefix_tokens``."""
    counts = F.col("prefix_tokens")
    within_limit = F.transform(F.reverse(counts), lambda count: count <= max_tokens)
    pos_from_end = F.when(total_tokens() <= max_tokens, 1).otherwise(
        F.array_position(within_limit, True)
    )
    return (F.size(counts) - pos_from_end).cast("int")


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix within ``max_tokens``, using ``prefix_tokens``."""
    return F.left("text", max_prefix_length(max_tokens))
