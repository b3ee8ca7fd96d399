"""Test sequence packing against the tokenizers library and exhaustive search."""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newsgauge.llm import packing
from newsgauge.llm.arrays import to_byte_buffers, to_list_array
from newsgauge.llm.corpus import DOCUMENTS
from newsgauge.llm.queries import PACKING_TOKENIZER, packing_plan
from newsgauge.llm.tokenizer_support import SegmentCache, tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    stored,
    generate_text,
    with_edge_case_rows,
)


def reference_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = enumerate(range(0, len(ids), capacity))
        chunks += [
            (doc_id, i, start, ids[start : start + capacity].tobytes())
            for i, start in starts
        ]
    return chunks


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    bin_slack = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(bin_slack, length)
        insort(
            bin_slack, (bin_slack.pop(i) if i < len(bin_slack) else capacity) - length
        )
    return len(bin_slack)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_encoder_matches_tokenizers_library(name):
    rng = Random(9)
    fragments = list("aAJIéÉΣ1.,!?;:'s  \n\t\x0b\x1c\x85\u00a0\u030c\u0307\U0001f600")
    fragments += ["<|endoftext|>", "'LL"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)
    ]
    encoder = packing.WordEncoder(Path(tokenizer_path(name)).read_bytes())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_full_segment_cache_returns_same_results():
    cache = SegmentCache(
        lambda segments: [[len(segment)] * 2 for segment in segments], capacity=2
    )
    data, offsets = to_byte_buffers(pa.array(["a bb cccc", "", "a ddddd cccc"]))
    for _ in range(2):
        results = to_list_array(
            *cache.apply(data, offsets, data == ord(" "))
        ).to_pylist()
        assert results == [[1, 1, 3, 3, 5, 5], [], [1, 1, 6, 6, 5, 5]]


def test_each_bin_starts_with_longest_remaining_item_and_minimizes_slack():
    rng = Random(10)
    for _ in range(200):
        lengths = [rng.choice([7, 50, rng.randint(1, 50)]) for _ in range(9)]
        remaining = set(range(len(lengths)))
        for seed, *others in packing.minimum_slack_bins(lengths, 50):
            assert lengths[seed] == max(lengths[i] for i in remaining)
            remaining.remove(seed)
            subsets = (
                subset
                for n in range(len(remaining) + 1)
                for subset in combinations(remaining, n)
            )
            totals = (sum(lengths[i] for i in (seed, *subset)) for subset in subsets)
            assert sum(lengths[i] for i in (seed, *others)) == max(
                t for t in totals if t <= 50
            )
            assert remaining >= set(others)
            remaining -= set(others)
        assert not remaining


def test_plan_packs_all_chunks_contiguously_with_near_optimal_sequence_count(
    spark, sample_dir
):
    plan = packing_plan(spark, sample_dir).collect()
    chunks = reference_chunks(stored(sample_dir, DOCUMENTS, "doc_id", "text"), 2048)
    expected = [(*chunk_key, len(ids) // 4, crc32(ids)) for *chunk_key, ids in chunks]
    assert_same_rows([row[:5] for row in plan], expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= best_fit_decreasing(
        [row.length for row in plan], 2048
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_sharded_packing_round_trips_all_documents(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = with_edge_case_rows(
        [*(generate_text(n, n) for n in (*range(1, 80), 9000)), "1" * 63, "1" * 64]
    )
    chunks_df = packing.tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_path(PACKING_TOKENIZER), 64
    )
    packed_df = packing.pack_pieces(chunks_df, capacity=64, pieces_per_shard=90)
    sequences_df = packing.assemble_sequences(packed_df)
    actual = Counter(
        (doc_id, chunk_index, bytes(row.ids[4 * offset : 4 * (offset + length)]))
        for row in sequences_df.filter(
            "length <= 64 AND octet_length(ids) = 4 * length"
        ).collect()
        for offset, length, doc_id, chunk_index in row.pieces
    )
    assert actual == Counter(
        (doc_id, n, ids) for doc_id, n, _, ids in reference_chunks(rows, 64)
    )


def test_oversized_chunk_raises(spark):
    with pytest.raises(Exception, match="must be from 1 to 8"):
        packing.pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 9 AS length"), ["doc_id"], capacity=8
        )


def test_empty_input_returns_no_rows(spark):
    chunks_df = packing.tokenize_and_split(
        make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
    )
    assert packing.pack_pieces(chunks_df).collect() == []
