"""Test prefix token counts against encoding each prefix with SentencePiece."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from newsgauge.llm.corpus import DOCUMENTS
from newsgauge.llm.queries import COUNTING_TOKENIZER, token_count_report
from newsgauge.llm.token_counts import (
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_tokens,
)
from newsgauge.llm.tokenizer_support import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    stored,
    generate_text,
    with_edge_case_rows,
    write_table,
)


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def processor(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


def test_prefix_token_counts_match_sentencepiece(spark, model, processor):
    rng = Random(8)
    pieces = [
        processor.id_to_piece(i).replace("\u2581", " ") for i in range(259, 32000)
    ]
    texts = ["".join(rng.choices(pieces, k=25)) for _ in range(150)]
    texts += [
        "".join(rng.choices("aab  \u2581\n\r=-é\U0001fae0", k=80)) for _ in range(150)
    ]
    rows = with_edge_case_rows(
        [*texts, " " * 70, "a" * 70, "=" * 70, "international considerations"]
    )

    def build_expected_row(doc_id, text: str) -> tuple:
        counts = [len(processor.encode(text[:n])) for n in range(len(text) + 1)]
        max_prefix_length = max(n for n, count in enumerate(counts) if count <= 2)
        return doc_id, str(counts), counts[min(9, len(text))], text[:max_prefix_length]

    counts_df = count_prefix_tokens(make_documents_df(spark, rows), model)
    all_counts = counts_df.prefix_tokens.cast("string")
    result_df = counts_df.select(
        "doc_id", all_counts, tokens_in_prefix(9), truncate_to_tokens(2)
    )
    assert_same_rows(
        result_df, [build_expected_row(doc_id, text or "") for doc_id, text in rows]
    )


def test_report_counts_tokens_in_full_documents(spark, processor, sample_dir, tmp_path):
    texts = [text for (text,) in stored(sample_dir, DOCUMENTS, "text")]
    texts += [None, generate_text(3, 200_000), "ab" * 20_000, "1" * 4095, "1" * 4096]
    report = token_count_report(
        spark, write_table(tmp_path, DOCUMENTS, enumerate(texts))
    ).collect()
    assert len(report) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, max_prefix_length in report:
        text = texts[doc_id] or ""
        assert (n_bytes, n_tokens) == (len(text.encode()), len(processor.encode(text)))
        assert over_limit == (n_tokens > 4096) == (max_prefix_length < len(text))
        if over_limit:
            ids_within_limit, ids_over_limit = processor.encode(
                [text[:max_prefix_length], text[: max_prefix_length + 1]]
            )
            assert len(ids_within_limit) <= 4096 < len(ids_over_limit)


def test_empty_input_returns_no_rows(spark, model):
    assert count_prefix_tokens(make_documents_df(spark, []), model).collect() == []
