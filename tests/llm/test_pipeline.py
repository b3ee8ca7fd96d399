"""Test the five-stage corpus pipeline end to end. All documents and addresses are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsgauge.llm.corpus import BENCHMARK, DOCUMENTS
from newsgauge.llm.queries import PACKING_TOKENIZER
from newsgauge.llm.tokenizer_support import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, write_table

ITEM = generate_text(1, 40)
SOUND = generate_text(2, 150)
OTHER = generate_text(3, 150)
LONG = generate_text(4, 30_000)
ROWS = {
    "sound": (1, SOUND),
    "near copy": (2, f"{SOUND} again"),
    "junk": (3, "buy now " * 60),
    "leak": (1, f"{generate_text(5, 80)} {ITEM}"),
    "private": (None, f"{OTHER} ann@mail.example"),
    "null": (None, None),
    "long": (7, LONG),
    "long again": (7, LONG),
}
DROPPED_BY = {
    "quality_rules": {"junk", "null"},
    "jaccard_join": {"near copy", "long again"},
    "decontamination": {"leak"},
    "personal_data": set(),
}


@pytest.fixture
def folder(tmp_path) -> str:
    write_table(tmp_path, BENCHMARK, [(1, ITEM)])
    return write_table(tmp_path, DOCUMENTS, ROWS.values())


@pytest.mark.parametrize("name", DROPPED_BY)
def test_stage_changes_only_targeted_rows(spark, folder, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, ROWS.values()), folder
    )
    expected = {case: row for case, row in ROWS.items() if case not in DROPPED_BY[name]}
    if name == "personal_data":
        expected["private"] = (None, f"{OTHER} [EMAIL]")
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert result_df.dtypes == list(DOCUMENTS.types.items())
    assert_same_rows(result_df.select("doc_id", "text"), expected.values())


def test_packs_only_retained_documents_after_redaction(spark, folder):
    packed = corpus_pipeline.run(spark, folder).orderBy("piece").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected_texts = {1: SOUND, None: f"{OTHER} [EMAIL]", 7: LONG}
    assert {row.doc_id for row in packed} == expected_texts.keys()
    for doc_id, text in expected_texts.items():
        ids = np.frombuffer(
            b"".join(row.ids for row in packed if row.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_table(tmp_path, BENCHMARK, [(1, ITEM)])
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, DOCUMENTS, [])).collect() == []
    )
