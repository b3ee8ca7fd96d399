"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import re
from random import Random

from newsgauge.llm.corpus import DOCUMENTS
from newsgauge.llm.personal_data import find_pii
from newsgauge.llm.queries import personal_data_report
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    sha256_hex,
    make_documents_df,
    format_spans,
    stored,
    with_edge_case_rows,
    write_table,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in "0123456789"]


def is_luhn_valid(value: str) -> bool:
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    kinds = [kind for kind, *_ in spans]
    return (
        doc_id,
        *map(kinds.count, REFERENCE_PATTERNS),
        sha256_hex(format_spans(spans)),
    )


def test_base_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = Random(2)
    fragments = "a@b.c _ . . - + @ 1 25 0255 256 é \U0001f600 ( ) 1.2.3.4 +1".split()
    fragments += ["4111111111111111", "5550101"]
    texts = ["".join(rng.choices([*fragments, " ", " "], k=40)) for _ in range(400)]
    texts += ["x@y.z é 10.0.0.1 " * 700, "7" * 3000 + " 1-" * 2000, "a@b.c_d@e.f"]
    texts += [text for (text,) in stored(sample_dir, DOCUMENTS, "text")]
    rows = with_edge_case_rows(texts)
    report_df = personal_data_report(spark, write_table(tmp_path, DOCUMENTS, rows))
    expected = [reference_report(*row) for row in rows]
    assert all(sum(row[column] for row in expected) > 50 for column in range(1, 5))
    assert_same_rows(report_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))


def test_redaction_uses_checksums_and_context_and_merges_overlaps(spark):
    unchanged = [
        "GB82 WEST 1234 5698 7654 33",
        "order 219-09-9999",
        "ssn 666-09-9999",
        "just 046 454 286 and 011000015",
        "routing 011000016",
        "size 212 555 0101",
        "9" * 500_000 + " " + "a" * 500_000 + " @",
    ]
    cases = {
        "Pay GB82 WEST 1234 5698 7654 32 NOW": "Pay [IBAN] NOW",
        "DE89370400440532013000.": "[IBAN].",
        "is 219-09-9999": "is [SSN]",
        "SIN: 046 454 286": "SIN: [SIN]",
        "011000015 (routing)": "[ROUTING] (routing)",
        "+1 (212) 555-0101 4111111111111111 10.0.0.1": "[ADJACENT_PHONE] [ADJACENT_CARD] [IP]",
        "Call (212) 555-0101": "Call [LOCAL_PHONE]",
        "\ufeff\U0001f600 4111111111111111@x.y\ufeff 1.2.3.4": "\ufeff\U0001f600 [CARD]\ufeff [IP]",
        "é a@b.c " * 30_000: "é [EMAIL] " * 30_000,
        None: "",
        **{text: text for text in unchanged},
    }
    pii_df = find_pii(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(pii_df.select("doc_id", "redacted"), enumerate(cases.values()))


def test_context_adjusts_score_without_dropping_definite_match(spark):
    rows = enumerate(["server 1.2.3.4", "at 1.2.3.4", "version 1.2.3.4"])
    pii_df = find_pii(make_documents_df(spark, rows))
    assert_same_rows(
        pii_df.selectExpr("doc_id", "spans[0].score"), enumerate([0.95, 0.6, 0.25])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_pii(make_documents_df(spark, [])).collect() == []


def test_context_keyword_applies_to_all_numbers_within_window(spark):
    cases = {
        "routing 011000015, 021000021": "routing [ROUTING], [ROUTING]",
        "routing 011000016, 021000021": "routing 011000016, [ROUTING]",
        "011000015, 021000021 (aba)": "[ROUTING], [ROUTING] (aba)",
        "sin 046 454 286, 130 692 544, 046-454-286": "sin [SIN], [SIN], [SIN]",
        "routing" + " 021000021," * 4: "routing" + " [ROUTING]," * 3 + " 021000021,",
    }
    pii_df = find_pii(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(pii_df.select("doc_id", "redacted"), enumerate(cases.values()))
