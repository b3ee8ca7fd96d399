"""Test secret scanning against reference regexes and injected keys. All credentials are fake."""

import re
from collections import Counter
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
from pyspark.sql import functions as F

from newsgauge.llm.corpus import DOCUMENTS
from newsgauge.llm.queries import secret_report
from newsgauge.llm.secret_scan import fdr_thresholds, find_secrets, randomness_tests
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    sha256_hex,
    make_documents_df,
    format_spans,
    stored,
    with_edge_case_rows,
    write_table,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_report(doc_id, text) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    counts = Counter(kind for kind, *_ in spans)
    spans.sort(key=lambda span: span[1])
    return (
        doc_id,
        *(counts[kind] for kind in REFERENCE_PATTERNS),
        sha256_hex(format_spans(spans)),
    )


def test_base_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = Random(3)
    fragments = "Token= APIKEY api_key passwd ſecret : = \" ' AKIA ABCDEFGH".split()
    fragments += ["0123456789ab", "12345678", "é", "x"]
    texts = ["".join(rng.choices([*fragments, " "], k=40)) for _ in range(400)]
    texts += [
        "token=token = abcdef",
        "\U0001f600 secret: hunter22 " * 3000,
        "f" * 300_000,
    ]
    texts += [text for (text,) in stored(sample_dir, DOCUMENTS, "text")]
    rows = with_edge_case_rows(texts)
    expected = [reference_report(*row) for row in rows]
    assert all(sum(row[column] for row in expected) > 30 for column in range(1, 4))
    report_df = secret_report(spark, write_table(tmp_path, DOCUMENTS, rows))
    assert_same_rows(report_df.drop("spans"), expected)


def test_randomness_scores_are_standardized_and_detect_non_random_patterns(spark):
    rng, alphabet = Random(4), digits + "abcdef"
    non_random = [
        "0f" * 32,
        "".join(sorted(alphabet * 4)),
        "".join(rng.choices("07af", k=64)),
    ]
    values = [*non_random, *("".join(rng.choices(alphabet, k=64)) for _ in range(2000))]
    z_scores = randomness_tests(F.col("value"), F.lit(alphabet))
    rows = spark.createDataFrame(zip(values), "value string").select(z_scores).collect()
    alternating_z, sorted_z, low_entropy_z, *random_z = np.array(
        [row[0] for row in rows]
    )
    assert alternating_z[1] > 6 and sorted_z[2] > 6 and low_entropy_z[0] > 6
    assert np.allclose(np.mean(random_z, axis=0), 0, atol=0.1)
    assert np.allclose(np.std(random_z, axis=0), 1, atol=0.1)


def test_detects_random_keys_among_long_identifiers_within_target_fdr(spark):
    rng = Random(5)
    words = "get user account manager service request handler value index string builder".split()
    names = [
        rng.choice(["", "_", "-", "/"]).join(rng.choices(words, k=6))
        for _ in range(1000)
    ]
    names += ["".join(map(str.title, rng.choices(words, k=5))) for _ in range(1000)]
    names += [ascii_letters + digits, "".join(rng.choices(digits, k=60))]
    alphabets = [ascii_letters + digits + symbols for symbols in ("", "+/", "-_")]
    alphabets.append(ascii_uppercase + "234567")
    keys = [
        "".join(rng.choices(a, k=rng.randint(32, 60)))
        for a in alphabets
        for _ in range(100)
    ]
    rows = [(doc_id, f"é {value}.") for doc_id, value in enumerate([*keys, *names])]
    secrets_df = find_secrets(make_documents_df(spark, rows))
    detected = dict(secrets_df.filter("array_contains(spans.kind, 'random')").collect())
    true_positives = [doc_id for doc_id in detected if doc_id < len(keys)]
    assert len(true_positives) >= 0.9 * len(keys) and len(true_positives) >= 0.95 * len(
        detected
    )
    assert all(
        detected[doc_id] == [("random", 2, 2 + len(keys[doc_id]))]
        for doc_id in true_positives
    )
    assert not detected.keys() & {len(rows) - 1, len(rows) - 2}


def test_fdr_thresholds_are_computed_per_band(spark):
    # Level 50 has a p-value of 0.006.
    rows = (
        [("quiet", 50)] * 2
        + [("quiet", 0)] * 8
        + [("noisy", 50)] * 2
        + [("noisy", 0)] * 98
    )
    candidates_df = spark.createDataFrame(rows, "band string, level int")
    assert fdr_thresholds(candidates_df, 0.05) == {"quiet": 50}


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_document_with_many_keys_has_no_duplicate_spans(spark):
    rng = Random(18)
    keys = [
        f"{rng.getrandbits(256):064x} {rng.getrandbits(256):064X}" for _ in range(5000)
    ]
    [row] = find_secrets(make_documents_df(spark, [(1, " ".join(keys))])).collect()
    full_key_spans = [span for span in row.spans if span.end - span.start == 64]
    kind_counts = Counter(span.kind for span in full_key_spans)
    assert kind_counts["hex"] == 5000 >= kind_counts["random"] > 4500
    assert all(
        span.start % 130 == 65 * (span.kind == "random") for span in full_key_spans
    )
