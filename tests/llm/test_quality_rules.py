"""Test document quality rules against SQL, and host filtering. Low-quality texts are synthetic."""

from random import Random

import numpy as np
import pytest

from newsgauge.llm import sql
from newsgauge.llm.corpus import DOCUMENTS
from newsgauge.llm.quality_rules import SIGNALS, fit_beta_prior, evaluate_documents
from newsgauge.llm.queries import quality_rule_report
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents_df,
    stored,
    generate_text,
    write_table,
)


def test_signals_match_reference_sql(spark, sample_dir, tmp_path):
    rng = Random(6)
    fragments = [
        "a",
        "b",
        "A",
        "é#",
        "<\U0001f600>",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x y",
        "x x x",
        "x x x x",
        "x " * 50_000,
        generate_text(1, 100_000),
    ]
    texts += [text for (text,) in stored(sample_dir, DOCUMENTS, "text")]
    data_dir = write_table(tmp_path, DOCUMENTS, enumerate(texts))
    report_df = quality_rule_report(spark, data_dir)
    signals_df = report_df.select("doc_id", *SIGNALS, "base_failed")
    assert_matches_sql(signals_df, data_dir, sql.QUALITY_SIGNALS)
    assert (
        report_df.filter("kept AND base_failed").isEmpty()
        and report_df.filter("kept").count() > 700
    )


def test_reports_failed_rule_names_and_accepts_boundary_values(spark):
    fifty_words = VOCABULARY[100:150]
    cases = {
        " ".join(fifty_words): [],
        " ".join(fifty_words[1:]): ["too_short"],
        " ".join([*fifty_words, *VOCABULARY[200:225], *fifty_words[:25]]): [],
        " ".join(fifty_words * 2): ["repeated_words"],
        " ".join(fifty_words) + "\nmenu" * 4: ["repeated_lines"],
        " ".join(fifty_words) + "#####": [],
        " ".join(fifty_words) + "######": ["symbols"],
        " ".join(word * 4 for word in fifty_words): ["word_length"],
        None: ["too_short"],
    }
    results = (
        evaluate_documents(make_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        (f, not f) for f in cases.values()
    ]


def test_host_filter_drops_valid_documents_only_with_sufficient_evidence(spark):
    host_counts = {f"site {n}": (20 - n % 5, n % 5) for n in range(30)}
    host_counts |= {"farm": (30, 270), "unlucky": (1, 3), None: (2, 60)}
    rows = [
        (None, text, "en", host)
        for host, (n_valid, n_invalid) in host_counts.items()
        for text in [generate_text(2, 60)] * n_valid + ["buy now"] * n_invalid
    ]
    evaluated_df = evaluate_documents(make_documents_df(spark, rows))
    assert evaluated_df.count() == len(rows)
    expected = [
        (host, n_valid) for host, (n_valid, _) in host_counts.items() if host != "farm"
    ]
    assert_same_rows(evaluated_df.filter("kept").groupBy("host").count(), expected)
    rates = dict(evaluated_df.select("host", "host_failure_rate").distinct().collect())
    assert (
        0 < rates["site 0"] < 0.1
        and rates["unlucky"] < 0.6 < 0.88 < rates["farm"] < 0.9
    )
    assert rates[None] is None


def test_recovers_beta_prior_from_noisy_rates():
    rng = np.random.default_rng(1)
    sizes = rng.integers(2, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(3, 12, len(sizes))) / sizes
    prior = fit_beta_prior(rates.mean(), rates.var(), (1 / sizes).mean())
    assert prior == pytest.approx((3, 12), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents_df(spark, [])).collect() == []
