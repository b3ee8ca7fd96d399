"""Test the quality classifier on held-out labels. The low-quality texts are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from newsgauge.llm import quality_classifier
from newsgauge.llm.corpus import DOCUMENTS, LABELS
from newsgauge.llm.quality_classifier import N_FEATURES, minimise_risk, score_quality
from newsgauge.llm.queries import quality_scores
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    stored,
    with_edge_case_rows,
    write_table,
)


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


def generate_mixed_quality_texts(n_texts: int) -> list[str]:
    """Generate texts, with low-quality ones at indices ending in 0, 1 or 2."""
    rng = Random(7)
    formatters = [
        "!!! ".join,
        " | ".join,
        lambda words: " ".join(words[:4] * 30),
        *[" ".join] * 7,
    ]
    return [
        formatters[n % 10](generate_words(rng, rng.randint(40, 200)))
        for n in range(n_texts)
    ]


def test_predicts_held_out_labels(spark, large_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, large_dir).collect()}
    assert len(scores) == len(stored(large_dir, DOCUMENTS, "doc_id"))
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scores.items())
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    labels = [
        row
        for row in stored(large_dir, LABELS, "doc_id", "quality")
        if is_held_out(row[0])
    ]
    for quality in (0, 1):
        correct = [
            scores[doc_id].predicted == label
            for doc_id, label in labels
            if label == quality
        ]
        assert np.mean(correct) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name: str, flip_held_out: bool) -> list:
        labels = [
            (n, int((n % 10 > 2) != (flip_held_out and is_held_out(n))))
            for n in range(200)
        ]
        write_table(
            tmp_path / name, DOCUMENTS, enumerate(generate_mixed_quality_texts(400))
        )
        return quality_scores(
            spark, write_table(tmp_path / name, LABELS, labels)
        ).collect()

    assert_same_rows(compute_scores("honest", False), compute_scores("lying", True))


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    texts = generate_mixed_quality_texts(3000)
    rows = with_edge_case_rows([*texts, texts[3] + " x!!!" * 200_000])
    positive_df = make_documents_df(
        spark, [(None,), (3,), *((n,) for n in range(1000) if n % 10 > 2)]
    )
    scored = score_quality(
        make_documents_df(spark, rows), positive_df, sample_size=2000
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scored[0].prior == pytest.approx(0.7, abs=0.06)
    scores = {row.doc_id: row.score for row in scored}
    assert (
        np.mean([(scores[n] >= 0.7) == (n % 10 > 2) for n in range(1000, 3000)]) > 0.98
    )
    assert scores[3000] < 0.3 < 0.7 < scores[3]
    assert scores[None] == scores[0] and scores[3001] == scores[3002]


def test_fits_prior_and_weights_on_full_corpus(spark, monkeypatch):
    features = np.random.default_rng(3).random((3000, N_FEATURES), np.float32)
    features[2100:, 0] += 1
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id long, features array<float>"
    ).coalesce(2)
    row_counts = []
    estimate_prior = quality_classifier.estimate_prior

    def estimate_prior_spy(df, *args):
        row_counts.append(df.count())
        return estimate_prior(df, *args)

    monkeypatch.setattr(quality_classifier, "estimate_prior", estimate_prior_spy)
    model = quality_classifier.fit_quality_model(
        features_df, features_df.filter("doc_id < 300"), 500
    )
    exact_model = minimise_risk(features[:300], features, model.prior)
    scores = [
        1 / (1 + np.exp(-features @ m.weights - m.bias)) for m in (model, exact_model)
    ]
    mean_abs_error = np.abs(scores[0] - scores[1]).mean()
    assert row_counts[0] > 2500 and mean_abs_error < 0.005


def test_risk_stays_non_negative_with_overestimated_prior():
    rng = np.random.default_rng(2)
    positive, unlabeled = rng.random((2, 2000, N_FEATURES), np.float32)
    unlabeled[:1000, 0] += 2
    model = minimise_risk(positive, unlabeled, prior=0.9)
    margins = (rows @ model.weights + model.bias for rows in (unlabeled, positive))
    negative_class_losses = [np.logaddexp(0, margin).mean() for margin in margins]
    assert negative_class_losses[0] - 0.9 * negative_class_losses[1] > -0.01


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["empty", "untrusted"]
)
def test_returns_neutral_score_without_training_data(spark, rows):
    scored_df = score_quality(
        make_documents_df(spark, rows), make_documents_df(spark, [])
    )
    assert_same_rows(scored_df, [(doc_id, 0.5, None) for doc_id, _ in rows])
