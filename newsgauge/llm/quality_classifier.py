"""Score text quality from trusted examples alone, using positive-unlabelled (PU) learning.

The corpus is a mixture of positive (good) and negative (bad) texts. Its negative-class loss, minus
the class prior times the trusted texts' negative-class loss, is an unbiased estimate of the risk on
negative texts. The model minimises the PU risk while keeping that term non-negative (Kiryo et al.,
2017). The prior is estimated from the top-scoring part of the corpus (Garg et al., "Mixture
Proportion Estimation and PU Learning", 2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.arrays import to_byte_buffers, ragged_indices, to_list_array
from newsgauge.llm.corpus import select_columns, select_text
from newsgauge.llm.expressions import total
from newsgauge.llm.tasks import map_texts, sum_over_tasks
from newsgauge.llm.words import not_line_break, shingles, split_words
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.scratch import materialize

SAMPLE_SIZE = 20_000

# Each group yields one feature: the fraction of a text's bytes that belong to it.
BYTE_GROUPS = (
    ascii_uppercase.encode(),
    digits.encode(),
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#*$%&^~",
    b"|<>[]{}\\/=_",
    bytes(range(0x80, 0x100)),
)
N_WORD_SHAPES = 9
WORD_BUCKETS = 64
N_FEATURES = len(BYTE_GROUPS) + N_WORD_SHAPES + WORD_BUCKETS

STEPS, LEARNING_RATE = 600, 0.1
# Number of steps between recomputations of the full-corpus loss and gradient.
STEPS_PER_PASS = 30
# L2 penalties, divided by the number of trusted examples. Word buckets are numerous, weak features,
# so they get a higher penalty.
PENALTY, WORD_PENALTY = 1.0, 100.0
SCORE_BINS = 200
PRIOR_LIMITS = (0.01, 0.99)


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of duplicate hashes in each row. Requires fewer than 2**20 rows."""
    sizes = np.diff(offsets)
    rows, _ = ragged_indices(sizes)
    sorted_keys = np.sort(rows.view(np.uint64) << 44 | hashes >> 20)
    n_duplicates = np.bincount(
        rows[1:][sorted_keys[1:] == sorted_keys[:-1]], minlength=len(sizes)
    )
    return n_duplicates / np.maximum(sizes, 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """Extract ``N_FEATURES`` character, word shape, repetition and word features for each text."""
    data, offsets = to_byte_buffers(texts)
    byte_counts = np.stack(
        [np.bincount(t, minlength=256) for t in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    byte_freqs = [
        byte_counts[:, list(group)].sum(axis=1) / n_bytes for group in BYTE_GROUPS
    ]

    words = split_words(texts)
    lines = split_words(texts, not_line_break)
    n_words = np.diff(words.offsets)
    text_idx, _ = ragged_indices(n_words)
    inv_n_words = 1 / np.maximum(n_words, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) * inv_n_words

    word_shapes = [
        np.log1p(n_words) / 10,
        np.log1p(mean(words.lengths)) / 3,
        mean(words.lengths == 1),
        mean((words.lengths == 2) | (words.lengths == 3)),
        mean(words.lengths > 20),
        *(_duplicate_fraction(*shingles(words, width)) for width in (1, 2, 5)),
        _duplicate_fraction(lines.hashes, lines.offsets),
    ]
    buckets = text_idx * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).view(np.int64)
    word_counts = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS)
    word_freqs = word_counts.reshape(-1, WORD_BUCKETS) * inv_n_words[:, None]
    return np.sqrt(np.column_stack([*byte_freqs, *word_shapes, word_freqs])).astype(
        np.float32
    )


def with_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` computed from each document's full text."""

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        offsets = N_FEATURES * np.arange(len(texts) + 1)
        return {"features": to_list_array(text_features(texts).ravel(), offsets)}

    return map_texts(
        select_text(docs, "doc_id"), extract_features, "features array<float>"
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over ``features``, with the class prior used to fit it."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    bias: float = 0.0
    prior: float | None = None

    def score(self) -> Column:
        """Return the positive-class probability for the ``features`` column."""
        terms = F.zip_with(
            "features", F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return (1 + F.tanh((total(terms, 0.0) + self.bias) / 2)) / 2


def _distributed_mean(
    df: DataFrame, mean_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute a global mean over ``features`` from the per-batch means given by ``mean_fn``."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
        return len(rows) * np.append(mean_fn(rows.astype(float)), 1)

    shape = (len(mean_fn(np.zeros((1, N_FEATURES)))) + 1,)
    sums = sum_over_tasks(df.selectExpr("features", "'' AS text"), sum_batch, shape)
    return sums[:-1] / sums[-1]


def _negative_loss_and_gradient(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean logistic loss with all rows labelled negative, followed by its gradient."""
    logits = rows @ weights.astype(rows.dtype)
    grad = (1 + np.tanh(logits / 2)) @ rows / (2 * len(rows))
    return np.append(np.logaddexp(0, logits).mean(), grad)


def minimise_risk(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None,
    corpus: DataFrame | None = None,
) -> QualityModel:
    """Minimise the non-negative PU risk with logistic loss, using Adam.

    Without a ``prior``, the model only learns to separate trusted rows from unlabelled rows.

    If ``unlabelled`` is a sample of ``corpus``, the risk covers the full corpus. Its loss and
    gradient are aggregated on Spark, and the sample only estimates how they change between those
    passes (SVRG; Johnson and Zhang, "Predictive Variance Reduction", 2013).
    """
    if not len(trusted) or not len(unlabelled):
        return QualityModel()
    mean, variance = unlabelled.mean(axis=0), unlabelled.var(axis=0)
    if corpus is not None:
        moments = _distributed_mean(
            corpus, lambda rows: np.hstack([rows, rows**2]).mean(axis=0)
        )
        mean, mean_square = np.split(moments, 2)
        variance = np.maximum(mean_square - mean**2, 0)
    scale = np.sqrt(variance) + 0.01

    def standardise(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([(rows - mean) / scale, np.ones(len(rows))]).astype(
            rows.dtype
        )

    def compute_sampling_error(weights: np.ndarray) -> np.ndarray:
        exact = _distributed_mean(
            corpus, lambda rows: _negative_loss_and_gradient(standardise(rows), weights)
        )
        return _negative_loss_and_gradient(unlabelled, weights) - exact

    trusted, unlabelled = standardise(trusted), standardise(unlabelled)
    penalties = (
        [PENALTY] * (N_FEATURES - WORD_BUCKETS) + [WORD_PENALTY] * WORD_BUCKETS + [0]
    )
    decay = np.array(penalties) / len(trusted)
    pos_weight, pos_fraction = (1.0, 0.0) if prior is None else (prior, prior)

    def compute_gradient(
        weights: np.ndarray, error: np.ndarray, delta: np.ndarray
    ) -> np.ndarray:
        trusted_stats = _negative_loss_and_gradient(trusted, weights)
        unlabelled_stats = _negative_loss_and_gradient(unlabelled, weights) - error
        neg_risk = (
            unlabelled_stats[0] - error[1:] @ delta - pos_fraction * trusted_stats[0]
        )
        trusted_neg_grad = trusted_stats[1:]
        unlabelled_neg_grad = unlabelled_stats[1:]
        pos_grad = pos_weight * (trusted_neg_grad - trusted_mean)
        neg_grad = unlabelled_neg_grad - pos_fraction * trusted_neg_grad
        # A negative-class risk below zero indicates overfitting, so do gradient ascent on it instead.
        return (pos_grad + neg_grad if neg_risk >= 0 else -neg_grad) + decay * weights

    trusted_mean = trusted.mean(axis=0)
    weights, exp_avg, exp_avg_sq = np.zeros((3, N_FEATURES + 1))
    error, snapshot_weights = np.zeros(N_FEATURES + 2), weights.copy()
    for step in range(1, STEPS + 1):
        if corpus is not None and (step - 1) % STEPS_PER_PASS == 0:
            error, snapshot_weights = compute_sampling_error(weights), weights.copy()
        grad = compute_gradient(weights, error, weights - snapshot_weights)
        exp_avg += 0.1 * (grad - exp_avg)
        exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / STEPS) * direction
    unscaled = weights[:-1] / scale
    return QualityModel(
        tuple(unscaled.tolist()), float(weights[-1] - unscaled @ mean), prior
    )


def estimate_prior(
    marked: DataFrame, ranker: QualityModel, trusted_share: float
) -> float:
    """Estimate the class prior from all ``(features, trusted)`` rows held out from ``ranker``.

    Above a high enough score threshold nearly all rows are positive, so the prior is the fraction
    of all rows above it divided by the fraction of trusted rows above it. The threshold is chosen
    to minimise the upper confidence bound. Trusted rows are overrepresented in the ranker's
    training set, so the held-out rows are reweighted to match the corpus's ``trusted_share``.
    """
    histogram = (
        marked.groupBy(F.floor(ranker.score() * SCORE_BINS))
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )
    n_above = np.cumsum(
        [row[1:] for row in sorted(histogram, reverse=True)] or [[0, 0]], axis=0
    )
    n_above = n_above[n_above[:, 1] > 0]
    if not len(n_above):
        return 0.5
    trusted_frac = n_above[:, 1] / n_above[-1, 1]
    n_untrusted = n_above[:, 0] - n_above[:, 1]
    untrusted_frac = n_untrusted / n_untrusted[-1] if n_untrusted[-1] else trusted_frac
    overall_frac = trusted_share * trusted_frac + (1 - trusted_share) * untrusted_frac
    # Double the 95% confidence margin of the two fractions, since a threshold selected by chance
    # biases the estimate downward.
    margin = 2 * sum(math.sqrt(math.log(40) / (2 * n_rows)) for n_rows in n_above[-1])
    best_idx = np.argmin((overall_frac + margin) / trusted_frac)
    return float(
        np.clip(overall_frac[best_idx] / trusted_frac[best_idx], *PRIOR_LIMITS)
    )


def fit_quality_model(
    features_df: DataFrame, trusted: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit on materialized ``with_features`` output, given the ``doc_id`` of its ``trusted`` rows.

    Weights are fitted on the full corpus and a hash-based sample of at most ``sample_size`` trusted
    rows. The prior is estimated on all rows held out from the ranker's training set.
    """
    ids = materialize(
        select_columns(trusted, "doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "features"), 1)
    hashed_df = features_df.withColumn("ticket", sample_hash)
    labelled_df = lookup_join(hashed_df, ids, "doc_id", "left")
    n_rows, n_trusted = labelled_df.agg(F.count("*"), F.count("trusted")).first()

    def sample_by_hash(
        df: DataFrame, row_count: int
    ) -> tuple[np.ndarray, np.ndarray, Column]:
        # Prefilter within each task, so only hashes low enough to be sampled reach the sort.
        candidates = df.filter(
            F.col("ticket") / 2.0**63 * row_count < 1.2 * sample_size
        )
        sample = (
            candidates.select("ticket", "features")
            .orderBy("ticket")
            .limit(sample_size)
            .toArrow()
        )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_FEATURES)
        )
        hashes = sample["ticket"].to_numpy()
        in_train = F.expr(f"ticket % 2 = 0 AND ticket <= {hashes.max(initial=-1)}")
        return features, features[hashes % 2 == 0], in_train

    positives, pos_train, in_pos_train = sample_by_hash(
        labelled_df.filter("trusted"), n_trusted
    )
    unlabelled, unlabelled_train, in_unlabelled_train = sample_by_hash(
        hashed_df, n_rows
    )
    ranker = minimise_risk(pos_train, unlabelled_train, prior=None)
    holdout_df = labelled_df.filter(
        ~in_unlabelled_train & ~(F.col("trusted").isNotNull() & in_pos_train)
    )
    prior = estimate_prior(holdout_df, ranker, n_trusted / max(n_rows, 1))
    return minimise_risk(
        positives, unlabelled, prior, features_df if len(unlabelled) < n_rows else None
    )


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and the ``prior`` for each ``(doc_id, text)`` row.

    ``trusted`` holds the ``doc_id`` of known good documents; no negative examples are needed. A
    score depends only on the full text, so identical texts get the same score. Texts are read once.

    Null text is scored as an empty string. Rows with a null id are scored but never trusted.
    Duplicate rows are each counted and returned. With no trusted documents, every score is 0.5 and
    the prior is null. Empty input gives empty output. Other columns are ignored.
    """
    features_df = materialize(with_features(docs))
    model = fit_quality_model(features_df, trusted, sample_size)
    prior = F.lit(model.prior).cast("double")
    return features_df.select(
        "doc_id", model.score().alias("score"), prior.alias("prior")
    )
