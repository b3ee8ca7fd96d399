"""Test near-duplicate detection against an all-pairs comparison. The edited texts are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from newsgauge.llm import jaccard_join
from newsgauge.llm.arrays import mix64
from newsgauge.llm.corpus import DOCUMENTS
from newsgauge.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from newsgauge.llm.minhash import MinHash
from newsgauge.llm.queries import near_duplicate_clusters
from newsgauge.operators import joins
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    stored,
    generate_text,
    with_edge_case_rows,
)


def reference_clusters(
    rows: list[tuple], threshold: float = 0.8, width: int = 5
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {
            " ".join(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
        }

    shingles = [get_shingles(text) for _, text in rows]
    n_links = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared / (len(shingles[a]) + len(shingles[b]) - n_shared) >= threshold:
            n_links.update([a, b])
            if clusters[a] is not clusters[b]:
                for i in (merged := clusters[a] | clusters[b]):
                    clusters[i] = merged
    class_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], class_ids[i], len(clusters[i]), n_links[i])
        for i, row in enumerate(rows)
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    indices = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if i in indices else word for i, word in enumerate(words)
    ]


def test_report_matches_all_pairs_comparison(spark, sample_dir):
    rows = stored(sample_dir, DOCUMENTS, "doc_id", "text")
    expected = reference_clusters(rows)
    assert len({class_id for _, class_id, *_ in expected}) < len(
        {text for _, text in rows}
    )
    assert_same_rows(
        near_duplicate_clusters(spark, sample_dir).drop("is_representative"), expected
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.6, 3)])
def test_tiling_large_groups_preserves_all_matches(
    spark, settings, monkeypatch, threshold, width
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(joins, "LOOKUP_BYTES", 0 if width == 3 else joins.LOOKUP_BYTES)
    rng = Random(14)
    template, passage, long_doc, *chain = (
        generate_words(rng, n_words) for n_words in (120, 60, 40_000, 100)
    )
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, template, rng.randrange(4)) for _ in range(150)
    ] + chain
    texts += [passage + generate_words(rng, rng.randrange(40)) for _ in range(60)]
    # These have 8 and 10 five-word shingles, giving a Jaccard similarity of exactly 0.8.
    texts += [list("abcdefghijkl"), list("ABCDEFGHIJKLMN")]
    texts += [long_doc, apply_random_edits(rng, long_doc, 300), long_doc[:9000]]
    rows = with_edge_case_rows(map(" ".join, texts))
    tiled_settings = JoinSettings(
        threshold, width, part_nodes=20, block_nodes=25, block_shingles=30_000
    )
    clusters_df = find_near_duplicates(make_documents_df(spark, rows), tiled_settings)
    expected = reference_clusters(rows, threshold, width)
    assert_same_rows(clusters_df.drop("is_representative"), expected)
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows), tiled_settings)
    assert_same_rows(
        deduped_df.select("doc_id"), {(class_id,) for _, class_id, *_ in expected}
    )


@pytest.fixture
def n_verified(monkeypatch) -> list[int]:
    """Record how many texts each join in a test sends to exact verification."""
    verify, counts = jaccard_join._verify, []

    def verify_spy(requests, settings):
        counts.append(requests.count())
        return verify(requests, settings)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return counts


def test_deduplicates_template_variants_without_all_pairs_verification(
    spark, n_verified
):
    rng = Random(23)
    template = generate_words(rng, 150)
    # After three edits, similarity is at least 0.81 to the template and about 0.67 between variants.
    texts = [*(apply_random_edits(rng, template, 3) for _ in range(10_000)), template]
    texts.append(template[:110] + generate_words(rng, 40))
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert_same_rows(deduped_df.select("doc_id"), [(0,), (len(texts) - 1,)])
    assert n_verified[0] < 3 * len(texts)


def test_dense_cluster_avoids_all_pairs_verification(spark, n_verified):
    rng = Random(19)
    template = generate_words(rng, 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, template, 1)))
        for doc_id in range(10_000)
    ]
    clusters_df = find_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        clusters_df.groupBy("class_id", "n_links").count(), [(0, 9999, 10_000)]
    )
    assert n_verified[0] < 3 * len(rows)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash = MinHash(0.8, JoinSettings.tolerance)
    n_pairs = 3000

    def count_unpruned_pairs(n_shared: int) -> int:
        starts = 1000 * np.arange(n_pairs)[:, None] + [0, 90 - n_shared]
        hashes = mix64((starts[:, :, None] + np.arange(90)).astype(np.uint64).ravel())
        sketches = minhash.sketch(hashes, 90 * np.arange(2 * n_pairs + 1))
        return len(
            minhash.survivors(sketches, *np.arange(2 * n_pairs).reshape(-1, 2).T)
        )

    assert (
        count_unpruned_pairs(80) == n_pairs
        and count_unpruned_pairs(60) < 0.01 * n_pairs
    )
    min_matches = minhash.fewest_equal[0]
    posterior_below_min, posterior_at_min = minhash.posterior(
        np.array([min_matches - 1, min_matches]), 24
    )
    assert posterior_below_min < minhash.tolerance <= posterior_at_min


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 200) for seed in range(4))
    expected = [
        (1, a, "de"),
        (None, b, "de"),
        (1, c, "de"),
        (7, d, "de"),
        (8, None, "de"),
    ]
    duplicates = [
        (1, a, "en"),
        (1, a, "de"),
        (2, f"{a} x"),
        (None, a),
        (None, b, "en"),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    assert deduped_df.columns == DOCUMENTS.columns
    assert_same_rows(deduped_df.select("doc_id", "text", "lang"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
