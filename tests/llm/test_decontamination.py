"""Test benchmark decontamination against brute force. All items and paraphrases are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from newsgauge.llm.corpus import BENCHMARK, DOCUMENTS, select_text
from newsgauge.llm.decontamination import (
    LeakSettings,
    LcsMatcher,
    find_leaks,
    flag_contaminated,
)
from newsgauge.llm.latent_space import split_passages, fit_latent_space
from newsgauge.llm.queries import contamination_report
from newsgauge.llm.words import alphanumeric, split_words
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    VOCABULARY,
    make_documents_df,
    generate_words,
    make_df,
    stored,
    generate_text,
    with_edge_case_rows,
)


def lcs_length(item: list, other: list) -> int:
    return LcsMatcher(item).longest_with(other)


def replace_random_words(rng: Random, words: list[str], fraction: float) -> list[str]:
    indices = rng.sample(range(len(words)), int(fraction * len(words)))
    return ["other" if i in indices else word for i, word in enumerate(words)]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = Random(15)
    for _ in range(200):
        left, right = (rng.choices(range(5), k=rng.randrange(70)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for word in left:
            prev_row, row = row, [0]
            for i, other in enumerate(right):
                row.append(
                    prev_row[i] + 1 if word == other else max(prev_row[i + 1], row[-1])
                )
        assert lcs_length(left, right) == row[-1]


def test_latent_space_approximates_exact_svd(spark):
    corpora = [
        [generate_text(n, 90) for n in range(200)],
        [generate_text(-n, 30) for n in range(300, 330)],
    ]
    dfs = [select_text(make_documents_df(spark, enumerate(texts))) for texts in corpora]
    space = fit_latent_space(*dfs, rank=20, power_passes=2)

    def count_terms(texts: list[str]) -> np.ndarray:
        passages = split_passages(
            split_words(pa.array(texts), alphanumeric), space.column_of_slot
        )
        rows = np.split(passages.columns, passages.offsets[1:-1])
        return np.array(
            [np.bincount(row, minlength=len(space.word_vectors)) for row in rows]
        )

    counts = list(map(count_terms, corpora))
    idf = 1 + np.log(
        (1 + sum(map(len, counts))) / (1 + (np.vstack(counts) > 0).sum(axis=0))
    )
    unit_rows = [
        rows * idf / np.linalg.norm(rows * idf, axis=1, keepdims=True)
        for rows in counts
    ]
    matrix = np.vstack([rows / np.sqrt(len(rows)) for rows in unit_rows])
    basis = space.word_vectors / idf[:, None]
    assert np.allclose(basis.T @ basis, np.eye(20), atol=1e-4)
    assert np.sum((matrix @ basis) ** 2) > 0.99 * np.sum(
        np.linalg.svd(matrix)[1][:20] ** 2
    )


def test_report_flags_exactly_the_documents_containing_benchmark_items(
    spark, large_dir
):
    items, texts = (
        [
            (row_id, text.upper())
            for row_id, text in stored(large_dir, table, key, "text")
        ]
        for table, key in ((BENCHMARK, "item_id"), (DOCUMENTS, "doc_id"))
    )
    expected = {
        doc_id: [n for n, item in items if item in text] for doc_id, text in texts
    }
    report = contamination_report(spark, large_dir).collect()
    assert sum(map(bool, expected.values())) > 100 and len(report) == len(expected)
    assert all(row.contaminated == bool(row.item_ids) for row in report)
    assert {row.doc_id: row.item_ids for row in report} == expected


def test_paraphrase_recall_is_close_to_brute_force(spark, large_dir):
    rng = Random(16)
    items = stored(large_dir, BENCHMARK, "item_id", "text")
    items = {item_id: re.findall(r"\w+", text.lower()) for item_id, text in items}
    texts = [
        re.findall(r"\w+", t.lower())
        for (t,) in stored(large_dir, DOCUMENTS, "text")[:1200]
    ]
    injected = {doc_id: rng.choice(list(items)) for doc_id in range(0, len(texts), 2)}
    for doc_id, item_id in injected.items():
        pos = rng.randint(0, len(texts[doc_id]))
        texts[doc_id][pos:pos] = replace_random_words(
            rng, items[item_id], rng.choice([0.1, 0.2, 0.3])
        )

    def has_leak(words: list[str], item: list[str]) -> bool:
        windows = (
            words[i : i + 3 * len(item) + 32] for i in range(0, len(words), len(item))
        )
        return any(lcs_length(item, window) >= 0.4 * len(item) for window in windows)

    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_df(
        spark, BENCHMARK, [(n, " ".join(words)) for n, words in items.items()]
    )
    detected = {row[:2] for row in find_leaks(docs_df, benchmark_df).collect()}
    assert all(
        has_leak(texts[doc_id], items[item_id])
        for doc_id, item_id in detected | injected.items()
    )
    assert len(detected & injected.items()) >= 0.95 * len(injected)


def test_detects_short_quotes_in_large_benchmark(spark):
    rng = Random(18)
    items = [generate_words(rng, rng.randint(8, 20)) for _ in range(3000)]
    quotes = items[:600]
    # Insert a word after every fifth word so that only the latent search can find these quotes.
    for item in items[600:900]:
        quotes.append(
            [f"{word} other" if i % 5 == 4 else word for i, word in enumerate(item)]
        )
    texts = [
        [*generate_words(rng, rng.randint(0, 60)), *quote, *generate_words(rng, 40)]
        for quote in quotes
    ]
    # Words with high latent-space weights shift a window's embedding away from its quote.
    high_weight_words = VOCABULARY[50:150]
    for doc_id, quote in enumerate(quotes[:300]):
        texts[doc_id] = [
            *rng.sample(high_weight_words, 10) * 4,
            *quote,
            *rng.sample(high_weight_words, 10) * 4,
        ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs_df, make_df(spark, BENCHMARK, enumerate(map(" ".join, items)))
    ).collect()
    detected = {
        row.doc_id for row in leaks if row.doc_id == row.item_id and row.overlap == 1
    }
    n_missed = [
        len(set(doc_ids) - detected) for doc_ids in (range(600), range(600, 900))
    ]
    assert n_missed[0] == 0 and n_missed[1] <= 3, n_missed


def test_detects_long_exact_matches_and_paraphrases_missing_rare_words(spark):
    rng = Random(19)
    question = generate_words(rng, 59)
    essay = generate_words(rng, 400)
    common = VOCABULARY[:20]
    rare = [f"rare{n}" for n in range(20)]
    quotes = [
        question[:35],
        essay[100:138],
        essay[25:38],
        common + rare[:5],
        essay[25:37],
    ]
    texts = [
        [*generate_words(rng, 80), "quote", *quote, "unquote", *generate_words(rng, 80)]
        for quote in quotes
    ]
    texts += [generate_words(rng, 300) for _ in range(50)]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    items = enumerate(map(" ".join, [question, essay, common + rare]))
    leaks_df = find_leaks(docs_df, make_df(spark, BENCHMARK, items)).select(
        "doc_id", "item_id"
    )
    assert_same_rows(leaks_df, [(0, 0), (1, 1), (2, 1), (3, 2)])


def test_answer_confirms_borderline_match_and_edge_case_rows_are_fully_scanned(spark):
    rng = Random(17)
    question = generate_words(rng, 30)
    essay = generate_words(rng, 400)
    prefix = " ".join(question[:16])
    edited_prefix = " ".join([*question[:8], "other", *question[8:16]])
    texts = [
        "“" + ",\n".join(question).upper() + "”",
        f"{prefix} so it is forty two.",
        f"{prefix} so it is unknown.",
        " ".join([*generate_words(rng, 150_000), *question]),
        " ".join([*generate_words(rng, 50), *essay[100:200]]),
        " ".join(reversed(question)),
        f"{edited_prefix} so it is forty two.",
        f"{edited_prefix} so it is unknown.",
        *(generate_text(seed, 300) for seed in range(100, 150)),
    ]
    items = [(1, " ".join(question), "Forty-two")] * 2 + [(None, " ".join(essay))]
    items += [(2, None), (3, ""), (4, "one")]
    benchmark_df = make_df(spark, BENCHMARK.plus("answer"), items)
    small_block_settings = LeakSettings(block_bytes=1000)
    leaks_df = find_leaks(
        make_documents_df(spark, with_edge_case_rows(texts)),
        benchmark_df,
        small_block_settings,
    )
    assert Counter(
        (row.doc_id, row.item_id, row.has_answer) for row in leaks_df.collect()
    ) == Counter(
        [(0, 1, False)] * 2
        + [
            (None, 1, False),
            (1, 1, True),
            (2, 1, False),
            (3, 1, False),
            (4, None, False),
        ]
        + [(6, 1, True)]
    )


@pytest.mark.parametrize("n_docs", [0, 1])
def test_handles_empty_documents_or_benchmark(spark, n_docs):
    rows = [(None, generate_text(1, 30))]
    docs_df = make_documents_df(spark, rows[:n_docs])
    benchmark_df = make_df(spark, BENCHMARK, rows[n_docs:])
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert_same_rows(flagged_df.drop("item_ids"), [(None, False, 0.0)] * n_docs)
