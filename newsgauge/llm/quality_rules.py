"""Rule-based quality filtering for documents and hosts, using only built-in Spark functions.

If most of a host's documents fail, its remaining documents are rejected too. Each host's failure
rate is shrunk toward the mean host rate using a beta prior fitted to all hosts, so a small site is
not rejected because of a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.corpus import select_text
from newsgauge.llm.expressions import let, total
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.scratch import materialize, materialize_with_metrics

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lower and upper bounds on the prior strength, as a pseudo-count of documents per host.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules and the per-host failure rate.

    A host is rejected when its smoothed failure rate is more than ``host_deviations`` posterior
    standard deviations above both ``max_host_failures`` and the mean host failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbols_per_word: float = 0.1
    mean_word_chars: tuple[float, float] = (3.0, 10.0)
    max_host_failures: float = 0.5
    host_deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the ``text_signals`` columns."""
        n_words = F.col("n_words")
        min_chars, max_chars = (limit * n_words for limit in self.mean_word_chars)
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "repeated_lines": (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            ),
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "word_length": ~F.col("word_chars").between(min_chars, max_chars),
        }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(WINDOW_WORDS)
        return total(
            F.transform(
                starts, lambda pos, i: F.least(width, F.get(starts, i + 1) - pos)
            )
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    def build_ngram(last_word: Column, i: Column) -> Column:
        return F.concat_ws(
            " ", *(words[i + step] for step in range(WINDOW_WORDS - 1)), last_word
        )

    return let(
        F.transform(F.slice(words, WINDOW_WORDS, F.size(words)), build_ngram),
        count_from_ngrams,
    )


def text_signals(text: Column) -> Column:
    """Return a struct of the text's ``SIGNALS`` and ``n_lines``, its number of non-blank lines."""

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def check_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return each document's ``doc_id``, ``host``, signals and ``failed_rules`` (rule names)."""
    signals_df = select_text(docs, "doc_id", host_col).select(
        "doc_id",
        F.col(host_col).alias("host"),
        F.inline(F.array(text_signals(F.col("text")))),
    )
    failed_rules = [
        F.when(failed, name) for name, failed in thresholds.failures().items()
    ]
    return signals_df.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )


def fit_beta_prior(
    mean: float, variance: float, mean_inverse_size: float
) -> tuple[float, float]:
    """Estimate ``(alpha, beta)`` for the prior on host failure rates by the method of moments.

    Part of the observed variance is sampling noise from small hosts, which is subtracted first.
    """
    min_strength, max_strength = PRIOR_STRENGTHS
    max_var = mean * (1 - mean)
    between_host_var = variance - max_var * mean_inverse_size
    strength = (
        (max_var - variance) / between_host_var
        if between_host_var > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    checked_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate ``check_documents`` output by host: failures per rule, smoothed rate, verdict."""
    failure_counts = [
        F.count_if(F.array_contains("failed_rules", name)).alias(f"n_failed_{name}")
        for name in thresholds.failures()
    ]
    failure_rate = F.col("n_failed") / F.col("n_docs")
    host_stats_df, moments = materialize_with_metrics(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS n_docs"),
            F.expr("count_if(size(failed_rules) > 0) AS n_failed"),
            *failure_counts,
        ),
        mean=F.avg(failure_rate),
        variance=F.var_pop(failure_rate),
        mean_inverse_size=F.avg(1 / F.col("n_docs")),
    )
    alpha, beta = fit_beta_prior(
        **{name: value or 0.0 for name, value in moments.items()}
    )
    effective_n = F.col("n_docs") + alpha + beta
    smoothed_rate = (F.col("n_failed") + alpha) / effective_n
    lower_bound = smoothed_rate - thresholds.host_deviations * F.sqrt(
        smoothed_rate * (1 - smoothed_rate) / (effective_n + 1)
    )
    max_rate = max(thresholds.max_host_failures, alpha / (alpha + beta))
    return host_stats_df.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": lower_bound > max_rate}
    )


def evaluate_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return ``check_documents`` output plus ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. Text is read once, and
    only the counts are materialized and joined. Host skew is handled by partial aggregation in each
    task and by salting the join, unless the host table is small enough to broadcast.

    Null or empty text has no words and fails as too short; long text is not truncated. A value
    equal to a threshold passes. Documents with a null host skip the host check. Null ids are
    preserved, and duplicate rows are each counted and returned. Empty input gives empty output.
    Other columns are ignored.
    """
    checked_df = materialize(check_documents(docs, thresholds, host_col))
    host_verdicts_df = evaluate_hosts(checked_df, thresholds).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        lookup_join(checked_df, host_verdicts_df, "host", "left")
        .fillna({"host_rejected": False})
        .select(*checked_df.columns, "host_failure_rate", "host_rejected")
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )
