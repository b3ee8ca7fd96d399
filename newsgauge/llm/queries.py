"""Queries that run each operator on a full corpus table with production settings.

The results are reports: text, spans and token ids produced by an operator are summarized as counts
and hashes, so two runs can be compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.llm.chat_examples import build_chat_examples, parse_turns, loss_mask_text
from newsgauge.llm.corpus import BENCHMARK, LABELS, PAGES, read_corpus
from newsgauge.llm.decontamination import flag_contaminated
from newsgauge.llm.expressions import count_where, format_spans
from newsgauge.llm.jaccard_join import find_near_duplicates
from newsgauge.llm.packing import tokenize_and_split, pack_pieces
from newsgauge.llm.personal_data import CERTAIN_KINDS, find_pii
from newsgauge.llm.quality_classifier import score_quality
from newsgauge.llm.quality_rules import SIGNALS, evaluate_documents
from newsgauge.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from newsgauge.llm.token_counts import (
    max_prefix_length,
    count_prefix_tokens,
    total_tokens,
)
from newsgauge.llm.tokenizer_support import tokenizer_path
from newsgauge.llm.url_filter import apply_url_rules

QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# URL allow and block rules for the crawl.
URL_RULES = """
VALUES ('com', '/', 'allow'),
       ('example.com', '/en/', 'block'),
       ('www.example.com', '/en/', 'allow'),
       ('net', '/es/', 'block'),
       ('net', '/fr/', 'block') AS rules (host, path, action)
"""


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out a quarter of the labels for model evaluation."""
    positives_df = read_corpus(spark, data_dir, LABELS).filter(
        (F.col("quality") == 1) & ~_is_held_out()
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(read_corpus(spark, data_dir), positives_df).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "prior"
    )


def _span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash each document's spans of the ``base_kinds``, and list all of its spans."""

    def count_kind(kind: str) -> Column:
        return count_where(F.col("spans"), lambda s: s["kind"] == kind).alias(
            f"n_{kind}"
        )

    base_spans = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    return spans_df.select(
        "doc_id",
        *map(count_kind, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    return _span_report(find_pii(read_corpus(spark, data_dir)), CERTAIN_KINDS)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and by which one."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, BENCHMARK)
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report signals and verdict per document; ``base_failed`` flags short or repetitive text."""
    return evaluate_documents(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *SIGNALS,
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_rejected",
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and how many characters fit the token limit."""
    model_path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_prefix_tokens(read_corpus(spark, data_dir), model_path).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_tokens().cast("long").alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).cast("long").alias("chars_within_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    return apply_url_rules(read_corpus(spark, data_dir, PAGES), spark.sql(URL_RULES))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of near-duplicate links."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format conversations as examples, then hash the re-parsed turns and the loss-mask text."""

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_df = build_chat_examples(turns_df, keep_unanswered=True).select(
        "conv_id",
        F.struct("n_turns", loss_mask_text().alias("text")).alias("trained"),
        "trainable",
        F.length("text").alias("n_chars"),
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
    )
    turns_text = F.array_join(F.transform("turns", format_turn), "")
    loss_text = F.array_join(F.sort_array(F.collect_list("trained"))["text"], "")
    return parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(turns_text, 256)).alias("turns_sha256"),
        F.sum(F.length("trained.text")).alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    return _span_report(
        find_secrets(read_corpus(spark, data_dir)), list(KNOWN_PATTERNS)
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Pack documents and return each piece's position, checksum and, optionally, token ``ids``."""
    pieces_df = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    key_cols = ["doc_id", "piece", "start"]
    token_cols = ["ids"] if with_ids else []
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids"))
    packed_df = pack_pieces(checksummed_df, [*key_cols, "ids_crc32", *token_cols])
    return packed_df.select(
        *key_cols, "length", "ids_crc32", "sequence_id", "offset", *token_cols
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir)
