"""Five-stage pipeline that converts a raw corpus into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
return exactly the documents table schema and drop any extra columns. Rows are identified by
content, so ids may be null or duplicated. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.llm.corpus import (
    BENCHMARK,
    conform_to_schema,
    read_corpus,
    row_key,
    exclude_keys,
)
from newsgauge.llm.decontamination import drop_contaminated
from newsgauge.llm.jaccard_join import drop_near_duplicates
from newsgauge.llm.personal_data import redact_pii
from newsgauge.llm.quality_rules import evaluate_documents
from newsgauge.llm.queries import pack_documents
from newsgauge.sources.files import TemporaryFolder
from newsgauge.sources.scratch import scratch_scope, shared_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null or empty text and rejected hosts."""
    docs = conform_to_schema(docs)
    evaluated = evaluate_documents(docs.withColumn("doc_id", row_key()))
    return exclude_keys(docs, row_key(), evaluated.filter("NOT kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, BENCHMARK))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted = conform_to_schema(docs).withColumn(
        "text", redact_pii(F.make_valid_utf8("text"))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position. Null or empty text yields only EOS."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is checkpointed to shared scratch storage and released only after the next
    stage's output has been written.
    """
    docs = read_corpus(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, shared_root(spark), f"newsgauge-{name}")
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder.uri)
        if previous_folder:
            previous_folder.release()
        docs = spark.read.schema(result.schema).parquet(folder.uri)
        previous_folder = folder
    return docs
