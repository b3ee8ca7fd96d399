"""Corpus table definitions and helpers for selecting columns and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import Table
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import conform, table_path

CORPUS = "corpus"
DOCUMENTS = Table(
    CORPUS, "documents", ("doc_id bigint", "text", "lang", "source", "n_chars bigint")
)
LABELS = Table(CORPUS, "labels", ("doc_id bigint", "quality int"))
BENCHMARK = Table(CORPUS, "benchmark", ("item_id bigint", "text"))
PAGES = Table(CORPUS, "pages", ("page_id bigint", "url"))
CONVERSATIONS = Table(
    CORPUS, "conversations", ("conv_id bigint", "turn bigint", "role", "text")
)


def read_corpus(
    spark: SparkSession, folder: str, table: Table = DOCUMENTS
) -> DataFrame:
    """Read a corpus table and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(folder, table)), table)


def conform_to_schema(df: DataFrame, table: Table = DOCUMENTS) -> DataFrame:
    """Select only the table's columns and cast them to their declared types."""
    return conform(select_columns(df, *table.columns), table)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, taking the first match if a name is duplicated."""
    columns = df.columns
    renamed = df.toDF(*(f"column_{index}" for index in range(len(columns))))
    return renamed.select(
        *(F.col(f"column_{columns.index(name)}").alias(name) for name in names)
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_text(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` unchanged, plus ``text`` cleaned by ``sanitize_text``."""
    return select_columns(df, *passthrough_cols, "text").withColumn(
        "text", sanitize_text()
    )


def row_key() -> Column:
    """Build a composite key of id, source and text hash, since ids may be null or duplicated."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column ``excluded_keys`` DataFrame.

    No text is shuffled as long as the excluded keys are small enough to broadcast.
    """
    keys = materialize(excluded_keys.toDF("row_key").distinct())
    keyed = docs.withColumn("row_key", key)
    return lookup_join(keyed, keys, "row_key", "left_anti").drop("row_key")
