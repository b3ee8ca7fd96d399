"""Test removal of benchmark-contaminated documents. All items and texts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from newsgauge.llm.corpus import BENCHMARK, DOCUMENTS
from newsgauge.llm.decontamination import LeakSettings, drop_contaminated
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_df


def generate_text_bytes(seed: int, n_words: int) -> bytes:
    return b" ".join(
        b"w%d" % word for word in Random(seed).choices(range(5000), k=n_words)
    )


BENCHMARK_ITEMS = [
    (item_id, generate_text_bytes(item_id, 30).decode()) for item_id in range(12)
]
CLEAN_ROWS = [
    (1, generate_text_bytes(100, 200), "en", "a", 7),
    (1, generate_text_bytes(100, 200), "en", "a", 7),
    (None, generate_text_bytes(101, 200_000), None, None, None),
    (2, None, "en", "a", 0),
    (3, b"", "en", "a", 0),
    (4, b"not \xff\xc3 UTF-8", "en", "a", 12),
]
CONTAMINATED_ROWS = [
    (
        doc_id,
        b"%s %s \xff" % (generate_text_bytes(200 + item_id, 90), item.encode()),
        "en",
        "a",
        7,
    )
    for item_id, item in BENCHMARK_ITEMS
    for doc_id in (1, None)
]


def make_documents_df(spark, rows):
    schema = "doc_id long, text binary, lang string, source string, n_chars long"
    df = spark.createDataFrame(rows, schema).withColumn("text", F.expr("string(text)"))
    return df.selectExpr("*", "1 AS original", "2 AS row_key")


def cast_text_to_binary(df):
    return df.withColumn("text", F.expr("binary(text)"))


@pytest.mark.parametrize("settings", [LeakSettings(), LeakSettings(block_bytes=1000)])
def test_drops_contaminated_rows_and_preserves_clean_rows(spark, settings):
    benchmark_df = make_df(spark, BENCHMARK, BENCHMARK_ITEMS)
    clean_df = drop_contaminated(
        make_documents_df(spark, CLEAN_ROWS + CONTAMINATED_ROWS), benchmark_df, settings
    )
    assert clean_df.columns == list(DOCUMENTS.columns)
    assert_same_rows(cast_text_to_binary(clean_df), CLEAN_ROWS)
    if settings == LeakSettings():
        assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_tables_drop_nothing(spark):
    empty_benchmark_df, benchmark_df = (
        make_df(spark, BENCHMARK, rows) for rows in ([], BENCHMARK_ITEMS)
    )
    assert_same_rows(
        cast_text_to_binary(
            drop_contaminated(
                make_documents_df(spark, CONTAMINATED_ROWS), empty_benchmark_df
            )
        ),
        CONTAMINATED_ROWS,
    )
    assert drop_contaminated(make_documents_df(spark, []), benchmark_df).collect() == []
