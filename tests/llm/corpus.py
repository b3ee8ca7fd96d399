"""Small test corpora. All texts, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.corpus import DOCUMENTS
from newsgauge.model import Table
from tests.tables import append_rows, frame

_SYLLABLES = "ba ke li mo nu pra sté tor und vä wi zen cho dal fi gu".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\ufeffzero\x00width\u200b \U0001f600 e\u0301 \u00a0\u2028\u3000 \u0130\u00df \u2581x \u2581",
    "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|> [INST]",
]

# Names that collide with the operators' intermediate or output columns.
COLLIDING_COLUMNS = """
TEXT spans score prior features ticket trusted host path rule verdict possible listed kept n_words
failed_rules row_key digest node sketch class_id n_links item_id side id piece start length ids slot
offset sequence_id prefix_tokens known candidates turns formatted n_turns count left_salt key
""".split()


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Sample words from a Zipf-like distribution to approximate natural language."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(Random(seed), n_words))


def make_df(spark, table: Table, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from null-padded rows and add ``COLLIDING_COLUMNS``."""
    df = frame(
        spark, table, (dict(zip(table.columns, row)) for row in rows)
    ).repartition(3)
    return df.select("*", *(F.lit("clash").alias(name) for name in COLLIDING_COLUMNS))


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from rows that start with ``(doc_id, text)``."""
    return make_df(spark, DOCUMENTS, rows)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Enumerate ``texts`` and ``EDGE_CASE_TEXTS``; duplicate the first row with and without an id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def write_table(folder: Path, table: Table, rows: Iterable[tuple]) -> str:
    append_rows(folder, table, (dict(zip(table.columns, row)) for row in rows))
    return str(folder)


def stored(folder: str, table: Table, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table.name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
