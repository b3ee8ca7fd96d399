"""Test raw feed files and quoted delimited text. The malformed lines used here are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from newsgauge.model import EVENT_FACT, LOAD_ID, QUARANTINE, STAGING, Table
from newsgauge.plans.production import export_table, import_export
from newsgauge.plans.stage import bulk_load
from newsgauge.quality.checks import QualityError
from newsgauge.sources.delimited import read_lines, read_text, split_lines, write_text
from tests.compare import assert_same_rows
from tests.tables import fact, frame, write_lines

FUZZ_ALPHABET = [
    '"',
    '"',
    '""',
    "\t",
    "\t",
    "\t",
    "a",
    " ",
    "\\",
    "\r",
    "\0",
    "#",
    "é",
    ",",
]


def generate_fuzz_texts(count: int, max_tokens: int, alphabet: list[str]) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_tokens)))
        for _ in range(count)
    ]


def reference_split_line(line: str) -> list[str | None] | None:
    """Parse a tab-delimited line character by character, returning None for malformed quoting."""
    fields, pos = [], 0
    while pos <= len(line):
        if line.startswith('"', pos):
            value, pos = "", pos + 1
            while line.startswith('""', pos) or not line.startswith('"', pos):
                if pos >= len(line):
                    return None
                value += line[pos]
                pos += 2 if line[pos] == '"' else 1
            pos += 1
            if line[pos : pos + 1] not in ("", "\t"):
                return None
        else:
            value = line[pos:].partition("\t")[0]
            pos += len(value)
        fields.append(value or None)
        pos += 1
    return fields


def test_split_lines_matches_reference_parser(spark):
    lines = [
        "",
        "\t" * 30_000,
        "x" * 50_000 + "\t\t",
        *generate_fuzz_texts(20_000, 12, FUZZ_ALPHABET),
    ]
    rows = split_lines(
        spark.createDataFrame(pa.table({"line": lines})), ["a", "b", "c"]
    ).collect()
    assert sum(row.well_formed for row in rows) > 1000
    for row in rows:
        fields = reference_split_line(row.line)
        assert row.well_formed == (fields is not None and len(fields) == 3), repr(
            row.line
        )
        assert not row.well_formed or [row.a, row.b, row.c] == fields, repr(row.line)


def test_export_overwrites_previous_export_and_round_trips(spark, warehouse, tmp_path):
    texts = [None, *generate_fuzz_texts(3000, 5, [*FUZZ_ALPHABET, "\n"])]
    facts_df = frame(
        spark,
        EVENT_FACT,
        [fact(2**63 - 1 - n, evntname=t) for n, t in enumerate(texts)],
    )
    export_dir = tmp_path / "export"
    export_table(frame(spark, EVENT_FACT, [fact(0)]), EVENT_FACT, str(export_dir))
    export_table(facts_df, EVENT_FACT, str(export_dir))
    import_export(warehouse, EVENT_FACT, str(export_dir), "copy")

    assert {path.suffix for path in export_dir.glob("part-*")} == {".gz"}
    assert_same_rows(warehouse.read(EVENT_FACT).drop(LOAD_ID), facts_df.collect())


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    write_lines(tmp_path / "notes.txt", ["keep me"])
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_table(frame(spark, EVENT_FACT, [fact()]), EVENT_FACT, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_import_fails_on_out_of_range_value(warehouse, tmp_path):
    valid_line = "1\t20190205\t0\t0\t0\t0\ta\tb\t1.0\t3\t1"
    write_lines(
        tmp_path / "export/part.csv", [valid_line, valid_line.replace("1.0", "123.4")]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        import_export(warehouse, EVENT_FACT, str(tmp_path / "export"), "copy")
    assert warehouse.read(EVENT_FACT).isEmpty()


def test_write_text_appends_without_deduplicating(spark, tmp_path):
    facts_df = frame(spark, EVENT_FACT, [fact(1), fact(2)])
    for _ in range(2):
        write_text(facts_df, str(tmp_path))
    assert_same_rows(
        read_text(spark, str(tmp_path), EVENT_FACT), facts_df.collect() * 2
    )


def test_bulk_load_appends_by_position_and_quarantines_invalid_lines(
    spark, warehouse, tmp_path
):
    table = Table(STAGING, "counts", ("code", "n int"))
    write_lines(
        tmp_path / "in/new/a b.csv", ["010\t1", '"x\ty"\t', "010\tmany", '"open\t1']
    )
    write_lines(tmp_path / "in/old/c.csv", ["020\t2"])
    lines_df = read_lines(spark, str(tmp_path / "in"))

    with pytest.raises(QualityError, match="1 x invalid n.*1 x malformed line"):
        bulk_load(warehouse, table, lines_df, "new/", strict=True)
    assert warehouse.read(table).isEmpty()

    bulk_load(warehouse, table, lines_df, "new/")
    assert_same_rows(warehouse.read(table), [("010", 1), ("x\ty", None)])
    assert_same_rows(
        warehouse.read(QUARANTINE).drop(LOAD_ID),
        [
            ("new/a b.csv", "010\tmany", "invalid n"),
            ("new/a b.csv", '"open\t1', "malformed line"),
        ],
    )
    bulk_load(warehouse, table, lines_df, "old/")
    assert warehouse.read(table).count() == 3
