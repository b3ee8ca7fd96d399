"""Helpers for building small test tables. All events, names, outlets and URLs are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from newsgauge.model import (
    DIMENSIONS,
    EVENT_FACT,
    EVENT_FEED,
    LANDED_LINES,
    MENTION_FEED,
    UNKNOWN,
    WIDE_ROWS,
    Dimension,
    Table,
)

INPUT_TABLES = (
    EVENT_FEED,
    MENTION_FEED,
    LANDED_LINES.plus("line_id bigint"),
    EVENT_FACT,
    *(dimension.code_table for dimension in DIMENSIONS),
    *(dimension.stored for dimension in DIMENSIONS),
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(3,1)": pa.decimal128(3, 1),
    "timestamp_ntz": pa.timestamp("us"),
}

KNOWN_CODES = {
    "actcd": ["GOV", "MIL", UNKNOWN],
    "evntcd": ["010", "020", "190"],
    "cntrycd": ["AAA", "BBB", "CCC"],
    "relcd": ["SUN", UNKNOWN],
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table: Table, rows: Iterable[Mapping]):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def append_rows(folder: Path | str, table: Table, rows: Iterable[Mapping]) -> None:
    """Append rows to a table under ``folder`` as one new Parquet file."""
    dataset_dir = Path(folder) / f"{table.name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), dataset_dir / f"{uuid4().hex}.parquet"
    )


def write_input_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Append to every input table under ``folder``; unspecified tables get a file with no rows."""
    for table in INPUT_TABLES:
        append_rows(folder, table, rows_by_table.pop(table.name, []))
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def listing(dimension: Dimension, code: str | None, **labels) -> dict:
    """Build a code table row, deriving any unspecified labels from the code."""
    return {
        dimension.code: code,
        **{name: f"{name} {code}" for name in dimension.labels},
        **labels,
    }


def make_code_tables() -> dict[str, list[dict]]:
    return {
        d.code_table.name: [listing(d, c) for c in KNOWN_CODES[d.code]]
        for d in DIMENSIONS
    }


def make_dimension_members() -> dict[str, list[dict]]:
    """Build one member per known code, assigning surrogate keys from 0 in list order."""
    return {
        d.stored.name: [
            {d.key: key, **listing(d, c)} for key, c in enumerate(KNOWN_CODES[d.code])
        ]
        for d in DIMENSIONS
    }


def event(event_id: str | None = "1", at: str = "2019-02-05 10:00", **fields) -> dict:
    file_ts = datetime.fromisoformat(at)
    return {
        "globaleventid": event_id,
        "day": f"{file_ts:%Y%m%d}",
        "month": f"{file_ts:%Y%m}",
        "year": f"{file_ts:%Y}",
        "actorname": "NORTH CABINET",
        "cntrycd": "AAA",
        "actcd": "GOV",
        "evntcd": "010",
        "goldsteinscale": "1.0",
        "nummentions": "3",
        "file_ts": file_ts,
        **fields,
    }


def mention(event_id: str | None = "1", at: str = "2019-02-05 10:15", **fields) -> dict:
    return {
        "globaleventid": event_id,
        "tbrmved3": "1",
        "newsource": "post.example",
        "evntname": "https://post.example/1",
        "file_ts": datetime.fromisoformat(at),
        **fields,
    }


def fact(
    event_id: int = 1, date_key: int = 20190205, rating: str | None = "1.0", **fields
) -> dict:
    return {
        "globaleventid": event_id,
        "date_key": date_key,
        **{dimension.key: 0 for dimension in DIMENSIONS},
        "evntname": "https://post.example/1",
        "actorname": "NORTH CABINET",
        "goldstein_scale": rating and Decimal(rating),
        "num_mentions": 3,
        "evnt_cnt": 1,
        **fields,
    }


def make_wide_row(event_id: str | None = "1", **fields) -> dict:
    row = {
        **mention(event_id),
        **event(event_id),
        "month": "02",
        "relcd": UNKNOWN,
        **fields,
    }
    for dimension in DIMENSIONS:
        row = {**listing(dimension, row[dimension.code]), **row}
    return {column: row[column] for column in WIDE_ROWS.columns}


def quoted(value: str | None) -> str:
    if value and not value.startswith('"') and "\t" not in value:
        return value
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def staging_line(event_id: str | None = "1", **fields) -> str:
    return "\t".join(map(quoted, make_wide_row(event_id, **fields).values()))


def format_raw_line(row: Mapping, feed: Table) -> str:
    """Serialize a feed row in the provider's TSV format, including unused trailing fields."""
    return "\t".join(
        [*(row.get(name) or "" for name in feed.columns[:-1]), "more", "", "fields"]
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_landing_files(
    landing_dir: Path, events: Iterable[Mapping] = (), mentions: Iterable[Mapping] = ()
) -> str:
    """Write raw feed files and code tables to a landing directory."""
    for feed, path_template, rows in (
        (EVENT_FEED, "events/{:%Y%m%d%H%M%S}.export.csv", list(events)),
        (MENTION_FEED, "articles/{:%Y%m%d%H%M%S}.mentions.csv", list(mentions)),
    ):
        for file_ts in {row["file_ts"] for row in rows}:
            lines = [
                format_raw_line(row, feed) for row in rows if row["file_ts"] == file_ts
            ]
            write_lines(landing_dir / path_template.format(file_ts), lines)
    for dimension in DIMENSIONS:
        code_rows = make_code_tables()[dimension.code_table.name]
        write_lines(
            landing_dir / "dimensions" / dimension.code_file, map(json.dumps, code_rows)
        )
    return str(landing_dir)
