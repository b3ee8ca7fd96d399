"""Read and write quoted TSV, the interchange format for staging files and fact exports.

There is no header; fields map to columns by position. A field that starts with a double quote
extends to its closing quote. Within it, tabs are literal and quotes are escaped by doubling.
Backslashes are always literal.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import Table
from newsgauge.sources.files import Folder, isolated_append_options

QUOTED_TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    # The default is the NUL character, which would strip NULs from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline values make files unsplittable, so cap their size. This many wide rows is about 130 MB.
ROWS_PER_FILE = 400_000

# Matches one quoted or unquoted field. Possessive quantifiers keep matching linear on any input.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^\t]*+)'

# Lines up to this size cannot hit Spark's 20,480-column parser limit, which fails the whole job.
_SAFE_BYTES = 20_000

# A Unicode noncharacter, for parser options that cannot be disabled but must never match.
SENTINEL_CHAR = chr(0xFFFF)


def rows_per_file(spark: SparkSession) -> int:
    """Return the maximum rows per text file: the session's limit if set, else the default."""
    limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    return limit if limit > 0 else ROWS_PER_FILE


def write_text(
    df: DataFrame,
    path: str,
    mode: str = "append",
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> None:
    """Write TSV in column order, capping rows per file. ``overwrite`` replaces the whole export."""
    if mode == "overwrite":
        Folder(df.sparkSession, path).require_only_output()
    (
        df.write.mode(mode)
        .options(**QUOTED_TSV_OPTIONS, **isolated_append_options())
        .options(compression=compression, partitionOverwriteMode="static")
        .option("maxRecordsPerFile", rows_per_file(df.sparkSession))
        .partitionBy(*partition_by)
        .csv(path)
    )


def read_text(
    spark: SparkSession,
    path: str,
    table: Table,
    keep_empty: bool = False,
    **options: str,
) -> DataFrame:
    """Read trusted files with the table's schema, failing on any malformed value.

    Values may span lines. Empty strings are read as null unless ``keep_empty`` is set, which
    distinguishes quoted empty fields from missing ones. Partition columns come from ``name=value``
    folders.
    """
    return (
        spark.read.schema(table.schema)
        .options(**QUOTED_TSV_OPTIONS, **options, multiLine="true", mode="FAILFAST")
        .option("nullValue", SENTINEL_CHAR if keep_empty else "")
        .csv(path)
    )


def read_prefix(spark: SparkSession, prefix: str, table: Table) -> DataFrame:
    """Read a folder recursively with ``read_text``, or match by path prefix if it doesn't exist."""
    pattern = _escape_glob(prefix) + ("" if Folder(spark, prefix).exists() else "*")
    return read_text(spark, pattern, table, recursiveFileLookup="true")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_delimited_line(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a quoted TSV line."""
    return F.to_csv(F.expr(f"struct({', '.join(columns)})"), QUOTED_TSV_OPTIONS)


def with_paths(text_df: DataFrame, folder: str) -> DataFrame:
    """Convert a batch or streaming text source to ``(path, line, block)`` rows.

    ``path`` is relative to the folder. ``block`` is the starting byte offset of the file split.
    """
    root = urlsplit(Folder(text_df.sparkSession, folder).encoded_uri)
    prefix = root.path.rstrip("/") + "/"
    # A local path may be reported with either one or three slashes after its scheme.
    path_start = (
        len(f"{root.scheme}://{root.netloc}" if root.netloc else f"{root.scheme}:") + 1
    )
    uri = F.col("_metadata.file_path")
    encoded_path = F.substr(uri, F.locate(prefix, uri, path_start) + len(prefix)).alias(
        "encoded"
    )
    return text_df.select(
        encoded_path, "value", "_metadata.file_block_start"
    ).selectExpr(
        "if(contains(encoded, '%'), url_decode(replace(encoded, '+', '%2B')), encoded) AS path",
        "value AS line",
        "file_block_start AS block",
    )


def read_lines(
    spark: SparkSession, folder: str, names: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively read a folder, or the named entries in it, as ``(path, line, block)`` rows."""
    paths = [_escape_glob(f"{folder}/{name}") for name in names]
    return with_paths(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True), folder
    )


def split_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``line`` into string columns and add a ``well_formed`` flag. Empty fields are null.

    Use this for untrusted files. Lines are parsed independently, so an unclosed quote invalidates
    only its own line. Each line must have exactly one field per column.
    """
    schema = ", ".join(f"{name} string" for name in (*columns, "misfit"))
    options = {**QUOTED_TSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    # Spark's parser tolerates malformed quoting, so validate lines containing quotes first.
    line = F.col("line")
    line_pattern = rf"\A(?:{_FIELD}\t){{{len(columns) - 1}}}{_FIELD}\z"
    is_safe = ~line.contains('"') & F.expr(
        f"octet_length(line) BETWEEN 1 AND {_SAFE_BYTES}"
    )
    fields = F.from_csv(
        F.when(is_safe | line.rlike(line_pattern), line), schema, options
    )
    # Wrap the fields in a generator so each line is parsed once. With a plain column, predicate
    # pushdown would duplicate the parsing in every downstream filter condition on a field.
    return lines.withColumn("fields", F.explode(F.array(fields))).selectExpr(
        *lines.columns,
        "fields IS NOT NULL AND fields.misfit IS NULL AS well_formed",
        *(f"fields.{column}" for column in columns),
    )
