"""Text expressions: case folding, outlets, countries and label lists."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgauge.model import UNKNOWN


def is_ascii(text: Column) -> Column:
    """Check whether all characters are single-byte, which allows faster case conversion."""
    return F.octet_length(text) == F.length(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii(text), F.lower(text)).otherwise(translated)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    translated = F.translate(text, ascii_lowercase, ascii_uppercase)
    return F.when(is_ascii(text), F.upper(text)).otherwise(translated)


def normalize_outlet(column: str = "newsource") -> Column:
    """Trim and lowercase a mention's outlet name. Blank names become null."""
    return ascii_lower(F.expr(f"nullif(trim({column}), '')"))


def event_country() -> Column:
    """Return the country of an event's first actor, falling back to its second actor."""
    return F.coalesce("cntrycd", "actor2countrycode")


def null_if_unknown(column: str) -> Column:
    """Replace the ``UNKNOWN`` placeholder with null."""
    return F.nullif(column, F.lit(UNKNOWN))


def concat_labels(columns: Sequence[str]) -> Column:
    """Concatenate columns with ``|``, treating nulls as empty strings."""
    return F.array_join(F.array(*columns), "|", "")
