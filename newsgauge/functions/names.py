"""Normalize actor names into match keys that ignore formatting differences."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgauge.functions.text import is_ascii


def _accent_table() -> tuple[str, str]:
    """Return the accented uppercase Latin, Greek and Cyrillic letters and their base letters."""
    letters = (
        chr(code_point) for code_point in (*range(0xC0, 0x530), *range(0x1E00, 0x2000))
    )
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    accented = [
        letter for letter, base in bases.items() if letter.isupper() and base != letter
    ]
    return "".join(accented), "".join(bases[letter] for letter in accented)


_ACCENTED, _PLAIN = _accent_table()


def normalize_name(name: Column) -> Column:
    """Uppercase a name and strip accents, punctuation and any leading "THE".

    Composed and decomposed accents produce the same key. Names with no letters or digits give null.
    """
    upper = F.upper(name)
    folded = F.when(is_ascii(name), upper).otherwise(
        F.translate(upper, _ACCENTED, _PLAIN)
    )
    stripped = F.regexp_replace(folded, r"[\p{M}'’.]", "")
    words = F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))
    return F.nullif(F.regexp_replace(words, "^THE ", ""), F.lit(""))


def strip_qualifier(name: Column) -> Column:
    """Truncate a name at its first quoted, bracketed or comma-separated qualifier."""
    return F.regexp_replace(
        name, r"""(?s)(?<=[\p{L}\p{N}\p{M}.])(\s+["“(\[]|\s*,).*""", ""
    )
