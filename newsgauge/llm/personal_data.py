"""Detect and redact personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a checksum or range check validates them, and context words raise or
lower their scores. This takes a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.corpus import select_text
from newsgauge.llm.expressions import (
    find_matches,
    let,
    redact,
    span,
    text_after,
    text_before,
    total,
)

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.35
CHARS_BEFORE, CHARS_AFTER = 40, 20

# Context words suggesting that a number is a non-personal identifier.
NON_PII_WORDS = "order|invoice|serial|tracking|version|isbn|sku|part"
CARD_WORDS = "card|credit|debit|visa|mastercard|amex|carte|tarjeta|karte"
PHONE_WORDS = "phone|telephone|tel|mobile|call|fax"


def _n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _digits(value: Column) -> Column:
    digit_chars = F.regexp_extract_all(value, F.lit("[0-9]"), 0)
    return F.transform(digit_chars, lambda digit: digit.cast("int"))


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn (mod 10) checksum used by payment cards."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return F.when(index_from_right % 2 == 1, doubled).otherwise(digit)

    return total(F.transform(F.reverse(_digits(value)), weight_digit)) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN (ISO 13616), where letters map to 10 through 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substring(value, 5, F.length(value)), F.substring(value, 1, 4))
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


def passes_routing_check(value: Column) -> Column:
    """Validate the checksum of a US routing number (repeating weights 3, 7, 1, mod 10)."""
    weights = F.lit([3, 7, 1])
    return (
        total(F.transform(_digits(value), lambda digit, i: digit * weights[i % 3])) % 10
        == 0
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    return _n_digits(value).between(13, 19) & passes_luhn(value)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of PII.

    A ``pattern`` match that passes the ``confirms`` validator gets the base ``score``, boosted if a
    ``context`` word is nearby. If ``certain`` is set, spans are kept regardless of their score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False


# Country codes by IBAN length, for countries where IBANs are widely used.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_CARD = "(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})"
_LOCAL_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"

# Quantifiers are possessive and anchored to the start of a run. This matches the same spans, but in
# linear time and without recursion, however long a run of digits or letters is.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.85,
        "e-?mail|mail|contact|write",
        certain=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        "ip|address|host|server|client",
        certain=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card,
        0.7,
        CARD_WORDS,
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _n_digits(value).between(9, 15),
        0.65,
        PHONE_WORDS,
        certain=True,
    ),
    Detector(
        "iban", rf"\b(?:{_IBAN})\b", passes_mod_97, 0.9, "iban|account|bank|transfer"
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        0.55,
        "ssn|social security",
    ),
    Detector(
        "sin",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![\w-])",
        passes_luhn,
        0.3,
        "sin|social insurance",
    ),
    Detector(
        "routing",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        passes_routing_check,
        0.3,
        "routing|aba",
    ),
    Detector(
        "local_phone",
        rf"(?<![\w+-]|\+1[ .]){_LOCAL_PHONE}(?![\w-])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        0.55,
        PHONE_WORDS,
    ),
    # When two numbers are adjacent, the greedy patterns above match both and then fail validation.
    Detector(
        "adjacent_card",
        rf"(?<=[0-9][ -]){_CARD}(?![0-9])|(?<![0-9]){_CARD}(?=[ -][0-9])",
        _is_card,
        0.55,
        CARD_WORDS,
    ),
    Detector(
        "adjacent_phone",
        rf"\+(?:1[ .-]?{_LOCAL_PHONE}|[0-9]{{9,15}})(?=[ ().-]++[0-9])",
        lambda value: F.lit(True),
        0.55,
        PHONE_WORDS,
    ),
)
CERTAIN_KINDS = tuple(detector.kind for detector in DETECTORS if detector.certain)


def _scored_spans(text: Column, detector: Detector, min_score: float) -> Column:
    def score_match(match: Column, context: Column) -> Column:
        has_pii_context, has_non_pii_context = (
            context.rlike(rf"(?i)\b(?:{words})\b").cast("int")
            for words in (detector.context, NON_PII_WORDS)
        )
        adjusted = detector.score + CONTEXT_WEIGHT * (
            has_pii_context - has_non_pii_context
        )
        score = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), adjusted)), 2)
        return span(detector.kind, match, score.alias("score"))

    def build_spans(matches: Column) -> Column:
        def validate_and_score(match: Column, i: Column) -> Column:
            snippets = text_before(matches, i, CHARS_BEFORE), text_after(
                matches, i, CHARS_AFTER
            )
            scored = let(
                F.concat_ws(" ", *snippets), lambda context: score_match(match, context)
            )
            return F.when(detector.confirms(match["value"]), scored)

        return F.filter(
            F.transform(matches, validate_and_score), lambda s: s.isNotNull()
        )

    spans = let(find_matches(text, detector.pattern), build_spans)
    return (
        spans
        if detector.certain
        else F.filter(spans, lambda s: s["score"] >= min_score)
    )


def find_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    detectors: Sequence[Detector] = DETECTORS,
) -> Column:
    """Return a text's PII spans ``(kind, start, end, score)``, ordered by detector, then start.

    Every pattern must require a digit or an ``@``, as texts with neither are skipped after one scan.
    """
    return let(
        F.when(text.rlike("[0-9@]"), text).otherwise(""),
        lambda input_text: F.concat(
            *(_scored_spans(input_text, d, min_score) for d in detectors)
        ),
    )


def redact_pii(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    return redact(text, find_pii_spans(text, min_score))


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and ``redacted`` text for each ``(doc_id, text)`` row.

    Null or empty text yields no spans and an empty redacted string. Texts are scanned in full,
    regardless of length. Spans of different kinds may overlap; all are returned. Rows are processed
    independently, so null ids and duplicate rows are preserved, and empty input gives empty output.
    Other columns are ignored.
    """
    pii_df = select_text(docs, "doc_id").withColumn(
        "spans", find_pii_spans(F.col("text"), min_score)
    )
    return pii_df.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )
