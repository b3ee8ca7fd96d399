"""Detect credentials by pattern matching and randomness tests, using only built-in Spark functions.

Every long run of key-like characters is a candidate. Its encoding is inferred, and three tests
measure how far it deviates from a random string over that alphabet: chi-squared uniformity, runs
above and below the alphabet's midpoint, and serial correlation. The null hypothesis is that the
candidate is ordinary text, whose deviation from randomness grows with length. The
Benjamini-Hochberg procedure then sets one corpus-wide threshold per encoding and length band, so
large numbers of long words can neither mask the keys in another band nor gain significance from
them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.llm.corpus import select_text
from newsgauge.llm.expressions import count_where, find_matches, let, span, total
from newsgauge.sources.scratch import materialize

FALSE_DISCOVERY_RATE = 0.05

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
# Patterns reported as secrets regardless of the randomness tests.
KNOWN_PATTERNS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
KINDS = (*KNOWN_PATTERNS, "random")
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"

# Mean absolute value of a standard normal z-score, expected from each test on a random string.
CHANCE_DEPARTURE = 0.8
# Coefficient of variation of the deviation from randomness across ordinary texts.
ORDINARY_VARIATION = 0.2
# Z-scores are quantized into levels of 1/20 standard deviation, capped at 8 standard deviations.
LEVELS_PER_DEVIATION, TOP_LEVEL = 20, 160


@dataclass(frozen=True)
class Encoding:
    """An alphabet, with parameters for how ordinary text over it differs from random strings.

    ``coincidence`` is the excess probability that two symbols of the text are equal. ``clustering``
    is the correlation between adjacent symbols, caused by runs of the same letter case.
    """

    name: str
    alphabet: str
    coincidence: float
    clustering: float = 0.0


# Ordered from narrowest to widest; the first match is used. Ordinary numbers look random.
_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
ENCODINGS = (
    Encoding("decimal", digits, 0.0),
    Encoding("hex", digits + "abcdef", 0.08),
    Encoding("upper hex", digits + "ABCDEF", 0.08),
    Encoding("letters", ascii_lowercase, 0.03),
    Encoding("upper letters", ascii_uppercase, 0.03),
    Encoding("base32", "234567" + ascii_uppercase, 0.035),
    Encoding("base36", digits + ascii_lowercase, 0.035),
    Encoding("upper base36", digits + ascii_uppercase, 0.035),
    Encoding("base62", _ALPHANUMERIC, 0.035, 0.4),
    Encoding("base64", "+/" + _ALPHANUMERIC, 0.035, 0.4),
    Encoding("base64url", "-_" + _ALPHANUMERIC, 0.035, 0.4),
    Encoding("mixed", "+/-_" + _ALPHANUMERIC, 0.035, 0.4),
)


def infer_encoding(value: Column) -> Column:
    """Return, as a struct, the narrowest of ``ENCODINGS`` covering every character of ``value``."""

    def match_encoding(encoding: Encoding) -> Column:
        fields = (
            F.lit(field_value).alias(name)
            for name, field_value in vars(encoding).items()
        )
        return F.when(
            ~value.rlike(f"[^{re.escape(encoding.alphabet)}]"), F.struct(*fields)
        )

    return F.coalesce(*map(match_encoding, ENCODINGS))


def randomness_tests(value: Column, alphabet: Column) -> Column:
    """Return ``uniformity``, ``runs`` and ``serial`` z-scores for a value of two or more symbols.

    Each has mean 0 and variance 1 if the symbols are drawn uniformly and independently from the
    alphabet, whose size must be even.
    """
    n = F.length(value).cast("double")
    k = F.length(alphabet).cast("double")
    counts = F.transform(
        F.split(alphabet, ""), lambda char: n - F.length(F.replace(value, char))
    )
    chi_squared = (
        total(F.transform(counts, lambda count: count * count), 0.0) * k / n - n
    )
    uniformity = (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))

    def multiply_adjacent(centred: Column) -> Column:
        return F.transform(
            F.slice(centred, 2, F.size(centred)), lambda x, i: x * centred[i]
        )

    def build_scores(products: Column) -> Column:
        crossings = count_where(products, lambda product: product < 0)
        return F.struct(
            uniformity.alias("uniformity"),
            ((2 * crossings - (n - 1)) / F.sqrt(n - 1)).alias("runs"),
            (total(products, 0.0) / ((k * k - 1) / 12) / F.sqrt(n - 1)).alias("serial"),
        )

    centred = F.transform(
        F.split(value, ""), lambda char: F.position(char, alphabet) - (k + 1) / 2
    )
    return let(let(centred, multiply_adjacent), build_scores)


def _randomness_z_score(value: Column, encoding: Column) -> Column:
    """Return a z-score for how much more random a value is than ordinary text of equal length."""
    n = F.length(value).cast("double")
    k = F.length(encoding["alphabet"]).cast("double")
    uniformity_z = (n - 1) * k * encoding["coincidence"] / F.sqrt(2 * (k - 1))
    serial_z = encoding["clustering"] * F.sqrt(n - 1)
    expected = F.hypot(uniformity_z, CHANCE_DEPARTURE) + F.hypot(
        serial_z, CHANCE_DEPARTURE
    )
    # The runs and serial tests are highly correlated, so average them into a single term.
    observed = let(
        randomness_tests(value, encoding["alphabet"]),
        lambda z: F.abs(z["uniformity"]) + (F.abs(z["runs"]) + F.abs(z["serial"])) / 2,
    )
    return (expected - observed) / F.hypot(ORDINARY_VARIATION * expected, 1.0)


def _score_candidates(text: Column) -> Column:
    """Return each candidate's span, ``band`` (encoding, length) and ``level`` (binned z-score)."""

    def build_scored_span(match: Column, value: Column, encoding: Column) -> Column:
        band = F.concat_ws(" ", encoding["name"], F.floor(F.log2(F.length(value))))
        level = F.floor(_randomness_z_score(value, encoding) * LEVELS_PER_DEVIATION)
        clipped = F.greatest(F.lit(0), F.least(F.lit(TOP_LEVEL), level)).cast("int")
        return span("random", match, band.alias("band"), clipped.alias("level"))

    def score_match(match: Column) -> Column:
        return let(
            F.replace(match["value"], F.lit("=")),
            lambda value: let(
                infer_encoding(value),
                lambda encoding: build_scored_span(match, value, encoding),
            ),
        )

    return F.transform(find_matches(text, CANDIDATE_PATTERN), score_match)


def _known_spans(text: Column, kind: str) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT, 2))
            >= MIN_ASSIGNED_CHARS
        )

    matches = find_matches(text, KNOWN_PATTERNS[kind])
    valid_matches = F.filter(matches, meets_min_length) if kind == "assign" else matches
    return F.transform(valid_matches, lambda match: span(kind, match))


def fdr_thresholds(candidates_df: DataFrame, fdr: float) -> dict[str, int]:
    """Return the lowest ``level`` significant under Benjamini-Hochberg in each ``band``, if any.

    The procedure runs on a histogram, and there are at most 31 bands per encoding.
    """
    p_values = [
        NormalDist().cdf(-level / LEVELS_PER_DEVIATION)
        for level in range(TOP_LEVEL + 1)
    ]
    p_value = F.when(F.col("level") > 0, F.lit(p_values)[F.col("level")]).otherwise(1.0)
    window = Window.partitionBy("band")
    rank_fraction = F.sum("count").over(window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(window)
    histogram_df = candidates_df.groupBy("band", "level").count()
    accepted_df = histogram_df.withColumn(
        "accepted", p_value <= fdr * rank_fraction
    ).filter("accepted")
    return dict(accepted_df.groupBy("band").agg(F.min("level")).collect())


def _exclude_known_spans(random_spans: Column, known_spans: Column) -> Column:
    """Drop spans with a known span's offsets. Packing them into longs lets Spark use a hash set."""

    def encode_span(s: Column) -> Column:
        return F.shiftleft(s["start"].cast("long"), 32) + s["end"]

    def decode_span(encoded: Column) -> Column:
        start = F.shiftright(encoded, 32).cast("int")
        end = (encoded % 2**32).cast("int")
        return span("random", F.struct(start.alias("start"), end.alias("end")))

    encoded_spans = (
        F.transform(spans, encode_span) for spans in (random_spans, known_spans)
    )
    return F.transform(F.array_except(*encoded_spans), decode_span)


def _sort_by_start(spans: Column) -> Column:
    def add_sort_key(s: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(KINDS)), s["kind"])
        return F.struct(
            s["start"].alias("start"), kind_rank.alias("place"), s.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def find_secrets(docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` per ``(doc_id, text)`` row.

    Spans are sorted by start, then kind. They include matches of ``KNOWN_PATTERNS`` and spans of
    kind ``random`` detected by the randomness tests at false discovery rate ``fdr``. A ``random``
    span with the same offsets as a known span is dropped. Use ``expressions.redact`` to remove
    spans from the text. Text is read once and never shuffled.

    Null or empty text has no spans; long text is scanned in full. Tied candidates get the same
    result. Null ids are preserved, and duplicate rows are each counted and returned. Empty input
    gives empty output. Other columns are ignored.
    """
    text = F.col("text")
    scanned_df = materialize(
        select_text(docs, "doc_id").select(
            "doc_id",
            F.concat(*(_known_spans(text, kind) for kind in KNOWN_PATTERNS)).alias(
                "known"
            ),
            _score_candidates(text).alias("candidates"),
        )
    )
    thresholds = fdr_thresholds(scanned_df.select(F.inline("candidates")), fdr)
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)).cast("array<string>"),
        F.lit(list(thresholds.values())).cast("array<int>"),
    )
    random_spans = F.filter(
        "candidates", lambda s: s["level"] >= F.try_element_at(threshold_map, s["band"])
    )
    new_spans = _exclude_known_spans(random_spans, F.col("known"))
    return scanned_df.select(
        "doc_id", _sort_by_start(F.concat("known", new_spans)).alias("spans")
    )
