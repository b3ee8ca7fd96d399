"""Column expressions for arrays and text spans, using only built-in Spark functions.

A span is a struct of ``kind``, ``start`` and ``end``, with zero-based code point offsets and an
exclusive end. Spark locates a code point by scanning the string, so these expressions avoid taking
a substring of the text for each of many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending copies the array, so prefix sums are computed in blocks of this size.
_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column, zero: float = 0) -> Column:
    """Sum an array, using the type of ``zero`` for the result."""
    return F.aggregate(numbers, F.lit(zero), lambda acc, x: acc + x)


def count_where(values: Column, condition: Callable[..., Column]) -> Column:
    """Count the array elements that satisfy ``condition``."""
    return F.size(F.filter(values, condition)).cast("long")


def running_totals(numbers: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0."""

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(F.transform(blocks, lambda block: total(block)), F.lit(0)),
            lambda offsets: F.flatten(
                F.transform(
                    blocks, lambda block, i: F.slice(scan(block, offsets[i]), 1, _BLOCK)
                )
            ),
        )

    starts = F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(_BLOCK))
    return let(
        F.transform(starts, lambda start: F.slice(numbers, start, _BLOCK)), scan_blocks
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a regex, which must not match an empty string.

    Each match is a struct of ``start``, ``end``, ``value``, and the text ``before`` and ``after``
    it, up to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(ends: Column, value: Column, i: Column) -> Column:
            return F.struct(
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            running_totals(lengths),
            lambda ends: F.transform(
                values, lambda value, i: build_match(ends, value, i)
            ),
        )

    def add_context(values: Column) -> Column:
        gaps_expr = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps_expr, lambda gaps: build_matches(values, gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_context)


def text_before(matches: Column, index: Column, n_chars: int) -> Column:
    """Return up to ``n_chars`` characters before ``matches[index]``.

    ``matches`` is the output of ``find_matches``. The result may span other matches.
    """
    gap = matches[index]["before"]
    n_preceding = F.least(index, F.lit(n_chars))
    preceding = F.transform(
        F.slice(matches, index - n_preceding + 1, n_preceding),
        lambda match: F.concat(match["before"], match["value"]),
    )
    extended = F.when(
        F.length(gap) < n_chars, F.concat(F.array_join(preceding, ""), gap)
    )
    return let(extended.otherwise(gap), lambda text: F.right(text, F.lit(n_chars)))


def text_after(matches: Column, index: Column, n_chars: int) -> Column:
    """Return up to ``n_chars`` characters after ``matches[index]``.

    ``matches`` is the output of ``find_matches``. The result may span other matches.
    """
    gap = matches[index]["after"]
    following = F.transform(
        F.slice(matches, index + 2, n_chars),
        lambda match: F.concat(match["value"], match["after"]),
    )
    extended = F.when(
        F.length(gap) < n_chars, F.concat(gap, F.array_join(following, ""))
    )
    return F.left(extended.otherwise(gap), F.lit(n_chars))


def span(kind: str, match: Column, *extra_fields: Column) -> Column:
    """Build a span struct from a match, appending any named ``extra_fields``."""
    bounds = [match[name].alias(name) for name in ("start", "end")]
    return F.struct(F.lit(kind).alias("kind"), *bounds, *extra_fields)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans under the first one's label."""

    def rebuild_text(encoded: Column, starts: Column, ends: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so a leading U+FEFF in the text is not mistaken for one.
            chunk = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        # With starts and ends sorted separately, unredacted text runs from an end to the next start.
        def render_segment(next_span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(next_span["kind"]), F.lit("]"))
            is_disjoint = next_span["start"] >= ends[i]
            return F.when(
                is_disjoint, F.concat(decode_range(ends[i], next_span["start"]), label)
            )

        suffix = decode_range(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(starts, render_segment), ""), suffix)

    def apply_redactions(span_array: Column) -> Column:
        starts = F.transform(
            span_array,
            lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind")),
        )
        parts = F.struct(
            F.encode(text, "UTF-32").alias("units"),
            F.sort_array(starts).alias("openings"),
            F.sort_array(F.concat(F.array(F.lit(0)), span_array["end"])).alias(
                "closings"
            ),
        )
        redacted = let(
            parts, lambda p: rebuild_text(p["units"], p["openings"], p["closings"])
        )
        return F.when(F.size(span_array) > 0, redacted).otherwise(text)

    return let(spans, apply_redactions)
