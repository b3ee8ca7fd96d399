"""Allow or block URLs by host and path rules, without joining the corpus to the rule list.

Each URL expands to a few candidate keys: each of its parent hosts combined with each path prefix
whose length matches some rule's. A Bloom filter cascade, built over all keys in the corpus, gives
an exact membership test against the rule list.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.bloom_cascade import (
    MAX_BYTES_PER_KEY,
    cascade_contains,
    build_cascade,
    digest,
)
from newsgauge.llm.corpus import select_columns, sanitize_text
from newsgauge.operators.joins import skew_join
from newsgauge.sources.scratch import materialize_with_metrics

ACTIONS = ("allow", "block")
MAX_CASCADE_BYTES = 256 << 20


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    return (
        select_columns(rules, "host", "path", "action")
        .select(host.alias("host"), path.alias("path"), "action")
        .filter(F.col("action").isin(*ACTIONS))
        .filter(
            "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
        )
        .distinct()
    )


def _candidate_rules(shapes: list[list[int]]) -> Column:
    """Generate the rules that would match ``host`` and ``path``, for each of the given shapes.

    A shape is (host label count, path length). Each rule is a struct that sorts by precedence.
    """

    def candidates_for_shape(shape: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0])
        rule = F.concat(host, F.left("path", shape[1]))
        return F.transform(
            F.lit(list(ACTIONS)),
            lambda action: F.struct(
                F.length(rule).alias("length"),
                action.alias("action"),
                F.length(host).alias("host_length"),
                rule.alias("rule"),
            ),
        )

    all_shapes = F.from_json(F.lit(str(shapes)), "array<array<int>>")
    applicable_shapes = F.filter(all_shapes, lambda shape: shape[1] <= F.length("path"))
    return F.flatten(F.transform(applicable_shapes, candidates_for_shape))


def _key(rule: Column) -> Column:
    return digest(rule["action"], rule["rule"])


def _match_rules_by_cascade(
    urls: DataFrame, rule_keys: DataFrame, n_rules: int
) -> DataFrame:
    keys = F.transform("possible", _key)
    levels = build_cascade(
        rule_keys, n_rules, urls.select(F.explode(keys).alias("key"))
    )
    flagged = urls.withColumn(
        "listed", cascade_contains(urls.sparkSession, levels, keys)
    )
    return flagged.selectExpr(
        "*", "array_max(filter(possible, (rule, at) -> listed[at])) AS winner"
    )


def _match_rules_by_join(urls: DataFrame, rule_keys: DataFrame) -> DataFrame:
    candidates = urls.select("host", "path", F.explode("possible").alias("rule"))
    matches = skew_join(
        candidates.withColumn("key", _key(F.col("rule"))),
        rule_keys,
        ["key"],
        "left_semi",
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("rule").alias("winner"))
    return skew_join(urls.drop("possible"), best_matches, ["host", "path"], "left")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Map each ``(page_id, url)`` row to ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    A rule ``(host, path, action)`` matches its host and all subdomains by path prefix; to block a
    whole host, use an empty or null path. The longest matching rule wins. Ties prefer block over
    allow, then the longer host. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Rules missing a host or an action never match. A rule list that exceeds
    ``max_cascade_bytes`` (16 million rules by default) falls back to a join, with the same result.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated.
    Null ids and duplicate rows are preserved, and empty input gives empty output. Other columns are
    ignored.
    """
    rules, metrics = materialize_with_metrics(
        _normalize_rules(rules),
        n_rules=F.count("*"),
        shapes=F.expr("collect_set(array(size(split(host, '[.]')), length(path)))"),
    )
    rule_keys = rules.select(
        digest(F.col("action"), F.concat("host", "path")).alias("key")
    )
    url = sanitize_text("url")
    urls = (
        select_columns(pages, "page_id", "url")
        .select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
        .withColumn("possible", _candidate_rules(sorted(map(list, metrics["shapes"]))))
    )
    if metrics["n_rules"] * MAX_BYTES_PER_KEY <= max_cascade_bytes:
        matched = _match_rules_by_cascade(urls, rule_keys, metrics["n_rules"])
    else:
        matched = _match_rules_by_join(urls, rule_keys)
    verdict = F.coalesce("winner.action", F.lit(default)).alias("verdict")
    return matched.select("page_id", "host", "path", "winner.rule", verdict)
