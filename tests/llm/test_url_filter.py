"""Test URL rules against brute force, and Bloom cascade exactness. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from newsgauge.llm import sql
from newsgauge.llm.bloom_cascade import (
    MAX_BYTES_PER_KEY,
    cascade_contains,
    build_cascade,
    digest,
)
from newsgauge.llm.corpus import CORPUS, PAGES
from newsgauge.llm.queries import url_verdicts
from newsgauge.llm.url_filter import MAX_CASCADE_BYTES, apply_url_rules
from newsgauge.model import Table
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpus import make_df, stored, write_table

RULES = Table(CORPUS, "rules", ("host", "path", "action"))


def test_url_verdicts_match_sql_without_join_or_shuffle(spark, sample_dir, tmp_path):
    urls = [url for (url,) in stored(sample_dir, PAGES, "url")] + [
        None,
        "",
        "://",
        "a.com/en/",
    ]
    urls += """
        http://com http://a.com?x=/en/ HTTP://WWW.Example.COM/en/ http://É.example.com/EN/
        x://notexample.com/en/ x://a.www.example.com/en/#f x://example.com:80/en/ x://.net/es/
        x://a.org/?to=http://b.net/fr/ x://net./fr/ x://example.com/en
    """.split()
    urls += ["x://a.net/fr/\n" + "b" * 100_000, "x://" + "a." * 20_000 + "net/es/"]
    folder = write_table(tmp_path, PAGES, enumerate(urls))
    verdicts_df = url_verdicts(spark, folder)
    assert_matches_sql(verdicts_df, folder, sql.URL_VERDICTS)
    assert not any(
        operator in get_physical_plan(verdicts_df) for operator in ("Join", "Exchange")
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    keys_df = spark.range(200_000).withColumn("key", digest(F.col("id")))
    members_df = spark.range(0, 300_000, 30).select(digest(F.col("id")).alias("key"))
    levels = build_cascade(members_df, 10_000, keys_df.select("key"))

    def count_misclassified(cascade_levels) -> int:
        is_member = cascade_contains(spark, cascade_levels, F.array("key"))[0]
        return keys_df.filter(is_member != F.expr("id % 30 = 0")).count()

    assert len(levels) >= 3 and count_misclassified(levels) == 0 < count_misclassified(
        levels[:1]
    )
    assert sum(level.words.nbytes for level in levels) < 10_000 * MAX_BYTES_PER_KEY / 4


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0], ids=["cascade", "join"])
def test_large_rule_set_applies_longest_match(spark, max_bytes):
    rng = Random(11)

    def generate_host_and_path(max_labels: int, max_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_chars)))[
                : rng.randint(0, max_chars)
            ],
        )

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [(n, *generate_host_and_path(4, 6)) for n in range(1500)] + [
        (None, "a.b.c", "/x")
    ] * 700

    def compute_expected_row(page_id, host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + prefix), action, len(rule_host), rule_host + prefix)
            for rule_host, prefix, action in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matches, default=(0, "block", 0, None))
        return page_id, host, path, rule, verdict

    raw_rules = [
        (host.upper(), path or None, action) for host, path, action in rules * 2
    ]
    raw_rules += [(None, "/", "allow"), ("a", "/", None), ("a.", "b", "allow")]
    pages_df = make_df(
        spark, PAGES, [(n, f"https://{host}{path}?q") for n, host, path in pages]
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES, raw_rules), "block", max_bytes
    )
    assert_same_rows(verdicts_df, [compute_expected_row(*page) for page in pages])


def test_handles_empty_pages_or_rules(spark):
    pages_df = make_df(spark, PAGES, [(1, "x://a/b")])
    rules_df = make_df(spark, RULES, [("a", "", "block")])
    assert_same_rows(
        apply_url_rules(pages_df, rules_df.limit(0)), [(1, "a", "/b", None, "allow")]
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
