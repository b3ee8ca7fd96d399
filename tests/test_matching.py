"""Tests for actor alias resolution and near-duplicate events. Misspelled names are synthetic."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from string import ascii_uppercase

from newsgauge.matching.actors import resolve_actor_aliases
from newsgauge.matching.events import match_partner_events, merge_near_duplicate_events
from newsgauge.model import PARTNER_EVENTS, PARTNER_MENTIONS
from newsgauge.operators.joins import find_hot_keys
from newsgauge.reports.volume import top_actors_by_region
from tests.compare import assert_same_rows, get_physical_plan, query, watching_writes
from tests.tables import (
    append_rows,
    event,
    fact,
    mention,
    make_dimension_members,
    write_input_tables,
)


def test_resolves_aliases_without_merging_distinct_actors(spark, tmp_path):
    cases = [
        ("HARBOUR COUNCIL", "AAA", 10, "HARBOUR COUNCIL", "identity"),
        (" Harbour  Council ", "AAA", 2, "HARBOUR COUNCIL", "form"),
        ('"THE HÁRBOUR COUNCIL', "AAA", 1, "HARBOUR COUNCIL", "form"),
        ("HA\u0301RBOUR COUNCIL", None, 1, "HARBOUR COUNCIL", "form"),
        ('HARBOUR COUNCIL "NORTH", A\\B', "AAA", 1, "HARBOUR COUNCIL", "qualifier"),
        ("HARBOR COUNCIL", "AAA", 2, "HARBOUR COUNCIL", "typo"),
        ("HARBOR COUNCIL (OLD)", "AAA", 1, "HARBOUR COUNCIL", "qualifier"),
        ("HARBOUR COUNCILL", "AAA", 1, "HARBOUR COUNCIL", "typo"),
        ("HARBOUR COUNSIL", "AAA", 1, "HARBOUR COUNCIL", "typo"),
        ("BARBOUR COUNCIL", "BBB", 1, "BARBOUR COUNCIL", "identity"),
        ("ARBOUR COUNCIL", "AAA", 4, "ARBOUR COUNCIL", "identity"),
        ("HARBOUR COUNCIL, FREE", "BBB", 1, "HARBOUR COUNCIL, FREE", "identity"),
        ("BRIGADE 11", "AAA", 10, "BRIGADE 11", "identity"),
        ("BRIGADE 14", "AAA", 1, "BRIGADE 14", "identity"),
        ("BRIGADE 1", "AAA", 1, "BRIGADE 1", "identity"),
        ("???", "AAA", 1, "???", "identity"),
        ("!!!", "AAA", 1, "!!!", "identity"),
    ]
    events = [event(actorname=None), event(actorname=" ")]
    for name, country, n_uses, *_ in cases:
        events += [event(actorname=name, cntrycd=country)] * (n_uses - 1)
        events.append(event(actorname=None, actor2name=name, actor2countrycode=country))
    aliases_df = resolve_actor_aliases(
        spark, write_input_tables(tmp_path, event_feed=events)
    )
    assert_same_rows(
        aliases_df.select("spelling", "n_uses", "actor", "matched_by"),
        [(name, *expected) for name, _, *expected in cases],
    )


def test_each_spelling_maps_to_one_actor_and_totals_reconcile(spark, data_dir):
    names = query(data_dir, "SELECT unnest([actorname, actor2name]) FROM event_feed")
    name_counts = Counter(name for (name,) in names if name and name.strip(" "))
    rows = resolve_actor_aliases(spark, data_dir).collect()
    assert_same_rows([(row.spelling, row.n_uses) for row in rows], name_counts.items())

    counts_by_actor = defaultdict(list)
    actors_by_normalized_name = defaultdict(set)
    for row in rows:
        counts_by_actor[row.actor].append(row.n_uses)
        actors_by_normalized_name[row.spelling.strip().upper()].add(row.actor)
    assert all(len(actors) == 1 for actors in actors_by_normalized_name.values())
    for row in rows:
        spelling_counts = counts_by_actor[row.actor]
        assert (row.n_spellings, row.actor_uses) == (
            len(spelling_counts),
            sum(spelling_counts),
        )


def test_actor_report_aggregates_across_aliases(spark, tmp_path):
    spellings = ["CAFE BANK", "CAFE BANK", "The Café Bank"]
    input_dir = write_input_tables(
        tmp_path,
        event_feed=[event(actorname=name) for name in spellings],
        event_fact=[
            fact(n, rating="-1", actorname=s) for n, s in enumerate([*spellings, "NEW"])
        ],
        **make_dimension_members(),
    )
    resolve_actor_aliases(spark, input_dir).write.parquet(f"{tmp_path}/aliases")
    report_df = top_actors_by_region(
        spark, input_dir, aliases_dir=f"{tmp_path}/aliases"
    )
    assert_same_rows(
        report_df.select("actor", "n_events"), [("CAFE BANK", 3), ("NEW", 1)]
    )


def test_duplicate_group_uses_id_of_first_delivered_event(spark, tmp_path):
    actors = {"actorname": "NORTH BANK", "actor2name": "SOUTH FLEET"}
    events = [
        event("9", "2019-02-05 08:00", **actors, goldsteinscale="1.0"),
        event("1", **actors | {"actorname": " North Bänk"}, goldsteinscale="2.0"),
        event("1", "2019-02-06 10:00", **actors, goldsteinscale="9.0"),
        event("2", "2019-02-06 10:00", **actors),
        *(event(event_id, **actors, day="20190230") for event_id in "34"),
        event(None, **actors),
    ]
    input_dir = write_input_tables(
        tmp_path, event_feed=events, mention_feed=map(mention, "91234")
    )
    merged_df = merge_near_duplicate_events(spark, input_dir)
    assert_same_rows(
        merged_df.drop("event_date"),
        [
            ("9", "9", True, 2, 1.5),
            ("1", "9", False, 2, 1.5),
            *((singleton_id, singleton_id, True, 1, 1.0) for singleton_id in "234"),
        ],
    )


def test_multi_topic_article_merges_duplicates_but_not_coincidental_matches(
    spark, tmp_path
):
    actors = {"actorname": "NORTH BANK", "actor2name": "SOUTH FLEET"}
    fields_by_id = {
        f"a{topic:02}": actors | {"evntcd": f"{topic:02}0"} for topic in range(1, 15)
    }
    fields_by_id |= {
        "copy": fields_by_id["a01"],
        "typo": fields_by_id["a02"] | {"actorname": "NORTH BANC"},
        "partial": fields_by_id["a03"] | {"actor2name": None},
        **{f"many{n}": fields_by_id["a04"] for n in range(6)},
        "chance": fields_by_id["a05"],
        **{
            f"crowd{n}": fields_by_id["a05"] | {"actorname": f"BRIGADE {n}"}
            for n in range(6)
        },
    }
    events = [event(event_id, **fields) for event_id, fields in fields_by_id.items()]
    mentions = [mention(event_id, evntname="digest") for event_id in fields_by_id]
    input_dir = write_input_tables(tmp_path, event_feed=events, mention_feed=mentions)
    merged_df = merge_near_duplicate_events(spark, input_dir).filter("NOT is_primary")
    expected = {"copy": "a01", "typo": "a02", "partial": "a03"}
    expected |= {f"many{n}": "a04" for n in range(6)}
    assert_same_rows(
        merged_df.select("globaleventid", "happening_id"), expected.items()
    )


def test_merged_events_match_brute_force_pairwise_comparison(spark, tmp_path):
    rng = Random(1)
    fields_by_id = {
        f"{i:03}": (
            rng.choice(["20190204", "20190205"]),
            rng.choice(["010", "011", "190"]),
            (rng.choice([None, *"ABCDE"]), rng.choice([None, None, *"ABCDE"])),
        )
        for i in range(250)
    }
    articles = {
        event_id: set(rng.sample(range(25), rng.randrange(3)))
        for event_id in fields_by_id
    }

    def is_unique_completion(partial_id: str, complete_id: str, article: int) -> bool:
        day, code, actors = fields_by_id[partial_id]
        if actors.count(None) != 1:
            return False
        known_role = 1 - actors.index(None)
        candidates = {
            fields
            for other_id, fields in fields_by_id.items()
            if article in articles[other_id]
            and fields[:2] == (day, code)
            and fields[2][known_role] == actors[known_role]
            and None not in fields[2]
        }
        return candidates == {fields_by_id[complete_id]}

    def are_duplicates(a: str, b: str) -> bool:
        (day_a, code_a, actors_a), (day_b, code_b, actors_b) = (
            fields_by_id[a],
            fields_by_id[b],
        )
        shared = articles[a] & articles[b]
        same_key = (day_a, code_a[:2], Counter(actors_a)) == (
            day_b,
            code_b[:2],
            Counter(actors_b),
        )
        return (same_key and any(actors_a) and bool(shared)) or any(
            is_unique_completion(a, b, article) or is_unique_completion(b, a, article)
            for article in shared
        )

    group_ids = {event_id: event_id for event_id in fields_by_id}
    for a, b in combinations(fields_by_id, 2):
        if are_duplicates(a, b):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                key: min_id if old == max_id else old for key, old in group_ids.items()
            }

    input_dir = write_input_tables(
        tmp_path,
        event_feed=[
            event(
                event_id,
                day=day,
                evntcd=code,
                actorname=actor1,
                actor2name=actor2,
                cntrycd=None,
            )
            for event_id, (day, code, (actor1, actor2)) in fields_by_id.items()
        ],
        mention_feed=[
            mention(event_id, evntname=name)
            for event_id, article_ids in articles.items()
            for name in (None, *map(str, article_ids))
        ],
    )
    merged_df = merge_near_duplicate_events(spark, input_dir)
    assert 100 < len(set(group_ids.values())) < 230
    assert_same_rows(
        merged_df.select("globaleventid", "happening_id"), group_ids.items()
    )


def test_matches_synthetic_partner_duplicates_without_false_positives(spark, tmp_path):
    rng = Random(2)
    names = [f"{''.join(rng.choices(ascii_uppercase, k=7))} COUNCIL" for _ in range(12)]

    def perturb(name: str) -> str:
        pos = rng.randrange(6)
        typos = [name[pos + 1], "X" + name[pos + 1], name[pos + 1] + name[pos]]
        name = (
            name[:pos]
            + rng.choice(typos + [name[pos : pos + 2]] * 15)
            + name[pos + 2 :]
        )
        return rng.choice(
            [name, name.title().replace(" ", "-"), f"{name} (EXILE)", f"{name}, HQ"]
        )

    tables, expected = defaultdict(list), {}
    for i in range(400):
        actor1, actor2, other_actor = rng.sample(names, 3)
        topic, source_url = f"{i % 20:02}", f"https://post.example/{i}"
        original = {"evntcd": f"{topic}0", "actorname": actor1, "actor2name": actor2}
        tables["event_feed"].append(event(str(i), **original))
        tables["mention_feed"] += [
            mention(str(i), evntname=a) for a in (source_url, "live")
        ]
        noisy = {
            "evntcd": f"{topic}1",
            "actorname": perturb(actor1),
            "actor2name": perturb(actor2),
        }
        variants = [
            (noisy, source_url),
            (original, f"https://other.example/{i}"),
            (original, "live"),
            (original | {"actor2name": other_actor}, source_url),
            (original | {"evntcd": "990"}, source_url),
        ]
        expected[10 * i] = str(i)
        for event_id, (fields, article) in enumerate(variants, 10 * i):
            tables[PARTNER_EVENTS].append(event(event_id, "2019-02-05 16:00", **fields))
            tables[PARTNER_MENTIONS].append(mention(event_id, evntname=article))
    for table in (PARTNER_EVENTS, PARTNER_MENTIONS):
        append_rows(tmp_path, table, tables.pop(table))

    rows = match_partner_events(spark, write_input_tables(tmp_path, **tables)).collect()
    matched = {row.partner_event: row.feed_event for row in rows if row.feed_event}
    assert len(rows) == 2000 and all(
        row.is_new_happening != bool(row.feed_event) for row in rows
    )
    assert matched.items() <= expected.items() and len(matched) >= 0.95 * len(expected)


def test_partner_matching_does_not_materialize_a_row_per_character(spark, tmp_path):
    feed_actors = {
        "actorname": "NORTH HARBOUR COUNCIL",
        "actor2name": "SOUTH TRADING FLEET",
    }
    partner_actors = feed_actors | {"actorname": "NORTH HARBOR COUNCIL"}
    ids = range(10)
    append_rows(tmp_path, PARTNER_EVENTS, [event(n, **partner_actors) for n in ids])
    append_rows(
        tmp_path, PARTNER_MENTIONS, [mention(n, evntname=f"page {n}") for n in ids]
    )
    input_dir = write_input_tables(
        tmp_path,
        event_feed=[event(str(n), **feed_actors) for n in ids],
        mention_feed=[mention(str(n), evntname=f"page {n}") for n in ids],
    )
    written_dfs = []
    with watching_writes(written_dfs.append):
        matched_df = match_partner_events(spark, input_dir)
    assert_same_rows(
        matched_df.select("partner_event", "feed_event"), [(n, str(n)) for n in ids]
    )
    assert max(df.count() for df in written_dfs if "globaleventid" in df.columns) == 20


def test_matching_is_consistent_for_small_and_large_topics(
    spark, tmp_path, monkeypatch
):
    rng = Random(3)
    names = [
        None,
        None,
        "BANK",
        "BANKS",
        "BANSK",
        "BAKS",
        "UNIT 12",
        "UNIT 1",
        "UNTI 12",
    ]
    names += ["СОВЕТ", "СОВТЕ", "COBET", "北方港口议会", "北方港议会", "北方港口议X"]
    events = [
        event(str(n), actorname=rng.choice(names), actor2name=rng.choice(names[:6]))
        | {"actor2countrycode": "AAA"}
        for n in range(600)
    ]
    mentions = [mention(str(n), evntname=f"page {n // 6}") for n in range(600)]
    input_dir = write_input_tables(tmp_path, event_feed=events, mention_feed=mentions)
    pairwise_rows = merge_near_duplicate_events(spark, input_dir).collect()
    monkeypatch.setattr("newsgauge.matching.events.MAX_PAIRED_EVENTS", 0)
    assert_same_rows(merge_near_duplicate_events(spark, input_dir), pairwise_rows)
    assert 50 < sum(not row.is_primary for row in pairwise_rows) < 300


def test_actor_names_are_not_materialized_for_singleton_mentions(spark, tmp_path):
    singletons = [mention("3", evntname=f"page {i}") for i in range(100)]
    input_dir = write_input_tables(
        tmp_path,
        event_feed=map(event, "123"),
        mention_feed=[*map(mention, "1122"), *singletons],
    )
    written_dfs = []
    with watching_writes(written_dfs.append):
        merged_df = merge_near_duplicate_events(spark, input_dir)
    assert_same_rows(
        merged_df.select("globaleventid", "happening_id"), zip("123", "113")
    )
    assert max(df.count() for df in written_dfs if "actor1" in df.columns) == 3


def test_singleton_mentions_are_not_materialized(spark, tmp_path):
    singletons = [mention("3", evntname=f"page {i}") for i in range(100)]
    input_dir = write_input_tables(
        tmp_path,
        event_feed=map(event, "123"),
        mention_feed=[*map(mention, "1122"), *singletons],
    )
    written_dfs = []
    with watching_writes(written_dfs.append):
        merged_df = merge_near_duplicate_events(spark, input_dir)
    assert_same_rows(
        merged_df.select("globaleventid", "happening_id"), zip("123", "113")
    )
    assert max(df.count() for df in written_dfs if "article" in df.columns) == 2


def test_typo_and_missing_actor_matching_share_one_shuffle(spark, tmp_path):
    actors = {"actorname": "NORTH BANK", "actor2name": "SOUTH FLEET"}
    overrides = [{}, {"actorname": "NORTH BANC"}, {"actor2name": None}]
    events = [
        event(str(i), **actors | override) for i, override in enumerate(overrides)
    ]
    input_dir = write_input_tables(
        tmp_path, event_feed=events, mention_feed=map(mention, "012")
    )
    written_dfs = []
    with watching_writes(written_dfs.append):
        merged_df = merge_near_duplicate_events(spark, input_dir)
    assert_same_rows(
        merged_df.select("globaleventid", "happening_id"), zip("012", "000")
    )
    edges_df = next(df for df in written_dfs if df.columns == ["a", "b"])
    assert get_physical_plan(edges_df).count("hashpartitioning(article") == 1


def test_singleton_mentions_count_toward_live_page_threshold(spark, tmp_path):
    events, mentions = [], []
    for page, n_topics in (("digest", 12), ("live", 13)):
        overrides = [
            {"evntcd": "010", "actorname": f"BRIGADE {n}"} for n in (1, 1, 2, 3, 4)
        ]
        overrides += [{"evntcd": f"{topic:02}0"} for topic in range(2, n_topics + 1)]
        events += [
            event(f"{page}{n}", **override) for n, override in enumerate(overrides)
        ]
        # Every mention is duplicated, and the last references an event missing from the feed.
        mentions += [
            mention(f"{page}{n}", evntname=page) for n in range(len(overrides) + 1)
        ] * 2
    input_dir = write_input_tables(tmp_path, event_feed=events, mention_feed=mentions)
    merged_df = merge_near_duplicate_events(spark, input_dir).filter("NOT is_primary")
    assert_same_rows(
        merged_df.select("globaleventid", "happening_id"), [("digest1", "digest0")]
    )


def test_articles_stay_separate_despite_skew_and_bucket_collisions(
    spark, tmp_path, settings, monkeypatch
):
    codes_by_id = {
        f"{topic:02}-{n}": f"{topic:02}0" for topic in range(1, 15) for n in range(6)
    }
    events = [
        event(event_id, evntcd=code, actorname=f"BRIGADE {int(event_id[-1]) // 2}")
        for event_id, code in codes_by_id.items()
    ]
    mentions = [mention(event_id, evntname="live") for event_id in codes_by_id] * 60
    mentions += [
        mention(event_id, evntname="wire") for event_id in ("01-0", "01-1")
    ] * 2500
    mentions += [mention(event_id, evntname="brief") for event_id in ("02-0", "02-1")]
    mentions += [
        mention(event_id, evntname=f"page {event_id}") for event_id in codes_by_id
    ] * 2
    input_dir = write_input_tables(tmp_path, event_feed=events, mention_feed=mentions)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("newsgauge.matching.events.ARTICLE_BUCKETS", 7)
    assert (
        len(
            find_hot_keys(
                spark.read.parquet(f"{input_dir}/mention_feed.parquet"), ["evntname"]
            )
        )
        == 2
    )
    merged_df = merge_near_duplicate_events(spark, input_dir).filter("NOT is_primary")
    expected = [("01-1", "01-0"), ("02-1", "02-0")]
    assert_same_rows(merged_df.select("globaleventid", "happening_id"), expected)


def test_delivery_deduplication_does_not_sort_before_shuffle(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, event_feed=map(event, "112"), mention_feed=map(mention, "12")
    )
    written_dfs = []
    with watching_writes(written_dfs.append):
        merge_near_duplicate_events(spark, input_dir)
    assert (
        written_dfs[0].count() == 2
        and get_physical_plan(written_dfs[0]).count("+- Sort (") == 1
    )


def test_hot_key_event_is_deduplicated_to_first_delivery(spark, tmp_path, settings):
    events = [event("1", "2019-02-06 10:00", goldsteinscale="0.5")] * 5000
    events += [
        event(n, goldsteinscale=rating) for n in "12" for rating in (None, "3.0", "2.0")
    ]
    input_dir = write_input_tables(
        tmp_path, event_feed=events, mention_feed=[mention("1")]
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert find_hot_keys(
        spark.read.parquet(f"{input_dir}/event_feed.parquet"), ["globaleventid"]
    )
    merged_df = merge_near_duplicate_events(spark, input_dir)
    assert_same_rows(
        merged_df.select("globaleventid", "avg_rating"), [("1", 2.0), ("2", 2.0)]
    )
