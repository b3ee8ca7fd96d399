"""Cluster near-duplicate events: records with different ids that describe one real-world event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgauge.functions.names import normalize_name, strip_qualifier
from newsgauge.functions.parsing import parse_day, parse_rating
from newsgauge.functions.ratings import mean_rating
from newsgauge.model import (
    CODING_FIELDS,
    EVENT_FEED,
    MENTION_FEED,
    PARTNER_EVENTS,
    PARTNER_MENTIONS,
    Table,
)
from newsgauge.operators.columns import union_all
from newsgauge.operators.graph import connected_components, build_star_edges
from newsgauge.operators.joins import find_hot_keys, skew_join
from newsgauge.operators.ranking import top_per_group
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import read_table

# An article with more topics (day and type pairs) may be a roundup, so it is weaker evidence.
MAX_TOPICS = 12
# Minimum name length at which a one-letter typo is tolerated.
MIN_TYPO_LENGTH = 5
# Topics with up to this many events are compared pairwise. Larger ones are matched on deletion
# variants, which finds the same matches in linear time but shuffles a row per letter of a name.
MAX_PAIRED_EVENTS = 32
# Articles are hashed into this many buckets, and numbered within each.
ARTICLE_BUCKETS = 65_536

TOPIC_KEYS = ["article", "event_date", "type"]


def merge_near_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``cluster_events`` on the event feed, so that near-duplicates can be counted once."""
    feeds = (read_table(spark, data_dir, table) for table in (EVENT_FEED, MENTION_FEED))
    return cluster_events(*feeds)


def match_partner_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner event with its matching ``feed_event``, if any.

    ``feed_event`` is the smallest feed id in the event's cluster. Each partner-only cluster has one
    row flagged ``is_new_happening``; those rows are the events the partner adds to the feed.
    """

    def union_providers(
        feed_table: Table, partner_table: Table, *columns: str
    ) -> DataFrame:
        return union_all(
            read_table(spark, data_dir, table).selectExpr(
                f"'{provider}:' || globaleventid AS globaleventid", *columns
            )
            for provider, table in (("feed", feed_table), ("partner", partner_table))
        )

    events = union_providers(EVENT_FEED, PARTNER_EVENTS, *CODING_FIELDS, "file_ts")
    clustered = materialize(
        cluster_events(
            events, union_providers(MENTION_FEED, PARTNER_MENTIONS, "evntname")
        ).withColumns(
            {
                "is_partners": F.expr("startswith(globaleventid, 'partner:')"),
                "id": F.expr("substr(globaleventid, instr(globaleventid, ':') + 1)"),
            }
        )
    )
    feed_events = clustered.filter("NOT is_partners AND n_events > 1")
    feed_ids = feed_events.groupBy("happening_id").agg(F.min("id").alias("feed_event"))
    return skew_join(
        clustered.filter("is_partners"), feed_ids, ["happening_id"], "left"
    ).selectExpr(
        "bigint(id) AS partner_event",
        "feed_event",
        "happening_id",
        "is_primary AND feed_event IS NULL AS is_new_happening",
        "n_events",
        "event_date",
    )


def cluster_events(feed: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return one row per event id, with the ``happening_id`` of its near-duplicate cluster.

    Events are compared on their earliest record, with actor names normalized. Identical coding
    alone is not enough, since active actors do the same thing many times a day. Two events on the
    same day match only if one article reports both, and they have

    - the same event type and the same actors in either role, allowing one typo in one name; or
    - the same event code, where one event names just one actor and the other names it in the same
      role, with that actor's only counterpart in the article.

    An article with more than ``MAX_TOPICS`` topics (day and type pairs) may be a roundup, in which
    unrelated events match by chance. There, a match counts only if it covers at least half of the
    article's events of that day and type. No article is excluded.

    Matches are transitive. A cluster takes the id of its first delivered event, which is flagged
    ``is_primary``, so those rows count each cluster once. ``avg_rating`` is over its ``n_events``.
    """
    events = materialize(_normalize_earliest_events(feed))
    candidates = _find_cooccurring_events(events, mentions)
    is_pairwise = F.expr(f"n_reported <= {MAX_PAIRED_EVENTS} AND n_needed <= 2")
    variants = _filter_supported_variants(
        materialize(_explode_name_variants(candidates.filter(~is_pairwise)))
    )
    edges = [
        _topic_links(candidates, is_pairwise),
        build_star_edges(variants, ["spelling"], "globaleventid"),
    ]
    components = connected_components(union_all(edges)).withColumnRenamed(
        "node", "globaleventid"
    )
    duplicates = materialize(events.join(components, "globaleventid"))
    clusters = duplicates.groupBy("component").agg(
        F.expr("min(struct(file_ts, globaleventid)).globaleventid AS happening_id"),
        F.count("*").alias("n_events"),
        mean_rating("rating").alias("avg_rating"),
    )
    clustered = skew_join(
        duplicates.select("globaleventid", "component"), clusters, ["component"]
    )
    return events.join(clustered, "globaleventid", "left").selectExpr(
        "globaleventid",
        "coalesce(happening_id, globaleventid) AS happening_id",
        "coalesce(happening_id = globaleventid, true) AS is_primary",
        "coalesce(n_events, 1) AS n_events",
        "event_date",
        "coalesce(avg_rating, double(rating)) AS avg_rating",
    )


def _is_hot_key(df: DataFrame, key: str) -> Column:
    """Flag rows whose key is frequent enough to overload a single task."""
    return F.xxhash64(key).isin(list(find_hot_keys(df, [key])))


def _normalize_earliest_events(feed: DataFrame) -> DataFrame:
    """Return the earliest record for each event, with codes and actors normalized."""

    def actor_key(name_col: str, country_col: str) -> Column:
        key = normalize_name(strip_qualifier(F.col(name_col)))
        return F.concat(key, F.expr(f"'/' || nvl(upper(trim({country_col})), '')"))

    # Deduplicating before the shuffle sorts whole files, which is only worthwhile for hot keys.
    events = feed.filter("globaleventid IS NOT NULL")
    is_hot = _is_hot_key(events, "globaleventid")
    splits = events.filter(is_hot), events.filter(~is_hot).repartition("globaleventid")
    order = [F.asc_nulls_last(column) for column in ("file_ts", *CODING_FIELDS)]
    earliest = union_all(
        top_per_group(split, ["globaleventid"], order, 1) for split in splits
    )
    return earliest.select(
        "globaleventid",
        "file_ts",
        parse_day().alias("event_date"),
        parse_rating().alias("rating"),
        F.expr("trim(evntcd) AS code"),
        F.expr("nvl(trim(eventrootcode), left(trim(evntcd), 2)) AS type"),
        actor_key("actorname", "cntrycd").alias("actor1"),
        actor_key("actor2name", "actor2countrycode").alias("actor2"),
    )


def _find_cooccurring_events(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pair each event with each ``article`` that reports another event of the same day and type.

    The article has ``n_reported`` events of that day and type, and a match must cover ``n_needed``
    of them. Most topics have a single event, so actor names are joined after those are dropped.
    """
    comparable = events.filter(
        "event_date IS NOT NULL AND coalesce(actor1, actor2) IS NOT NULL"
    )
    event_types = comparable.select("globaleventid", "event_date", "type").dropna()
    # Deduplicating the reports and counting them share a single sort.
    topic_window = Window.partitionBy(*TOPIC_KEYS)
    reports = materialize(
        skew_join(
            _filter_multi_mention_articles(mentions),
            event_types,
            ["globaleventid"],
            skewed_like=mentions,
        )
        .withColumn(
            "previous",
            F.lag("globaleventid").over(topic_window.orderBy("globaleventid")),
        )
        .filter("globaleventid IS DISTINCT FROM previous")
        .withColumn("n_reported", F.count("*").over(topic_window))
        .filter("n_reported > 1 OR may_be_running")
        .select("globaleventid", *TOPIC_KEYS, "n_reported")
    )
    cooccurring = reports.filter("n_reported > 1")
    candidates = skew_join(
        cooccurring, _find_roundup_articles(reports), ["article"], "left"
    ).selectExpr(
        *cooccurring.columns, "if(is_running, ceil(n_reported / 2), 2) AS n_needed"
    )
    attributes = comparable.select("globaleventid", "code", "actor1", "actor2")
    return materialize(
        skew_join(candidates, attributes, ["globaleventid"], skewed_like=cooccurring)
    )


def _filter_multi_mention_articles(mentions: DataFrame) -> DataFrame:
    """Keep mentions from articles that have several, as a single mention cannot link two events.

    Digests don't compress, so each ``article`` gets a compact surrogate key instead. A hot article
    keeps its digest and is salted across the buckets. ``may_be_running`` flags possible roundups;
    it is false for articles with too few mentions to exceed ``MAX_TOPICS`` topics.
    """
    valid_mentions = mentions.filter(
        "globaleventid IS NOT NULL AND evntname IS NOT NULL"
    )
    bucket = F.expr(
        f"pmod(xxhash64(digest, if(is_hot, globaleventid, NULL)), {ARTICLE_BUCKETS})"
    )
    return (
        valid_mentions.withColumn("is_hot", _is_hot_key(valid_mentions, "evntname"))
        .selectExpr("is_hot", "globaleventid", "unhex(md5(evntname)) AS digest")
        .repartition(bucket)
        .withColumn("bucket", bucket)
        .withColumn(
            "n_mentions", F.count("*").over(Window.partitionBy("bucket", "digest"))
        )
        .filter("is_hot OR n_mentions > 1")
        .withColumn(
            "place", F.dense_rank().over(Window.partitionBy("bucket").orderBy("digest"))
        )
        .selectExpr(
            "globaleventid",
            f"if(is_hot, digest, unhex(hex(place * {ARTICLE_BUCKETS}L + bucket))) AS article",
            f"is_hot OR n_mentions > {MAX_TOPICS} AS may_be_running",
        )
    )


def _find_roundup_articles(reports: DataFrame) -> DataFrame:
    """Find articles with over ``MAX_TOPICS`` topics, at least one having more than four events.

    In smaller topics, any matching pair already covers half of the events.
    """
    candidates = materialize(
        reports.filter("n_reported > 4").select("article").distinct()
    )
    topics = skew_join(reports.select(*TOPIC_KEYS), candidates, ["article"]).distinct()
    roundups = topics.groupBy("article").count().filter(f"count > {MAX_TOPICS}")
    return materialize(roundups.selectExpr("article", "true AS is_running"))


def _deletion_variants_sql(first: str, second: str) -> str:
    """Build SQL for an actor pair's variants: unchanged, and with one letter deleted from one name.

    Names that differ by one deletion, insertion, substitution or transposition share a variant.
    Digits distinguish actors, so they are never deleted.
    """

    def actor_variants_sql(actor: str, counterpart: str) -> str:
        name_length = f"instr({actor}, '/') - 1"
        positions = (
            f"sequence(0, if({name_length} >= {MIN_TYPO_LENGTH}, {name_length}, 0))"
        )
        is_eligible = f"if(at = 0, {actor} IS NOT NULL, substr({actor}, at, 1) NOT BETWEEN '0' AND '9')"
        variant = f"if(at = 0, {actor}, overlay({actor}, '', at, 1))"
        pair_key = f"concat_ws('|', sort_array(array({variant}, {counterpart})))"
        return f"transform(filter({positions}, at -> {is_eligible}), at -> {pair_key})"

    return f"concat({actor_variants_sql(first, second)}, {actor_variants_sql(second, first)})"


def _topic_links(candidates: DataFrame, is_pairwise: Column) -> DataFrame:
    """Link single-actor events to their complete match and, where ``is_pairwise``, similar events.

    Every window is partitioned within a topic, so names are shuffled once and only edges are output.
    """
    actors = F.when(is_pairwise, F.struct("globaleventid", "actor1", "actor2"))
    compared = (
        candidates.repartition(*TOPIC_KEYS)
        .withColumn(
            "others", F.collect_list(actors).over(Window.partitionBy(*TOPIC_KEYS))
        )
        .withColumn("alike", _matching_event_ids("others"))
        .withColumn("fuller1", _find_complete_match("actor1", "actor2"))
        .withColumn("fuller2", _find_complete_match("actor2", "actor1"))
    )
    targets_sql = "explode(concat(alike, array(fuller1, fuller2))) AS b"
    return compared.selectExpr("globaleventid AS a", targets_sql).dropna()


def _matching_event_ids(events_col: str) -> Column:
    """Return the ids in ``events_col`` that exceed the row's id and share a variant with it."""
    left_actors = ("actor1", "actor2")
    right_actors = ("other.actor1", "other.actor2")

    def match_either_role(template: str) -> str:
        orders = (right_actors, right_actors[::-1])
        return " OR ".join(
            " AND ".join(map(template.format, left_actors, order)) for order in orders
        )

    # Names that share a deletion variant are at most two edits apart, which is far cheaper to test.
    prefilter = match_either_role("levenshtein(nvl({}, ''), nvl({}, '')) <= 2")
    is_match = f"""CASE WHEN globaleventid >= other.globaleventid THEN false
                     WHEN {match_either_role("{} <=> {}")} THEN true
                     WHEN NOT ({prefilter}) THEN false
                     ELSE arrays_overlap({_deletion_variants_sql(*left_actors)}, {_deletion_variants_sql(*right_actors)}) END"""
    return F.expr(f"filter({events_col}, other -> {is_match}).globaleventid")


def _explode_name_variants(candidates: DataFrame) -> DataFrame:
    """Explode each row into its deletion variants, each hashed with its topic as ``spelling``."""
    variants = candidates.selectExpr(
        "*", f"explode({_deletion_variants_sql('actor1', 'actor2')}) AS actors"
    )
    return variants.selectExpr(
        "globaleventid",
        "n_needed",
        "unhex(md5(concat_ws('|', hex(article), event_date, type, actors))) AS spelling",
    )


def _filter_supported_variants(variants: DataFrame) -> DataFrame:
    """Drop variants shared by fewer than ``n_needed`` events, where that threshold exceeds two."""
    to_check = variants.filter("n_needed > 2")
    frequent = (
        to_check.distinct()
        .groupBy("spelling", "n_needed")
        .count()
        .filter("count >= n_needed")
    )
    supported = skew_join(
        to_check, materialize(frequent.select("spelling")), ["spelling"]
    )
    return variants.filter("n_needed <= 2").unionByName(supported)


def _find_complete_match(actor: str, counterpart: str) -> Column:
    """For an event naming only ``actor``, return its unambiguous two-actor match's id, if any."""
    window = Window.partitionBy(*TOPIC_KEYS, "code", actor)
    complete_id = F.min(F.expr(f"nvl2({counterpart}, globaleventid, NULL)")).over(
        window
    )
    has_enough_events = F.count("*").over(window) >= F.col("n_needed")
    has_one_counterpart = F.min(counterpart).over(window) == F.max(counterpart).over(
        window
    )
    return F.when(
        F.isnull(counterpart) & has_one_counterpart & has_enough_events, complete_id
    )
