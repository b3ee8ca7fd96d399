"""Resolve spelling variants of an actor's name to a canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.names import normalize_name, strip_qualifier
from newsgauge.functions.ordering import arg_max
from newsgauge.model import EVENT_FEED
from newsgauge.operators.graph import connected_components
from newsgauge.operators.joins import skew_join
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import read_table

# A name counts as a typo only of a name at least this long and this many times as frequent.
MIN_TYPO_LENGTH = 8
TYPO_FREQUENCY_RATIO = 5


def resolve_actor_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per spelling of an actor's name in either role, with its canonical ``actor``.

    ``actor`` is the actor's most frequent spelling, trimmed. ``matched_by`` gives the rule that
    matched the spelling to it:

    - ``identity``: it is the canonical name.
    - ``form``: it differs only in case, accents, spacing, punctuation or a leading "The".
    - ``qualifier``: it adds a quoted, bracketed or comma-separated suffix to a name that is at
      least as frequent and has no conflicting country.
    - ``typo``: it is one edit away from a far more frequent name with the same actor code and
      country. Name similarity alone is not enough, as distinct actors often have similar names.

    ``n_uses`` counts the spelling's occurrences; ``actor_uses`` sums them over all ``n_spellings``.
    """
    spellings = materialize(
        _aggregate_spellings(read_table(spark, data_dir, EVENT_FEED))
    )
    names = materialize(
        spellings.groupBy("key").agg(
            F.sum("n_uses").alias("uses"),
            arg_max("stem", "n_uses").alias("stem"),
            arg_max("coding", "n_uses").alias("coding"),
        )
    )
    variants = materialize(
        _qualifier_links(names)
        .union(_typo_links(names))
        .groupBy("key")
        .agg(arg_max("struct(target, rule)", "target_uses").alias("best"))
        .select("key", "best.*")
    )
    components = connected_components(variants.selectExpr("key AS a", "target AS b"))
    clustered = (
        spellings.join(components.withColumnRenamed("node", "key"), "key", "left")
        .join(variants, "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    # A qualifier or typo variant is never canonical; frequency ties go to the simplest spelling.
    tiebreakers = "spelling != key, length(spelling), trim(spelling) AS name"
    sort_keys = f"rule IS NOT NULL, -n_uses, {tiebreakers}"
    actors = clustered.groupBy("component").agg(
        F.expr(f"min(struct({sort_keys})).name AS actor"),
        F.count("*").alias("n_spellings"),
        F.sum("n_uses").alias("actor_uses"),
    )
    return clustered.join(actors, "component").selectExpr(
        "spelling",
        "actor",
        "if(spelling = actor, 'identity', coalesce(rule, 'form')) AS matched_by",
        "n_uses",
        "n_spellings",
        "actor_uses",
    )


def with_resolved_names(
    df: DataFrame, aliases: DataFrame, name: str = "actorname"
) -> DataFrame:
    """Replace each spelling in a column with its canonical name, leaving unmatched ones as is."""
    actors = aliases.selectExpr(f"spelling AS {name}", "actor AS resolved")
    matched = skew_join(df, actors, [name], "left")
    return matched.withColumn(name, F.coalesce("resolved", name)).select(df.columns)


def _aggregate_spellings(events: DataFrame) -> DataFrame:
    """Return each distinct spelling with its count, most frequent coding, key and stem key."""
    unpivot_roles = (
        "stack(2, actorname, cntrycd, actor1code, actor2name, actor2countrycode, actor2code)"
        " AS (spelling, country, code)"
    )
    spelling = F.col("spelling")
    return (
        events.selectExpr(unpivot_roles)
        .filter("trim(spelling) != ''")
        .groupBy("spelling", "country", "code")
        .count()
        .groupBy("spelling")
        .agg(
            F.sum("count").alias("n_uses"),
            arg_max("struct(country, code)", "count").alias("coding"),
        )
        .withColumns(
            {
                "key": F.coalesce(normalize_name(spelling), F.trim(spelling)),
                "stem": normalize_name(strip_qualifier(spelling)),
            }
        )
    )


def _qualifier_links(names: DataFrame) -> DataFrame:
    """Link names with a qualifier suffix to the unqualified name."""
    stems = names.selectExpr(
        "key AS stem", "uses AS target_uses", "coding.country AS home"
    )
    return (
        names.filter("stem != key")
        .join(stems, "stem")
        .filter("target_uses >= uses AND (coding.country != home) IS NOT TRUE")
        .selectExpr("key", "stem AS target", "target_uses", "'qualifier' AS rule")
    )


def _typo_links(names: DataFrame) -> DataFrame:
    """Link rare names to frequent ones that are one insertion, deletion or substitution away.

    Each name is indexed by its patterns: the name with one letter, or one gap between letters,
    replaced by a wildcard. Two names are one edit apart exactly when they share a pattern, and only
    a pattern's most frequent name can be the best target, which avoids pairwise comparison.
    """

    def pattern_hash_sql(width: int) -> str:
        return f"xxhash64(coding, at, left(key, at - 1), substr(key, at + {width}))"

    # Digits distinguish actors, as in the 1st and the 4th brigade, so they are never wildcarded.
    letter_pattern = (
        f"if(substr(key, at, 1) BETWEEN '0' AND '9', NULL, {pattern_hash_sql(1)})"
    )
    patterns = (
        names.filter(
            f"coding.country IS NOT NULL AND length(key) >= {MIN_TYPO_LENGTH - 1}"
        )
        .selectExpr("*", "explode(sequence(1, length(key) + 1)) AS at")
        .selectExpr(
            "key",
            "uses",
            f"explode(array({pattern_hash_sql(0)}, {letter_pattern})) AS pattern",
        )
        .filter("pattern IS NOT NULL")
    )
    targets = (
        patterns.filter(
            f"uses >= {TYPO_FREQUENCY_RATIO} AND length(key) >= {MIN_TYPO_LENGTH}"
        )
        .groupBy("pattern")
        .agg(arg_max("key", "uses").alias("target"), F.max("uses").alias("target_uses"))
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimate and would wrongly broadcast.
    return (
        patterns.join(targets.hint("merge"), "pattern")
        .filter(
            f"target_uses >= {TYPO_FREQUENCY_RATIO} * uses AND levenshtein(key, target, 1) = 1"
        )
        .selectExpr("key", "target", "target_uses", "'typo' AS rule")
    )
