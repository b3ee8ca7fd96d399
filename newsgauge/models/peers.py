"""Clustering of countries by their event type distribution."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.operators.ranking import number_rows
from newsgauge.session import run_concurrently
from newsgauge.sources.scratch import materialize, materialize_with_metrics
from newsgauge.sources.star import read_facts

# Maximum number of seeds to try. Models with an empty cluster are discarded.
MAX_SEEDS = 64


def cluster_country_profiles(
    spark: SparkSession, star_dir: str, n_clusters: int = 5, restarts: int = 4
) -> DataFrame:
    """Return each country's cluster and its Euclidean distance from the cluster centroid.

    A country's profile is the proportion of each event type among its fact rows. The clusters come
    from the best of several k-means restarts, each run until the assignments converge.
    """
    profiles = materialize(_build_country_profiles(spark, star_dir))
    distinct_profiles = profiles.select("profile").distinct()
    if distinct_profiles.count() <= n_clusters:
        assignments = profiles.join(
            number_rows(distinct_profiles, "profile", "number"), "profile"
        )
        return assignments.selectExpr(
            "cntrycd", "n_rows", "int(number) AS cluster_id", "0D AS distance"
        )

    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = _fit_best_model(profiles, n_clusters, restarts)
    centroids = ", ".join(
        f"array({', '.join(f'{share}D' for share in centroid.tolist())})"
        for centroid in model.clusterCenters()
    )
    sq_diffs = f"zip_with(profile, array({centroids})[cluster_id], (own, mean) -> pow(own - mean, 2))"
    distance = f"sqrt(aggregate({sq_diffs}, 0D, (total, square) -> total + square)) AS distance"
    return model.transform(profiles).selectExpr(
        "cntrycd", "n_rows", "cluster_id", distance
    )


def _build_country_profiles(spark: SparkSession, star_dir: str) -> DataFrame:
    """Build an array of event type proportions for each country.

    The number of types collected is bounded by the event class dimension.
    """
    counts, metrics = materialize_with_metrics(
        read_facts(spark, star_dir, "cntrycd", "evntypcd")
        .filter("evntypcd IS NOT NULL")
        .groupBy("cntrycd", "evntypcd")
        .count(),
        types=F.collect_set("evntypcd"),
    )
    return (
        counts.groupBy("cntrycd")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("map_from_entries(collect_list(struct(evntypcd, count))) AS counts"),
            F.lit(sorted(metrics["types"])).cast("array<string>").alias("types"),
        )
        .selectExpr(
            "cntrycd",
            "n_rows",
            "transform(types, t -> zeroifnull(try_element_at(counts, t)) / n_rows) AS profile",
        )
    )


def _fit_best_model(profiles: DataFrame, n_clusters: int, restarts: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, seed=seed, tol=1e-12, maxIter=1000, predictionCol="cluster_id"
        )
        return kmeans.fit(profiles)

    for first_seed in range(0, MAX_SEEDS, restarts):
        fit_jobs = [
            partial(fit, seed) for seed in range(first_seed, first_seed + restarts)
        ]
        models = run_concurrently(profiles.sparkSession, fit_jobs)
        for model in sorted(models, key=lambda m: m.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return model
    raise RuntimeError(f"no fit filled all {n_clusters} clusters")
