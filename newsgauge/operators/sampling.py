"""Stratified random sampling with exact sample sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.operators.joins import lookup_join
from newsgauge.operators.ranking import top_per_group
from newsgauge.sources.scratch import materialize

# Upper bound on the probability that pre-filtering leaves a group too few rows for its sample.
UNDERSAMPLING_PROBABILITY = 1e-18


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per non-null group, uniformly and without replacement.

    Smaller groups are returned in full. Adds ``n_rows``, the group size before sampling. Each row
    gets a random sort key, and the rows with the lowest keys are selected. Rows very unlikely to be
    selected are filtered out before ranking (Meng, "Scalable Simple Random Sampling and Stratified
    Sampling", 2013), so little more than the sample itself is sorted or shuffled.
    """
    margin = -math.log(UNDERSAMPLING_PROBABILITY)
    oversample_size = (
        sample_size + margin + math.sqrt(margin**2 + 2 * margin * sample_size)
    )
    group_sizes = materialize(df.groupBy(group_col).agg(F.count("*").alias("n_rows")))
    with_random_key = lookup_join(
        df.withColumn("ticket", F.rand(seed)), group_sizes, group_col
    )
    candidates = with_random_key.filter(f"ticket * n_rows < {oversample_size}D")
    return top_per_group(candidates, [group_col], ["ticket"], sample_size).drop(
        "ticket", "place"
    )
