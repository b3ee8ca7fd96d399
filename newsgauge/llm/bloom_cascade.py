"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from the
universe, the third stores the members that match the second, and so on until a level has no false
positives (Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of levels.
Size grows linearly with the member count and only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.llm.arrays import to_list_array, mix64, lengths_to_offsets
from newsgauge.llm.tasks import Batches, map_batches, ship_library
from newsgauge.operators.joins import null_safe_anti_join
from newsgauge.sources.scratch import materialize_counted

# False positive rate for all levels after the first. A lower rate means fewer, larger levels.
LEVEL_FALSE_POSITIVE_RATE = 1 / 128
# Upper bound on total cascade size per member key, for a universe of up to 2**50 keys.
MAX_BYTES_PER_KEY = 16


def digest(*columns: Column) -> Column:
    """Hash columns into the 128-bit digest that identifies a key in the cascade."""
    halves = (F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    return F.struct(*halves)


def _split_digests(keys: pa.StructArray) -> np.ndarray:
    return np.stack([half.to_numpy().view(np.uint64) for half in keys.flatten()])


@dataclass(frozen=True)
class _BloomLayout:
    """Maps keys to bit positions in a level's 64-bit words."""

    depth: int
    n_words: int
    n_probes: int

    def probe(
        self, keys: np.ndarray, probe_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys[0] + (self.depth << 32 | probe_index)) ^ keys[1])
        return ((hashes >> 6) % self.n_words).view(np.int64), np.uint64(1) << (
            hashes & 63
        )


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter in the cascade."""

    shape: _BloomLayout
    words: np.ndarray

    def passing(self, keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the subset of ``indices`` whose keys have all their bits set in this filter."""
        for probe_index in range(self.shape.n_probes):
            word_index, bit_mask = self.shape.probe(keys[:, indices], probe_index)
            indices = indices[self.words[word_index] & bit_mask != 0]
        return indices


def _build_level(
    keys: DataFrame, n_keys: int, fp_rate: float, depth: int
) -> BloomLevel:
    n_probes = math.ceil(-math.log2(fp_rate))
    layout = _BloomLayout(
        depth, math.ceil(n_keys * n_probes / math.log(2) / 64), n_probes
    )

    def set_bits(batches: Batches) -> Batches:
        for batch in batches:
            digests = _split_digests(batch["key"])
            for probe_index in range(layout.n_probes):
                word_index, bit_mask = layout.probe(digests, probe_index)
                yield pa.record_batch(
                    {"word": word_index, "bits": bit_mask.view(np.int64)}
                )

    bits = map_batches(keys, set_bits, "word long, bits long")
    merged = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(layout.n_words, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return BloomLevel(layout, words)


def cascade_contains(
    spark: SparkSession, levels: Sequence[BloomLevel], keys: Column
) -> Column:
    """Map an array of digests to membership flags: true if a key passes an odd number of levels."""
    ship_library(spark)
    broadcast_levels = spark.sparkContext.broadcast(levels)

    @F.arrow_udf("array<boolean>")
    def look_up(rows: pa.Array) -> pa.Array:
        digests = _split_digests(rows.flatten())
        is_member = np.zeros(digests.shape[1], bool)
        indices = np.arange(digests.shape[1])
        for level in broadcast_levels.value:
            indices = level.passing(digests, indices)
            is_member[indices] ^= True
        return to_list_array(
            is_member, lengths_to_offsets(rows.value_lengths().to_numpy())
        )

    return look_up(keys)


def build_cascade(
    members: DataFrame, n_members: int, universe: DataFrame
) -> list[BloomLevel]:
    """Build a cascade from materialized, distinct digests. It is exact for keys in ``universe``.

    Both DataFrames have a single ``key`` column. The universe may contain duplicates. It is scanned
    twice, and only its few false positives are shuffled.
    """

    def filter_matches(keys: DataFrame) -> DataFrame:
        return keys.filter(
            cascade_contains(keys.sparkSession, levels[-1:], F.array("key"))[0]
        )

    if not n_members:
        return []
    # Size the first level to produce about as many false positives as there are members.
    n_universe = universe.agg(F.approx_count_distinct("key.high")).first()[0]
    levels = [
        _build_level(members, n_members, n_members / max(n_universe, 2 * n_members), 0)
    ]
    inserted = members
    fp_keys = null_safe_anti_join(filter_matches(universe).distinct(), members, ["key"])
    while True:
        fp_keys, n_fp_keys = materialize_counted(fp_keys)
        if not n_fp_keys:
            return levels
        levels.append(
            _build_level(fp_keys, n_fp_keys, LEVEL_FALSE_POSITIVE_RATE, len(levels))
        )
        inserted, fp_keys = fp_keys, filter_matches(inserted)
