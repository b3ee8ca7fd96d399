"""Test size limits on the Arrow batches passed to tasks."""

import pyarrow as pa

from newsgauge.llm.tasks import BATCH_BYTES, BATCH_LIMIT, map_batches

N_TEXTS, TEXT_BYTES = 200, 100_000


def collect_batch_sizes(spark) -> list[int]:
    def measure_batches(batches):
        return (
            pa.record_batch({"size": [len(batch) * TEXT_BYTES]}) for batch in batches
        )

    texts_df = spark.range(N_TEXTS, numPartitions=1).selectExpr(
        f"repeat('x', {TEXT_BYTES}) AS text"
    )
    return [
        size
        for (size,) in map_batches(texts_df, measure_batches, "size long").collect()
    ]


def test_limits_batch_size_without_losing_rows(spark):
    sizes = collect_batch_sizes(spark)
    assert sum(sizes) == N_TEXTS * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_respects_session_batch_limit(spark, settings):
    settings(BATCH_LIMIT, "32m")
    assert collect_batch_sizes(spark) == [N_TEXTS * TEXT_BYTES]
