"""Tests that a tag's posting list is shuffled once per title block, for any partition count."""

import random

from nextreel.operators.jaccard import jaccard_neighbors
from tests.support import measure_shuffle_bytes


def test_posting_lists_are_not_shuffled_per_title(spark, monkeypatch):
    monkeypatch.setattr("nextreel.operators.partitioning.task_count", lambda spark: 64)
    rng = random.Random(0)
    tags = [f"tag {n}" for n in range(40)]
    records = [
        (item, "", rng.sample(tags, 4)) for item in rng.sample(range(10**6), 2000)
    ]
    tag_sets_df = spark.createDataFrame(
        records, "item_id BIGINT, block STRING, tags ARRAY<STRING>"
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jaccard_neighbors(tag_sets_df, 5)
    )
    assert (
        0
        < shuffle_bytes / (4 * len(records))
        < 40 + 10 * spark.sparkContext.defaultParallelism
    )
