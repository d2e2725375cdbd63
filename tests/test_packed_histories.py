"""Tests that user histories are shuffled in packed form, once per title block."""

import random

import pyarrow as pa

from nextreel.functions.packed import pack, unpack_id_counts
from nextreel.recommend.neighbors import compute_audience_neighbors
from tests.support import measure_shuffle_bytes


def test_pack_round_trip_handles_extreme_duplicate_and_null_values():
    ids = [[7], [2**63 - 1, -(2**63), 0, -1], None, [], [128, 127, 128]]
    counts = [[1], [0, 2**63 - 1, -5, 16_384], None, [], [1, 2, 3]]
    packed = pack(pa.array(ids), pa.array(counts))
    expected = [
        (*pair, row)
        for row in (0, 3)
        for pair in sorted(zip(ids[row + 1], counts[row + 1]))
    ]
    assert list(zip(*unpack_id_counts(packed[1:]))) == expected
    assert list(zip(*unpack_id_counts(pa.nulls(2, pa.binary())))) == []


def test_histories_are_not_shuffled_per_title(spark):
    rng = random.Random(0)
    viewings = [
        (user, item)
        for user in range(40)
        for item in rng.sample(range(0, 10**6, 331), 400)
    ]
    watched_df = spark.createDataFrame(viewings, "user_id BIGINT, item_id BIGINT")
    n_blocks = spark.sparkContext.defaultParallelism
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compute_audience_neighbors(watched_df)
    )
    assert 0 < shuffle_bytes / len(viewings) < 30 + 4 * n_blocks
