"""Tests that tag combinations are generated within tasks and shuffled only for skewed stems."""

import random

import pytest

from nextreel.operators import jaccard
from tests.support import assert_rows_equal, measure_shuffle_bytes

SETS_SCHEMA = "item_id BIGINT, block STRING, tags ARRAY<STRING>"


def test_shuffle_size_is_much_smaller_than_all_tag_combinations(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "RARE_TAG_HOLDERS", 4)
    rng = random.Random(0)
    tags = [f"tag {n}" for n in range(60)]
    sets_df = spark.createDataFrame(
        [(n, "", rng.sample(tags, 10)) for n in range(200)], SETS_SCHEMA
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jaccard.jaccard_neighbors(sets_df, 5, 500_000)
    )
    assert 0 < shuffle_bytes < 200 * 3000


@pytest.mark.parametrize("min_sim", [1, 500_000])
def test_mixed_skewed_and_regular_stems_match_brute_force(spark, monkeypatch, min_sim):
    monkeypatch.setattr(jaccard, "RARE_TAG_HOLDERS", 6)
    monkeypatch.setattr(jaccard, "STEM_HOLDERS", 12)
    monkeypatch.setattr(jaccard, "COMBINATIONS_AT_ONCE", 8)
    rng = random.Random(1)
    tag_sets = [
        {*rng.sample("abcdefgh", rng.randint(1, 5)), str(rng.randrange(40))}
        for _ in range(90)
    ]
    tag_sets += tag_sets[:10]
    expected = []
    for item, tags in enumerate(tag_sets):
        sims = [
            (-int(len(tags & other) * 1e6 / len(tags | other) + 0.5), n)
            for n, other in enumerate(tag_sets)
        ]
        neighbors = [
            (item, n, -sim) for sim, n in sorted(sims) if n != item and -sim >= min_sim
        ]
        expected += neighbors[:3]
    sets_df = spark.createDataFrame(
        [(n, "", sorted(tags)) for n, tags in enumerate(tag_sets)], SETS_SCHEMA
    )
    assert_rows_equal(jaccard.jaccard_neighbors(sets_df, 3, min_sim), expected)
