"""Tests that candidate pools are exact for any partitioning and tags shuffle once per block."""

import random

from nextreel.recommend.diversity import diversify
from tests.support import assert_rows_equal, get_physical_plan, measure_shuffle_bytes

SCORES_SCHEMA = "user_id BIGINT, item_id BIGINT, score DOUBLE"
TAGS_SCHEMA = "item_id BIGINT, tags ARRAY<STRING>"


def test_tags_are_not_shuffled_per_candidate(spark):
    rng = random.Random(0)
    candidates = [
        (user, item, rng.random())
        for user in range(900)
        for item in rng.sample(range(50), 30)
    ]
    title_tags = [
        (item, [f"tag {n}" for n in rng.sample(range(99), 60)]) for item in range(50)
    ]
    scores_df = spark.createDataFrame(candidates, SCORES_SCHEMA)
    titles_df = spark.createDataFrame(title_tags, TAGS_SCHEMA)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: diversify(scores_df, titles_df)
    )
    assert (
        0
        < shuffle_bytes / len(candidates)
        < 28 + spark.sparkContext.defaultParallelism / 2
    )


def test_pool_is_exact_with_interleaved_users_and_tied_or_negative_scores(spark):
    rng = random.Random(1)
    candidates = [
        (user, item, float(rng.randint(-6, 0)))
        for item in range(40)
        for user in range(5)
    ]
    expected = []
    for user in range(5):
        pool = sorted(
            (-score, item)
            for candidate_user, item, score in candidates
            if candidate_user == user
        )[:4]
        expected += [
            (user, rank, item, -score, 0.0)
            for rank, (score, item) in enumerate(pool, 1)
        ]
    scores_df = spark.createDataFrame(candidates, SCORES_SCHEMA)
    titles_df = spark.createDataFrame([], TAGS_SCHEMA)
    assert_rows_equal(diversify(scores_df, titles_df, k=6, pool_size=4), expected)


def test_candidates_are_not_hash_partitioned_by_user(spark):
    scores_df = spark.createDataFrame([(1, 2, 0.5)], SCORES_SCHEMA)
    titles_df = spark.createDataFrame([], TAGS_SCHEMA)
    assert "hashpartitioning(user_id" not in get_physical_plan(
        diversify(scores_df, titles_df)
    )
