"""Tests that neighbour lists are shuffled in packed form, once per user block."""

import random

from nextreel.recommend import scoring
from nextreel.sources.scratch import materialize
from tests.support import assert_rows_equal, rows, measure_shuffle_bytes


def make_viewings_and_neighbors(spark):
    rng = random.Random(0)
    items = range(0, 10**6, 9973)
    viewings = [(user, item) for user in range(300) for item in rng.sample(items, 30)]
    neighbor_rows = [
        (item, neighbor, rng.randint(1, 10**6))
        for item in items
        for neighbor in rng.sample(items, 20)
    ]
    watched_df = spark.createDataFrame(viewings, "user_id BIGINT, item_id BIGINT")
    neighbors_df = spark.createDataFrame(
        neighbor_rows, "item_id BIGINT, neighbor_id BIGINT, sim BIGINT"
    )
    return materialize(watched_df), materialize(neighbors_df)


def test_neighbors_are_not_shuffled_per_viewing(spark):
    watched_df, neighbors_df = make_viewings_and_neighbors(spark)
    n_blocks = spark.sparkContext.defaultParallelism
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: scoring.compute_blended_scores(watched_df, neighbors_df, neighbors_df),
    )
    assert 0 < shuffle_bytes / watched_df.count() < 30 + 4 * n_blocks


def test_scores_are_independent_of_neighbor_row_order(spark):
    watched_df, neighbors_df = make_viewings_and_neighbors(spark)
    actual_df = scoring.score_unseen_candidates(
        watched_df, neighbors_df.orderBy("sim"), neighbors_df.limit(0)
    )
    expected_df = scoring.exclude_seen(
        scoring.score_candidates(watched_df, neighbors_df), watched_df
    )
    assert_rows_equal(actual_df, [("collaborative", *row) for row in rows(expected_df)])
