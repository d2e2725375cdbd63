"""Tests that scoring shuffles each viewing only once to join it with the neighbor lists."""

import random

import pytest

from nextreel.recommend import scoring
from nextreel.sources.scratch import materialize
from tests.support import assert_rows_equal, get_physical_plan, rows


def make_viewings_and_neighbors(spark):
    rng, items = random.Random(0), range(40)
    viewing_rows = [
        (user, item) for user in range(12) for item in rng.sample(items, 1 + user)
    ]
    neighbor_rows = [
        (item, n, rng.randint(1, 3)) for item in items for n in rng.sample(items, 5)
    ]
    viewings = spark.createDataFrame(viewing_rows, "user_id BIGINT, item_id BIGINT")
    neighbors = spark.createDataFrame(
        neighbor_rows, "item_id BIGINT, neighbor_id BIGINT, sim BIGINT"
    )
    return materialize(viewings), materialize(neighbors)


def test_viewings_and_neighbors_are_hash_partitioned_only_by_item_id(spark):
    viewings, neighbors = make_viewings_and_neighbors(spark)
    plan = get_physical_plan(
        scoring.compute_blended_scores(viewings, neighbors, neighbors)
    )
    shuffle_keys = [
        part.partition(")")[0].split(", ")[:-1]
        for part in plan.split("hashpartitioning(")[1:]
    ]
    assert [[key.partition("#")[0] for key in keys] for keys in shuffle_keys] == [
        ["item_id"]
    ] * 2


@pytest.mark.parametrize("long_history", [6, 100])
def test_returns_only_requested_users(spark, monkeypatch, long_history):
    viewings, neighbors = make_viewings_and_neighbors(spark)
    all_scores = rows(scoring.compute_blended_scores(viewings, neighbors, neighbors))
    monkeypatch.setattr(scoring, "LONG_HISTORY", long_history)
    users = spark.createDataFrame([(2,), (2,), (9,), (77,), (None,)], "user_id BIGINT")
    actual = scoring.compute_blended_scores(viewings, neighbors, neighbors, users=users)
    assert_rows_equal(actual, [row for row in all_scores if row[0] in (2, 9)])
