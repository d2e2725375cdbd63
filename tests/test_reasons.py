"""Tests that recommendation reasons are computed in the partition holding the user's history."""

import random

import pytest

from nextreel.recommend.hybrid import HybridModel
from tests.support import assert_rows_equal, measure_shuffle_bytes


def make_rows(n_users):
    rng, items = random.Random(0), range(-10, 50)
    viewings = [
        (user, item)
        for user in range(n_users)
        for item in rng.sample(items, 1 + user % 40)
    ]
    recommendations = [
        (user, rank, item, "hybrid")
        for user in range(1, n_users)
        for rank, item in enumerate(rng.sample(items, 10), 1)
    ]
    neighbor_tables = [
        [
            (item, neighbor, rng.randint(1, 3))
            for item in items
            for neighbor in rng.sample(items, 20)
        ]
        for _ in range(2)
    ]
    return viewings, recommendations, neighbor_tables


def reasons(spark, viewings, recommendations, neighbor_tables):
    schema = "item_id BIGINT, neighbor_id BIGINT, sim BIGINT"
    model = HybridModel(
        *[spark.createDataFrame(table, schema) for table in neighbor_tables],
        popular=None,
    )
    return model.reasons(
        spark.createDataFrame(
            recommendations, "user_id BIGINT, rank INT, item_id BIGINT, source STRING"
        ),
        spark.createDataFrame(viewings, "user_id BIGINT, item_id BIGINT"),
    )


def test_contributions_are_not_shuffled(spark):
    viewings, recommendations, neighbor_tables = make_rows(1500)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: reasons(spark, viewings, recommendations, neighbor_tables)
    )
    assert (
        0 < shuffle_bytes / len(viewings) < 25 + spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("long_history", [5, 100])
def test_reasons_select_top_contributor_and_break_ties_by_id(
    spark, monkeypatch, long_history
):
    monkeypatch.setattr("nextreel.recommend.scoring.LONG_HISTORY", long_history)
    viewings, recommendations, neighbor_tables = make_rows(12)
    expected = []
    for user, rank, item, _ in recommendations:
        contributions = [
            sorted(
                (-sim, source)
                for source, neighbor, sim in table
                if neighbor == item and (user, source) in viewings
            )
            for table in neighbor_tables
        ]
        if sources := {source for ranked in contributions for _, source in ranked}:
            top_sources = [ranked[0][1] if ranked else None for ranked in contributions]
            expected.append((user, item, rank, *top_sources, len(sources)))
    assert_rows_equal(
        reasons(spark, viewings, recommendations, neighbor_tables), expected
    )
