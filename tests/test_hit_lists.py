"""Tests that only the neighbour lists of hot titles (those with large audiences) are re-ranked."""

import random
from unittest import mock

from nextreel.recommend import neighbors
from tests.support import assert_rows_equal, rows


def test_only_hot_title_neighbors_are_reranked(spark, monkeypatch):
    rng = random.Random(0)
    viewings = [
        (user, item) for user in range(50) for item in (0, *rng.sample(range(1, 40), 5))
    ]
    watched_df = spark.createDataFrame(viewings, "user_id BIGINT, item_id BIGINT")
    expected = rows(neighbors.compute_audience_neighbors(watched_df))
    monkeypatch.setattr(neighbors, "HIT_AUDIENCE", 30)
    with mock.patch.object(neighbors, "top_k", wraps=neighbors.top_k) as top_k_spy:
        assert_rows_equal(neighbors.compute_audience_neighbors(watched_df), expected)
    assert {
        row[0] for call in top_k_spy.call_args_list for row in rows(call.args[0])
    } == {0}
