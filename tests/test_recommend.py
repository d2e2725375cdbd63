"""Tests for the hybrid recommender on a worked example and the jobs that maintain its tables."""

from datetime import date
from unittest import mock

import pytest

from nextreel.feedback.interactions import interactions
from nextreel.recommend import scoring, strong_pairs
from nextreel.recommend.hybrid import HybridModel
from nextreel.recommend.neighbors import collaborative_neighbors
from nextreel.recommend.sequels import recommend_sequels
from nextreel.sources.tables import FEEDBACK, TITLES, VIEWERS
from tests.support import assert_rows_equal, at, rows, write_rows

EARLY, LATE = at("2025-01-01"), at("2025-07-01")
HISTORIES = {1: [10, 20], 2: [10, 20, 30], 3: [20, 30]}
FEEDBACK_ROWS = [
    (user, item, EARLY, 1.0, EARLY)
    for user, items in HISTORIES.items()
    for item in items
]
CATALOGUE = [
    (10, "s", ["a", "b"]),
    (20, "s", ["a"]),
    (30, "s", ["c"]),
    (40, "s", ["a", "b"]),
]
EXPECTED_RECOMMENDATIONS = [
    (1, 1, 30, 0.5, "hybrid"),
    (1, 2, 40, 0.5, "hybrid"),
    (2, 1, 40, 0.5, "hybrid"),
    (3, 1, 10, 1.0, "hybrid"),
    (3, 2, 40, 0.5, "hybrid"),
    (4, 1, 20, None, "popular"),
    (4, 2, 10, None, "popular"),
]


def make_symmetric_pairs(pairs):
    return [row for a, b, sim in pairs for row in ((a, b, sim), (b, a, sim))]


@pytest.fixture
def inputs(spark, tmp_path):
    """Write the example tables and return their paths.

    The feedback includes a later event in which user 2 watches their only unseen title.
    """
    return (
        write_rows(
            tmp_path / "feedback", FEEDBACK, [*FEEDBACK_ROWS, (2, 40, LATE, 1.0, LATE)]
        ),
        write_rows(tmp_path / "titles", TITLES, CATALOGUE),
        write_rows(tmp_path / "viewers", VIEWERS, [(1,), (2,), (3,), (4,)]),
    )


def test_hybrid_model_stages_match_worked_example(spark, inputs):
    watched_df = interactions(spark.createDataFrame(FEEDBACK_ROWS, FEEDBACK.schema))
    model = HybridModel.fit(watched_df, TITLES.read(spark, inputs[1]))
    assert_rows_equal(model.popular, [(20, 3, 1), (10, 2, 2), (30, 2, 3)])
    collaborative_pairs = [(10, 20, 816497), (20, 30, 816497), (10, 30, 500000)]
    assert_rows_equal(model.collaborative, make_symmetric_pairs(collaborative_pairs))
    assert_rows_equal(
        model.content,
        make_symmetric_pairs([(10, 40, 1000000), (10, 20, 500000), (20, 40, 500000)]),
    )

    user_history_df = watched_df.filter("user_id = 1")
    collaborative_df, content_df = (
        scoring.exclude_seen(
            scoring.score_candidates(user_history_df, neighbors_df), user_history_df
        )
        for neighbors_df in (model.collaborative, model.content)
    )
    assert_rows_equal(collaborative_df, [(1, 30, 1316497)])
    assert_rows_equal(content_df, [(1, 40, 1500000)])
    blended_df = scoring.blend(collaborative_df, content_df, alpha=0.75)
    assert_rows_equal(blended_df, [(1, 30, 1.0, 0.0, 0.75), (1, 40, 0.0, 1.0, 0.25)])


def test_max_history_keeps_only_latest_titles(spark):
    history = [(1, 1, None), (1, 2, EARLY), (1, 3, EARLY), (1, 4, LATE)]
    watched_df = spark.createDataFrame(
        history, "user_id BIGINT, item_id BIGINT, ts TIMESTAMP"
    )
    assert_rows_equal(
        collaborative_neighbors(watched_df, max_history=2),
        make_symmetric_pairs([(2, 4, 1000000)]),
    )


def test_recommends_one_unseen_title_per_started_series(spark):
    prequels = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        10: None,
        11: 10,
        12: 10,
        20: 23,
        21: 20,
        22: 21,
        23: 22,
    }
    histories = {1: [10, 11], 2: [1, 3], 3: [1, 2, 3, 4], 4: [20, 22]}
    titles_df = spark.createDataFrame(
        [(item, *[None] * 5, prequels[item]) for item in prequels], TITLES.schema
    )
    feedback = [
        (user, item, EARLY, 1.0, EARLY)
        for user, items in histories.items()
        for item in items
    ]
    watched_df = interactions(
        spark.createDataFrame([*feedback, (2, 10, LATE, 1.0, LATE)], FEEDBACK.schema)
    )
    recommendations_df = recommend_sequels(
        spark.range(9).toDF("user_id"), titles_df, watched_df
    )
    assert_rows_equal(
        recommendations_df,
        [(1, 1, 12, 10), (2, 1, 11, 10), (2, 2, 2, 1), (4, 1, 21, 20)],
    )


def test_crawler_histories_are_excluded_from_pair_generation(spark):
    crawlers_df = spark.range(4 * 30).selectExpr(
        "-1 - id % 4 AS user_id", "id div 4 AS item_id"
    )
    regular_users_df = spark.range(120 * 30).selectExpr(
        "id AS user_id", "id div 120 AS item_id"
    )
    watched_df = crawlers_df.union(regular_users_df).union(
        spark.range(60).selectExpr("id", "1L")
    )
    with mock.patch.object(
        strong_pairs, "_met_in_histories", wraps=strong_pairs._met_in_histories
    ) as cooccurrence_spy:
        assert_rows_equal(
            strong_pairs.find_strong_pairs(watched_df),
            [(0, 1, 64, round(64e6 / (124 * 184) ** 0.5))],
        )
    assert cooccurrence_spy.call_args.args[0].filter("user_id < 0").isEmpty()
