"""Tests for learned models: exact results where possible, held-out accuracy otherwise."""

import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from nextreel.models import take_up, tastes
from nextreel.operators.partitioning import union_by_name
from nextreel.plans.inputs import held_out
from nextreel.sources.tables import FEEDBACK, IMPRESSIONS, TITLES, VIEWERS
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, at, rows


def reference_auc(positive_scores, negative_scores):
    """Return the fraction of pairs where the positive outscores the negative; ties count half."""
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


@pytest.fixture(scope="module")
def split(spark, sample_dir):
    return held_out(spark, sample_dir)


def test_each_tag_maps_to_distinct_dimension(spark, monkeypatch):
    monkeypatch.setattr("nextreel.models.tastes.GUESSING_TAGS", 1)
    title_tags = [(0, ["vofenol"]), (1, ["zelgriril"])]
    titles_df = spark.createDataFrame(title_tags, "item_id BIGINT, tags ARRAY<STRING>")
    watched_df = spark.range(4).selectExpr("id AS user_id", "id % 2 AS item_id")
    centroids = dict(
        rows(tastes.fit_centroids(tastes.build_taste_vectors(watched_df, titles_df), 2))
    )
    assert sorted([centroids["vofenol"], centroids["zelgriril"]]) == [[0, 1], [1, 0]]


def test_take_up_features_only_use_feedback_received_before_impression(spark):
    shown_at = at("2025-05-05")
    day_before = at("2025-05-04")
    feedback = [
        (1, 10, day_before, 1.0, day_before),
        (1, 20, day_before, 1.0, shown_at),
        (2, 10, day_before, 1.0, shown_at),
    ]
    titles_df = spark.createDataFrame(
        [(10, "s", None), (20, "s", 10)],
        "item_id BIGINT, block STRING, prequel_id BIGINT",
    )
    impressions = [
        (n, user, shown_at, None, 1, item)
        for n, (user, item) in enumerate([(1, 20), (2, 10)])
    ]
    features_df = take_up.with_features(
        spark.createDataFrame(impressions, IMPRESSIONS.schema),
        spark.createDataFrame(feedback, FEEDBACK.schema),
        titles_df,
    )
    assert_rows_equal(
        features_df.select("request_id", *take_up.NUMERIC_FEATURES),
        [(0, 0.0, 0.0, 1.0, 1.0, 0.0), (1, 0.0, 0.0, 0.0, 0.0, float(np.log(2)))],
    )
