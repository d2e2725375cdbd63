"""Aggregate raw viewing events into one interaction per user and title."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.functions.clock import utc_midnight
from nextreel.functions.events import is_valid_weight
from nextreel.sources.scratch import materialize

PAIR_KEYS = ["user_id", "item_id"]

# Aggregations that combine a pair's raw events, or its partial aggregates, into one interaction.
PAIR_AGGREGATIONS = {"weight": "sum(weight)", "ts": "max(ts)"}


class TrainTestSplit(NamedTuple):
    """Training interactions and the later ``(user_id, item_id)`` pairs held out for testing."""

    train: DataFrame
    test: DataFrame


def valid_feedback(feedback: DataFrame) -> DataFrame:
    """Return rows with non-null user and item IDs and a finite, positive weight."""
    with_ids = feedback.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    return with_ids.filter(is_valid_weight(F.col("weight")))


def filter_timestamped_feedback(feedback: DataFrame) -> DataFrame:
    """Return valid rows with a non-null event timestamp."""
    return valid_feedback(feedback).filter("ts IS NOT NULL")


def received_before(day: date) -> Column:
    """Return a predicate for rows received before the start of ``day`` in UTC."""
    return F.col("received_at") < utc_midnight(day)


def aggregate_pairs(df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Group by user, title and ``extra_keys``, and apply ``PAIR_AGGREGATIONS``."""
    agg_exprs = [
        F.expr(sql_expr).alias(name) for name, sql_expr in PAIR_AGGREGATIONS.items()
    ]
    return df.groupBy(*PAIR_KEYS, *extra_keys).agg(*agg_exprs)


def interactions(feedback: DataFrame) -> DataFrame:
    """Aggregate valid feedback to the total ``weight`` and latest ``ts`` per user and title."""
    return aggregate_pairs(valid_feedback(feedback))


def audiences(pairs: DataFrame) -> DataFrame:
    """Count users per title as ``n_users``, given distinct user-title pairs."""
    return pairs.groupBy("item_id").agg(F.expr("count(*) AS n_users"))


def temporal_split(feedback: DataFrame, cutoff: date) -> TrainTestSplit:
    """Split feedback into interactions before ``cutoff`` and pairs first seen on or after it.

    Rows without a timestamp are excluded. Both sets come from one aggregation, so they are disjoint.
    """
    is_before_cutoff = F.col("ts") < utc_midnight(cutoff)
    masked_cols = {
        name: F.when(is_before_cutoff, F.col(name)) for name in PAIR_AGGREGATIONS
    }
    pairs = materialize(
        aggregate_pairs(filter_timestamped_feedback(feedback).withColumns(masked_cols))
    )
    return TrainTestSplit(
        train=pairs.filter("ts IS NOT NULL"),
        test=pairs.filter("ts IS NULL").select(*PAIR_KEYS),
    )


def point_in_time_split(
    feedback: DataFrame, cutoff: date, test_end: date
) -> TrainTestSplit:
    """Split into interactions available at ``cutoff`` and new pairs in ``[cutoff, test_end)``.

    Unlike ``temporal_split``, this excludes late-arriving events from the training set.
    """
    is_available = (F.col("ts") < utc_midnight(cutoff)) & received_before(cutoff)
    in_test_window = (F.col("ts") >= utc_midnight(cutoff)) & (
        F.col("ts") < utc_midnight(test_end)
    )
    train = materialize(interactions(feedback.filter(is_available)))
    test_candidates = interactions(feedback.filter(in_test_window)).select(*PAIR_KEYS)
    return TrainTestSplit(
        train, materialize(test_candidates.join(train, PAIR_KEYS, "anti"))
    )
