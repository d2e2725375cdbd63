"""Inputs and dates shared by several queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nextreel.feedback.interactions import (
    PAIR_KEYS,
    TrainTestSplit,
    interactions,
    temporal_split,
)
from nextreel.sources.scratch import materialize
from nextreel.sources.tables import FEEDBACK, TITLES, VIEWERS

# Experiments train on data before this UTC date and are evaluated on data on or after it.
CUTOFF = date(2025, 11, 1)


def get_recommender_input_paths(data_dir: str) -> list[str]:
    """Return the paths of the feedback, titles and viewers tables."""
    return [table.location(data_dir) for table in (FEEDBACK, TITLES, VIEWERS)]


def materialize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all interactions for steps that read them more than once."""
    return materialize(interactions(FEEDBACK.load(spark, data_dir)))


def materialize_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize interactions without weights, which the hybrid recommender does not use."""
    return materialize(interactions(FEEDBACK.load(spark, data_dir)).drop("weight"))


def materialize_user_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize interactions as user-item pairs, without weights or timestamps."""
    return materialize(interactions(FEEDBACK.load(spark, data_dir)).select(*PAIR_KEYS))


def held_out(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Split the feedback into train and test sets at ``CUTOFF``."""
    return temporal_split(FEEDBACK.load(spark, data_dir), CUTOFF)
