"""Suggest tags from a title's synopsis and studio, so content matching covers cold-start titles.

The model consists of two tables. ``priors`` holds the fraction of training examples with each tag.
``evidence`` holds, for each feature (word or studio), the tags that occur significantly more often
with it than overall, and their lift. A tag's score is its prior plus the combined lift of the
title's features. Training and scoring use aggregations and joins, so neither the vocabulary nor the
tag set has to fit in memory.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.functions.similarity import tag_set
from nextreel.operators.partitioning import (
    prepare_for_skew_join,
    repartition_by_keys,
    union_by_name,
)
from nextreel.operators.ranking import top_k
from nextreel.recommend.lookalikes import WORD
from nextreel.sources.scratch import materialize, materialize_with_count

MAX_SUGGESTED_TAGS = 5
# Maximum number of tags retained per feature (word or studio).
TAGS_PER_FEATURE = 16


class TagModel(NamedTuple):
    """Model tables: ``priors`` is ``(tag, prior)``; ``evidence`` is ``(feature, tag, prior, lift)``."""

    priors: DataFrame
    evidence: DataFrame


def needs_tags(new_since: date) -> Column:
    """Return a predicate for titles that are untagged or released on or after ``new_since``."""
    is_new = F.coalesce(F.col("released_on") >= new_since, F.lit(False))
    return is_new | (F.size(tag_set("tags")) == 0)


def fit_tag_model(examples: DataFrame) -> TagModel:
    """Fit tag priors and per-feature lift from feature-tag co-occurrence counts."""
    featurized, n_examples = materialize_with_count(
        repartition_by_keys(examples, "item_id").select(
            _features(), tag_set("tags").alias("tags")
        )
    )
    tagged = featurized.withColumn("tag", F.explode("tags"))
    priors = materialize(
        tagged.groupBy("tag").agg((F.count("*") / n_examples).alias("prior"))
    )
    feature_col = F.explode("features").alias("feature")
    feature_counts = (
        featurized.select(feature_col).groupBy("feature").agg(F.expr("count(*) AS n"))
    )
    # Subtract one standard error so that a few chance co-occurrences do not count as evidence.
    lift = F.expr("(count - sqrt(count)) / (n + 2) - prior")
    evidence = (
        tagged.select(feature_col, "tag")
        .groupBy("feature", "tag")
        .count()
        .filter("count > 1")
        .join(prepare_for_skew_join(feature_counts), "feature")
        .join(priors, "tag")
        .select("feature", "tag", "prior", lift.alias("lift"))
        .filter("lift > 0")
    )
    top_evidence = top_k(
        evidence, ["feature"], [F.desc("lift"), "tag"], TAGS_PER_FEATURE
    )
    return TagModel(priors, top_evidence.drop("rank"))


def suggest_tags(
    model: TagModel, titles: DataFrame, k: int = MAX_SUGGESTED_TAGS
) -> DataFrame:
    """Return the top ``k`` tags per title with their ``rank`` and ``score``.

    ``confirmed`` is true if the title already has the tag.
    """
    features = repartition_by_keys(titles, "item_id").select(
        "item_id", F.explode(_features()).alias("feature")
    )
    # A tag without evidence scores only its prior, so just the k most frequent need considering.
    top_priors = model.priors.orderBy(F.desc("prior"), "tag").limit(k)
    fallback = top_priors.agg(F.expr("collect_list(struct(tag, prior))")).scalar()
    fallback_candidates = titles.withColumn("fallback", fallback).select(
        "item_id", F.inline("fallback")
    )
    # Sum in fixed point (1e-9 units) so that scores and ties do not depend on summation order.
    score = F.expr(
        "max(prior) + sqrt(coalesce(sum(bigint(1e9 * lift * lift)), 0) / 1e9)"
    )
    scores = (
        union_by_name([features.join(model.evidence, "feature"), fallback_candidates])
        .groupBy("item_id", "tag")
        .agg(score.alias("score"))
    )
    confirmed = F.array_contains(tag_set("tags"), F.col("tag")).alias("confirmed")
    top_tags = top_k(scores, ["item_id"], [F.desc("score"), "tag"], k)
    return top_tags.join(titles, "item_id").select(
        "item_id", "tag", "rank", "score", confirmed
    )


def _features() -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("synopsis", F.lit(""))), F.lit(WORD), 0
    )
    studio = F.expr("array_compact(array('studio:' || block))")
    return F.array_union(words, studio).alias("features")
