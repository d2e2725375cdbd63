"""Conversion model: predict from past impressions whether a shown title will be watched."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextreel.evaluation.live import compute_watch_spans, with_conversion_flag
from nextreel.feedback.interactions import PAIR_KEYS, received_before, valid_feedback
from nextreel.functions.clock import DAY, time_bucket, utc_midnight
from nextreel.operators.partitioning import union_by_name
from nextreel.sources.scratch import materialize, materialize_with_count

NUMERIC_FEATURES = (
    "position",
    "knows_title",
    "knows_prequel",
    "knows_studio",
    "recent_audience",
)
RECENT_DAYS = 28


def with_features(
    impressions: DataFrame, feedback: DataFrame, titles: DataFrame
) -> DataFrame:
    """Add ``NUMERIC_FEATURES``, using only feedback received strictly before ``shown_at``."""
    first_interactions = materialize(
        valid_feedback(feedback)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("received_at").alias("since"))
    )
    catalogue = titles.select("item_id", "block", "prequel_id")
    first_studio_interactions = (
        first_interactions.join(catalogue, "item_id")
        .groupBy("user_id", "block")
        .agg(F.min("since"))
    )
    dated_impressions = impressions.withColumn("day", time_bucket("shown_at", DAY))

    new_viewers = first_interactions.select(
        "item_id", time_bucket("since", DAY).alias("day"), F.lit(1).alias("new")
    )
    lookback_window = (
        Window.partitionBy("item_id").orderBy("day").rangeBetween(-RECENT_DAYS, -1)
    )
    recent_audience = (
        union_by_name([new_viewers, dated_impressions.select("item_id", "day")])
        .groupBy("item_id", "day")
        .agg(F.count("new").alias("new"))
        .select("item_id", "day", F.sum("new").over(lookback_window).alias("n_recent"))
    )
    return (
        dated_impressions.join(catalogue, "item_id", "left")
        .join(recent_audience, ["item_id", "day"], "left")
        .join(first_interactions.toDF(*PAIR_KEYS, "title"), PAIR_KEYS, "left")
        .join(
            first_interactions.toDF("user_id", "prequel_id", "prequel"),
            ["user_id", "prequel_id"],
            "left",
        )
        .join(
            first_studio_interactions.toDF("user_id", "block", "studio"),
            ["user_id", "block"],
            "left",
        )
        .selectExpr(
            *impressions.columns,
            "ln(greatest(slot, 1)) AS position",
            "if(title < shown_at, 1D, 0D) AS knows_title",
            "if(prequel < shown_at, 1D, 0D) AS knows_prequel",
            "if(studio < shown_at, 1D, 0D) AS knows_studio",
            "log1p(coalesce(n_recent, 0)) AS recent_audience",
        )
    )


def with_outcome(impressions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add the ``taken`` label: whether the title was watched within a day of the impression."""
    return with_conversion_flag(impressions, compute_watch_spans(feedback, DAY), DAY)


def fit_conversion_model(
    featurized: DataFrame, feedback: DataFrame, cutoff: date
) -> PipelineModel:
    """Fit a logistic regression on impressions shown and feedback received before ``cutoff``.

    Without training examples, returns an empty pipeline, which ``with_probability`` scores as 0.5.
    """
    train_impressions = featurized.filter(F.col("shown_at") < utc_midnight(cutoff))
    labelled = with_outcome(train_impressions, feedback.filter(received_before(cutoff)))
    # The features have low cardinality, so aggregate identical examples into far fewer weighted rows.
    examples, n_examples = materialize_with_count(
        labelled.groupBy(
            "variant", *NUMERIC_FEATURES, F.expr("double(taken) AS label")
        ).count()
    )
    if n_examples == 0:
        return PipelineModel([])
    stages = [
        FeatureHasher(inputCols=["variant"], outputCol="arm", numFeatures=64),
        VectorAssembler(inputCols=["arm", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def with_probability(model: PipelineModel, featurized: DataFrame) -> DataFrame:
    """Add ``probability``: the predicted conversion probability of each impression."""
    probability = vector_to_array("probability")[1] if model.stages else F.lit(0.5)
    return model.transform(featurized).select(
        *featurized.columns, probability.alias("probability")
    )
