"""Online evaluation of the recommendations served to users.

Impressions are never joined to raw feedback rows, as that join would explode for very active users.
Feedback is first aggregated to its first and last timestamp per user, title and time bucket.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextreel.evaluation.metrics import mean_metrics
from nextreel.feedback.interactions import PAIR_KEYS, filter_timestamped_feedback
from nextreel.functions.clock import DAY, to_micros, micros_between, time_bucket
from nextreel.operators.partitioning import prepare_for_skew_join, union_by_name
from nextreel.operators.sequences import with_next_event, with_running_aggregate
from nextreel.recommend.lists import LIST_LENGTH
from nextreel.sources.scratch import materialize


def filter_signed_in_impressions(impressions: DataFrame) -> DataFrame:
    """Return the distinct impressions of signed-in users."""
    return impressions.filter("user_id IS NOT NULL").distinct()


def compute_watch_spans(feedback: DataFrame, window: timedelta) -> DataFrame:
    """Compute the ``first`` and ``last`` view time per user, title and time bucket.

    Times are in epoch microseconds. Each bucket (``cell``) is ``window`` long.
    """
    return (
        filter_timestamped_feedback(feedback)
        .groupBy(*PAIR_KEYS, time_bucket("ts", window).alias("cell"))
        .agg(
            F.expr("min(unix_micros(ts)) AS first"),
            F.expr("max(unix_micros(ts)) AS last"),
        )
    )


def with_conversion_flag(
    impressions: DataFrame, spans: DataFrame, window: timedelta
) -> DataFrame:
    """Add ``taken``: whether the user watched the title less than ``window`` after ``shown_at``.

    The window overlaps at most two ``compute_watch_spans`` buckets, so two equi-joins suffice.
    """
    window_start = "unix_micros(shown_at)"
    in_window = F.expr(
        f"taken OR (last >= {window_start} AND first < {window_start} + {to_micros(window)}) IS TRUE"
    )
    labelled = impressions.withColumn("taken", F.lit(False))
    for bucket_offset in (0, 1):
        labelled = (
            labelled.withColumn("cell", time_bucket("shown_at", window) + bucket_offset)
            .join(spans, [*PAIR_KEYS, "cell"], "left")
            .select(*impressions.columns, in_window.alias("taken"))
        )
    return labelled


def with_conversion_time(
    impressions: DataFrame, views: DataFrame, window: timedelta = DAY
) -> DataFrame:
    """Add ``taken_at``, the first matching view less than ``window`` after ``shown_at``, or null."""
    relevant_views = views.join(
        prepare_for_skew_join(impressions.select(*PAIR_KEYS).distinct()),
        PAIR_KEYS,
        "semi",
    )
    matched = with_next_event(
        impressions, "shown_at", relevant_views, ["ts"], PAIR_KEYS, strictly_after=False
    )
    in_window = micros_between("shown_at", "next_event.ts") < to_micros(window)
    return matched.select(
        *impressions.columns,
        F.when(in_window, F.col("next_event.ts")).alias("taken_at"),
    )


def compute_variant_conversion(
    impressions: DataFrame,
    feedback: DataFrame,
    control: str = "control",
    window: timedelta = DAY,
) -> DataFrame:
    """Compute each experiment variant's mean per-user conversion rate, standard error and lift."""
    variant_impressions = filter_signed_in_impressions(
        impressions.filter("variant IS NOT NULL")
    )
    variant_stats = materialize(
        with_conversion_flag(
            variant_impressions, compute_watch_spans(feedback, window), window
        )
        .groupBy("variant", "user_id")
        .agg(F.expr("count(*) AS shown"), F.count_if("taken").alias("taken"))
        .groupBy("variant")
        .agg(
            F.expr("count(*) AS n_users"),
            F.expr("sum(shown) AS n_shown"),
            F.expr("sum(taken) AS n_taken"),
            F.expr("avg(taken / shown) AS mean_rate"),
            F.expr("stddev_samp(taken / shown) / sqrt(count(*)) AS std_error"),
        )
    )
    control_rate = (
        variant_stats.filter(F.col("variant") == control).select("mean_rate").scalar()
    )
    return variant_stats.withColumn("lift", F.try_divide("mean_rate", control_rate))


def compute_served_list_metrics(
    impressions: DataFrame,
    feedback: DataFrame,
    k: int = LIST_LENGTH,
    window: timedelta = 7 * DAY,
) -> DataFrame:
    """Compute per-variant ranking metrics for served lists against views in the next ``window``.

    Lists whose user watched nothing in that window are excluded.
    """
    list_keys = ["request_id", "user_id", "shown_at", "variant"]
    slots = impressions.filter(f"user_id IS NOT NULL AND slot BETWEEN 1 AND {k}")
    ranked = slots.groupBy(*list_keys, "item_id").agg(F.min("slot").alias("rank"))
    spans = materialize(compute_watch_spans(feedback, window))
    impression_times = slots.select("user_id", "shown_at").distinct()
    return (
        with_conversion_flag(ranked, spans, window)
        .groupBy(*list_keys)
        .agg(F.expr("sort_array(collect_list(if(taken, rank, NULL))) AS hits"))
        .join(
            _count_titles_watched_after(impression_times, spans, window),
            ["user_id", "shown_at"],
        )
        .groupBy("variant")
        .agg(F.expr("count(*) AS n_lists"), *mean_metrics(k))
    )


def _count_titles_watched_after(
    impression_times: DataFrame, spans: DataFrame, window: timedelta
) -> DataFrame:
    """Count the distinct titles a user watched in the ``window`` from ``shown_at`` as ``n_relevant``.

    Zero counts are omitted. A title counts for every impression from ``window`` before a span until
    the span ends. These intervals are made disjoint per title, so a sweep line gives the count as a
    running sum of +1 at each start and -1 at each end.
    """
    previous_end = F.lag("last").over(Window.partitionBy(*PAIR_KEYS).orderBy("cell"))
    deltas = (
        spans.join(
            prepare_for_skew_join(impression_times.select("user_id").distinct()),
            "user_id",
            "semi",
        )
        .repartition(*PAIR_KEYS)
        .withColumn(
            "opens", F.greatest(F.col("first") - to_micros(window), previous_end)
        )
        .selectExpr("user_id", "stack(2, opens, 1, last, -1) AS (at, step)")
    )
    timeline = (
        union_by_name(
            [deltas, impression_times.withColumn("at", F.unix_micros("shown_at"))]
        )
        .groupBy("user_id", "at")
        .agg(F.sum("step").alias("step"), F.max("shown_at").alias("shown_at"))
    )
    running_counts = with_running_aggregate(
        timeline, "n_relevant", "sum", F.col("step"), ["user_id"], ["at"]
    )
    relevant_counts = running_counts.filter("shown_at IS NOT NULL AND n_relevant > 0")
    return relevant_counts.select("user_id", "shown_at", "n_relevant")
