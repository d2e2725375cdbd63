"""Viewer retention by monthly sign-up cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.feedback.interactions import filter_timestamped_feedback
from nextreel.functions.clock import utc_month
from nextreel.sources.scratch import materialize


def retention(feedback: DataFrame, viewers: DataFrame) -> DataFrame:
    """Compute the share of each ``cohort`` that was active in each ``month``.

    Covers every month, from the cohort's sign-up month onward, in which any user was active.
    """
    user_cohorts = viewers.select("user_id", utc_month("joined_at").alias("cohort"))
    active_users = (
        filter_timestamped_feedback(feedback)
        .select("user_id", utc_month("ts").alias("month"))
        .distinct()
    )
    # The left join keeps users without a cohort, since their active months are reported too.
    active_counts = materialize(
        active_users.join(user_cohorts, "user_id", "left")
        .groupBy("cohort", "month")
        .count()
    )
    active_months = active_counts.agg(F.collect_set("month")).scalar()
    return (
        user_cohorts.groupBy("cohort")
        .agg(F.expr("count(*) AS n_viewers"))
        .withColumn("months", active_months)
        .withColumn("month", F.explode("months"))
        .filter("month >= cohort")
        .join(active_counts, ["cohort", "month"], "left")
        .selectExpr("cohort", "month", "n_viewers", "coalesce(count, 0) AS n_active")
        .withColumn("retention", F.expr("n_active / n_viewers"))
    )
