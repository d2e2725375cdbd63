"""Data quality and drift reports for validating feedback and deciding when to retrain."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextreel.feedback.interactions import (
    PAIR_KEYS,
    filter_timestamped_feedback,
    valid_feedback,
)
from nextreel.functions.clock import DAY, to_micros, micros_between, utc_day, utc_month
from nextreel.functions.events import is_valid_weight
from nextreel.operators.partitioning import union_by_name
from nextreel.sources.scratch import materialize

QUALITY_COUNTS = (
    "n_rows",
    "n_missing_id",
    "n_bad_weight",
    "n_missing_time",
    "n_unknown_user",
    "n_unknown_title",
    "n_late",
    "n_future",
    "n_repeats",
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# HLL sketches use 2**14 registers, for a standard error below 1%. Low-cardinality ones stay compact.
SKETCH_PRECISION = 14


def build_quality_report(
    feedback: DataFrame, titles: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Count invalid, unmatched, late and duplicate rows per UTC arrival date."""
    with_day = feedback.withColumn("day", utc_day("received_at"))
    delay_micros = micros_between("ts", "received_at")

    def count_unmatched(
        join_key: str, dimension_df: DataFrame, output_col: str
    ) -> DataFrame:
        # Pre-aggregate to avoid skew: a hot key contributes only one row per day to the join.
        key_counts = (
            with_day.filter(f"{join_key} IS NOT NULL").groupBy("day", join_key).count()
        )
        return key_counts.join(dimension_df, join_key, "anti").selectExpr(
            "day", f"count AS {output_col}"
        )

    conditions = {
        "n_rows": F.lit(True),
        "n_missing_id": F.expr("user_id IS NULL OR item_id IS NULL"),
        "n_bad_weight": F.isnull("weight") | ~is_valid_weight(F.col("weight")),
        "n_missing_time": F.isnull("ts"),
        "n_late": delay_micros > to_micros(DAY),
        "n_future": delay_micros < 0,
    }
    row_counts = with_day.groupBy(*with_day.columns).count()
    count_cols = [
        F.when(condition, F.col("count")).alias(name)
        for name, condition in conditions.items()
    ]
    partial_counts = union_by_name(
        [
            row_counts.select("day", *count_cols, F.expr("count - 1 AS n_repeats")),
            count_unmatched("user_id", viewers, "n_unknown_user"),
            count_unmatched("item_id", titles, "n_unknown_title"),
        ]
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in QUALITY_COUNTS]
    return partial_counts.groupBy("day").agg(*totals)


def find_bulk_accounts(feedback: DataFrame, max_titles: int = 500) -> DataFrame:
    """Find accounts with more than ``max_titles`` titles, which carry little preference signal.

    An account is an ``importer`` if at least half of its titles fall on a single UTC day, and a
    ``crawler`` otherwise.
    """
    valid_df = valid_feedback(feedback)
    title_counts = valid_df.groupBy("user_id").agg(
        F.count_distinct("item_id").alias("n_titles")
    )
    return (
        valid_df.join(
            materialize(title_counts.filter(F.col("n_titles") > max_titles)), "user_id"
        )
        .groupBy("user_id", "n_titles", utc_day("ts").alias("day"))
        .agg(F.count_distinct("item_id").alias("n"))
        .groupBy("user_id", "n_titles")
        .agg(
            F.count("day").alias("n_days"),
            F.expr("max(if(day IS NULL, 0, n)) AS busiest_day_titles"),
        )
        .withColumn(
            "kind",
            F.expr("if(2 * busiest_day_titles >= n_titles, 'importer', 'crawler')"),
        )
    )


def _previous_month_value(value_col: str, *partition_cols: str) -> Column:
    """Return ``value_col`` for the previous calendar month, or null if that month has no row."""
    month_window = Window.partitionBy(*partition_cols).orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    return F.when(is_consecutive, F.lag(value_col).over(month_window))


def compute_monthly_drift(feedback: DataFrame) -> DataFrame:
    """Compute the month-over-month total variation distance of the title distribution.

    ``new_share`` is the share of user-title pairs whose title had no viewers in the previous month.
    """
    monthly_counts = materialize(
        filter_timestamped_feedback(feedback)
        .groupBy(utc_month("ts").alias("month"), "item_id")
        .agg(F.count_distinct("user_id").alias("n"))
    )
    totals = monthly_counts.groupBy("month").agg(F.sum("n").alias("n_pairs"))
    previous_totals = totals.selectExpr(
        "add_months(month, 1) AS month", "n_pairs AS pairs_before"
    )
    # Shares sum to 1, so the sum of the positive differences equals half the L1 distance.
    gain_expr = "greatest(n / n_pairs - coalesce(n_before, 0) / pairs_before, 0)"
    return (
        monthly_counts.withColumn("n_before", _previous_month_value("n", "item_id"))
        .join(totals.join(previous_totals, "month", "left"), "month")
        .groupBy("month", "n_pairs", "pairs_before")
        .agg(
            F.expr(f"sum({gain_expr}) AS gains"),
            F.expr("sum(if(n_before IS NULL, n, 0)) AS n_new"),
        )
        .selectExpr(
            "month",
            "n_pairs",
            "if(pairs_before > 0, least(gains, 1), NULL) AS distance",
            "if(pairs_before > 0, n_new / n_pairs, NULL) AS new_share",
        )
    )


def estimate_quantiles(
    feedback: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of titles per user, users per title, weight and arrival delay."""
    valid_df = valid_feedback(feedback)
    pairs = valid_df.select(*PAIR_KEYS).distinct()
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarise(df: DataFrame, **measures: Column) -> DataFrame:
        summaries = [
            F.struct(
                F.lit(name).alias("measure"),
                F.count(value).alias("n_values"),
                F.percentile_approx(
                    value.cast("double"), probabilities, QUANTILE_ACCURACY
                ).alias("at"),
            )
            for name, value in measures.items()
        ]
        return df.agg(F.array(*summaries).alias("summaries")).select(
            F.inline("summaries")
        )

    delay_seconds = micros_between("ts", "received_at") / 1e6
    summary_df = union_by_name(
        [
            summarise(pairs.groupBy("user_id").count(), titles_per_user=F.col("count")),
            summarise(pairs.groupBy("item_id").count(), users_per_title=F.col("count")),
            summarise(valid_df, weight=F.col("weight"), delay_seconds=delay_seconds),
        ]
    )
    estimates = F.inline(F.arrays_zip(F.lit(list(percentiles)), "at")).alias(
        "percent", "estimate"
    )
    exploded_df = summary_df.filter("n_values > 0").select("*", estimates)
    return exploded_df.select("measure", "percent", "n_values", "estimate")


def build_audience_sketches(feedback: DataFrame) -> DataFrame:
    """Build a row count and a mergeable HyperLogLog sketch of users per title and month."""
    return (
        filter_timestamped_feedback(feedback)
        .groupBy("item_id", utc_month("ts").alias("month"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )


def estimate_monthly_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct user count for each row returned by ``build_audience_sketches``."""
    return sketches.withColumn("approx_users", F.hll_sketch_estimate("users")).drop(
        "users"
    )


def estimate_audiences_between(
    sketches: DataFrame, first_month: date | None = None, last_month: date | None = None
) -> DataFrame:
    """Estimate distinct users per title over an inclusive month range by merging sketches."""
    if first_month is not None:
        sketches = sketches.filter(F.col("month") >= first_month.replace(day=1))
    if last_month is not None:
        sketches = sketches.filter(F.col("month") <= last_month)
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return sketches.groupBy("item_id").agg(
        F.sum("n_rows").alias("n_rows"), approx_users.alias("approx_users")
    )
