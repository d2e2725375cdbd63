"""Exact all-pairs similarity search for strongly co-watched titles, over complete histories.

A full self-join would be quadratic in the longest history. Prefix filtering avoids this: each title
needs a known minimum number of shared users with any other title, so one fewer than that many of
its users can be excluded from candidate generation without missing a pair. Each title excludes the
users with the longest histories, which removes crawlers entirely and heavy users from most titles.
The excluded users are counted afterwards, only for the remaining candidate pairs. See Bayardo, Ma
and Srikant, "Scaling Up All Pairs Similarity Search" (2007).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextreel.feedback.interactions import PAIR_KEYS, audiences
from nextreel.functions.similarity import MILLION, cosine_millionths
from nextreel.operators.partitioning import repartition_by_keys, union_by_name
from nextreel.sources.scratch import materialize

# To limit skew, long histories are self-joined in tiles of about this many titles.
TILE_SIZE = 256


def find_strong_pairs(
    interactions: DataFrame, min_shared: int = 3, min_sim: int = 200_000
) -> DataFrame:
    """Return ``(item_id, other_id, n_shared, sim)`` for the pairs that meet both thresholds."""
    if min_shared < 2:
        raise ValueError("a strong pair needs at least two shared users")

    def meets_thresholds(n_shared: Column) -> Column:
        sim = cosine_millionths(n_shared, F.col("n_users"), F.col("other_users"))
        return (n_shared >= min_shared) & (sim >= min_sim)

    audience_sizes = materialize(
        audiences(interactions).filter(f"n_users >= {min_shared}")
    )
    # Order users by history length, with a hash as tiebreaker. All titles share this ordering.
    sort_key = F.expr("count(*) * 64 + pmod(xxhash64(user_id), 64) AS standing")
    user_sort_keys = materialize(interactions.groupBy("user_id").agg(sort_key))
    item_users = materialize(
        interactions.select(*PAIR_KEYS)
        .join(audience_sizes, "item_id")
        .join(user_sort_keys, "user_id")
    )

    # The cosine is bounded by the square root of the shared fraction of either audience.
    min_shared_fraction = (max(min_sim - 1, 0) / MILLION) ** 2
    max_excluded = (
        F.greatest(F.lit(min_shared), F.ceil(min_shared_fraction * F.col("n_users")))
        - 1
    )
    longest_first = Window.partitionBy("item_id").orderBy(F.desc("standing"))
    cutoffs = (
        item_users.groupBy("item_id", "n_users", "standing")
        .count()
        .withColumn("n_ahead", F.sum("count").over(longest_first))
        .filter(F.col("n_ahead") <= max_excluded)
        .groupBy("item_id")
        .agg(F.min("standing").alias("cut"), F.max("n_ahead").alias("n_aside"))
    )
    flagged = materialize(
        item_users.join(materialize(cutoffs), "item_id", "left").selectExpr(
            *PAIR_KEYS,
            "n_users",
            "coalesce(n_aside, 0) AS n_aside",
            "(standing >= cut) IS TRUE AS is_aside",
        )
    )
    # Shared users missed by the self-join were all excluded by the title with the lower cutoff.
    shared_upper_bound = F.expr(
        "least(count + greatest(n_aside, other_aside), n_users, other_users)"
    )
    candidates = (
        _met_in_histories(flagged.filter("NOT is_aside"))
        .filter(meets_thresholds(F.least("n_users", "other_users")))
        .groupBy(
            "item_id", "other_id", "n_users", "other_users", "n_aside", "other_aside"
        )
        .count()
        .filter(meets_thresholds(shared_upper_bound))
    )
    exact_counts = _add_excluded_user_counts(materialize(candidates), flagged)
    return exact_counts.filter(meets_thresholds(F.col("n_shared"))).select(
        "item_id",
        "other_id",
        "n_shared",
        cosine_millionths(
            F.col("n_shared"), F.col("n_users"), F.col("other_users")
        ).alias("sim"),
    )


def _met_in_histories(searched: DataFrame) -> DataFrame:
    """Self-join ``searched`` on user, returning one row per title pair and shared user."""
    tile_counts = searched.groupBy("user_id").agg(
        F.expr(f"ceil(count(*) / {TILE_SIZE}) AS n_tiles")
    )
    tiled = searched.join(materialize(tile_counts), "user_id")
    left = tiled.selectExpr(
        *PAIR_KEYS, "n_users", "n_aside", "pmod(xxhash64(item_id), n_tiles) AS tile"
    )
    right = tiled.selectExpr(
        "user_id",
        "item_id AS other_id",
        "n_users AS other_users",
        "n_aside AS other_aside",
        "explode(sequence(0L, n_tiles - 1)) AS tile",
    )
    join_keys = ["user_id", "tile"]
    return (
        repartition_by_keys(left, *join_keys)
        .join(repartition_by_keys(right, *join_keys), join_keys)
        .filter("item_id < other_id")
    )


def _add_excluded_user_counts(candidates: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute ``n_shared`` as ``count`` plus the shared users that either title excluded."""

    def match_excluded_users(
        item_col: str, other_col: str, lookup_df: DataFrame
    ) -> DataFrame:
        excluded = flagged.filter("is_aside").selectExpr(
            "user_id", f"item_id AS {item_col}"
        )
        watched = lookup_df.selectExpr("user_id", f"item_id AS {other_col}")
        return candidates.join(excluded, item_col).join(
            watched, ["user_id", other_col], "semi"
        )

    # To avoid double counting, a user excluded by both titles is counted for the first only.
    excluded_by_first = match_excluded_users("item_id", "other_id", flagged)
    excluded_by_second = match_excluded_users(
        "other_id", "item_id", flagged.filter("NOT is_aside")
    )
    return (
        union_by_name([candidates, excluded_by_first, excluded_by_second])
        .groupBy(*candidates.columns)
        .agg(F.expr("count + count(user_id) AS n_shared"))
    )
