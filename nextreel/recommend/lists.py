"""Ranked recommendation lists, backfilled with popular titles when too few titles are scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.feedback.interactions import audiences
from nextreel.operators.ranking import collect_ordered_list, top_k

LIST_LENGTH = 10
NUM_POPULAR_TITLES = 200


def popular_titles(interactions: DataFrame, n: int = NUM_POPULAR_TITLES) -> DataFrame:
    """Return the top ``n`` titles by user count as ``(item_id, n_users, rank)``."""
    top_titles = audiences(interactions).orderBy(F.desc("n_users"), "item_id").limit(n)
    ranked_titles = collect_ordered_list(
        F.struct("item_id", "n_users"), -F.col("n_users")
    )
    return (
        top_titles.agg(ranked_titles.alias("chart"))
        .selectExpr("posexplode(chart) AS (place, title)")
        .selectExpr("title.*", "place + 1 AS rank")
    )


def top_k_by_score(
    scores: DataFrame, k: int, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the top ``k`` scores per group with ``rank``; ties go to the smaller ``item_id``."""
    return top_k(scores, by, [F.desc("score"), "item_id"], k)


def recommend_popular(
    users: DataFrame, popular: DataFrame, interactions: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most popular unseen titles for each row of ``users``."""
    return (
        _with_unseen_popular(users, popular, interactions, k)
        .selectExpr(
            *users.columns, f"posexplode(slice(fill, 1, {k})) AS (place, item_id)"
        )
        .selectExpr(*users.columns, "place + 1 AS rank", "item_id")
    )


def recommend(
    users: DataFrame,
    scores: DataFrame,
    popular: DataFrame,
    interactions: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return up to ``k`` titles per row of ``users``: the top ``scores``, then popular backfill.

    The columns of ``users`` form the list key and must include ``user_id``. ``scores`` has the
    same key columns plus ``item_id`` and ``score`` for unseen titles. Its other columns are passed
    through, and are null on rows whose ``source`` is ``popular`` rather than ``hybrid``.
    """
    key_cols = users.columns
    passthrough_cols = [
        name for name in scores.columns if name not in (*key_cols, "item_id")
    ]
    scored = (
        top_k_by_score(scores, k, key_cols)
        .groupBy(*key_cols)
        .agg(
            collect_ordered_list(F.struct("item_id", *passthrough_cols), "rank").alias(
                "scored"
            )
        )
    )
    item_ids_expr = (
        f"slice(array_union(coalesce(scored.item_id, array()), fill), 1, {k})"
    )
    return (
        _with_unseen_popular(users, popular, interactions, k)
        .join(scored, key_cols, "left")
        .selectExpr(
            *key_cols, "scored", f"posexplode({item_ids_expr}) AS (place, item_id)"
        )
        .selectExpr(
            *key_cols,
            "place + 1 AS rank",
            "item_id",
            *[f"get(scored, place).{name} AS {name}" for name in passthrough_cols],
            "if(place < size(scored), 'hybrid', 'popular') AS source",
        )
    )


def diff_lists(users: DataFrame, previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each user's retained title count and ``added`` and ``removed`` titles by rank."""
    joined = users.select("user_id")
    for name, recommendations in (("old", previous), ("new", current)):
        items_by_user = recommendations.groupBy("user_id").agg(
            collect_ordered_list("item_id", "rank").alias(name)
        )
        joined = joined.join(items_by_user, "user_id", "left")
        joined = joined.withColumn(name, F.coalesce(name, F.array()))
    return joined.selectExpr(
        "user_id",
        "size(array_intersect(new, old)) AS n_kept",
        "array_except(new, old) AS added",
        "array_except(old, new) AS removed",
    )


def _with_unseen_popular(
    users: DataFrame, popular: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Add a ``fill`` column with the first ``k`` or more popular titles the user has not seen.

    The popularity ranking is a single small array, which avoids a row per user and popular title.
    """
    popular_ids = popular.agg(collect_ordered_list("item_id", "rank")).scalar()
    seen_popular = (
        interactions.join(popular, "item_id", "semi")
        .groupBy("user_id")
        .agg(F.collect_list("item_id").alias("seen"))
    )
    return (
        users.join(seen_popular, "user_id", "left")
        .withColumns({"chart": popular_ids, "seen": F.expr("coalesce(seen, array())")})
        .withColumn(
            "fill", F.expr(f"array_except(slice(chart, 1, {k} + size(seen)), seen)")
        )
        .drop("chart", "seen")
    )
