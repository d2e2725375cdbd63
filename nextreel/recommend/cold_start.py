"""Cold-start recommendations for new viewers and new titles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.feedback.interactions import audiences
from nextreel.functions.similarity import tag_set
from nextreel.operators.ranking import top_k
from nextreel.recommend.lists import LIST_LENGTH
from nextreel.recommend.neighbors import content_neighbors
from nextreel.recommend.scoring import exclude_seen, score_candidates
from nextreel.sources.scratch import materialize


def recommend_from_liked_tags(
    viewers: DataFrame, titles: DataFrame, interactions: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """For viewers with no history, return the ``k`` most watched titles matching a liked tag.

    A viewer's top ``k`` is a subset of their tags' top ``k`` lists, so each tag is truncated
    before the join and a common tag costs no more than a rare one.
    """
    popularity_order = [F.desc("n_users"), "item_id"]
    title_tags = titles.join(audiences(interactions), "item_id", "left").select(
        "item_id",
        F.expr("coalesce(n_users, 0) AS n_users"),
        F.explode(tag_set("tags")).alias("tag"),
    )
    top_titles_by_tag = materialize(
        top_k(title_tags, ["tag"], popularity_order, k).drop("rank")
    )
    new_viewers = viewers.join(
        interactions.select("user_id").distinct(), "user_id", "anti"
    )
    candidates = (
        new_viewers.select("user_id", F.explode(tag_set("liked_tags")).alias("tag"))
        .join(top_titles_by_tag, "tag")
        .select("user_id", "item_id", "n_users")
        .distinct()
    )
    recommendations = top_k(candidates, ["user_id"], popularity_order, k)
    return recommendations.select("user_id", "rank", "item_id", "n_users")


def find_new_release_audiences(
    viewers: DataFrame,
    titles: DataFrame,
    interactions: DataFrame,
    since: date,
    k: int = 100,
) -> DataFrame:
    """Return the top ``k`` viewers by content score for each title released from ``since`` on."""
    releases = titles.filter(F.col("released_on") >= since).select("item_id")
    # Scoring uses each release's own neighbour list, so reverse the edges to start at watched titles.
    reversed_neighbors = content_neighbors(titles, only=releases).toDF(
        "neighbor_id", "item_id", "sim"
    )
    scores = score_candidates(interactions, materialize(reversed_neighbors))
    unseen_scores = exclude_seen(scores, interactions.join(releases, "item_id", "semi"))
    viewer_scores = unseen_scores.join(viewers, "user_id", "semi")
    ranked = top_k(viewer_scores, ["item_id"], [F.desc("score"), "user_id"], k)
    return ranked.select("item_id", "rank", "user_id", "score")
