"""Sequel recommendations for the continue-the-story row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.operators.graphs import connected_components, find_roots
from nextreel.operators.ranking import top_k
from nextreel.recommend.lists import LIST_LENGTH
from nextreel.recommend.scoring import exclude_seen
from nextreel.sources.scratch import materialize


def recommend_sequels(
    viewers: DataFrame, titles: DataFrame, interactions: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend one unseen sequel of a watched title for up to ``k`` stories per viewer.

    Within a story, the sequel with the lowest depth is chosen, then the earliest release. Stories
    are ranked by the viewer's most recent watch of a title that has an unseen sequel.
    """
    candidates = (
        interactions.withColumnRenamed("item_id", "prequel_id")
        .join(_find_sequels(titles), "prequel_id")
        .join(viewers, "user_id", "semi")
    )
    sort_key = F.struct(
        "depth", F.isnull("released_on"), "released_on", "item_id", "prequel_id"
    )
    next_per_story = (
        exclude_seen(candidates, interactions)
        .groupBy("user_id", "story")
        .agg(F.min(sort_key).alias("next"), F.max("ts").alias("ts"))
        .select("user_id", "next.item_id", "next.prequel_id", "ts")
    )
    ranked = top_k(next_per_story, ["user_id"], [F.desc_nulls_last("ts"), "item_id"], k)
    return ranked.select("user_id", "rank", "item_id", "prequel_id")


def _find_sequels(titles: DataFrame) -> DataFrame:
    """Return the titles that have a prequel, with their ``story`` and their ``depth`` in it.

    A story whose prequel links form a cycle has no root, so its titles have a null depth.
    """
    roots = find_roots(titles.selectExpr("item_id AS id", "prequel_id AS parent"))
    sequels = titles.filter("prequel_id != item_id").join(
        roots.withColumnRenamed("id", "item_id"), "item_id", "left"
    )
    rootless_edges = sequels.filter("root IS NULL").selectExpr(
        "item_id AS a", "prequel_id AS b"
    )
    components = connected_components(rootless_edges).withColumnRenamed("id", "item_id")
    story = F.coalesce("root", "component", "item_id").alias("story")
    with_components = sequels.join(components, "item_id", "left")
    return materialize(
        with_components.select("prequel_id", "item_id", "released_on", "depth", story)
    )
