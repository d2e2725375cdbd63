"""Resolve a change feed into catalogue updates, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.functions.similarity import tag_set
from nextreel.operators.partitioning import prepare_for_skew_join, union_by_name
from nextreel.operators.ranking import top_k
from nextreel.sources.scratch import materialize

_IS_VALID = (
    "item_id IS NOT NULL AND changed_at IS NOT NULL AND action IN ('upsert', 'delete')"
)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have an item ID, a timestamp and a known action."""
    return updates.filter(_IS_VALID)


def filter_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that lack an item ID, a timestamp or a known action."""
    return updates.filter(f"({_IS_VALID}) IS NOT TRUE").distinct()


def get_latest_unapplied_updates(
    updates: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return each item's latest valid update, unless ``applied`` contains it or a later one."""
    latest_first = [F.desc("changed_at"), F.desc("update_id")]
    latest = top_k(filter_valid_updates(updates), ["item_id"], latest_first, 1).drop(
        "rank"
    )
    if applied is None:
        return latest
    high_water_marks = applied.selectExpr(
        "item_id", "struct(changed_at, update_id) AS mark"
    )
    is_newer = "mark IS NULL OR struct(changed_at, update_id) > mark"
    return (
        latest.join(high_water_marks, "item_id", "left")
        .filter(is_newer)
        .select(*latest.columns)
    )


def find_affected_titles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the titles whose content neighbours may differ between two catalogue snapshots.

    These are the changed titles, plus any that share a block and a tag with the old or new version
    of a changed title.
    """
    snapshots = union_by_name(
        catalogue.select(
            "item_id", "block", F.sort_array(tag_set("tags")).alias("tags")
        )
        for catalogue in (before, after)
    )
    changed = materialize(
        snapshots.groupBy(*snapshots.columns).count().filter("count = 1")
    )
    changed_tags = changed.select("block", F.explode("tags").alias("tag")).distinct()
    current_tags = after.select("item_id", "block", F.explode("tags").alias("tag"))
    related_titles = current_tags.join(
        prepare_for_skew_join(changed_tags), ["block", "tag"], "semi"
    )
    return changed.select("item_id").union(related_titles.select("item_id")).distinct()
