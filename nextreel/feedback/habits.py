"""Viewing history analysis: tag profiles, next-title transitions and co-watch association rules."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.feedback.interactions import (
    PAIR_KEYS,
    audiences,
    filter_timestamped_feedback,
)
from nextreel.functions.similarity import tag_set
from nextreel.operators.partitioning import (
    split_by_group_size,
    repartition_by_keys,
    union_by_name,
)
from nextreel.operators.ranking import collect_ordered_list, top_k
from nextreel.operators.sequences import with_running_aggregate
from nextreel.sources.scratch import materialize

# Maximum number of suffixes built from a single copy of a basket.
NUM_SUFFIX_BUCKETS = 32
# Approximate maximum number of views per task when counting tags.
VIEWINGS_PER_TASK = 150_000


def get_watched_tags(interactions: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(user_id, tags)`` for each distinct watched title that has at least one tag."""
    tagged_titles = titles.select("item_id", tag_set("tags").alias("tags")).filter(
        "size(tags) > 0"
    )
    return interactions.join(tagged_titles, "item_id").select("user_id", "tags")


def count_user_tags(interactions: DataFrame, titles: DataFrame) -> DataFrame:
    """Count each user's distinct titles per ``tag`` as ``n_titles``.

    ``interactions`` should be materialized. A task holds several counts per view, so the number of
    partitions scales with the number of views. Users with more than ``VIEWINGS_PER_TASK`` views are
    aggregated without repartitioning by user, to avoid skew.
    """

    def count_tags(watched_tags: DataFrame) -> DataFrame:
        user_tags = watched_tags.select("user_id", F.explode("tags").alias("tag"))
        return user_tags.groupBy("user_id", "tag").agg(F.expr("count(*) AS n_titles"))

    n_tasks = interactions.count() / VIEWINGS_PER_TASK
    if n_tasks <= 1:
        return count_tags(get_watched_tags(interactions, titles))
    non_skewed, skewed = split_by_group_size(
        interactions, ["user_id"], VIEWINGS_PER_TASK
    )
    counts = count_tags(
        repartition_by_keys(
            get_watched_tags(non_skewed, titles), "user_id", at_least=n_tasks
        )
    )
    return (
        counts
        if skewed is None
        else counts.union(count_tags(get_watched_tags(skewed, titles)))
    )


def build_tag_profiles(
    interactions: DataFrame, titles: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's ``k`` most watched tags, with their share of the user's tagged titles."""
    top_tags = top_k(
        count_user_tags(interactions, titles),
        ["user_id"],
        [F.desc("n_titles"), "tag"],
        k,
    )
    totals = get_watched_tags(interactions, titles).groupBy("user_id").count()
    return top_tags.join(totals, "user_id").selectExpr(
        "user_id", "rank", "tag", "n_titles", "n_titles / count AS share"
    )


def compute_top_next_titles(feedback: DataFrame, k: int = 10) -> DataFrame:
    """For each title, return the ``k`` titles that users most often start next."""
    first_views = (
        filter_timestamped_feedback(feedback)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("ts").alias("ts"))
    )
    order_cols = ["ts", "item_id"]
    with_previous = with_running_aggregate(
        first_views, "previous", "max", F.struct(*order_cols), ["user_id"], order_cols
    )
    transitions = materialize(
        with_previous.filter("previous IS NOT NULL")
        .selectExpr("previous.item_id AS item_id", "item_id AS next_id")
        .groupBy("item_id", "next_id")
        .agg(F.expr("count(*) AS n_users"))
    )
    totals = transitions.groupBy("item_id").agg(F.sum("n_users").alias("total"))
    return (
        top_k(transitions, ["item_id"], [F.desc("n_users"), "next_id"], k)
        .join(totals, "item_id")
        .selectExpr("item_id", "rank", "next_id", "n_users", "n_users / total AS share")
    )


def mine_co_watch_rules(
    interactions: DataFrame,
    min_users: int = 10,
    inverse_min_support: int = 500,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules from one or two watched titles to another, with confidence and lift.

    A rule needs at least ``min_users`` users and a support of at least ``1 / inverse_min_support``.
    Itemsets grow level by level as in Apriori, rarest title first, so a triple is only formed from
    two frequent pairs. The number of frequent titles is at most ``inverse_min_support`` times the
    mean history length, which bounds the basket size regardless of a user's history length.
    """
    total_users = interactions.select("user_id").distinct().count()
    is_frequent = (
        f"n_users >= {max(min_users, math.ceil(total_users / inverse_min_support))}"
    )
    frequent_items = materialize(audiences(interactions).filter(is_frequent))
    baskets = (
        interactions.join(frequent_items, "item_id")
        .groupBy("user_id")
        .agg(collect_ordered_list("item_id", "n_users").alias("basket"))
        .filter("size(basket) > 1")
        .groupBy("basket")
        .agg(F.expr("count(*) AS n_users"))
    )
    # Replicate long baskets across tasks so that each task builds only a range of the suffixes.
    suffix_ranges = baskets.selectExpr(
        "*", f"explode(sequence(0, size(basket) - 2, {NUM_SUFFIX_BUCKETS})) AS first"
    )
    positions = f"explode(sequence(first, least(first + {NUM_SUFFIX_BUCKETS - 1}, size(basket) - 2))) AS place"
    suffixes = materialize(
        repartition_by_keys(suffix_ranges, "basket", "first")
        .selectExpr("*", positions)
        .selectExpr(
            "n_users", "basket[place] AS a", f"{_array_suffix_sql('basket')} AS tail"
        )
    )

    def find_frequent_itemsets(
        candidates: DataFrame, item_cols: list[str]
    ) -> DataFrame:
        support_counts = candidates.groupBy(*item_cols).agg(
            F.sum("n_users").alias("n_users")
        )
        return materialize(support_counts.filter(is_frequent))

    frequent_pairs = find_frequent_itemsets(
        suffixes.withColumn("b", F.explode("tail")), ["a", "b"]
    )
    paired_items = materialize(
        frequent_pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    )
    frequent_triples = find_frequent_itemsets(
        suffixes.join(paired_items, "a")
        .selectExpr("n_users", "a", "array_intersect(tail, partners) AS tail")
        .select("*", F.posexplode("tail").alias("place", "b"))
        .withColumn("c", F.expr(f"explode({_array_suffix_sql('tail')})")),
        ["a", "b", "c"],
    )
    return _build_association_rules(
        frequent_items, frequent_pairs, frequent_triples, total_users
    ).filter(F.col("confidence") >= min_confidence)


def _array_suffix_sql(array_col: str) -> str:
    """Return SQL for the elements of ``array_col`` after the 0-based position ``place``."""
    return f"slice({array_col}, place + 2, size({array_col}))"


def _build_association_rules(
    items: DataFrame, pairs: DataFrame, triples: DataFrame, total_users: int
) -> DataFrame:
    """Build one rule per item of each frequent itemset, with the other items as the antecedent."""
    pair_itemsets = pairs.selectExpr("sort_array(array(a, b)) AS members", "n_users")
    triple_itemsets = triples.selectExpr(
        "sort_array(array(a, b, c)) AS members", "n_users"
    )
    antecedents = union_by_name(
        [items.selectExpr("array(item_id) AS members", "n_users"), pair_itemsets]
    )
    return (
        union_by_name([pair_itemsets, triple_itemsets])
        .withColumn("item_id", F.explode("members"))
        .withColumn("watched", F.expr("array_remove(members, item_id)"))
        .join(antecedents.toDF("watched", "n_watched"), "watched")
        .join(items.withColumnRenamed("n_users", "n_item"), "item_id")
        .selectExpr(
            "watched",
            "item_id",
            "n_users",
            "n_users / n_watched AS confidence",
            f"try_divide(n_users / n_watched, try_divide(n_item, {total_users})) AS lift",
        )
    )
