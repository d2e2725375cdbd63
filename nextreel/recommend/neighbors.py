"""Item-item similarity tables: ``(item_id, neighbor_id, sim)``, with ``sim`` in integer millionths.

``interactions`` has one row per user and title. It is read more than once, so materialize it first.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.feedback.interactions import PAIR_KEYS, audiences
from nextreel.functions.packed import pack_id_counts, unpack_id_counts
from nextreel.functions.similarity import cosine_millionths, tag_set
from nextreel.operators.jaccard import jaccard_neighbors
from nextreel.operators.partitioning import find_large_groups, union_by_name
from nextreel.operators.ranking import top_k
from nextreel.operators.tallies import (
    NEIGHBOR_PAIRS_SCHEMA,
    Blocks,
    select_top_k_pairs,
    compute_similarities,
)
from nextreel.sources.scratch import materialize, materialize_with_metrics

NUM_NEIGHBORS = 20
MAX_HISTORY = 500

# Titles with up to this many users are processed in one task; hot titles above it are distributed.
HIT_AUDIENCE = 10_000
# Approximate maximum packed entries per task: one for each title pair counted, plus an overhead
# equivalent to ten entries for each viewing.
ENTRIES_PER_BLOCK = 75_000_000
# Approximate maximum viewings per task when grouping them into user histories.
VIEWINGS_PER_BLOCK = 1_500_000


def collaborative_neighbors(
    interactions: DataFrame, k: int = NUM_NEIGHBORS, max_history: int = MAX_HISTORY
) -> DataFrame:
    """Return each title's top ``k`` neighbours by cosine similarity of their audiences.

    Only each user's latest ``max_history`` titles are used, so that crawlers and collectors do not
    link the whole catalogue together. ``find_strong_pairs`` uses full histories instead.
    """
    return compute_audience_neighbors(
        get_recent_interactions(interactions, max_history)[0], k
    )


def get_recent_interactions(
    interactions: DataFrame, max_history: int = MAX_HISTORY
) -> tuple[DataFrame, int]:
    """Return each user's latest ``max_history`` rows and an upper bound on full history length."""
    heavy_users = find_large_groups(interactions, ["user_id"], max_history)
    if heavy_users is None:
        return interactions, max_history
    latest_first = [F.desc_nulls_last("ts"), "item_id"]
    latest = top_k(
        heavy_users.keep_in(interactions), ["user_id"], latest_first, max_history
    )
    return (
        union_by_name([heavy_users.drop_from(interactions), latest]),
        heavy_users.most_rows,
    )


def compute_audience_neighbors(
    recent_interactions: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Compute collaborative neighbours from histories truncated by ``get_recent_interactions``."""
    spark = recent_interactions.sparkSession
    audience_sizes, audience_metrics = materialize_with_metrics(
        audiences(recent_interactions),
        largest=F.max("n_users"),
        n_pairs=F.expr("coalesce(sum(n_users), 0)"),
    )
    # Each title receives its users' histories, denormalized with the other titles' audience sizes.
    viewings = recent_interactions.join(audience_sizes, "item_id").selectExpr(
        "array(user_id) AS keys", "bigint(item_id) AS item_id", "n_users"
    )
    histories, entry_metrics = materialize_with_metrics(
        Blocks.holding(
            spark, audience_metrics["n_pairs"], VIEWINGS_PER_BLOCK
        ).map_groups(
            viewings,
            "user_id",
            _collect_histories,
            "titles ARRAY<STRUCT<item_id BIGINT, n_users BIGINT>>",
        ),
        total=F.expr("coalesce(sum(size(titles) * (size(titles) + 10L)), 0)"),
    )
    blocks = Blocks.holding(spark, entry_metrics["total"], ENTRIES_PER_BLOCK)
    block_histories = blocks.split(
        histories.select(
            pack_id_counts("titles.item_id", "titles.n_users").alias("history"),
            F.expr(
                f"filter(titles, title -> title.n_users <= {HIT_AUDIENCE}).item_id AS keys"
            ),
        )
    )
    compute_neighbors = partial(
        _compute_block_neighbors, k=k, hit_audience=HIT_AUDIENCE
    )
    schema = f"{NEIGHBOR_PAIRS_SCHEMA}, is_hit BOOLEAN"
    neighbor_pairs = blocks.map_groups(
        block_histories, "item_id", compute_neighbors, schema
    ).filter("sim > 0")
    if (audience_metrics["largest"] or 0) <= HIT_AUDIENCE:
        return neighbor_pairs.drop("is_hit")
    hot_histories = (
        histories.selectExpr(
            f"filter(titles, title -> title.n_users > {HIT_AUDIENCE}) AS hits"
        )
        .selectExpr(
            "inline(hits) AS (item_id, size)", "hits.item_id AS ids", "hits.n_users"
        )
        .withColumnRenamed("n_users", "sizes")
    )
    # Neighbour lists of regular (non-hot) titles are already final, so they skip the next shuffle.
    neighbor_pairs = materialize(neighbor_pairs)
    regular_pairs, hot_pairs = (
        neighbor_pairs.filter(cond).drop("is_hit") for cond in ("NOT is_hit", "is_hit")
    )
    hot_candidates = hot_pairs.union(_compute_hot_title_neighbors(hot_histories, k))
    return regular_pairs.union(
        top_k(hot_candidates, ["item_id"], [F.desc("sim"), "neighbor_id"], k).drop(
            "rank"
        )
    )


def _collect_histories(viewings: pa.Table) -> dict[str, pa.Array]:
    """Group a block's viewings into one ``titles`` list per user."""
    [viewings] = viewings.sort_by(
        [(name, "ascending") for name in PAIR_KEYS]
    ).to_batches()
    starts = np.unique(viewings["user_id"].to_numpy(), return_index=True)[1]
    titles = viewings.select(["item_id", "n_users"]).to_struct_array()
    offsets = np.r_[starts, len(titles)].astype(np.int32)
    return {"titles": pa.ListArray.from_arrays(offsets, titles)}


def _compute_block_neighbors(
    visits: pa.Table, k: int, hit_audience: int
) -> dict[str, np.ndarray]:
    """Return neighbours for a block's regular titles, and the ``k`` of them nearest each hot title.

    Cosine similarity is symmetric, so the overlap of a hot and a regular title is counted only once.
    """
    unpacked_histories = unpack_id_counts(visits["history"])
    item_ids, neighbor_ids, sims, neighbor_sizes = compute_similarities(
        visits["item_id"], *unpacked_histories, "cosine"
    )
    hot_mask = neighbor_sizes > hit_audience
    regular_pairs = select_top_k_pairs(item_ids, neighbor_ids, sims, k)
    hot_pairs = select_top_k_pairs(
        neighbor_ids[hot_mask], item_ids[hot_mask], sims[hot_mask], k
    )
    is_hit = np.repeat(
        [False, True], [len(regular_pairs["sim"]), len(hot_pairs["sim"])]
    )
    return {
        name: np.r_[regular_pairs[name], hot_pairs[name]] for name in regular_pairs
    } | {"is_hit": is_hit}


def _compute_hot_title_neighbors(visits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` neighbours among hot titles, aggregating pair counts map-side."""
    sim = cosine_millionths(F.col("count"), F.col("size"), F.col("other_size"))
    similarities = (
        visits.selectExpr(
            "item_id", "size", "sizes", "posexplode(ids) AS (place, neighbor_id)"
        )
        .filter("item_id != neighbor_id")
        .groupBy("item_id", "neighbor_id", "size", F.expr("sizes[place] AS other_size"))
        .count()
        .select("item_id", "neighbor_id", sim.alias("sim"))
        .filter("sim > 0")
    )
    return top_k(similarities, ["item_id"], [F.desc("sim"), "neighbor_id"], k).drop(
        "rank"
    )


def content_neighbors(
    titles: DataFrame, k: int = NUM_NEIGHBORS, only: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` same-block neighbours by tags for each title, or each in ``only``."""
    blocked_titles = titles.filter("block IS NOT NULL")
    if only is not None:
        blocks = blocked_titles.join(only, "item_id", "semi").select("block").distinct()
        blocked_titles = blocked_titles.join(materialize(blocks), "block", "semi")
    tag_sets = blocked_titles.select("item_id", "block", tag_set("tags").alias("tags"))
    return jaccard_neighbors(tag_sets, k, only=only)


def compute_tag_neighbors(
    titles: DataFrame, k: int = NUM_NEIGHBORS, min_sim: int = 500_000
) -> DataFrame:
    """Return each title's top ``k`` catalogue-wide neighbours with tag similarity >= ``min_sim``."""
    tag_sets = titles.select(
        "item_id", F.lit("").alias("block"), tag_set("tags").alias("tags")
    )
    return jaccard_neighbors(tag_sets, k, min_sim)
