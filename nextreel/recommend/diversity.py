"""Diversity re-ranking to avoid lists of near-identical titles."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nextreel.feedback.interactions import PAIR_KEYS
from nextreel.functions.similarity import tag_set
from nextreel.operators.tallies import Blocks, factorize_pairs
from nextreel.recommend.lists import LIST_LENGTH
from nextreel.sources.scratch import materialize_with_count

POOL_SIZE = 30
# Approximate maximum candidates per task. A task also holds the tags of their distinct titles.
CANDIDATES_PER_BLOCK = 3_000_000


def diversify(
    scores: DataFrame,
    titles: DataFrame,
    k: int = LIST_LENGTH,
    pool_size: int = POOL_SIZE,
    penalty: float = 0.5,
) -> DataFrame:
    """Select ``k`` of each user's top ``pool_size`` titles by maximal marginal relevance (MMR).

    Each step maximizes ``score - penalty * overlap``, where ``overlap`` is the title's maximum
    Jaccard tag similarity to any already selected title (Carbonell and Goldstein, 1998).
    """
    if pool_size < 1:
        raise ValueError(f"pool_size must be at least 1, not {pool_size}")
    tags = titles.select("item_id", tag_set("tags").alias("tags"))
    pair_scores = scores.selectExpr(*PAIR_KEYS, "double(score) AS score")

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_select_candidate_pools(batch, pool_size) for batch in batches)

    # Prune pools map-side first; the final top-N is taken once candidates are grouped by user.
    candidates, n_candidates = materialize_with_count(
        pair_scores.mapInArrow(prune_batches, pair_scores.schema)
    )
    blocks = Blocks.holding(scores.sparkSession, n_candidates, CANDIDATES_PER_BLOCK)
    tagged = blocks.gather(candidates, "item_id", "user_id", "score").join(
        tags, "item_id", "left"
    )
    rerank = partial(_select_by_mmr, k=k, pool_size=pool_size, penalty=penalty)
    schema = "user_id BIGINT, rank INT, item_id BIGINT, score DOUBLE, overlap DOUBLE"
    return blocks.map_groups(tagged, "user_id", rerank, schema, per_key=["score"])


def _select_candidate_pools(
    scores: pa.Table | pa.RecordBatch, pool_size: int
) -> pa.Table | pa.RecordBatch:
    """Return each user's top ``pool_size`` scores, breaking ties by ascending ``item_id``."""
    sort_keys = [
        ("user_id", "ascending"),
        ("score", "descending"),
        ("item_id", "ascending"),
    ]
    scores = scores.sort_by(sort_keys)
    user_ids = scores["user_id"].to_numpy()
    return scores.filter(
        np.arange(len(user_ids)) - np.searchsorted(user_ids, user_ids) < pool_size
    )


def _select_by_mmr(
    contenders: pa.Table, k: int, pool_size: int, penalty: float
) -> dict[str, np.ndarray]:
    """Run greedy MMR selection, vectorized across users."""
    pools = _select_candidate_pools(contenders, pool_size).sort_by(
        [(name, "ascending") for name in PAIR_KEYS]
    )
    user_ids, item_ids, scores = (
        pools[name].to_numpy() for name in (*PAIR_KEYS, "score")
    )
    _, starts, user_idx = np.unique(user_ids, return_index=True, return_inverse=True)
    tags = pools["tags"].combine_chunks()
    tag_row_idx = pc.list_parent_indices(tags).to_numpy()
    tag_codes = tags.flatten().dictionary_encode().indices.to_numpy()
    *_, user_tag_codes = factorize_pairs(user_idx[tag_row_idx], tag_codes)
    n_tags = np.bincount(tag_row_idx, minlength=len(pools))

    ranks = np.zeros(len(pools), np.int32)
    overlaps = np.zeros(len(pools))
    for rank in range(1, k + 1):
        gains = np.where(ranks == 0, scores - penalty * overlaps, -np.inf)
        best_rows = np.flatnonzero(
            (ranks == 0) & (gains == np.maximum.reduceat(gains, starts)[user_idx])
        )
        ranks[best_rows[np.unique(user_idx[best_rows], return_index=True)[1]]] = rank
        is_selected_tag = np.zeros(len(user_tag_codes), bool)
        is_selected_tag[user_tag_codes[ranks[tag_row_idx] == rank]] = True
        n_intersection = np.bincount(
            tag_row_idx[is_selected_tag[user_tag_codes]], minlength=len(pools)
        )
        n_union = (
            n_tags
            + np.bincount(user_idx, n_tags * (ranks == rank))[user_idx]
            - n_intersection
        )
        np.maximum(
            overlaps,
            n_intersection / np.maximum(n_union, 1),
            out=overlaps,
            where=ranks == 0,
        )

    columns = zip(
        ("user_id", "rank", "item_id", "score", "overlap"),
        (user_ids, ranks, item_ids, scores, overlaps),
    )
    return {name: values[ranks > 0] for name, values in columns}
