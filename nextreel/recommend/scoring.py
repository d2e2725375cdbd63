"""Candidate scoring for titles that are neighbours of those a user has watched.

``score_candidates``, ``exclude_seen`` and ``blend`` implement the steps as joins and aggregations,
which distribute a single user's rows across the cluster. ``score_unseen_candidates`` and
``compute_blended_scores`` use them for very long histories, and run all steps in a single pass for
all other users. They read ``interactions`` more than once, so materialize it first.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.feedback.interactions import PAIR_KEYS
from nextreel.functions.packed import pack, unpack_id_counts
from nextreel.functions.vectors import flatten_with_row_indices, list_values
from nextreel.operators.partitioning import (
    LargeGroups,
    find_large_groups,
    repartition_by_keys,
    union_by_name,
)
from nextreel.operators.tallies import Blocks, factorize_pairs, top_k_indices
from nextreel.sources.scratch import materialize

SIDES = ("collaborative", "content")
ALPHA = 0.5

# Users with up to this many titles are scored in a single task; the rest use distributed joins.
LONG_HISTORY = 50_000
# Approximate maximum interactions per task. A task holds the packed lists of their distinct titles.
PAIRS_PER_BLOCK = 1_500_000


def score_candidates(interactions: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Score each neighbour of a user's titles by summing its similarities to those titles."""
    return (
        interactions.join(neighbors, "item_id")
        .groupBy("user_id", F.col("neighbor_id").alias("item_id"))
        .agg(F.sum("sim").alias("score"))
    )


def exclude_seen(scores: DataFrame, interactions: DataFrame) -> DataFrame:
    """Drop the rows of ``scores`` for titles that the user has already interacted with."""
    return scores.join(interactions, PAIR_KEYS, "anti")


def validate_blend_weight(alpha: float) -> None:
    """Raise ``ValueError`` for a weight outside [0, 1], which could produce negative scores."""
    if not 0 <= alpha <= 1:
        raise ValueError(f"the blend weight must lie between 0 and 1, not {alpha}")


def hybrid_score(alpha: float | Column) -> Column:
    """Return the hybrid score, with weight ``alpha`` on the collaborative component."""
    return alpha * F.col("collaborative_part") + (1 - alpha) * F.col("content_part")


def blend(
    collaborative: DataFrame, content: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Blend two tables of positive scores, normalizing each by the user's maximum score."""
    side_scores = union_by_name(
        scores.selectExpr(*PAIR_KEYS, f"double(score) AS {side}")
        for side, scores in zip(SIDES, (collaborative, content))
    )
    pair_scores = materialize(
        side_scores.groupBy(*PAIR_KEYS).agg(
            *[F.max(side).alias(side) for side in SIDES]
        )
    )
    max_scores = pair_scores.groupBy("user_id").agg(
        *[F.max(side).alias(f"best_{side}") for side in SIDES]
    )
    part_exprs = [f"coalesce({side} / best_{side}, 0) AS {side}_part" for side in SIDES]
    normalized = pair_scores.join(materialize(max_scores), "user_id").selectExpr(
        *PAIR_KEYS, *part_exprs
    )
    return normalized.withColumn("score", hybrid_score(alpha))


def score_unseen_candidates(
    interactions: DataFrame,
    collaborative: DataFrame,
    content: DataFrame,
    longest_history: float = math.inf,
) -> DataFrame:
    """Score unseen titles with each neighbour table, as ``(side, user_id, item_id, score)``."""
    sources = dict(zip(SIDES, (collaborative, content)))
    heavy_users = find_heavy_users(interactions, longest_history)
    blocks, evidence = build_evidence_blocks(interactions, sources, without=heavy_users)
    schema = "side STRING, user_id BIGINT, item_id BIGINT, score BIGINT"
    score_dfs = [blocks.map_groups(evidence, "user_id", _sum_scores_by_side, schema)]
    if heavy_users is not None:
        score_dfs += [
            _score_unseen_with_joins(interactions, source, heavy_users).withColumn(
                "side", F.lit(side)
            )
            for side, source in sources.items()
        ]
    return union_by_name(score_dfs).selectExpr(
        "side", *PAIR_KEYS, "bigint(score) AS score"
    )


def compute_blended_scores(
    interactions: DataFrame,
    collaborative: DataFrame,
    content: DataFrame,
    alpha: float = ALPHA,
    k: int | None = None,
    other_alphas: Sequence[float] = (),
    longest_history: float = math.inf,
    users: DataFrame | None = None,
) -> DataFrame:
    """Blend the collaborative and content scores for unseen titles, as ``blend`` does.

    Each side is a neighbour table or a model's top-k lists as ``(user_id, item_id, score)``. If
    ``k`` is set, rows may be pruned unless they rank in their user's top ``k`` under ``alpha`` or
    one of ``other_alphas``. Passing ``longest_history`` can skip the scan for heavy users.
    If ``users`` is set, only their rows are returned.
    """
    alphas = {alpha, *other_alphas}
    for weight in alphas:
        validate_blend_weight(weight)
    sources = dict(zip(SIDES, (collaborative, content)))
    heavy_users = find_heavy_users(interactions, longest_history)
    if heavy_users is not None:
        # Both scoring paths read the sources, which may be expensive to recompute.
        sources = {side: materialize(source) for side, source in sources.items()}
    blocks, evidence = build_evidence_blocks(interactions, sources, without=heavy_users)
    if users is not None:
        evidence = union_by_name([evidence, _build_user_marker_rows(users)])
    scores = blocks.map_groups(
        evidence,
        "user_id",
        partial(_compute_normalized_scores, k=k, alphas=alphas),
        _build_scores_schema([f"{side}_part" for side in SIDES]),
    ).withColumn("score", hybrid_score(alpha))
    if heavy_users is None:
        return scores
    side_scores = [
        _score_unseen_with_joins(interactions, source, heavy_users)
        for source in sources.values()
    ]
    heavy_scores = blend(*side_scores, alpha)
    return union_by_name(
        [
            scores,
            (
                heavy_scores
                if users is None
                else heavy_scores.join(users, "user_id", "semi")
            ),
        ]
    )


def find_heavy_users(
    interactions: DataFrame, longest_history: float = math.inf
) -> LargeGroups | None:
    """Find users with too many titles for one task, unless ``longest_history`` rules them out."""
    return (
        find_large_groups(interactions, ["user_id"], LONG_HISTORY)
        if longest_history > LONG_HISTORY
        else None
    )


def collect_neighbor_lists(neighbors: dict[str, DataFrame]) -> DataFrame:
    """Return one row per title, with ``<side>_ids`` and ``<side>_sims`` arrays for each side."""
    edges = union_by_name(
        table.selectExpr(
            "item_id", f"struct(neighbor_id AS id, int(sim) AS sim) AS {side}"
        )
        for side, table in neighbors.items()
    )
    field_exprs = [
        f"{side}.{field} AS {side}_{field}s"
        for side in neighbors
        for field in ("id", "sim")
    ]
    agg_exprs = [F.collect_list(side).alias(side) for side in neighbors]
    return materialize(
        edges.groupBy("item_id").agg(*agg_exprs).selectExpr("item_id", *field_exprs)
    )


def _is_neighbor_table(source: DataFrame) -> bool:
    return "neighbor_id" in source.columns


def _build_scores_schema(score_cols: Sequence[str]) -> str:
    return "user_id BIGINT, item_id BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in score_cols
    )


def _score_unseen_with_joins(
    interactions: DataFrame, source: DataFrame, users: LargeGroups
) -> DataFrame:
    histories = users.keep_in(interactions)
    if _is_neighbor_table(source):
        return exclude_seen(
            score_candidates(repartition_by_keys(histories, "item_id"), source),
            histories,
        )
    return exclude_seen(users.keep_in(source), histories)


def build_evidence_blocks(
    interactions: DataFrame, sources: dict[str, DataFrame], without: LargeGroups | None
) -> tuple[Blocks, DataFrame]:
    """Partition users into blocks, and return the blocks with the evidence rows to score.

    Each row holds candidates for the users in ``keys``, who all belong to one block: either a
    watched ``item_id`` with its packed neighbours, or a model's top-k list.
    """
    watched = (without.drop_from(interactions) if without else interactions).select(
        *PAIR_KEYS
    )
    blocks = Blocks.holding(watched.sparkSession, watched.count(), PAIRS_PER_BLOCK)
    users_by_item = blocks.gather(watched, "item_id", "user_id")
    tables = {
        side: source for side, source in sources.items() if _is_neighbor_table(source)
    }
    if tables:
        users_by_item = users_by_item.join(_pack_neighbors(tables), "item_id", "left")
    model_scores = [
        _pack_model_scores(without.drop_from(source) if without else source, side)
        for side, source in sources.items()
        if side not in tables
    ]
    return blocks, union_by_name([users_by_item, *model_scores])


def _build_user_marker_rows(users: DataFrame) -> DataFrame:
    """Build evidence rows that flag ``users`` as ``wanted``, avoiding a join with the scores."""
    return users.where("user_id IS NOT NULL").selectExpr(
        "array(user_id) AS keys", "true AS wanted"
    )


def _pack_neighbors(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per title, with each side's neighbours as an array of packed chunks."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grouped in _group_adjacent_rows(batches):
            packed = pack(grouped["neighbor_id"], grouped["sim"])
            yield pa.record_batch(
                {"item_id": grouped["item_id"].cast(pa.int64()), "piece": packed}
            )

    chunks = union_by_name(
        table.select("item_id", "neighbor_id", "sim")
        .mapInArrow(pack_batches, "item_id BIGINT, piece BINARY")
        .withColumnRenamed("piece", side)
        for side, table in tables.items()
    )
    return chunks.groupBy("item_id").agg(
        *[F.collect_list(side).alias(side) for side in tables]
    )


def _pack_model_scores(scores: DataFrame, side: str) -> DataFrame:
    """Group a model's ``scores`` into rows of arrays, each with a single user in ``keys``."""
    return (
        scores.selectExpr(
            *[f"bigint({key}) AS {key}" for key in PAIR_KEYS], "double(score) AS score"
        )
        .mapInArrow(
            _group_adjacent_rows,
            "user_id BIGINT, item_id ARRAY<BIGINT>, score ARRAY<DOUBLE>",
        )
        .selectExpr(
            "array(user_id) AS keys", f"item_id AS {side}_ids", f"score AS {side}_sims"
        )
    )


def _group_adjacent_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group adjacent rows into lists, keyed by the first column. A key may yield several rows."""
    for batch in filter(len, batches):
        keys = batch[0].to_numpy()
        offsets = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]).astype(
            np.int32
        )
        lists = [
            pa.ListArray.from_arrays(offsets, column) for column in batch.columns[1:]
        ]
        yield pa.record_batch([keys[offsets[:-1]], *lists], names=batch.column_names)


def flatten_candidates(
    evidence: pa.Table, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten one side's lists into arrays of candidate ids, scores and source row indices."""
    if side in evidence.column_names:
        packed = evidence[side].combine_chunks()
        ids, sims, chunk_idx = unpack_id_counts(packed.flatten())
        return ids, sims, packed.value_parent_indices().to_numpy()[chunk_idx]
    ids, row_idx = flatten_with_row_indices(evidence[f"{side}_ids"])
    return ids, list_values(evidence[f"{side}_sims"]), row_idx


def _sum_unseen_scores(evidence: pa.Table) -> dict[str, np.ndarray]:
    """Sum each side's scores per user and unseen candidate, using 0 where a side has none."""
    user_ids, row_user_idx = np.unique(
        evidence["user_id"].to_numpy(), return_inverse=True
    )
    ids, sims, row_idx = zip(*[flatten_candidates(evidence, side) for side in SIDES])
    # Treat the watched titles as a third side, which identifies the pairs to exclude.
    watched = evidence["item_id"]
    ids, row_idx = (*ids, watched.drop_null().to_numpy()), (
        *row_idx,
        np.flatnonzero(watched.is_valid()),
    )
    user_idx, item_ids, pair_idx = factorize_pairs(
        row_user_idx[np.concatenate(row_idx)], np.concatenate(ids)
    )
    *side_pair_idx, seen_idx = np.split(
        pair_idx, np.cumsum([len(side_ids) for side_ids in ids[:-1]])
    )
    unseen_idx = np.delete(np.arange(len(item_ids)), seen_idx)
    sums = {
        side: np.bincount(idx, values, len(item_ids)).astype(float)
        for side, idx, values in zip(SIDES, side_pair_idx, sims)
    }
    columns = {"user_id": user_ids[user_idx], "item_id": item_ids, **sums}
    return {name: values[unseen_idx] for name, values in columns.items()}


def _sum_scores_by_side(evidence: pa.Table) -> dict[str, np.ndarray | pa.Array]:
    """Return the positive sums from ``_sum_unseen_scores``, sorted for better compression."""
    columns = _sum_unseen_scores(evidence)
    sums = np.stack([columns[side] for side in SIDES]).astype(np.int64)
    side_idx, pair_idx = np.nonzero(sums > 0)
    order = np.lexsort(
        (sums[side_idx, pair_idx], columns["user_id"][pair_idx], side_idx)
    )
    side_idx, pair_idx = side_idx[order], pair_idx[order]
    pairs = {name: columns[name][pair_idx] for name in PAIR_KEYS}
    return {
        "side": pa.array(SIDES).take(side_idx),
        **pairs,
        "score": sums[side_idx, pair_idx],
    }


def _compute_normalized_scores(
    evidence: pa.Table, k: int | None, alphas: set[float]
) -> dict[str, np.ndarray]:
    """Normalize each side's sums by the user's maximum, keeping the top ``k`` per alpha if set."""
    columns = _sum_unseen_scores(evidence)
    user_idx, user_ids = pd.factorize(columns["user_id"])
    for side in SIDES:
        sums = columns.pop(side)
        max_sums = np.zeros(len(user_ids))
        np.maximum.at(max_sums, user_idx, sums)
        columns[f"{side}_part"] = sums / np.where(max_sums > 0, max_sums, 1)[user_idx]
    collaborative, content = (columns[f"{side}_part"] for side in SIDES)
    if k is None:
        # Most values are 0 or tied, so sorting them greatly improves compression on write.
        output_idx = np.lexsort((collaborative, content, user_idx))
    else:
        blends = [alpha * collaborative + (1 - alpha) * content for alpha in alphas]
        output_idx = np.unique(
            [
                top_k_indices(user_idx, scores, columns["item_id"], k)
                for scores in blends
            ]
        )
    if "wanted" in evidence.column_names:
        requested_ids = evidence["user_id"].filter(evidence["wanted"]).to_numpy()
        output_idx = output_idx[np.isin(user_ids, requested_ids)[user_idx[output_idx]]]
    return {name: values[output_idx] for name, values in columns.items()}
