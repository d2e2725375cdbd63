"""Exact top-k Jaccard neighbours of small sets, without comparing all pairs of a block.

Candidate pairs are generated in two ways. A rare tag has a short posting list, whose sets are
compared directly. A common tag's posting list is never expanded into pairs. Among the sets that
share the same common tags with a given set, the smallest are the most similar, so only the k + 1
smallest sets containing each combination of common tags can be neighbours on those tags alone. A
set has far more combinations than tags, so it is shuffled only once per *prefix* (the ``stem``
column), the two rarest tags of a combination, and the task for a prefix enumerates the
combinations that start with it.

Both paths are linear in the number of sets, even if a block is huge or many sets are duplicates. A
set with unusually many common tags goes through a salted join with size and prefix filtering
instead, which pairs it only with sets of a compatible size that share one of its rarest tags
(Bayardo, Ma and Srikant, 2007).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.functions.similarity import MILLION, jaccard_millionths
from nextreel.functions.vectors import flatten_with_row_indices
from nextreel.operators.partitioning import (
    split_by_group_size,
    repartition_by_keys,
    union_by_name,
    task_count,
)
from nextreel.operators.ranking import collect_ordered_list, top_k
from nextreel.operators.tallies import (
    NEIGHBOR_PAIRS_SCHEMA,
    Blocks,
    select_top_k_pairs,
    find_most_similar_sets,
    factorize_pairs,
    map_groups,
)
from nextreel.sources.scratch import materialize, materialize_with_metrics

# A tag that appears in more than this many sets of a block is common in that block.
RARE_TAG_HOLDERS = 256
# Approximate maximum number of posting list entries per task.
POSTINGS_PER_BLOCK = 20_000_000

# Sets with more common tags than this have too many combinations and count as wide. So do
# sets so large that neighbours of different size could tie in millionths.
COMBINED_TAGS = 12
MAX_COMBINATION_SET_SIZE = 500

# A prefix with up to this many rows is processed in one task; larger ones use distributed joins.
STEM_HOLDERS = 50_000
# Approximate maximum number of combinations that a task extends in one batch.
COMBINATIONS_AT_ONCE = 1 << 16


def jaccard_neighbors(
    sets: DataFrame, k: int, min_sim: int = 1, only: DataFrame | None = None
) -> DataFrame:
    """Return each set's ``k`` most similar other sets in its block, breaking ties by smaller id.

    ``sets`` has a unique ``item_id``, a non-null ``block`` and distinct non-null ``tags``. The
    result is ``(item_id, neighbor_id, sim)`` with ``sim`` in millionths, at least ``min_sim``.
    ``only`` restricts the result to its ``item_id`` values; any set can still be a neighbour.
    """
    item_tags = sets.selectExpr(
        "item_id", "block", "size(tags) AS size", "explode(tags) AS tag"
    )
    tag_counts = item_tags.groupBy("block", "tag").count()
    max_length, n_entries, weighted_avg_length = tag_counts.selectExpr(
        "max(count)",
        "coalesce(sum(pow(count, 2)), 0)",
        "sum(pow(count, 2)) / sum(count)",
    ).first()
    if max_length is None or (
        weighted_avg_length <= 2 * RARE_TAG_HOLDERS
        and max_length <= 16 * RARE_TAG_HOLDERS
    ):
        # With short posting lists, treating every tag as rare is cheaper than running both paths.
        posting_exprs = "holders.item_id AS ids", "holders.size AS sizes"
        if only is None:
            blocks = Blocks.holding(sets.sparkSession, n_entries, POSTINGS_PER_BLOCK)
            postings = _build_inverted_index(item_tags).selectExpr(*posting_exprs)
        else:
            blocks = None
            postings = _with_postings(item_tags, only).selectExpr(
                "item_id", *posting_exprs
            )
        return find_most_similar_sets(postings, k, "jaccard", blocks).filter(
            f"sim >= {min_sim}"
        )

    encoded_tags = tag_counts.withColumn("code", F.monotonically_increasing_id())
    common_tags = materialize(encoded_tags.filter(f"count > {RARE_TAG_HOLDERS}"))
    items = materialize(
        item_tags.join(common_tags, ["block", "tag"], "left")
        .groupBy("item_id", "block", "size")
        .agg(
            collect_ordered_list("code", "count", where=F.isnotnull("count")).alias(
                "common"
            ),
            F.expr("collect_list(if(count IS NULL, tag, NULL)) AS rare"),
        )
    )
    rare_item_tags = items.withColumn("tag", F.explode("rare")).drop("rare")
    rare_tag_pairs = _find_pairs_by_rare_tags(rare_item_tags, min_sim, only)
    common_tag_pairs = _find_pairs_by_common_tags(items.drop("rare"), k, min_sim, only)
    # For a pair found by both paths, the rare-tag similarity is the exact one, and the higher.
    pairs = union_by_name(
        [_top_k_neighbors(rare_tag_pairs, k, min_sim), common_tag_pairs]
    )
    return _top_k_neighbors(_deduplicate_pairs(pairs), k, min_sim)


def _top_k_neighbors(pairs: DataFrame, k: int, min_sim: int) -> DataFrame:
    similar_pairs = pairs.filter(f"sim >= {min_sim}")
    return top_k(similar_pairs, ["item_id"], [F.desc("sim"), "neighbor_id"], k).drop(
        "rank"
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_id", "neighbor_id").agg(F.max("sim").alias("sim"))


def _filter_requested_items(rows: DataFrame, only: DataFrame | None) -> DataFrame:
    return rows if only is None else rows.join(only, "item_id", "semi")


def _jaccard_similarity(overlap: Column) -> Column:
    return jaccard_millionths(overlap, F.col("size"), F.col("other_size")).alias("sim")


def _build_inverted_index(item_tags: DataFrame) -> DataFrame:
    """Collect a posting list, ``holders``, for each tag that appears in more than one set."""
    posting = F.struct(
        *[name for name in item_tags.columns if name not in ("block", "tag")]
    )
    grouped = repartition_by_keys(item_tags, "block", "tag").groupBy("block", "tag")
    return grouped.agg(F.collect_list(posting).alias("holders")).filter(
        "size(holders) > 1"
    )


def _with_postings(item_tags: DataFrame, only: DataFrame | None) -> DataFrame:
    """Return one row per set and shared tag, with the set's columns and the tag's posting list."""
    return _filter_requested_items(
        _build_inverted_index(item_tags).select(F.inline("holders"), "holders"), only
    )


def _find_pairs_by_rare_tags(
    item_tags: DataFrame, min_sim: int, only: DataFrame | None
) -> DataFrame:
    """Compute the exact similarity of pairs that share a rare tag and might reach ``min_sim``.

    The ``common`` arrays are intersected within each rare tag's partition, so only the size of
    their overlap is shuffled.
    """
    neighbor_cols = F.inline("holders").alias(
        "neighbor_id", "other_size", "other_common"
    )
    max_rare_overlap = F.expr(
        "least(size - size(common), other_size - size(other_common))"
    )
    max_common_overlap = F.least(F.size("common"), F.size("other_common"))
    candidates = (
        _with_postings(item_tags, only)
        .select("item_id", "size", "common", neighbor_cols)
        .filter(
            F.expr("item_id != neighbor_id")
            & (_jaccard_similarity(max_rare_overlap + max_common_overlap) >= min_sim)
        )
        .withColumn("n_common", F.size(F.array_intersect("common", "other_common")))
        .filter(_jaccard_similarity(max_rare_overlap + F.col("n_common")) >= min_sim)
        .select("item_id", "size", "neighbor_id", "other_size", "n_common")
    )
    pair_counts = (
        repartition_by_keys(candidates, "item_id").groupBy(*candidates.columns).count()
    )
    return pair_counts.select(
        "item_id",
        "neighbor_id",
        _jaccard_similarity(F.col("count") + F.col("n_common")),
    )


def _find_pairs_by_common_tags(
    items: DataFrame, k: int, min_sim: int, only: DataFrame | None
) -> DataFrame:
    """Find the most similar neighbours, counting only common tags towards the overlap.

    Sets with the same signature (block, common tags and size) are interchangeable here. Each
    signature is keyed by its smallest id and represented in the search by its ``k + 1`` smallest.
    """
    signature_cols = ["block", "common", "size"]
    items = items.filter(_can_reach_min_sim(F.size("common"), min_sim))
    is_wide = F.expr(
        f"size(common) > {COMBINED_TAGS} OR size > {MAX_COMBINATION_SET_SIZE}"
    )
    signatures, metrics = materialize_with_metrics(
        top_k(items, signature_cols, ["item_id"], k + 1)
        .groupBy(*signature_cols)
        .agg(F.min("item_id").alias("item_id"), F.collect_list("item_id").alias("ids")),
        n_wide=F.count_if(is_wide),
    )
    pairs = _find_pairs_by_tag_combination(
        repartition_by_keys(signatures.filter(~is_wide), "item_id"), k, min_sim
    )
    if metrics["n_wide"]:
        pairs = union_by_name(
            [
                pairs,
                _find_pairs_by_prefix_filter(
                    signatures.filter(is_wide), signatures, min_sim
                ),
            ]
        )
    neighbor_lists = (
        _top_k_neighbors(
            _deduplicate_pairs(
                repartition_by_keys(pairs.filter(f"sim >= {min_sim}"), "item_id")
            ),
            k + 1,
            min_sim,
        )
        .groupBy("item_id")
        .agg(F.expr("collect_list(struct(neighbor_id, sim)) AS neighbors"))
    )
    neighbors_by_signature = materialize(
        signatures.join(neighbor_lists, "item_id").select(*signature_cols, "neighbors")
    )
    return (
        _filter_requested_items(items, only)
        .join(neighbors_by_signature, signature_cols)
        .select("item_id", F.inline("neighbors"))
        .filter("item_id != neighbor_id")
    )


def _can_reach_min_sim(overlap: Column, min_sim: int) -> Column:
    """Check whether a set could reach ``min_sim`` with any set that shares ``overlap`` tags."""
    return jaccard_millionths(overlap, F.col("size"), overlap) >= min_sim


def _find_pairs_by_tag_combination(
    signatures: DataFrame, k: int, min_sim: int
) -> DataFrame:
    """Pair each signature with the smallest sets containing each combination of its common tags."""
    # A tag paired with itself represents the single-tag combination.
    prefixes = (
        signatures.selectExpr("*", "posexplode(common) AS (first, head)")
        .selectExpr("*", "explode(sequence(first, size(common) - 1)) AS second")
        .selectExpr(
            "item_id",
            "size",
            "ids",
            "array_distinct(array(head, common[second])) AS stem",
            "slice(common, second + 2, if(first = second, 0, size(common))) AS rest",
        )
        .filter(_can_reach_min_sim(F.size("stem") + F.size("rest"), min_sim))
    )
    small_groups_df, large_groups_df = split_by_group_size(
        prefixes, ["stem"], STEM_HOLDERS
    )
    kernel = partial(
        _expand_prefixes, k=k, min_sim=min_sim, at_once=COMBINATIONS_AT_ONCE
    )
    pairs = map_groups(
        small_groups_df.withColumn("group", F.hash("stem")),
        "group",
        kernel,
        NEIGHBOR_PAIRS_SCHEMA,
    )
    return (
        pairs
        if large_groups_df is None
        else pairs.union(_expand_prefixes_with_joins(large_groups_df, k, min_sim))
    )


def _expand_prefixes(
    stems: pa.Table, k: int, min_sim: int, at_once: int
) -> dict[str, np.ndarray]:
    """Return the top pairs found by extending complete prefix groups one tag at a time.

    A combination is pruned once fewer than two sets contain it.
    """
    item_ids = stems["item_id"].to_numpy()
    sizes = stems["size"].to_numpy()
    (ids, id_offsets), (prefix_tags, prefix_offsets), (suffix_tags, suffix_offsets) = (
        (values, np.searchsorted(row_indices, np.arange(len(stems) + 1)))
        for values, row_indices in (
            flatten_with_row_indices(stems[name]) for name in ("ids", "stem", "rest")
        )
    )
    n_ids = np.diff(id_offsets)
    first_tag_codes = np.unique(prefix_tags[prefix_offsets[:-1]], return_inverse=True)[
        1
    ]
    *_, prefix_codes = factorize_pairs(
        first_tag_codes, prefix_tags[prefix_offsets[1:] - 1]
    )
    # Each state is a combination, its length, a row containing it, and that row's next tag offset.
    stack = [
        np.stack(
            [
                prefix_codes,
                np.diff(prefix_offsets),
                np.arange(len(stems)),
                suffix_offsets[:-1],
            ]
        )
    ]
    top_pairs = select_top_k_pairs(*np.empty((3, 0), np.int64), k + 1)
    while stack:
        states = stack.pop()
        states = states[:, np.bincount(states[0], n_ids[states[2]])[states[0]] > 1]
        combination, length, row, next_offset = states
        if len(row) == 0:
            continue
        if len(row) > at_once and np.ptp(combination):
            is_lower_half = combination < combination.mean()
            stack += [states[:, is_lower_half], states[:, ~is_lower_half]]
            continue
        eligible = np.flatnonzero(_jaccard_millionths_np(length, sizes[row]) >= min_sim)
        state_idx, positions = _expand_ranges(
            id_offsets[row[eligible]], id_offsets[row[eligible] + 1]
        )
        other_combination = combination[eligible[state_idx]]
        other_size = sizes[row[eligible[state_idx]]]
        order = np.lexsort((ids[positions], other_size, other_combination))
        starts, ends = np.searchsorted(
            other_combination[order], combination[eligible] + [[0], [1]]
        )
        query_idx, candidate_idx = _expand_ranges(
            starts, np.minimum(ends, starts + k + 1)
        )
        query_row = row[eligible[query_idx]]
        overlap = length[eligible[query_idx]]
        candidate_idx = order[candidate_idx]
        sim = _jaccard_millionths_np(
            overlap, sizes[query_row] + other_size[candidate_idx] - overlap
        )
        neighbor_idx = positions[candidate_idx]
        is_match = (sim >= min_sim) & (
            (n_ids[query_row] > 1) | (ids[neighbor_idx] != item_ids[query_row])
        )
        top_pairs = _merged(
            top_pairs,
            item_ids[query_row[is_match]],
            ids[neighbor_idx[is_match]],
            sim[is_match],
            k + 1,
        )
        parent_idx, positions = _expand_ranges(next_offset, suffix_offsets[row + 1])
        *_, extended_codes = factorize_pairs(
            combination[parent_idx], suffix_tags[positions]
        )
        stack.append(
            np.stack(
                [extended_codes, length[parent_idx] + 1, row[parent_idx], positions + 1]
            )
        )
    return top_pairs


def _jaccard_millionths_np(
    intersection_size: np.ndarray, union_size: np.ndarray
) -> np.ndarray:
    return np.floor(intersection_size * float(MILLION) / union_size + 0.5).astype(
        np.int64
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )


def _merged(
    found: dict[str, np.ndarray],
    item_ids: np.ndarray,
    neighbor_ids: np.ndarray,
    sims: np.ndarray,
    k: int,
) -> dict[str, np.ndarray]:
    """Merge new pairs into ``found`` and return the top ``k`` per item.

    Duplicate pairs keep their highest similarity.
    """
    item_ids, neighbor_ids, sims = map(
        np.concatenate, zip(found.values(), (item_ids, neighbor_ids, sims))
    )
    unique_items, item_codes = np.unique(item_ids, return_inverse=True)
    pair_item_codes, pair_neighbor_ids, pair_codes = factorize_pairs(
        item_codes, neighbor_ids
    )
    max_sims = np.zeros(len(pair_item_codes), np.int64)
    np.maximum.at(max_sims, pair_codes, sims)
    return select_top_k_pairs(
        unique_items[pair_item_codes], pair_neighbor_ids, max_sims, k
    )


def _expand_prefixes_with_joins(stems: DataFrame, k: int, min_sim: int) -> DataFrame:
    """Distributed version of ``_expand_prefixes`` for prefix groups too large for one task."""
    selected_tags = "filter(rest, (tag, place) -> getbit(mask, place) = 1)"
    combinations = materialize(
        stems.withColumn(
            "mask", F.expr("explode(sequence(0, shiftleft(1, size(rest)) - 1))")
        )
        .filter(_can_reach_min_sim(F.size("stem") + F.bit_count("mask"), min_sim))
        .selectExpr(
            f"concat(stem, {selected_tags}) AS shared", "item_id", "size", "ids"
        )
    )
    candidates = combinations.selectExpr(
        "shared", "size AS other_size", "explode(ids) AS neighbor_id"
    )
    smallest_sets = (
        top_k(candidates, ["shared"], ["other_size", "neighbor_id"], k + 1)
        .groupBy("shared")
        .agg(F.expr("collect_list(struct(neighbor_id, other_size)) AS smallest"))
        .filter("size(smallest) > 1")
    )
    return (
        combinations.join(materialize(smallest_sets), "shared")
        .select(
            "item_id", "size", F.size("shared").alias("n_shared"), F.inline("smallest")
        )
        .select("item_id", "neighbor_id", _jaccard_similarity(F.col("n_shared")))
    )


def _find_pairs_by_prefix_filter(
    wide_signatures: DataFrame, signatures: DataFrame, min_sim: int
) -> DataFrame:
    """Score each wide signature against its candidates, emitting every pair in both directions."""
    overlap = F.size(F.array_intersect("common", "other_common"))
    symmetric_pairs_expr = (
        "stack(2, item_id, other_ids, other_item_id, ids) AS (item_id, ids)"
    )
    return (
        _generate_prefix_candidates(wide_signatures, signatures, min_sim)
        .distinct()
        .join(signatures, "item_id")
        .join(
            wide_signatures.toDF(
                *[f"other_{name}" for name in wide_signatures.columns]
            ),
            "other_item_id",
        )
        .select(_jaccard_similarity(overlap), F.expr(symmetric_pairs_expr))
        .select("item_id", F.explode("ids").alias("neighbor_id"), "sim")
    )


def _generate_prefix_candidates(
    wide_signatures: DataFrame, signatures: DataFrame, min_sim: int
) -> DataFrame:
    """Return ``(item_id, other_item_id)`` for a signature and a wide one, per shared prefix tag.

    Similar sets must overlap in a known minimum fraction of each set. Their sizes therefore differ
    by a bounded factor (size filter), and they still share a tag after the ``min_overlap - 1``
    most frequent tags are dropped from each (prefix filter).
    """
    threshold = max(min_sim - 1, 0) / MILLION
    n_salts = task_count(signatures.sparkSession)
    min_overlap = f"greatest(ceil({threshold}D * size), 1)"
    prefix_tags = f"explode(slice(common, 1, int(greatest(size(common) - {min_overlap} + 1, 0)))) AS tag"
    max_size = f"floor(size(common) / {threshold}D)"

    def size_bucket(size_expr: str) -> str:
        """Bucket sizes on a log scale (base 2 or more) so a set matches at most three buckets."""
        return (
            f"floor(log({max(1 / threshold, 2)}D, {size_expr}))" if threshold else "0L"
        )

    join_keys = ["block", "tag", "class", "salt"]
    salted = signatures.selectExpr(
        "block",
        "item_id",
        "size",
        prefix_tags,
        f"{size_bucket('size')} AS class",
        f"pmod(hash(item_id), {n_salts}) AS salt",
    )
    replicated = (
        wide_signatures.selectExpr("*", prefix_tags)
        .selectExpr(
            "*",
            f"explode(sequence({size_bucket(min_overlap)}, {size_bucket(max_size)})) AS class",
        )
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS salt")
        .selectExpr(*join_keys, "item_id AS other_item_id", "size AS other_size")
    )
    joined = repartition_by_keys(salted, *join_keys).join(replicated, join_keys)
    candidates = joined.filter(
        f"least(size, other_size) >= {threshold}D * greatest(size, other_size)"
    )
    return candidates.select("item_id", "other_item_id")
