"""Vectorized aggregation of id lists per key, many keys at a time.

Neighbour search and scoring both give each key a number of short lists, and need a total for every
id in them. Exploding the lists yields forty times as many rows as the input, which have to be
hashed and sorted one by one. Here Spark shuffles the lists whole, and each task aggregates and
ranks them as arrays, which is several times faster. Callers handle skewed keys separately.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextreel.functions.bundles import bundle, decode_bundles
from nextreel.functions.similarity import MILLION
from nextreel.functions.vectors import flatten_with_row_indices, list_values
from nextreel.operators.partitioning import repartition_by_keys

# Input size per kernel call; small enough that its arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 20
# Bytes that a task buffers before serializing the rows of each block into a bundle.
COALESCED_BATCH_BYTES = 32 << 20

NEIGHBOR_PAIRS_SCHEMA = "item_id BIGINT, neighbor_id BIGINT, sim BIGINT"


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.Table], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to chunks of complete groups, sorted by the integer ``key``.

    The kernel returns the columns of ``schema``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows_per_chunk = 1 + len(batch) * CHUNK_BYTES // max(batch.nbytes, 1)
            for start in range(0, len(batch), rows_per_chunk):
                chunk = batch.slice(start, rows_per_chunk)
                keys = chunk[key].to_numpy()
                last_group_start = np.searchsorted(keys, keys[-1])
                if last_group_start:
                    complete_groups = pa.Table.from_batches(
                        [*pending, chunk[:last_group_start]]
                    )
                    yield pa.record_batch(kernel(complete_groups))
                    pending = []
                pending.append(chunk[last_group_start:])
        if pending:
            yield pa.record_batch(kernel(pa.Table.from_batches(pending)))

    return (
        repartition_by_keys(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


@dataclass(frozen=True)
class Blocks:
    """A hash partitioning of keys into blocks, one per task, for lists that many keys share.

    Replicating a list for every key makes the shuffle many times the size of the input. Here a
    list is shuffled once to each block that needs it, bundled with others, and is replicated only
    inside the task, one chunk at a time.
    """

    count: int

    @classmethod
    def holding(
        cls, spark: SparkSession, total_size: float, block_size: int
    ) -> "Blocks":
        """Split ``total_size`` into blocks of about ``block_size``, with at least one per core."""
        return cls(
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(total_size / block_size),
            )
        )

    def of(self, key: Column | str) -> Column:
        """Return the block id of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")

    def split(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per block of its ``keys``, with only that block's keys."""
        return (
            df.withColumn(
                "_block", F.explode(F.array_distinct(F.transform("keys", self.of)))
            )
            .withColumn(
                "keys", F.filter("keys", lambda key: self.of(key) == F.col("_block"))
            )
            .drop("_block")
        )

    def gather(
        self, df: DataFrame, group_col: str, key: str, *per_key: str
    ) -> DataFrame:
        """Group by ``group_col`` and block, collecting ``keys`` and ``per_key`` columns as lists.

        The result is partitioned by ``group_col`` alone, so a join on it needs no further shuffle.
        """
        entries = F.sort_array(
            F.collect_list(F.struct(F.col(key).alias("keys"), *per_key))
        )
        grouped = repartition_by_keys(df, group_col, at_least=self.count).groupBy(
            group_col, self.of(key)
        )
        return grouped.agg(entries.alias("entries")).select(
            group_col,
            *[F.col("entries")[name].alias(name) for name in ("keys", *per_key)]
        )

    def map_groups(
        self,
        df: DataFrame,
        key: str,
        kernel: Callable[[pa.Table], dict[str, np.ndarray]],
        schema: str,
        per_key: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``map_groups`` to ``df`` as if its ``keys`` and ``per_key`` lists were exploded.

        All ``keys`` of a row must belong to the same block.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoded = [
                decode_bundles(batch["bundle"]) for batch in batches if len(batch)
            ]
            if not decoded:
                return
            decoded = pa.concat_tables(decoded).combine_chunks()
            keys, row_indices = flatten_with_row_indices(decoded["keys"])
            order = np.argsort(keys)
            keys = keys[order]
            row_indices = row_indices[order]
            exploded = {key: keys} | {
                name: list_values(decoded[name])[order] for name in per_key
            }
            payload = decoded.drop_columns(["keys", *per_key])
            # Packed lists grow severalfold in a kernel, and the long ones have the most keys.
            rows_per_chunk = 1 + len(payload) * CHUNK_BYTES // (4 * payload.nbytes)
            boundaries = np.unique(
                np.r_[np.searchsorted(keys, keys[::rows_per_chunk]), len(keys)]
            )
            for start, end in zip(boundaries, boundaries[1:]):
                chunk = payload.take(row_indices[start:end])
                for name, values in exploded.items():
                    chunk = chunk.append_column(name, pa.array(values[start:end]))
                yield pa.record_batch(kernel(chunk))

        return (
            df.withColumn("_block", self.of(F.col("keys")[0]))
            .mapInArrow(_pack_batches, "block INT, bundle BINARY")
            .repartitionById(self.count, F.col("block"))
            .mapInArrow(process_partition, schema)
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize the rows of each ``_block`` into a few binary bundles."""
    for table in _coalesce_batches(batches):
        block_ids, table = table["_block"].to_numpy(), table.drop_columns("_block")
        id_cols = [
            "keys",
            *[field.name for field in table.schema if pa.types.is_integer(field.type)],
        ]
        order = np.argsort(block_ids, kind="stable")
        unique_blocks, starts = np.unique(block_ids[order], return_index=True)
        bundles = [
            bundle(table.take(indices), id_cols)
            for indices in np.split(order, starts[1:])
        ]
        yield pa.record_batch({"block": unique_blocks, "bundle": bundles})


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine the batches into tables of about ``COALESCED_BATCH_BYTES``."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= COALESCED_BATCH_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def factorize_pairs(
    groups: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group and id of each distinct pair, and the pair index of every input entry.

    ``groups`` must be small integers. ``np.bincount`` on the pair indices sums values per pair.
    """
    id_codes, unique_ids = pd.factorize(ids)
    pair_codes, unique_pairs = pd.factorize(groups << 32 | id_codes)
    return unique_pairs >> 32, unique_ids[unique_pairs & 0xFFFFFFFF], pair_codes


def top_k_indices(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's ``k`` highest scores, breaking ties by smaller id.

    ``scores`` must be non-negative.
    """
    # One fast sort on single-precision scores prunes all but the top-k candidates and their ties.
    sort_keys = groups << 32 | ~scores.astype(np.float32).view(np.uint32)
    group_sizes = np.bincount(groups)
    cutoffs = np.sort(sort_keys)[
        np.cumsum(group_sizes) - np.maximum(group_sizes - k, 0) - 1
    ]
    candidates = np.flatnonzero(sort_keys <= cutoffs[groups])
    candidates = candidates[
        np.lexsort((ids[candidates], -scores[candidates], groups[candidates]))
    ]
    ranks = np.arange(len(candidates)) - np.searchsorted(
        groups[candidates], groups[candidates]
    )
    return candidates[ranks < k]


def find_most_similar_sets(
    postings: DataFrame,
    k: int,
    measure: Literal["cosine", "jaccard"],
    blocks: Blocks | None = None,
) -> DataFrame:
    """Return ``(item_id, neighbor_id, sim)`` for each set's ``k`` most similar other sets.

    ``sim`` is in millionths. ``postings`` has a row for each element of a set: the set's
    ``item_id``, and the ``ids`` and ``sizes`` of all sets containing that element, itself included.
    With ``blocks``, it has just one row of ``ids`` and ``sizes`` per element, shared by those sets.
    """

    def find_top_neighbors(chunk: pa.Table) -> dict[str, np.ndarray]:
        ids, row_indices = flatten_with_row_indices(chunk["ids"])
        pairs = compute_similarities(
            chunk["item_id"], ids, list_values(chunk["sizes"]), row_indices, measure
        )
        return select_top_k_pairs(*pairs[:3], k)

    if blocks is None:
        return map_groups(
            postings, "item_id", find_top_neighbors, NEIGHBOR_PAIRS_SCHEMA
        ).where("sim > 0")
    block_postings = blocks.split(postings.withColumn("keys", F.col("ids")))
    return blocks.map_groups(
        block_postings, "item_id", find_top_neighbors, NEIGHBOR_PAIRS_SCHEMA
    ).where("sim > 0")


def compute_similarities(
    item_ids: pa.ChunkedArray,
    ids: np.ndarray,
    sizes: np.ndarray,
    row_indices: np.ndarray,
    measure: Literal["cosine", "jaccard"],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the item id, neighbour id, similarity and neighbour size of each co-occurring pair.

    ``ids`` and ``sizes`` are flattened posting lists, and ``row_indices`` maps each entry to its
    row in ``item_ids``. Every set must appear in its own posting lists, and scores 0 with itself.
    """
    unique_items, item_codes = np.unique(item_ids.to_numpy(), return_inverse=True)
    pair_item_codes, neighbor_ids, pair_codes = factorize_pairs(
        item_codes[row_indices], ids
    )
    item_sizes = np.empty(len(unique_items))
    neighbor_sizes = np.empty(len(pair_item_codes))
    is_self_pair = unique_items[pair_item_codes] == neighbor_ids
    neighbor_sizes[pair_codes] = sizes
    item_sizes[pair_item_codes[is_self_pair]] = neighbor_sizes[is_self_pair]
    overlap = np.bincount(pair_codes)
    pair_item_sizes = item_sizes[pair_item_codes]
    denominator = (
        np.sqrt(pair_item_sizes * neighbor_sizes)
        if measure == "cosine"
        else pair_item_sizes + neighbor_sizes - overlap
    )
    sim = np.floor(overlap * float(MILLION) / denominator + 0.5).astype(np.int64)
    return (
        unique_items[pair_item_codes],
        neighbor_ids,
        np.where(is_self_pair, 0, sim),
        neighbor_sizes,
    )


def select_top_k_pairs(
    item_ids: np.ndarray, neighbor_ids: np.ndarray, sims: np.ndarray, k: int
) -> dict[str, np.ndarray]:
    """Return each item's ``k`` most similar neighbours as ``NEIGHBOR_PAIRS_SCHEMA`` columns."""
    top_indices = top_k_indices(pd.factorize(item_ids)[0], sims, neighbor_ids, k)
    return {
        "item_id": item_ids[top_indices],
        "neighbor_id": neighbor_ids[top_indices],
        "sim": sims[top_indices],
    }
