"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006): count the open
sequences by gap (remaining capacity), and place each piece so as to minimize the sum of the squared
counts. This keeps gaps of all sizes available, so most are later filled exactly.
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextreel.llm.batches import iter_text_batches
from nextreel.llm.frames import (
    fields,
    valid_utf8_text,
    broadcast_model,
    store,
    unused_column_name,
    with_group_index,
)
from nextreel.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder
from nextreel.operators.partitioning import repartition_by_keys, repartition_small_input
from nextreel.sources.scratch import materialize_with_metrics

TOKENIZER_FILE = "byte_bpe_50k.json"
# Number of pieces packed together by one task. Larger pools barely reduce wasted capacity.
PIECES_PER_POOL = 50_000
# Number of rounds in which underfilled sequences are repacked.
MAX_REPACK_ROUNDS = 8
# Bytes of text per tokenization batch.
PORTION_BYTES = 2 << 20

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_INFINITE_COST = 1 << 30


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` into pieces ``(doc_id, piece, start, length, ids)`` that fit a sequence.

    Each document is encoded as its token ids followed by ``eos_id``. It is split only if it exceeds
    ``capacity`` ids: the first piece holds the remainder and the rest are full. ``start`` is the
    piece's token offset in the document, and ``ids`` holds its token ids as little-endian uint32.

    A null or empty text is encoded as just ``eos_id``. Every row produces its own pieces, including
    duplicates and rows with a null id; other columns are ignored. Texts are never truncated. The
    tokenizer file is read on the driver, by default from the directory in the ``TOKENIZER_DIR``
    environment variable.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    # Broadcast the encoder so that its word cache is reused across tasks.
    encoder = broadcast_model(
        docs.sparkSession, CachingEncoder(path.read_text(encoding="utf-8"))
    )
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()
    arrow_types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        n_ids = len(ids) // TOKEN_ID_DTYPE.itemsize
        ends = range((n_ids - 1) % capacity + 1, n_ids + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[
                start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize
            ]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_batches(batch["text"], PORTION_BYTES):
                encoded = encoder.value.encode(texts)
                rows = [
                    row
                    for ids in encoded
                    for row in split_into_pieces(next(doc_ids), ids + eos_bytes)
                ]
                columns = list(map(pa.array, zip(*rows), arrow_types))
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return repartition_small_input(texts_df).mapInArrow(tokenize, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, packing pieces contiguously up to ``capacity`` ids.

    Pieces are sorted by length and distributed round-robin into pools of equal size and length
    distribution, which are packed in parallel; a full piece gets its own sequence. Ties are broken
    by ``doc_id`` and ``piece``, so the result does not depend on partitioning. Duplicate rows are
    placed separately, and empty input returns no rows. Other columns are preserved, except that
    existing ``sequence_id`` and ``offset`` are overwritten. Raises ``ValueError`` if a length is
    null or outside 1..capacity.
    """
    length = F.col("length")
    row_id_col = unused_column_name(pieces)
    keyed_df, metrics = materialize_with_metrics(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()),
        n_fitting=F.count_if(length.between(1, capacity)),
        n_short=F.count_if(length < capacity),
    )
    if metrics["n_fitting"] < metrics["n_rows"]:
        raise ValueError(f"every piece needs a length between 1 and {capacity}")
    # Sort and shuffle only these narrow columns; the token ids are joined back afterwards.
    metadata_df = keyed_df.select(
        F.col(row_id_col).alias("mark"), length.cast("long"), "doc_id", "piece"
    )
    placement_col = unused_column_name(keyed_df)
    placements_df = store(
        _compute_placements(metadata_df, metrics["n_short"], capacity).select(
            F.struct("*").alias(placement_col)
        )
    )
    joined_df = keyed_df.join(
        placements_df, F.col(placement_col)["mark"] == F.col(row_id_col)
    )
    return joined_df.withColumns(
        fields("sequence_id", "offset")(F.col(placement_col))
    ).drop(row_id_col, placement_col)


def _compute_placements(pieces: DataFrame, n_short: int, capacity: int) -> DataFrame:
    """Return ``(mark, sequence_id, offset)``. A sequence's id is its opening piece's ``number``."""
    indexed_df = with_group_index(
        pieces, "number", F.lit(True), ["length", "doc_id", "piece"]
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("number", "descending")]).select(
            ["mark", "length", "number"]
        )
        assignments = pack(pool["length"].to_numpy(), capacity)
        return pool.append_column("sequence_id", pool["number"].take(assignments))

    pool_id = F.col("number") % (1 + n_short // PIECES_PER_POOL)
    packed_df = (
        repartition_by_keys(
            indexed_df.filter(F.col("length") < capacity).withColumn("pool", pool_id),
            "pool",
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool, "mark BIGINT, length BIGINT, number BIGINT, sequence_id BIGINT"
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("number"))
    )
    short_placements_df = packed_df.select(
        "mark", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )
    return short_placements_df.union(
        indexed_df.filter(F.col("length") == capacity).selectExpr("mark", "number", "0")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack pieces in input order; for each, return the index of the piece that opened its sequence.

    Ties are broken in favour of the smallest gap.
    """
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from removing or adding one sequence at each gap size.
    # Empty and full sequences are not counted.
    remove_cost = np.full(capacity + 1, _INFINITE_COST, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else _INFINITE_COST
        ), 2 * count + 1

    assignments = []
    for index, length in enumerate(lengths.tolist()):
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        sequence_id = index
        if remaining + length < capacity:
            sequence_id = sequences_by_gap[remaining + length].pop()
            update_costs(remaining + length)
        if remaining:
            sequences_by_gap[remaining].append(sequence_id)
            update_costs(remaining)
        assignments.append(sequence_id)
    return np.array(assignments, np.int64)


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Apply ``pack_sum_of_squares`` to a finite pool sorted by descending length.

    Tries both the sorted order and a shuffled order, since either can produce fewer sequences.
    """
    orders = np.arange(len(lengths)), np.random.default_rng(0).permutation(len(lengths))
    return min(
        (_pack_in_order(order, lengths, capacity) for order in orders),
        key=_count_sequences,
    )


def _pack_in_order(order: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack the pieces in ``order``, then repack to reduce the gaps left when the input ends.

    Each round repacks the pieces of underfilled sequences and accepts the result if it does not
    increase the number of sequences.
    """
    assignments = np.empty(len(lengths), np.int64)
    assignments[order] = order[pack_sum_of_squares(lengths[order], capacity)]
    for attempt in range(MAX_REPACK_ROUNDS):
        gaps = capacity - np.bincount(assignments, lengths)[assignments]
        repack_indices = np.flatnonzero(
            gaps > capacity >> (MAX_REPACK_ROUNDS + 2 - attempt)
        )
        new_assignments = repack_indices[
            pack_sum_of_squares(lengths[repack_indices], capacity)
        ]
        if _count_sequences(new_assignments) <= _count_sequences(
            assignments[repack_indices]
        ):
            assignments[repack_indices] = new_assignments
    return assignments


def _count_sequences(hosts: np.ndarray) -> int:
    return len(np.unique(hosts))
