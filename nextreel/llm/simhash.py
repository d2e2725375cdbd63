"""Near-duplicate document detection using SimHash fingerprints.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku,
Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). The search is exact:

1. Identical fingerprints are deduplicated.
2. The bits are split into ``max_distance + 1`` bands. Near-duplicate fingerprints match on at least
   one band, so they share a bucket. Oversized buckets are split recursively on the remaining bits.
3. Within each bucket, Hamming distances are computed on bit planes (see ``bit_slices``). Each task
   emits only a spanning forest of its edges, and the forests are merged into connected components.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.llm.batches import run_start_mask
from nextreel.llm.bit_slices import find_near_pairs
from nextreel.llm.frames import (
    KEY_COLUMNS,
    document_key,
    join_doc_attributes,
    store,
    unused_column_name,
    text_or_empty,
)
from nextreel.operators.graphs import connected_components
from nextreel.operators.partitioning import (
    prepare_for_skew_join,
    split_by_group_size,
    repartition_by_keys,
    union_by_name,
    repartition_small_input,
)
from nextreel.sources.scratch import materialize_with_metrics

HASH_SEED = 42
# Buckets with more fingerprints than this are split further.
BUCKET_FINGERPRINTS = 1 << 12
# Long texts are split into words in chunks of about this many bytes.
PORTION_BYTES = 1 << 20

_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]|\Z")
_BUCKET_KEYS = ("fixed", "shared")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the document's connected component.

    A null text or one without words has fingerprint 0 and is matched like any other. Texts are
    never truncated. Duplicate rows are preserved. A null id stays null, and ``component_id`` is
    null if all ids in the component are null. Other columns are ignored, and empty input produces
    an empty result.
    """
    grouped = _with_groups(docs, shingle_words, max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(prepare_for_skew_join(component_ids), "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Identical rows are deduplicated.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *KEY_COLUMNS)
    representatives, metrics = materialize_with_metrics(
        _with_groups(docs, shingle_words, max_distance)
        .groupBy("group", sort_key.alias("ranked"))
        .count()
        .groupBy("group")
        .agg(F.min(F.struct("ranked", "count")).alias("first"))
        .select(*(f"first.ranked.{name}" for name in KEY_COLUMNS), "first.count"),
        n_repeated=F.expr("count_if(count > 1)"),
    )
    retained_docs, _ = join_doc_attributes(
        docs, representatives.select(*KEY_COLUMNS), "semi"
    )
    if not metrics["n_repeated"]:
        return retained_docs
    key_col = unused_column_name(retained_docs)
    return (
        retained_docs.withColumn(key_col, F.struct(*document_key()))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Only ASCII letters are lowercased. A text shorter than one shingle counts as a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"), "little"
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between near-duplicates among the distinct ``fingerprints``.

    Not every matching pair is emitted, but the connected components are the same.
    """
    if not 0 <= max_distance <= 12:
        raise ValueError("max_distance must be between 0 and 12")
    bucketed_dfs, masks = [], [0]
    oversized = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    while oversized is not None:
        refined_masks = {mask: _refine_masks(mask, max_distance + 1) for mask in masks}
        masks = sorted(
            {mask for child_masks in refined_masks.values() for mask in child_masks}
        )
        members = oversized.select(
            "fingerprint",
            F.explode(_lookup_refined_masks(refined_masks)).alias("fixed"),
        )
        members = members.withColumn("shared", F.expr("fingerprint & fixed"))
        if 1 << 64 - min(map(int.bit_count, masks)) <= BUCKET_FINGERPRINTS:
            within_limit, oversized = members, None
        else:
            within_limit, oversized = split_by_group_size(
                members, _BUCKET_KEYS, BUCKET_FINGERPRINTS
            )
        bucketed_dfs.append(within_limit)
        oversized = oversized and store(oversized.distinct())
    return (
        repartition_by_keys(union_by_name(bucketed_dfs), *_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(partial(_link_buckets, radius=max_distance), "a BIGINT, b BIGINT")
    )


def _with_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return ``(doc_id, *KEY_COLUMNS, fingerprint, group)`` for every document.

    ``group`` is a representative fingerprint of the document's connected component.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        hashes = (fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(hashes, np.uint64).view(np.int64))

    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    fingerprinted = store(
        repartition_small_input(docs).select("doc_id", *document_key(), fingerprint_col)
    )
    edges = build_fingerprint_edges(
        store(fingerprinted.select("fingerprint").distinct()), max_distance
    )
    groups = connected_components(edges).toDF("fingerprint", "group")
    grouped = fingerprinted.join(groups, "fingerprint", "left")
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of word shingles for each chunk of the text."""
    start, words, n_words = 0, [], 0
    while start < len(text):
        end = _WHITESPACE.search(text, start + PORTION_BYTES).start()
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - length + 1, 0) :] + chunk_words
        start, n_words = end, n_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    if 0 < n_words < length:
        yield iter([b" ".join(words)])


def _refine_masks(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` evenly into bands and return ``mask`` ORed with each."""
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    bands = np.array_split(free_bits, n_bands)
    return [mask | sum(1 << int(bit) for bit in band) for band in bands]


def _lookup_refined_masks(refined_masks: dict[int, list[int]]) -> Column:
    """Look up the ``fixed`` column in ``refined_masks``, encoding masks as signed longs."""

    def to_long_literal(mask: int) -> str:
        return f"{mask - (mask >> 63 << 64)}L"

    entries = (
        f"{to_long_literal(mask)}, array({', '.join(map(to_long_literal, refined_masks[mask]))})"
        for mask in refined_masks
    )
    return F.expr(f"map({', '.join(entries)})[fixed]")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's spanning forest. Input is sorted by bucket; buckets may span batches."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        last_bucket_start = np.flatnonzero(_bucket_starts(members)).max(initial=0)
        pending = [members.slice(last_bucket_start)]
        yield _spanning_forest(members.slice(0, last_bucket_start), radius)
    yield from (_spanning_forest(members, radius) for members in pending)


def _bucket_starts(members: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(members["fixed"].to_numpy()) | run_start_mask(
        members["shared"].to_numpy()
    )


def _spanning_forest(members: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    fingerprints = members["fingerprint"].to_numpy()
    is_bucket_start = _bucket_starts(members)
    bucket_ends = np.append(np.flatnonzero(is_bucket_start), len(fingerprints))[
        np.cumsum(is_bucket_start)
    ]
    roots = np.arange(len(fingerprints))
    for left, right in find_near_pairs(
        fingerprints.view(np.uint64), bucket_ends, radius
    ):
        while (is_unmerged := roots[left] != roots[right]).any():
            left = roots[left[is_unmerged]]
            right = roots[right[is_unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )
