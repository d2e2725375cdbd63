"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms (BWTs).

A global suffix index would not fit on one machine, so Spark partitions it by content:

1. Texts are split into anchored segments (see ``segments``). A segment with a unique anchor cannot
   contain a repeat and is filtered out, so for most of the corpus only hashes are shuffled.
2. Identical segments are deduplicated and indexed once, with their occurrence count.
3. Each task takes whole anchor groups, computes their BWTs in small shards, and merges the results
   (see ``bwt``). Suffix intervals with a long enough common prefix are the repeats.
4. Skewed anchors, with too many distinct segments for one task, are split recursively using longer
   anchors. The final anchor length equals the window size, which leaves one segment per anchor.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextreel.functions.binding import let
from nextreel.llm import bwt, segments
from nextreel.llm.batches import (
    lengths_to_offsets,
    batch_by_size,
    expand_counts,
    iter_text_chunks,
)
from nextreel.llm.frames import (
    KEY_COLUMNS,
    with_doc_attributes,
    document_key,
    store,
    materialize_and_clean_up,
    text_or_empty,
)
from nextreel.operators.partitioning import (
    split_by_group_size,
    repartition_by_keys,
    repartition_small_input,
)

# Symbols per shard and per merge, sized to fit a CPU core's caches.
SHARD_SYMBOLS = 7_500
SYMBOLS_PER_MERGE = 28_000
# Skew threshold: an anchor with more distinct segments than this is split again.
ANCHOR_SEGMENTS = 1000
# Chunk size for hashing text, in bytes.
EXCERPT_BYTES = 1 << 16
MAX_WINDOW_BYTES = 10_000

_SEGMENT_REFS_SCHEMA = (
    "key BIGINT, version BIGINT, copies BIGINT, "
    "start INT, length INT, anchor BIGINT, digest BIGINT, recurs BOOLEAN"
)
_RUNS_SCHEMA = "anchor BIGINT, digest BIGINT, first BIGINT, stop BIGINT"


class _Segment(NamedTuple):
    anchor: int
    digest: int
    copies: int
    body: bytes


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never span documents. All of them
    are removed. Adds ``removed``, the maximal removed ranges as ``(start, end)`` byte offsets, and
    ``kept``, the remaining bytes. ``kept`` is binary because a range may end mid-character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are kept intact. Texts are
    never truncated. Rows are keyed by ``doc_id`` and text, so ids may be null or non-unique, and
    duplicate rows count as repeats. Empty input gives empty output. Other columns pass through,
    except that existing ``removed`` and ``kept`` columns are overwritten. Segments are considered
    identical if two 64-bit hashes match; all other comparisons are byte-exact.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW_BYTES}")
    body = text_or_empty().cast("binary")
    texts_df = docs.select(
        *document_key(), F.lit(1).cast("long").alias("copies"), body.alias("body")
    )
    anchor_lengths = sorted(
        {-(-min_bytes * percent // 100) for percent in (32, 88, 100)}
    )

    def find_document_spans() -> DataFrame:
        runs_df = _find_repeated_runs(
            texts_df.filter(F.length("body") >= min_bytes), min_bytes, anchor_lengths
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        return (
            _merge_overlapping_runs(runs_df)
            .groupBy(*KEY_COLUMNS)
            .agg(sorted_spans.alias("spans"))
        )

    def build_columns(attributes: Column) -> dict[str, Column]:
        removed = F.coalesce(attributes["spans"], F.array())
        return {
            "removed": removed,
            "kept": let(body, lambda text_bytes: _remove_spans(text_bytes, removed)),
        }

    return with_doc_attributes(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_document_spans),
        build_columns,
    )


def _find_repeated_runs(
    texts_df: DataFrame, window: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return ``(*KEY_COLUMNS, first, stop)`` byte ranges that cover all repeated windows."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    segment_refs_df = repartition_small_input(texts_df).mapInArrow(
        partial(_split_into_segments, window=window, anchor_bytes=anchor_bytes),
        _SEGMENT_REFS_SCHEMA,
    )
    anchor_counts_df = segment_refs_df.groupBy("anchor").agg(
        F.expr("sum(copies + int(recurs)) AS n")
    )
    repeated_anchors_df = store(anchor_counts_df.filter("n > 1").select("anchor"))
    candidates_df = store(
        segment_refs_df.join(repeated_anchors_df, "anchor", "semi").drop("recurs")
    )
    distinct_segments_df = store(_deduplicate_segments(texts_df, candidates_df))

    non_skewed_df = distinct_segments_df
    skewed_df = None
    if remaining_lengths:
        non_skewed_df, skewed_df = split_by_group_size(
            distinct_segments_df, ["anchor"], ANCHOR_SEGMENTS
        )
    runs_df = (
        repartition_by_keys(non_skewed_df, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_search_segments, window=window), _RUNS_SCHEMA)
    )
    if skewed_df is not None:
        skewed_texts_df = store(
            repartition_by_keys(skewed_df.distinct(), "digest").toDF(*texts_df.columns)
        )
        # Merge a segment's many short runs before the join fans them out to each of its copies.
        skewed_runs_df = _merge_overlapping_runs(
            _find_repeated_runs(skewed_texts_df, window, remaining_lengths)
        )
        runs_df = store(runs_df).union(store(skewed_runs_df))
    return candidates_df.join(runs_df, ["anchor", "digest"]).selectExpr(
        *KEY_COLUMNS, "start + first AS first", "start + stop AS stop"
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = iter_text_chunks(batch["body"], EXCERPT_BYTES, window - 1)
        segment_batches = (
            pa.record_batch(segments.cut(chunk, window, anchor_bytes))
            for chunk in chunks
        )
        for batch_group in batch_by_size(segment_batches, len, 1 << 14):
            segment_refs = pa.concat_batches(batch_group)
            source_rows = batch.drop_columns("body").take(segment_refs["row"])
            column_names = source_rows.schema.names + segment_refs.schema.names[1:]
            yield pa.record_batch(
                source_rows.columns + segment_refs.columns[1:], column_names
            )


def _deduplicate_segments(texts_df: DataFrame, segment_refs_df: DataFrame) -> DataFrame:
    """Return one ``_Segment`` row per distinct segment, with bytes from its first occurrence."""
    first_occurrence = F.min(F.struct(*KEY_COLUMNS, "start", "length")).alias("first")
    refs_by_doc_df = (
        segment_refs_df.groupBy("anchor", "digest")
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .select("first.*", "anchor", "digest", "copies")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr(
                "collect_list(struct(anchor, digest, copies, start, length)) AS wanted"
            )
        )
    )

    def extract_segments(body: Column) -> Column:
        def build_segment(ref: Column) -> Column:
            segment_bytes = F.substring(body, ref["start"] + 1, ref["length"])
            return F.struct(ref["anchor"], ref["digest"], ref["copies"], segment_bytes)

        return F.transform("wanted", build_segment)

    joined_df = texts_df.join(store(refs_by_doc_df), list(KEY_COLUMNS))
    return joined_df.select(F.inline(let(F.col("body"), extract_segments))).toDF(
        *_Segment._fields
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated runs in each segment. The input must be sorted by anchor."""
    rows = (
        row for batch in batches for row in map(_Segment, *batch.to_pydict().values())
    )
    anchor_groups = (
        list(dict.fromkeys(group)) for _, group in groupby(rows, attrgetter("anchor"))
    )
    for merge_batch in batch_by_size(
        anchor_groups,
        lambda group: sum(len(segment.body) for segment in group),
        SYMBOLS_PER_MERGE,
    ):
        yield _search_shards(
            [segment for group in merge_batch for segment in group], window
        )


def _search_shards(segment_batch: list[_Segment], window: int) -> pa.RecordBatch:
    n_shards = min(
        len(segment_batch),
        1 + sum(len(segment.body) for segment in segment_batch) // SHARD_SYMBOLS,
    )
    shards = [segment_batch[i::n_shards] for i in range(n_shards)]
    shard_bwts = [
        bwt.transform(bwt.encode_symbols([segment.body for segment in shard]))
        for shard in shards
    ]
    merged = bwt.merge_transforms(
        [shard_bwt.transform for shard_bwt in shard_bwts], window
    )

    anchors, digests, copies, bodies = zip(
        *(segment for shard in shards for segment in shard)
    )
    lengths = np.fromiter(map(len, bodies), np.int64)
    segment_ids, offsets = expand_counts(lengths + 1)
    shard_starts = lengths_to_offsets(
        len(shard_bwt.suffixes) for shard_bwt in shard_bwts
    )
    suffixes = np.concatenate(
        [
            shard_bwt.suffixes + start
            for shard_bwt, start in zip(shard_bwts, shard_starts)
        ]
    )
    suffixes = suffixes[merged.interleave]

    # Suffixes in an interval share their first ``window`` bytes, unless they are shorter than that.
    interval_ids = np.cumsum(merged.common < window)
    weights = np.array(copies)[segment_ids] * (offsets + window <= lengths[segment_ids])
    is_repeated = np.zeros(len(suffixes), np.int8)
    is_repeated[suffixes] = (
        np.bincount(interval_ids, weights[suffixes])[interval_ids] > 1
    )

    edges = np.diff(is_repeated, prepend=np.int8(0))
    run_starts = np.flatnonzero(edges == 1)
    run_ends = np.flatnonzero(edges == -1) - 1
    return pa.record_batch(
        {
            "anchor": np.array(anchors)[segment_ids[run_starts]],
            "digest": np.array(digests)[segment_ids[run_starts]],
            "first": offsets[run_starts],
            "stop": offsets[run_ends] + window,
        }
    )


def _merge_overlapping_runs(runs_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into ``(*KEY_COLUMNS, start, end)`` rows."""
    window_spec = Window.partitionBy(*KEY_COLUMNS).orderBy("first", "stop")
    max_previous_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn("opens", F.col("first") > max_previous_stop)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(F.min("first").alias("start"), F.max("stop").alias("end"))
        .drop("span")
    )


def _remove_spans(body: Column, spans: Column) -> Column:
    """Return ``body`` without the byte ranges in ``spans``, which must be sorted."""
    kept_parts = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(body).cast("long")),
        lambda start, end: F.substring(body, start + 1, end - start).cast("string"),
    )
    # Only strings can be concatenated in one pass; the round-trip cast preserves the bytes.
    return F.array_join(kept_parts, "").cast("binary")
