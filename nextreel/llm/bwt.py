"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (2014). It
also computes longest common prefix (LCP) lengths and skips suffixes that are already sorted, as in
Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (2017).

A shard is a concatenation of strings, each terminated by ``END_SYMBOL``; every other symbol is a
byte value plus one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from nextreel.llm.batches import lengths_to_offsets, run_start_mask

END_SYMBOL = 0
# The merge advances one symbol per pass up to this depth.
SINGLE_STEP_PASSES = 8


class ShardTransform(NamedTuple):
    """A shard's suffix array and its BWT (the symbol preceding each sorted suffix)."""

    suffixes: np.ndarray
    transform: np.ndarray


class MergedOrder(NamedTuple):
    """The merged order of all suffixes, identified by their row in the concatenated shard BWTs.

    ``common[i]`` is the LCP length of ``interleave[i]`` and its predecessor.
    """

    interleave: np.ndarray
    common: np.ndarray


def encode_symbols(strings: Sequence[bytes]) -> np.ndarray:
    """Encode the strings as one symbol array, terminating each with ``END_SYMBOL``."""
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8) + np.uint16(1)
    symbols[lengths_to_offsets(len(string) + 1 for string in strings)[1:] - 1] = (
        END_SYMBOL
    )
    return symbols.astype(np.min_scalar_type(symbols.max()))


def transform(symbols: np.ndarray) -> ShardTransform:
    """Build the suffix array and BWT of a shard of fewer than 2**21 symbols by prefix doubling."""
    size = len(symbols)
    index_bits = size.bit_length()
    ranks = np.append(symbols.astype(np.int64) + 1, 0)
    rank_bits = int(ranks.max()).bit_length()
    prefix_len = 1
    suffixes = np.empty(size, np.int64)
    tied = slots = np.arange(size)
    while len(tied):
        n_ranks = (63 - index_bits) // rank_bits
        keys = ranks[tied]
        for step in range(1, n_ranks):
            keys = keys << rank_bits | ranks.take(tied + step * prefix_len, mode="clip")
        keys = np.sort(keys << index_bits | tied)
        suffixes[slots] = tied = keys & ((1 << index_bits) - 1)
        starts = run_start_mask(keys >> index_bits)
        ranks[tied] = np.maximum.accumulate(slots * starts) + 1
        still_tied = np.flatnonzero(~_singleton_mask(starts))
        tied, slots = tied[still_tied], slots[still_tied]
        rank_bits = index_bits
        prefix_len = prefix_len * n_ranks
    return ShardTransform(suffixes, symbols[suffixes - 1])


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedOrder:
    """Interleave the shards' rows by their first ``depth`` symbols, using only their BWTs.

    Each pass applies the LF mapping to extend the suffixes back by one symbol, then stably sorts
    them by that symbol. An interleave sorted on h symbols is then sorted on h + 1, and rows that
    split in the pass have an LCP one greater than before the mapping. Rows that never split get an
    LCP of ``depth``. Prefixes never cross ``END_SYMBOL``, and order within a shard is preserved.

    Only rows that are still tied are sorted. Long repeats would stay tied for hundreds of passes,
    so later passes extend by several symbols at once, using the current block ids as sort keys.
    """
    first_column, lf_mapping = _first_column(transforms)
    interleave = np.argsort(first_column, kind="stable")
    starts = run_start_mask(first_column[interleave]) | (
        first_column[interleave] == END_SYMBOL
    )
    lcp = np.where(starts, np.int32(0), np.int32(depth))
    lf_by_step, prefix_len = {1: lf_mapping}, 1
    while prefix_len < depth and len(tied := np.flatnonzero(~_singleton_mask(starts))):
        step = (
            1
            if prefix_len < SINGLE_STEP_PASSES
            else 1 << min(prefix_len, depth - prefix_len).bit_length() - 1
        )
        while (max_step := max(lf_by_step)) < step:
            lf_by_step[2 * max_step] = lf_by_step[max_step][lf_by_step[max_step]]
        blocks = np.cumsum(starts, dtype=np.int32)
        tied_rows = interleave[tied]
        symbols = np.zeros_like(first_column if step == 1 else blocks)
        symbols[tied_rows] = first_column[tied_rows] if step == 1 else blocks[tied]

        mapped_rows = lf_by_step[step][interleave]
        sources = _argsort_nonzero_symbols(symbols[mapped_rows], len(tied))
        interleave[tied] = mapped_rows[sources]
        splits = np.flatnonzero(run_start_mask(blocks[sources]) & ~starts[tied])
        source_lcp = (
            prefix_len - 1
            if step == 1
            else _common_prefix_length(lcp, sources[splits - 1], sources[splits])
        )
        lcp[tied[splits]], starts[tied[splits]] = source_lcp + step, True
        prefix_len += step
    return MergedOrder(interleave, lcp)


def _argsort_nonzero_symbols(symbols: np.ndarray, n_nonzero: int) -> np.ndarray:
    """Return the indexes of the ``n_nonzero`` nonzero symbols, sorted by symbol, then index."""
    if symbols.itemsize <= 2:
        return np.argsort(symbols, kind="stable")[-n_nonzero:]
    indexes = np.flatnonzero(symbols != 0)
    return np.sort(symbols[indexes].astype(np.int64) << 32 | indexes) & 0xFFFFFFFF


def _common_prefix_length(
    lcp: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of interleave positions, as a range minimum of ``lcp``."""
    lengths = lcp[right]
    non_adjacent = np.flatnonzero(right - left > 1)
    # Sort in descending order so that ``reduceat`` does not scan the gaps between ranges.
    non_adjacent = non_adjacent[np.argsort(-left[non_adjacent])]
    ranges = np.stack([left[non_adjacent] + 1, right[non_adjacent]], axis=1).ravel()
    lengths[non_adjacent] = np.minimum(
        lengths[non_adjacent], np.minimum.reduceat(lcp, ranges)[::2]
    )
    return lengths


def _first_column(transforms: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and LF mapping (the row of the suffix one symbol longer)."""
    offsets = lengths_to_offsets(map(len, transforms))
    first_columns = []
    lf_mapping = np.empty(offsets[-1], np.int64)
    for offset, last_column in zip(offsets, transforms):
        order = np.argsort(last_column, kind="stable")
        first_columns.append(last_column[order])
        lf_mapping[offset + order] = offset + np.arange(len(order))
    return np.concatenate(first_columns), lf_mapping


def _singleton_mask(starts: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in single-row blocks, given a mask of block starts."""
    is_singleton = starts.copy()
    is_singleton[:-1] &= starts[1:]
    return is_singleton
