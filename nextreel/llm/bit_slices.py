"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

A *block* of 64 fingerprints is transposed into 64 *bit planes*: plane p is a word whose lane i is
bit p of the block's fingerprint i. One XOR then compares a bit of a query with the whole block. The
64 distance counters are also bit-sliced, one word per binary digit, and are accumulated with
carry-save adders.
"""

from collections.abc import Iterator

import numpy as np

from nextreel.llm.batches import expand_counts

LANES = 64
# Number of (query, block) comparisons per batch.
COMPARISONS_AT_ONCE = 1 << 15

_ONE, _ALL = np.uint64(1), ~np.uint64(0)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block; unused lanes are 0."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_near_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < stops[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0)
    batch_size = max(COMPARISONS_AT_ONCE // max(n_blocks.max(initial=0), 1), 1)
    for batch_start in range(0, len(fingerprints), batch_size):
        rows, block_offsets = expand_counts(
            n_blocks[batch_start : batch_start + batch_size]
        )
        rows += batch_start
        blocks = starts[rows] // LANES + block_offsets
        excluded = _lane_mask_below(starts[rows], blocks) | ~_lane_mask_below(
            stops[rows], blocks
        )
        matched, masks = _match_within_radius(
            planes, fingerprints[rows], blocks, excluded, radius
        )
        hit, lane = np.nonzero(_unpack_bits(masks))
        yield rows[matched[hit]], blocks[matched[hit]] * LANES + lane


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the matching comparisons and their masks of matching lanes.

    A lane matches if it is within ``radius`` of the query and is not set in ``excluded``.
    """
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    n_digits = max(radius.bit_length(), 1)
    bias = (1 << n_digits) - 1 - radius
    digits = [
        np.full(len(blocks), _ALL * np.uint64(bias >> i & 1)) for i in range(n_digits)
    ]
    active = np.arange(len(blocks))
    for bit in range(0, LANES, 2):
        # Read planes with a stride, since fingerprints in a bucket share a run of adjacent bits.
        diff_a, diff_b = (
            planes[plane][blocks] ^ (queries >> np.uint64(plane) & _ONE) * _ALL
            for plane in (bit * 23 % LANES, (bit + 1) * 23 % LANES)
        )
        half_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | half_sum & digits[0]
        digits[0] ^= half_sum
        for i in range(1, n_digits):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        excluded = excluded | carry
        if bit % 8 == 6:
            keep = np.flatnonzero(excluded != _ALL)
            active, queries, blocks, excluded = (
                x[keep] for x in (active, queries, blocks, excluded)
            )
            digits = [digit[keep] for digit in digits]
            if not len(keep):
                break
    return active, ~excluded


def _lane_mask_below(indexes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return, for each block, a mask of the lanes before the given fingerprint index."""
    n_lanes = np.clip(indexes - blocks * LANES, 0, LANES).astype(np.uint64)
    return np.where(n_lanes == LANES, _ALL, (_ONE << n_lanes) - _ONE)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )
