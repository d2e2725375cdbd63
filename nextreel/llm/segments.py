"""Minimizer-based text segmentation, which groups equal byte windows across documents.

A window's *anchor* is its minimizer: the smallest hash among its substrings of a fixed, shorter
length (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004).
Equal windows have equal anchors. A *segment* spans consecutive windows with the same anchor, so each
window belongs to exactly one segment, and segments with different anchors never need to be compared.
"""

import numpy as np
import xxhash

from nextreel.llm.batches import TextChunks, expand_counts, run_start_mask

# Maximum windows per segment, since periodic text would keep the same anchor indefinitely.
SEGMENT_WINDOWS = 512

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cut(chunks: TextChunks, window: int, anchor_bytes: int) -> dict[str, np.ndarray]:
    """Split text chunks into segments.

    Chunks must overlap by ``window - 1`` bytes and each contain at least one full window.

    Returns these columns: the source text's ``row``; the segment's ``start`` and ``length`` in that
    text; its ``anchor``; a ``digest`` of its bytes; and ``recurs``, which is false only if the
    segment cannot contain the same window twice.
    """
    hashes = _substring_hashes(chunks.data, anchor_bytes)
    minimizers = _sliding_minimum(hashes, window - anchor_bytes + 1)
    starts = np.union1d(np.flatnonzero(run_start_mask(minimizers)), chunks.bounds[:-1])
    chunk_ids = np.searchsorted(chunks.bounds, starts, "right") - 1
    # Exclude windows that would cross into the next chunk.
    stops = np.minimum(
        np.append(starts[1:], len(minimizers)),
        chunks.bounds[chunk_ids + 1] - window + 1,
    )
    run_ids, index_in_run = expand_counts(
        np.maximum(-((starts - stops) // SEGMENT_WINDOWS), 0)
    )
    chunk_ids = chunk_ids[run_ids]
    starts = starts[run_ids] + index_in_run * SEGMENT_WINDOWS
    ends = np.minimum(stops[run_ids], starts + SEGMENT_WINDOWS) + window - 1

    anchors = minimizers[starts]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    bodies = map(chunks.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return {
        "row": chunks.rows[chunk_ids],
        "start": (starts - chunks.bounds[chunk_ids] + chunks.offsets[chunk_ids]).astype(
            np.int32
        ),
        "length": (ends - starts).astype(np.int32),
        "anchor": anchors.view(np.int64),
        "digest": np.fromiter(map(xxhash.xxh3_64_intdigest, bodies), np.uint64).view(
            np.int64
        ),
        "recurs": np.isin(anchors, candidate_hashes[~run_start_mask(candidate_hashes)]),
    }


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at every offset by combining pairs of shorter substring hashes."""
    current_length = 8 if length >= 8 else 1
    words = np.ndarray(
        len(data) - current_length + 1, f"<u{current_length}", data, strides=(1,)
    )
    hashes = words.astype(np.uint64)
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        current_length += step
    return _mix_hashes(hashes)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    return mixed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
