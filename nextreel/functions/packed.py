"""Delta and varint encoding of (ID, count) lists, at about five bytes per entry instead of sixteen.

Each list is stored as the deltas between its sorted IDs, followed by their counts; keeping each
kind contiguous compresses better. A varint holds seven bits per byte, and the high bit marks its
final byte.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from nextreel.functions.vectors import flatten_with_row_indices, list_values


def pack_id_counts(ids: Column | str, counts: Column | str) -> Column:
    """Encode two equal-length integer arrays as one binary value, treating null arrays as empty."""
    return F.arrow_udf(pack, "binary")(ids, counts)


def pack(ids: pa.Array, counts: pa.Array) -> pa.Array:
    """Encode an Arrow batch of ID and count lists. This is the UDF behind ``pack_id_counts``."""
    flat_ids, row_indices = flatten_with_row_indices(ids)
    sort_order = np.lexsort((flat_ids, row_indices))
    flat_ids = flat_ids[sort_order].astype(np.uint64)
    deltas = np.where(
        np.diff(row_indices, prepend=-1) > 0, flat_ids, flat_ids - np.roll(flat_ids, 1)
    )
    row_starts = np.searchsorted(row_indices, np.arange(len(ids) + 1))
    values = np.empty(2 * len(deltas), np.uint64)
    delta_indices, count_indices = _entry_offsets(row_starts, row_indices)
    values[delta_indices], values[count_indices] = deltas, list_values(counts)[
        sort_order
    ].astype(np.uint64)
    byte_widths = 1 + np.searchsorted(
        128 ** np.arange(1, 10, dtype=np.uint64), values, "right"
    )
    varint_starts = np.r_[0, np.cumsum(byte_widths)]
    data = np.zeros(varint_starts[-1], np.uint8)
    for byte_index in range(byte_widths.max(initial=0)):
        remaining = np.flatnonzero(byte_widths > byte_index)
        data[varint_starts[remaining] + byte_index] = (
            values[remaining] >> 7 * byte_index & 127
        )
    data[varint_starts[1:] - 1] |= 128
    offsets = varint_starts[2 * row_starts].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, (offsets, data))]
    )


def unpack_id_counts(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a ``pack_id_counts`` column into flat arrays of IDs, counts and row indices."""
    encoded = encoded.fill_null(b"")
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    offsets = np.r_[0, np.cumsum(pc.binary_length(encoded).to_numpy())]
    if offsets[-1] == 0:
        return tuple(np.empty((3, 0), np.int64))
    data_start = np.frombuffer(encoded.buffers()[1], np.int32)[encoded.offset]
    data = np.frombuffer(encoded.buffers()[2], np.uint8, offsets[-1], data_start)
    varint_ends = np.flatnonzero(data > 127)
    values = (data[varint_ends] & 127).astype(np.int64)
    byte_widths = np.diff(varint_ends, prepend=-1)
    remaining = np.flatnonzero(byte_widths > 1)
    for byte_index in range(1, byte_widths.max()):
        values[remaining] = (
            values[remaining] << 7 | data[varint_ends[remaining] - byte_index]
        )
        remaining = remaining[byte_widths[remaining] > byte_index + 1]
    row_starts = np.searchsorted(varint_ends, offsets) // 2
    row_indices = np.repeat(np.arange(len(encoded)), np.diff(row_starts))
    delta_indices, count_indices = _entry_offsets(row_starts, row_indices)
    prefix_sums = np.r_[0, np.cumsum(values[delta_indices])]
    return (
        prefix_sums[1:] - prefix_sums[row_starts][row_indices],
        values[count_indices],
        row_indices,
    )


def _entry_offsets(
    row_starts: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each entry's delta and count in the flat array of values.

    ``row_starts`` holds the index of each row's first entry, followed by the total entry count.
    """
    entry_indices = np.arange(len(row_indices))
    return (
        entry_indices + row_starts[row_indices],
        entry_indices + row_starts[1:][row_indices],
    )
