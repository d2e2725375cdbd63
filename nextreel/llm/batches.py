"""Split Arrow batches of text into smaller chunks to limit the size of intermediate arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")


class TextChunks(NamedTuple):
    """Concatenated text chunks. Chunk ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    data: bytes


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive ``items``, yielding each batch once its size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_text_batches(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of non-null ``texts``, about ``n_bytes`` each, keeping texts whole."""
    start = 0
    for lengths in batch_by_size(pc.binary_length(texts).to_pylist(), int, n_bytes):
        yield texts.slice(start, len(lengths))
        start += len(lengths)


def iter_text_chunks(
    texts: pa.Array, n_bytes: int, overlap: int
) -> Iterator[TextChunks]:
    """Yield the bytes of non-null ``texts`` in batches of about ``n_bytes``.

    Longer texts are split into chunks that overlap by ``overlap`` bytes. Chunk boundaries depend
    only on the text itself, not on the rest of the batch.
    """

    def iter_chunks() -> Iterator[tuple[int, int, memoryview]]:
        for row_index, text in enumerate(texts):
            view = memoryview(text.as_buffer())
            for offset in range(
                0, max(len(view) - overlap, min(len(view), 1)), n_bytes
            ):
                yield row_index, offset, view[offset : offset + n_bytes + overlap]

    for batch in batch_by_size(iter_chunks(), lambda chunk: len(chunk[2]), n_bytes):
        row_indices, offsets, views = zip(*batch)
        bounds = lengths_to_offsets(map(len, views))
        yield TextChunks(
            np.array(row_indices), np.array(offsets), bounds, b"".join(views)
        )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    binary_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_values.offset : binary_values.offset + len(binary_values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]``, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
