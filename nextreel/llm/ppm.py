"""Code lengths under a static prediction by partial matching (PPM) model.

Implements method C with exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990). A
byte is predicted from its longest known context. If it was never seen in that context, the model
charges an escape and backs off to the next shorter context, excluding the bytes that the longer one
predicted. After the empty context, it falls back to a uniform distribution over the remaining bytes.

An *n-gram* (a context plus the next byte) is packed into an integer: a sentinel 1 followed by its
bytes. Its context is therefore ``ngram >> 8``, and the empty context is 1.
"""

import numpy as np

from nextreel.llm.batches import TextChunks, lengths_to_offsets, run_start_mask

MAX_ORDER = 6


def extract_ngrams(chunks: TextChunks, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte, and the chunk boundaries within that array.

    Each n-gram has up to ``order`` bytes of context from the same text. Chunks must overlap by
    ``order`` bytes; the overlap only provides context and produces no n-grams of its own.
    """
    padded = bytes(7) + chunks.data
    windows = np.ndarray(len(chunks.data), ">i8", padded, strides=(1,))
    ngrams = tail(windows.astype(np.int64), order + 1)
    starts = chunks.bounds[:-1]
    lengths = np.diff(chunks.bounds)
    for position in range(order):
        indices = starts[lengths > position] + position
        ngrams[indices] = tail(ngrams[indices], position + 1)
    is_continuation = chunks.offsets > 0
    if not is_continuation.any():
        return ngrams, chunks.bounds
    overlap_indices = (starts[is_continuation, None] + np.arange(order)).ravel()
    return np.delete(ngrams, overlap_indices), lengths_to_offsets(
        lengths - order * is_continuation
    )


def tail(ngrams: np.ndarray, n_bytes: int | np.ndarray) -> np.ndarray:
    """Return the last ``n_bytes`` of each n-gram, which must be at least that long."""
    sentinel = 1 << 8 * n_bytes
    return ngrams & (sentinel - 1) | sentinel


class ContextTree:
    """One language's PPM contexts as sorted arrays. Input must include every n-gram's suffixes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self.order = order
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        context_starts = np.flatnonzero(run_start_mask(self._grams >> 8))
        self._contexts = self._grams[context_starts] >> 8
        self._totals = np.add.reduceat(self._counts, context_starts)
        self._n_offered = np.diff(context_starts, append=len(ngrams))
        # Exclusion counts: the total count of each context's bytes in the next shorter context.
        n_context_bytes = sum(
            (self._grams >> 8 * n + 16 > 0) * 1 for n in range(MAX_ORDER)
        )
        suffix_indices, found = _search_sorted(
            self._grams, tail(self._grams, n_context_bytes)
        )
        self._excluded = np.add.reduceat(
            self._counts[suffix_indices] * found, context_starts
        )

    def __len__(self) -> int:
        return len(self._grams)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probabilities = np.ones(len(ngrams))
        n_excluded, excluded_mass = np.zeros((2, len(ngrams)), np.int64)
        escaping = np.ones(len(ngrams), bool)
        for length in range(self.order + 1, 0, -1):
            rows = np.flatnonzero(escaping & (ngrams >> 8 * length > 0))
            suffixes = tail(ngrams[rows], length)
            nodes, has_context = _search_sorted(self._contexts, suffixes >> 8)
            rows = rows[has_context]
            suffixes = suffixes[has_context]
            nodes = nodes[has_context]
            ngram_indices, seen = _search_sorted(self._grams, suffixes)

            escape_count = self._n_offered[nodes] - n_excluded[rows]
            denominator = self._totals[nodes] - excluded_mass[rows] + escape_count
            numerator = np.where(seen, self._counts[ngram_indices], escape_count)
            # If all of a context's bytes are already excluded, the escape has probability 1.
            probabilities[rows] *= np.maximum(numerator, 1) / np.maximum(denominator, 1)
            n_excluded[rows], excluded_mass[rows] = (
                self._n_offered[nodes],
                self._excluded[nodes],
            )
            escaping[rows[seen]] = False
        probabilities[escaping] /= 256 - n_excluded[escaping]
        return -np.log2(probabilities)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
