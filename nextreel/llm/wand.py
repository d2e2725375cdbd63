"""Batched block-max WAND retrieval of all entries that reach a score threshold.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with block
boundaries aligned across posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013). The block maxima
of a query's terms determine which blocks are *live*, i.e. could contain a match. Each query keeps
one cursor per term's posting list; cursors pivot within live blocks and skip all others. Traversal
is vectorized across a batch, with one matrix row per query.
"""

import numpy as np

from nextreel.llm.batches import expand_counts, run_start_mask

ENTRIES_PER_BLOCK = 4
# Target number of cursors per vectorized batch.
CURSORS_AT_ONCE = 1 << 16
# Approximate limit on the block maxima and per-block sums held in memory at once.
MAXIMA_AT_ONCE = 1 << 18
# An entry's most frequent terms are assumed to match every query, up to this threshold fraction.
COMMON_TERM_SCORE_SHARE = 0.4

# Upper bounds are inflated by this factor so that rounding errors cannot prune a match.
_BOUND_TOLERANCE = 1.0001


class InvertedIndex:
    """An inverted index of ``(entry, term, impact)`` postings.

    An entry's score is the sum of its impacts for the query's terms. Postings are stored in entry
    order and a cursor is a posting index, so sorting cursors orders them by entry. A sentinel
    posting past the last entry terminates every list. ``threshold`` must be positive.
    """

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        entry_order = np.lexsort((terms, entries))
        self.n_entries = int(entries.max()) + 1
        n_terms = int(terms.max()) + 1
        self.threshold = threshold
        self.bounds = BlockBounds(entries, terms.astype(np.int64), impacts, threshold)
        self._entry = np.append(entries[entry_order], self.n_entries).astype(np.int32)
        self._term = np.append(terms[entry_order], n_terms).astype(np.int64)
        self._impact = np.append(impacts[entry_order], 0.0)
        self._list_max = self._maxima(self._term)
        self._block_max = self._maxima(
            self._key(self._term, self._entry // ENTRIES_PER_BLOCK)
        )
        # Concatenate the posting lists, terminating each with the sentinel.
        sentinel_keys = self._key(np.arange(n_terms), self.n_entries)
        keys = np.append(self._key(self._term, self._entry), sentinel_keys)
        term_order = np.argsort(keys)
        self._list_keys = keys[term_order]
        self._list_postings = np.minimum(term_order, len(entries))

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` whose score reaches the threshold.

        ``queries`` and ``terms`` are parallel arrays of distinct (query index, term) pairs, sorted
        by query.
        """
        n_terms = np.bincount(queries)
        live_blocks = self.bounds.live(queries, terms)
        query_offsets = np.cumsum(n_terms) - n_terms
        matches = []
        candidate_queries = np.unique(live_blocks[:-1] // self.bounds.n_blocks)
        # Batch queries of similar length to minimize padding in the cursor matrix.
        pending = candidate_queries[np.argsort(-n_terms[candidate_queries])]
        while len(pending):
            width = n_terms[pending[0]]
            batch, pending = np.split(pending, [1 + CURSORS_AT_ONCE // width])
            rows, columns = expand_counts(n_terms[batch])
            start_entries = self._skip_dead(live_blocks, batch, np.zeros_like(batch))
            cursors = np.full((len(batch), width), len(self._entry) - 1, np.int32)
            cursors[rows, columns] = self._seek(
                terms[query_offsets[batch][rows] + columns], start_entries[rows]
            )
            matches += self._traverse(batch, cursors, live_blocks)
        return matches

    def _traverse(
        self, queries: np.ndarray, cursors: np.ndarray, live_blocks: np.ndarray
    ) -> list[tuple[int, int, float]]:
        matches, threshold = [], self.threshold
        while len(queries):
            cursors.sort(axis=1)
            cursor_entries = self._entry[cursors]
            # Entries before the pivot cannot reach the threshold, even at each list's max impact.
            pivot = _find_pivot(
                cursor_entries, self._list_max[cursors], threshold, self.n_entries
            )
            # Within the first block, the block maxima can advance the pivot or prune the block.
            block_end = (
                cursor_entries[:, 0] // ENTRIES_PER_BLOCK + 1
            ) * ENTRIES_PER_BLOCK
            block_pivot = _find_pivot(
                cursor_entries, self._block_max[cursors], threshold, self.n_entries
            )
            pivot = np.maximum(pivot, np.minimum(block_pivot, block_end))

            # Compute the full score only once all cursors have reached the pivot.
            ready = np.flatnonzero(
                (pivot == cursor_entries[:, 0]) & (pivot < self.n_entries)
            )
            scores = (
                self._impact[cursors[ready]]
                * (cursor_entries[ready] == pivot[ready, None])
            ).sum(axis=1)
            hits = ready[scores >= threshold]
            matches += zip(queries[hits], pivot[hits], scores[scores >= threshold])
            pivot[ready] += 1
            pivot = self._skip_dead(live_blocks, queries, pivot)

            if not (is_active := pivot < self.n_entries).all():
                queries, cursors, cursor_entries, pivot = (
                    arr[is_active] for arr in (queries, cursors, cursor_entries, pivot)
                )
            before_pivot = cursor_entries < pivot[:, None]
            targets = np.repeat(pivot, np.count_nonzero(before_pivot, axis=1))
            cursors[before_pivot] = self._seek(
                self._term[cursors[before_pivot]], targets
            )
        return matches

    def _skip_dead(
        self, live_blocks: np.ndarray, queries: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return, per query, the first entry in a live block at or after the given entry."""
        n_blocks = self.bounds.n_blocks
        block_keys = live_blocks[
            np.searchsorted(
                live_blocks, queries * n_blocks + entries // ENTRIES_PER_BLOCK
            )
        ]
        blocks = np.minimum(block_keys - queries * n_blocks, n_blocks)
        return np.clip(blocks * ENTRIES_PER_BLOCK, entries, self.n_entries)

    def _seek(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after the given entry."""
        return self._list_postings[
            np.searchsorted(self._list_keys, self._key(terms, entries))
        ]

    def _key(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return terms * (self.n_entries + 1) + entries

    def _maxima(self, groups: np.ndarray) -> np.ndarray:
        """Return, per posting, the maximum impact in its group, inflated by the tolerance."""
        _, maxima, group_indices = _group_maxima(groups, self._impact)
        return (maxima[group_indices] * _BOUND_TOLERANCE).astype(np.float32)


class BlockBounds:
    """Per-block score upper bounds that only require looking up a query's rarer terms.

    Common terms have a posting in almost every block and contribute little to a score. Each entry's
    most frequent terms are therefore assumed to match, up to ``COMMON_TERM_SCORE_SHARE`` of the
    threshold, and only the block maxima of the remaining postings are indexed and summed.
    """

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        self.n_blocks = (int(entries.max()) + 1) // ENTRIES_PER_BLOCK + 1
        list_lengths = np.bincount(terms)
        frequency_order = np.lexsort((-list_lengths[terms], entries))
        entries, terms, impacts = (
            arr[frequency_order] for arr in (entries, terms, impacts)
        )
        cumulative_impact = np.cumsum(impacts)
        cumulative_impact -= np.maximum.accumulate(
            (cumulative_impact - impacts) * run_start_mask(entries)
        )
        is_indexed = cumulative_impact > COMMON_TERM_SCORE_SHARE * threshold

        common_term_scores = np.bincount(
            entries, impacts * ~is_indexed, self.n_blocks * ENTRIES_PER_BLOCK
        )
        self._needed = threshold / _BOUND_TOLERANCE - common_term_scores.reshape(
            -1, ENTRIES_PER_BLOCK
        ).max(axis=1)
        block_keys = terms * self.n_blocks + entries // ENTRIES_PER_BLOCK
        block_keys, self._maxima, _ = _group_maxima(
            block_keys[is_indexed], impacts[is_indexed]
        )
        self._blocks = block_keys % self.n_blocks
        self.n_listed = np.bincount(
            block_keys // self.n_blocks, minlength=len(list_lengths)
        )
        self._firsts = np.cumsum(self.n_listed) - self.n_listed

    def live(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the sorted ``query * n_blocks + block`` keys of live blocks, plus a max sentinel."""
        cumulative_cost = np.cumsum(self.n_listed[terms]) + queries * self.n_blocks
        starts = np.flatnonzero(run_start_mask(queries))
        starts = starts[run_start_mask(cumulative_cost[starts] // MAXIMA_AT_ONCE)]
        chunks = map(slice, starts, [*starts[1:], len(queries)])
        live_blocks = [
            self._live_among(queries[chunk], terms[chunk]) for chunk in chunks
        ]
        return np.concatenate([*live_blocks, [np.iinfo(np.int64).max]])

    def _live_among(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        rows = queries - queries[0]
        term_indices, offsets = expand_counts(self.n_listed[terms])
        maxima_indices = self._firsts[terms][term_indices] + offsets
        block_keys = (rows * self.n_blocks)[term_indices] + self._blocks[maxima_indices]
        sums = np.bincount(
            block_keys, self._maxima[maxima_indices], (rows[-1] + 1) * self.n_blocks
        )
        is_live = sums.reshape(-1, self.n_blocks) >= self._needed
        return np.flatnonzero(is_live) + queries[0] * self.n_blocks


def _group_maxima(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct groups, the maximum of each group, and each value's group index."""
    distinct_groups, group_indices = np.unique(groups, return_inverse=True)
    maxima = np.zeros(len(distinct_groups))
    np.maximum.at(maxima, group_indices, values)
    return distinct_groups, maxima, group_indices


def _find_pivot(
    cursor_entries: np.ndarray, bounds: np.ndarray, threshold: float, default: int
) -> np.ndarray:
    """Return, per row, the first entry whose cumulative bound reaches the threshold, or ``default``."""
    meets_threshold = np.cumsum(bounds, axis=1) >= threshold
    return np.where(
        meets_threshold[:, -1],
        cursor_entries[np.arange(len(cursor_entries)), meets_threshold.argmax(axis=1)],
        default,
    )
