"""An inverted index that uses block-max WAND to find all entries whose score reaches a threshold.

Posting lists are split into blocks by entry range, and each block stores its maximum weight (Ding and Suel,
2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A range is skipped if its block maxima sum to less than the threshold.
In the remaining ranges, cursors skip from pivot to pivot. The search is vectorised across all queries in a batch.

Common terms have the longest posting lists and the lowest weights, so they are not used to select candidate ranges.
Each range stores an upper bound on their contribution to any entry's score, and their blocks are only looked up
when the rare terms come within that bound of the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chartloom.llm.arrays import (
    group_sums,
    group_offsets,
    group_indices,
    concat_ranges,
    slice_by_budget,
)

_BLOCK_SIZE = 16
_CURSORS_PER_BATCH = 500_000
# Candidate selection may ignore an entry's most common terms, up to a total weight of this fraction of the threshold.
_COMMON_TERM_FRACTION = 0.5

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class _RareTermBlocks(NamedTuple):
    """The blocks used to select candidate ranges, grouped by term, and the sum of maxima each range requires."""

    counts: np.ndarray
    firsts: np.ndarray
    range_of: np.ndarray
    maxima: np.ndarray
    needed: np.ndarray


class BlockMaxIndex:
    """An index over postings, given as parallel arrays of term ids, entry ids and positive weights.

    Each block stores a bitmask of its entries and the offset of their weights.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        self.n_ranges = int(entries.max()) // _BLOCK_SIZE + 1
        self.n_terms = int(terms.max()) + 1
        posting_keys = terms.astype(np.int64) * self.n_ranges * _BLOCK_SIZE + entries
        order = np.argsort(posting_keys, kind="stable")
        block_keys, slots = np.divmod(posting_keys[order], _BLOCK_SIZE)
        self.first_weight = np.flatnonzero(np.diff(block_keys, prepend=-1))
        self.keys = block_keys[self.first_weight]
        self.weights = weights[order].astype(np.float32)
        # An extra sentinel bit marks the end of each block.
        self.masks = (
            np.add.reduceat(1 << slots, self.first_weight) | 1 << _BLOCK_SIZE
        ).astype(np.int32)
        self.block_max = np.maximum.reduceat(self.weights, self.first_weight)
        self._slots = slots.astype(np.int8)
        self._rare = {}

    def search(
        self, terms: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield (query, entry, score) arrays for scores that reach `threshold`, which must be positive.

        `terms` concatenates the distinct terms of each query, and `sizes` gives the number of terms per query.
        """
        offsets = group_offsets(sizes)
        for queries, ranges in self.promising_ranges(terms, sizes, threshold):
            for batch in slice_by_budget(sizes[queries], _CURSORS_PER_BATCH):
                query_ids = queries[batch]
                range_ids = ranges[batch]
                scans = group_indices(sizes[query_ids])
                keys = (
                    terms[concat_ranges(offsets[query_ids], sizes[query_ids])]
                    * self.n_ranges
                    + range_ids[scans]
                )
                blocks = np.minimum(
                    np.searchsorted(self.keys, keys), len(self.keys) - 1
                )
                present = self.keys[blocks] == keys
                for scan, slot, score in self._pivots(
                    blocks[present], scans[present], threshold
                ):
                    yield query_ids[scan], range_ids[scan] * _BLOCK_SIZE + slot, score

    def promising_ranges(
        self, terms: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Yield (query, range) arrays of the candidates that the rare terms' block maxima cannot rule out."""
        if threshold not in self._rare:
            self._rare[threshold] = self._rare_blocks(threshold)
        rare = self._rare[threshold]
        offsets = group_offsets(sizes)
        for batch in slice_by_budget(
            group_sums(rare.counts[terms], sizes) + self.n_ranges, _CURSORS_PER_BATCH
        ):
            term_ids = terms[offsets[batch.start] : offsets[batch.stop]]
            blocks = concat_ranges(rare.firsts[term_ids], rare.counts[term_ids])
            scans = (
                np.repeat(
                    group_indices(sizes[batch]) * self.n_ranges, rare.counts[term_ids]
                )
                + rare.range_of[blocks]
            )
            upper_bounds = np.bincount(
                scans, rare.maxima[blocks], len(sizes[batch]) * self.n_ranges
            )
            queries, ranges = np.nonzero(
                upper_bounds.reshape(-1, self.n_ranges) >= rare.needed
            )
            yield batch.start + queries, ranges

    def _rare_blocks(self, threshold: float) -> _RareTermBlocks:
        """Select the rare-term blocks. A block is rare unless its term is among the most common in all its entries."""
        term_ids, range_ids = np.divmod(self.keys, self.n_ranges)
        blocks = group_indices(np.diff(self.first_weight, append=len(self.weights)))
        entries = range_ids[blocks] * _BLOCK_SIZE + self._slots
        n_entries = self.n_ranges * _BLOCK_SIZE
        order = np.argsort(
            entries * self.n_ranges - np.bincount(term_ids)[term_ids[blocks]],
            kind="stable",
        )
        totals = np.bincount(entries, self.weights, n_entries)
        running_totals = (
            np.cumsum(self.weights[order], dtype=np.float64)
            - (np.cumsum(totals) - totals)[entries[order]]
        )
        is_rare = np.zeros(len(self.keys), bool)
        is_rare[blocks[order[running_totals > _COMMON_TERM_FRACTION * threshold]]] = (
            True
        )

        common_max = (
            np.bincount(entries, self.weights * ~is_rare[blocks], n_entries)
            .reshape(-1, _BLOCK_SIZE)
            .max(axis=1)
        )
        counts = np.bincount(term_ids[is_rare], minlength=self.n_terms)
        # Allow for floating-point error, since the bounds and the score are summed in different orders.
        min_scores = threshold * (1 - 1e-9) - common_max
        return _RareTermBlocks(
            counts,
            group_offsets(counts),
            range_ids[is_rare].astype(np.int32),
            self.block_max[is_rare],
            min_scores,
        )

    def _pivots(
        self, blocks: np.ndarray, scans: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND for each scan, which is a (query, range) pair with a cursor in each of its `blocks`.

        The pivot is the first entry where the block maxima of the cursors at or before it sum to at least the
        threshold. No earlier entry can reach the threshold, so only pivots are scored.
        """
        active = np.bincount(scans, self.block_max[blocks]) >= threshold
        scan_ids = np.arange(len(active))
        resume_at = np.zeros(len(active), np.int32)
        while active.any():
            active_cursors = np.flatnonzero(active[scans])
            blocks = blocks[active_cursors]
            scans = (np.cumsum(active) - 1)[scans[active_cursors]]
            scan_ids = scan_ids[active]
            resume_at = resume_at[active]
            masks = self.masks[blocks]
            remaining_bits = masks & (-1 << resume_at)[scans]
            cursors = scans * (_BLOCK_SIZE + 1) + np.bitwise_count(
                (remaining_bits & -remaining_bits) - 1
            )
            maxima = np.bincount(
                cursors, self.block_max[blocks], len(scan_ids) * (_BLOCK_SIZE + 1)
            ).reshape(len(scan_ids), -1)
            pivots = (maxima[:, :_BLOCK_SIZE].cumsum(axis=1) < threshold).sum(
                axis=1, dtype=np.int32
            )
            pivot_bits = (1 << pivots)[scans] % (1 << _BLOCK_SIZE)
            scored = np.flatnonzero(masks & pivot_bits)
            postings = self.first_weight[blocks[scored]] + np.bitwise_count(
                masks[scored] & (pivot_bits[scored] - 1)
            )
            scores = np.bincount(scans[scored], self.weights[postings], len(scan_ids))
            is_hit = scores >= threshold
            yield scan_ids[is_hit], pivots[is_hit], scores[is_hit]
            active = pivots < _BLOCK_SIZE - 1
            resume_at = pivots + 1
