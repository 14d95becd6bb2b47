"""An inverted index that retrieves all items meeting a score threshold, using block-max WAND (Ding and Suel, 2011).

Blocks are fixed item ID ranges shared by all posting lists. This allows block upper bounds to be summed for many
queries at once, so cursors are opened only for queries with a block that could reach the threshold.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from folioscope.llm.arrays import (
    HashIndex,
    changes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

BLOCK_ITEMS = 8

_BOUNDS_BATCH_SIZE = 1 << 20

# Upper bounds and scores are summed in different orders. This tolerance keeps rounding errors from pruning a match.
_EPSILON = 1e-9


class InvertedIndex:
    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray):
        """Build the index from unsorted postings: parallel arrays of term hashes, item IDs and score contributions."""
        order = np.lexsort((items, terms))
        terms = terms[order]
        self._items = items[order]
        self._weights = weights[order]
        self._lists = run_offsets(changes(terms))
        self._terms = HashIndex(terms[self._lists[:-1]])
        self._list_max = np.maximum.reduceat(self._weights, self._lists[:-1])
        block_starts = np.flatnonzero(
            changes(terms) | changes(self._items // BLOCK_ITEMS)
        )
        self._blocks = self._items[block_starts] // BLOCK_ITEMS
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_lists = np.searchsorted(block_starts, self._lists)

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up term hashes, returning which are in the index and their term IDs."""
        return self._terms.find(hashes)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, item, score) where score >= `threshold`, given parallel arrays of query IDs and term IDs."""
        pairs = np.sort(queries * len(self._lists) + terms)
        queries, terms = np.divmod(pairs[changes(pairs)], len(self._lists))
        is_candidate = (
            np.bincount(queries, self._list_max[terms]) >= threshold - _EPSILON
        )[queries]
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        offsets = run_offsets(changes(queries))
        for query in self._promising(terms, offsets, threshold - _EPSILON):
            for item, score in self._retrieve(
                terms[offsets[query] : offsets[query + 1]].tolist(), threshold
            ):
                yield int(queries[offsets[query]]), item, score

    def _promising(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[int]:
        """Yield the indices of queries with at least one block whose upper bound reaches `threshold`."""
        num_blocks = int(self._blocks.max(initial=0)) + 1
        block_counts = self._block_lists[terms + 1] - self._block_lists[terms]
        entry_offsets = lengths_to_offsets(block_counts)[offsets]
        cumulative_cost = entry_offsets[:-1] + num_blocks * np.arange(len(offsets) - 1)
        batch_offsets = run_offsets(changes(cumulative_cost // _BOUNDS_BATCH_SIZE))
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:], strict=True):
            batch = slice(offsets[start], offsets[end])
            indices = concat_ranges(
                self._block_lists[terms[batch]], block_counts[batch]
            )
            row_offsets = np.repeat(
                np.arange(end - start) * num_blocks,
                np.diff(entry_offsets[start : end + 1]),
            )
            bounds = np.bincount(
                row_offsets + self._blocks[indices],
                self._block_max[indices],
                (end - start) * num_blocks,
            )
            yield from start + np.flatnonzero(
                bounds.reshape(-1, num_blocks).max(axis=1) >= threshold
            )

    def _retrieve(
        self, terms: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        items, weights, list_offsets, list_max = map(
            memoryview, (self._items, self._weights, self._lists, self._list_max)
        )
        blocks, block_max, block_offsets = map(
            memoryview, (self._blocks, self._block_max, self._block_lists)
        )

        def get_block_bound(term: int, block: int) -> float:
            pos = bisect_left(
                blocks, block, block_offsets[term], block_offsets[term + 1]
            )
            return (
                block_max[pos]
                if pos < block_offsets[term + 1] and blocks[pos] == block
                else 0.0
            )

        cursors = sorted(
            (items[list_offsets[term]], term, list_offsets[term]) for term in terms
        )
        while True:
            pivot = bisect_left(
                list(accumulate(list_max[term] for _, term, _ in cursors)),
                threshold - _EPSILON,
            )
            if pivot == len(cursors):
                return
            target = cursors[pivot][0]
            split, block = bisect_left(cursors, (target + 1,)), target // BLOCK_ITEMS
            leading, cursors = cursors[:split], cursors[split:]
            if (
                sum(get_block_bound(term, block) for _, term, _ in leading)
                < threshold - _EPSILON
            ):
                target = min(
                    [(block + 1) * BLOCK_ITEMS, *(cursor[0] for cursor in cursors[:1])]
                )
            elif leading[0][0] == target:
                if (score := sum(weights[pos] for _, _, pos in leading)) >= threshold:
                    yield target, score
                target += 1
            for _, term, pos in leading:
                if (
                    pos := bisect_left(items, target, pos, list_offsets[term + 1])
                ) < list_offsets[term + 1]:
                    cursors.append((items[pos], term, pos))
            cursors.sort()
