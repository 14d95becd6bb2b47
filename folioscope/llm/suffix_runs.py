"""Per-task steps of the distributed suffix sort: anchor sampling, sorting, front coding, merging and induced sorting.

Suffixes are compared on their first `length` bytes only, and those near the end of a text are zero-padded.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from folioscope.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
)

_POSITION_BATCH_SIZE = 1 << 16


class AnchorSampling(NamedTuple):
    """Sampling parameters: each `length`-byte substring has an anchor (a sampled suffix) in its first `reach` bytes."""

    length: int
    reach: int

    def before(self) -> int:
        """Return the maximum offset of an anchor from the start of its substring."""
        return self.reach - 1

    def key_length(self) -> int:
        """Return the minimum common prefix length of the anchors of equal substrings."""
        return self.length - self.before()


class PaddedTexts:
    """A batch of texts in one byte array, zero-padded so that no anchor context overlaps another text."""

    def __init__(self, texts: Sequence[bytes], sampling: AnchorSampling):
        self.sampling = sampling
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.starts = (
            lengths_to_offsets(self.sizes + sampling.length)[:-1] + sampling.length
        )
        self.data = np.frombuffer(
            bytes(sampling.length).join([b"", *texts, b""]), np.uint8
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and byte position of every anchor.

        A substring's anchor is its minimizer: among its first `reach` positions, the leftmost one whose eight bytes
        have the smallest hash. This depends only on the content, so equal substrings have anchors at the same offset.
        """
        length, reach = self.sampling
        substring_counts = np.maximum(self.sizes - length + 1, 0)
        run_lengths = np.column_stack(
            [
                np.full_like(substring_counts, length),
                substring_counts,
                self.sizes - substring_counts,
            ]
        )
        is_substring_start = np.repeat(
            np.tile([False, True, False], len(substring_counts)), run_lengths.ravel()
        )
        ngrams = sliding_uint64_view(self.data)
        is_anchor = np.zeros(len(self.data), bool)
        for start in range(0, len(is_substring_start), _POSITION_BATCH_SIZE):
            mask = is_substring_start[start : start + _POSITION_BATCH_SIZE]
            end = start + len(mask) + reach - 1
            minimizers = ngrams[start:end] * GOLDEN_GAMMA >> 32 << 32 | np.arange(
                start, end, dtype=np.uint64
            )
            width = 1
            while width < reach:
                step = min(width, reach - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            minimizers = minimizers[mask]
            is_anchor[minimizers[changes(minimizers)].astype(np.uint32)] = True
        anchor_offsets = np.flatnonzero(is_anchor)
        text_indices = np.searchsorted(self.starts, anchor_offsets, "right") - 1
        return text_indices, anchor_offsets - self.starts[text_indices]

    def extents(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of non-padding context bytes before each anchor and from the anchor onward."""
        after = np.minimum(self.sizes[text_indices] - positions, self.sampling.length)
        return np.minimum(positions, self.sampling.before()), after

    def fingerprints(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each anchor's key and of its full context."""
        offsets = self.starts[text_indices] + positions
        before = self.sampling.before()
        key_length = self.sampling.key_length()
        key_hashes = self._hash(np.zeros(len(offsets), np.uint64), offsets, key_length)
        left, right = self.extents(text_indices, positions)
        context_hashes = self._hash(
            key_hashes + (left << 32 | right).astype(np.uint64),
            offsets - before,
            before,
        )
        return key_hashes, self._hash(context_hashes, offsets + key_length, before)

    def contexts(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's preceding bytes and its suffix, as two matrices."""
        before = self.sampling.before()
        windows = np.lib.stride_tricks.sliding_window_view(
            self.data, before + self.sampling.length
        )
        rows = windows[self.starts[text_indices] + positions - before]
        return rows[:, :before], np.ascontiguousarray(rows[:, before:])

    def _hash(self, hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        ngrams = sliding_uint64_view(self.data)
        for offset in range(0, width, 8):
            hashes = (
                hashes ^ hashes >> 29 ^ ngrams[starts + min(offset, width - 8)]
            ) * GOLDEN_GAMMA
            hashes = (hashes ^ hashes >> 32) * GOLDEN_GAMMA
        return mix64(hashes)


def argsort_rows(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")


def front_code(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """Encode each sorted suffix as its common prefix length with the previous suffix, plus the remaining bytes."""
    length = suffixes.shape[1]
    mismatches = suffixes[1:] != suffixes[:-1]
    lcp_array = np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), length)
    ).astype(np.uint16)
    return (
        lcp_array.tobytes(),
        suffixes[np.arange(length, dtype=np.uint16) >= lcp_array[:, None]].tobytes(),
    )


def _front_decode(
    lcp_bytes: bytes, tails: bytes, length: int
) -> Iterator[tuple[int, bytes]]:
    suffix, offset = b"", 0
    for lcp in np.frombuffer(lcp_bytes, np.uint16).tolist():
        suffix = suffix[:lcp] + tails[offset : offset + length - lcp]
        offset += length - lcp
        yield lcp, suffix


def merge_runs(
    runs: Sequence[tuple[bytes, bytes]], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs into a suffix array and its longest common prefix (LCP) array.

    Suffixes are numbered consecutively across runs. Each loser tree node stores the loser of its comparison and that
    loser's LCP with the winner. Of two candidates, the one with the longer LCP with the last output sorts first.
    Bytes are compared only on an LCP tie, and only past the known prefix (Ng and Kakehi, 2008).
    """
    num_runs, sentinel = len(runs), (-1, b"")
    readers = [_front_decode(*run, length) for run in runs]
    heads = [b""] * num_runs
    losers = [-1] * num_runs
    loser_lcps = [0] * num_runs
    winners, lcp_array = [], []
    pending_runs = list(range(num_runs))
    while pending_runs:
        run = pending_runs.pop()
        lcp, heads[run] = next(readers[run], sentinel)
        node = (run + num_runs) // 2
        while node and losers[node] >= 0:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp and 0 <= lcp < length:
                suffix = heads[run]
                other_suffix = heads[other_run]
                pair_lcp = lcp
                if suffix[lcp] == other_suffix[lcp]:
                    diff_bits = int.from_bytes(suffix[lcp + 1 :]) ^ int.from_bytes(
                        other_suffix[lcp + 1 :]
                    )
                    pair_lcp = loser_lcps[node] = (
                        length - (diff_bits.bit_length() + 7) // 8
                    )
                if pair_lcp < length and other_suffix[pair_lcp] < suffix[pair_lcp]:
                    losers[node], run = run, other_run
            node //= 2
        if node:
            # During tree initialization, store the first run to reach a node until there is a second to compare with.
            losers[node], loser_lcps[node] = run, lcp
        elif lcp >= 0:
            winners.append(run)
            lcp_array.append(lcp)
            pending_runs.append(run)
    suffix_array = np.empty(len(winners), np.int64)
    suffix_array[np.argsort(winners, kind="stable")] = np.arange(len(winners))
    return suffix_array, np.array(lcp_array)


def induce_repeats(
    lcp_array: np.ndarray,
    preceding: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    sampling: AnchorSampling,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats extend before each sorted anchor and from it onward, or (0, 0) if it has none.

    Uses induced sorting: a stable sort by the preceding byte turns the anchor order into the order of the suffixes
    that start one byte earlier, and so on. Equal substrings are adjacent in each induced order. `left` and `right`
    come from `PaddedTexts.extents`.
    """
    order = np.arange(len(lcp_array))
    prefix_groups = np.zeros(len(lcp_array), np.int64)
    extent_before = np.zeros_like(order)
    extent_after = np.zeros_like(order)
    columns = np.ascontiguousarray(preceding.T)
    for lookback in range(sampling.reach):
        if lookback:
            leading_bytes = columns[-lookback][order]
            permutation = np.argsort(leading_bytes, kind="stable")
            order = order[permutation]
            prefix_groups = np.cumsum(
                changes(leading_bytes[permutation])
                | changes(prefix_groups[permutation])
            )
        tail_length = sampling.length - lookback
        in_bounds = ((left >= lookback) & (right >= tail_length))[order]
        candidates = order[in_bounds]
        equals_previous = ~(
            changes(prefix_groups[in_bounds])
            | changes(np.cumsum(lcp_array < tail_length)[candidates])
        )
        repeated = candidates[equals_previous | np.roll(equals_previous, -1)]
        extent_before[repeated] = lookback
        extent_after[repeated] = np.maximum(extent_after[repeated], tail_length)
    return extent_before, extent_after
