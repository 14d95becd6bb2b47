"""Shingle sets and their parity sketches.

A sketch is an array of cells. Each shingle is XORed into the cell selected by its hash, so shingles shared by two
sets cancel out, and the number of cells in which the sketches differ is a lower bound on the size of the symmetric
difference. The join uses two sketches: one with 64-bit cells, which serve as join keys, and one with one-bit cells,
whose Hamming distance prunes most pairs before the exact set comparison.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from folioscope.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from folioscope.llm.words import Words, split_on_space, window_hashes

_MIN_CELLS = 128
_BITS_PER_SHINGLE = 8


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> Words:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under `shingle_words` words is one shingle."""
    words = split_on_space([text.lower() for text in texts]).words()
    windows = words.windows(shingle_words)
    is_short = (words.counts() > 0) & (words.counts() < shingle_words)
    short_text_hashes = [
        window_hashes(words.of(text_idx), len(words.of(text_idx)))[0]
        for text_idx in np.flatnonzero(is_short)
    ]
    hashes = np.insert(
        windows.hashes,
        windows.offsets[:-1][is_short],
        np.array(short_text_hashes, np.uint64),
    )
    shingles = Words(hashes, lengths_to_offsets(windows.counts() + is_short))
    for text_idx in range(len(texts)):
        shingles.of(text_idx).sort()
    is_run_start = changes(hashes) | changes(
        offsets_to_parent_indices(shingles.offsets)
    )
    return Words(
        hashes[is_run_start],
        lengths_to_offsets(segment_sums(is_run_start, shingles.offsets)),
    )


class Sketches(NamedTuple):
    """One sketch per set, with its size band and minimum signature overlap (`needed`, 0 if no match is possible).

    `signatures` holds the non-empty cells of all sketches, and `owners` holds the set index of each signature.
    """

    bands: np.ndarray
    needed: np.ndarray
    signatures: np.ndarray
    owners: np.ndarray


def band_sketches(sets: Words, threshold: Fraction) -> Iterator[Sketches]:
    """Yield sketches for each set's own size band, then for successively lower bands.

    Band `b` covers sizes in (2**(b - 1), 2**b]. A pair is joined in the band of its smaller set, so each set is also
    sketched for any lower band that could contain a match. Matching sets differ in at most `_max_symmetric_difference`
    cells and, by the pigeonhole principle, share all the others. In the rare case that a set fills no more cells than
    that, a match sharing none of them is just as sparse, so all such sets in a band get a common sentinel signature.
    """
    sizes = sets.counts()
    parent_indices = offsets_to_parent_indices(sets.offsets)
    max_bands = _size_band(sizes)
    min_bands = _size_band(-(-sizes * threshold.numerator // threshold.denominator))
    for band_offset in range(int((max_bands - min_bands).max(initial=0)) + 1):
        bands = np.maximum(max_bands - band_offset, 0)
        is_eligible = (max_bands - band_offset >= min_bands) & (sizes > 0)
        cell_counts = np.maximum(
            _max_symmetric_difference(1 << bands, threshold) * 3 // 2, _MIN_CELLS
        ).astype(np.uint64)
        shingle_mask = is_eligible[parent_indices]
        hashes = sets.hashes[shingle_mask]
        set_indices = parent_indices[shingle_mask]
        cells = (hashes >> 32) * cell_counts[set_indices] >> 32
        cell_starts = np.flatnonzero(changes(cells) | changes(set_indices))
        cell_values = np.bitwise_xor.reduceat(hashes, cell_starts)
        set_indices = set_indices[cell_starts]
        min_overlaps = np.bincount(
            set_indices, minlength=len(sizes)
        ) - _max_symmetric_difference(np.minimum(sizes, 1 << bands), threshold)
        sparse_indices = np.flatnonzero(is_eligible & (min_overlaps < 1))
        cell_values = np.append(cell_values, np.zeros(len(sparse_indices), np.uint64))
        set_indices = np.append(set_indices, sparse_indices)
        signatures = mix64(
            cell_values + bands[set_indices].astype(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        yield Sketches(
            bands, np.maximum(min_overlaps, 1) * is_eligible, signatures, set_indices
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _max_symmetric_difference(
    smaller_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum symmetric difference size of two sets that meet the Jaccard threshold."""
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def bit_sketches(sets: Words) -> np.ndarray:
    """Return one row of parity bits per set, packed into 64-bit words."""
    n_sets = len(sets.offsets) - 1
    n_bits = 64 * (_BITS_PER_SHINGLE * len(sets.hashes) // (64 * n_sets) + 1)
    bit_positions = offsets_to_parent_indices(sets.offsets) * n_bits + (
        sets.hashes % np.uint64(n_bits)
    ).astype(np.int64)
    sketches = np.zeros(n_sets * n_bits // 64, np.uint64)
    np.bitwise_xor.at(
        sketches,
        bit_positions >> 6,
        np.uint64(1) << (bit_positions & 63).astype(np.uint64),
    )
    return sketches.reshape(n_sets, -1)


def merge_classes(
    sets: Words,
    signatures: Words,
    labels: np.ndarray,
    n_probes: int,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the components of matching sets, assigning each component its minimum label.

    The first `n_probes` sets are compared with the remaining sets, or with each other if none remain. Only sets that
    share a signature and are still in different components are compared, so a cluster of near duplicates costs one
    comparison per member.
    """
    labels = labels.copy()
    sizes = sets.counts()
    sketches = bit_sketches(sets)
    sort_indices = np.argsort(signatures.hashes)
    is_run_start = changes(signatures.hashes[sort_indices])
    postings = offsets_to_parent_indices(signatures.offsets)[sort_indices]
    offsets = run_offsets(is_run_start)
    buckets = Words(np.empty_like(sort_indices), signatures.offsets)
    buckets.hashes[sort_indices] = np.cumsum(is_run_start) - 1
    numerator = threshold.numerator
    denominator = threshold.denominator
    for probe in range(n_probes):
        is_eligible = labels != labels[probe]
        is_eligible[: n_probes if n_probes < len(labels) else probe] = False
        if not is_eligible.any():
            continue
        probe_buckets = buckets.of(probe)
        shares_signature = np.zeros_like(is_eligible)
        shares_signature[
            postings[
                concat_ranges(
                    offsets[probe_buckets],
                    offsets[probe_buckets + 1] - offsets[probe_buckets],
                )
            ]
        ] = True
        candidates = np.flatnonzero(is_eligible & shares_signature)
        distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[
            distances * (denominator + numerator)
            <= (sizes[candidates] + sizes[probe]) * (denominator - numerator)
        ]:
            if labels[candidate] != labels[probe]:
                overlap = len(
                    np.intersect1d(
                        sets.of(probe), sets.of(candidate), assume_unique=True
                    )
                )
                if (
                    overlap * denominator
                    >= (sizes[probe] + sizes[candidate] - overlap) * numerator
                ):
                    min_label, max_label = sorted((labels[probe], labels[candidate]))
                    labels[labels == max_label] = min_label
    return labels
