"""Elias-Fano encoding of non-decreasing integers, using about 2 + log2(mean gap) bits per value.

The low bits are packed contiguously. The high bits are unary-coded: the value at index `i` sets bit `i + high`.
"""

import numpy as np

from folioscope.llm.arrays import changes, sliding_uint64_view

_HEADER_WORDS = 3

# Low bits are read with a single byte-aligned 64-bit load, which may start up to seven bits before the value.
_MAX_LOW_BITS = 57


def encode(values: np.ndarray) -> np.ndarray:
    """Encode values as 64-bit words: a header (count, low-bit width, low word count), then the low and high bits."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    lows = (values & (1 << width) - 1).astype(np.uint64)
    bit_offsets = np.arange(count) * width
    shifts = (bit_offsets & 63).astype(np.uint64)
    word_starts = np.flatnonzero(changes(bit_offsets >> 6))
    low_words = np.zeros(count * width // 64 + 2, np.uint64)
    low_words[bit_offsets[word_starts] >> 6] = np.bitwise_or.reduceat(
        lows << shifts, word_starts
    )
    low_words[(bit_offsets[word_starts] >> 6) + 1] |= np.bitwise_or.reduceat(
        lows >> 1 >> 63 - shifts, word_starts
    )
    high_bits = np.zeros(((count + (max_value >> width)) // 64 + 1) * 64, bool)
    high_bits[(values >> width) + np.arange(count)] = True
    header = np.array([count, width, len(low_words)], np.uint64)
    return np.concatenate(
        [header, low_words, np.packbits(high_bits, bitorder="little").view("<u8")]
    )


class EliasFano:
    """Vectorised reader for an encoded sequence, which may be memory-mapped. Only the select tables are built."""

    def __init__(self, words: np.ndarray):
        self.count, self._width, num_low_words = words[:_HEADER_WORDS].tolist()
        self._lows = sliding_uint64_view(
            words[_HEADER_WORDS : _HEADER_WORDS + num_low_words].view(np.uint8)
        )
        high_bits = np.unpackbits(
            words[_HEADER_WORDS + num_low_words :].view(np.uint8), bitorder="little"
        ).view(bool)
        self._ones = np.flatnonzero(high_bits)
        zeros = np.flatnonzero(~high_bits)
        self._first_with_high = np.append(0, zeros - np.arange(len(zeros)))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._ones[indices] - indices << self._width | self._low(indices)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or `count` if there is none."""
        highs, lows = values >> self._width, values & (1 << self._width) - 1
        result, ends = (
            self._first_with_high.take(high, mode="clip") for high in (highs, highs + 1)
        )
        active = np.flatnonzero(result < ends)
        starts, ends, lows = result[active], ends[active], lows[active]
        while len(active):
            midpoints = (starts + ends) >> 1
            too_small = self._low(midpoints) < lows
            starts, ends = np.where(too_small, midpoints + 1, starts), np.where(
                too_small, ends, midpoints
            )
            result[active] = starts
            still_active = np.flatnonzero(starts < ends)
            active, starts, ends, lows = (
                array[still_active] for array in (active, starts, ends, lows)
            )
        return result

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )
