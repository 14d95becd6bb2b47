"""Tokenise a batch of texts into a flat array of 64-bit word hashes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from folioscope.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


class Words(NamedTuple):
    """Word or n-gram hashes for a batch of texts. Text `i` maps to `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each n-gram of `width` words that does not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts() - width + 1, 0)
        )

    def windows(self, width: int) -> "Words":
        """Hash every n-gram of `width` words within each text."""
        hashes = window_hashes(self.hashes, width)[self.window_starts(width)]
        return Words(
            hashes, lengths_to_offsets(np.maximum(self.counts() - width + 1, 0))
        )


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of concatenated texts."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def words(self, prefix_bytes: int | None = None) -> Words:
        """Hash each word, truncated to `prefix_bytes` if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return Words(hash_spans(self.data, self.starts, lengths), self.offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + num_windows]
    return mix64(combined)


def concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a space after each, returning the byte array and the text offsets."""
    data = np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8)
    return data, lengths_to_offsets([len(text) + 1 for text in texts])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


def split_on_space(texts: Sequence[bytes]) -> WordSpans:
    """Split texts on whitespace, keeping punctuation attached to words."""
    data, offsets = concat_texts(texts)
    return _spans_from_mask(data, offsets, ~is_space(data), np.zeros(0, np.int64))


def split_on_punctuation(texts: Sequence[bytes]) -> WordSpans:
    """Split texts into lowercase alphanumeric tokens in any script. Each ideograph or kana is a separate token."""
    data, offsets = concat_texts(
        [text.decode(errors="replace").lower().encode() for text in texts]
    )
    word_mask = (
        (data >= 0x80)
        | (data >= ord("a")) & (data <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
    )
    lead_positions = np.flatnonzero(data >= 0xC2)
    first = data[lead_positions]
    second = data[lead_positions + 1]
    # Match the UTF-8 encodings of symbols and punctuation: U+0080 to U+00BF, U+2000 to U+303F and U+FF00 to U+FF3F.
    is_two_byte_symbol = first == 0xC2
    is_three_byte_symbol = (
        (first == 0xE2)
        | (first == 0xE3) & (second == 0x80)
        | (first == 0xEF) & (second == 0xBC)
    )
    word_mask[lead_positions[is_two_byte_symbol, None] + np.arange(2)] = False
    word_mask[lead_positions[is_three_byte_symbol, None] + np.arange(3)] = False
    ideograph_starts = lead_positions[(first >= 0xE3) & (first <= 0xE9)]
    return _spans_from_mask(
        data,
        offsets,
        word_mask,
        np.concatenate([ideograph_starts, ideograph_starts + 3]),
    )


def _spans_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray, breaks: np.ndarray
) -> WordSpans:
    """Return the contiguous byte spans marked in `word_mask`, also splitting before each position in `breaks`."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[breaks] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))
