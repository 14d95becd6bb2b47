"""NumPy helpers for the work inside tasks: hashing, packing, and lists of lists kept as flat arrays."""

from collections.abc import Iterator

import numpy as np
import xxhash
import zstandard

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, with the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view that holds, for each position of a byte array, the eight bytes that start there as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a byte array that ends in eight spare bytes."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    )
    unfinished = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_SPAN_BYTES, 8):
        left = lengths[unfinished] - done
        chunk = chunks[starts[unfinished] + done] & _BYTE_MASKS[np.minimum(left, 8)]
        hashes[unfinished] = mix64(hashes[unfinished] ^ chunk)
        unfinished = unfinished[left > 8]
    for span in unfinished:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive lists starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item of consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive lists, 0 for an empty one."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[filled], dtype=sums.dtype
    )
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Marks the first item of every run of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def run_offsets(first: np.ndarray) -> np.ndarray:
    """The offsets of the runs whose first items are marked."""
    return np.append(np.flatnonzero(first), len(first))


def argsort_columns(matrix: np.ndarray) -> np.ndarray:
    """The lexicographic order of the columns of a matrix of non-negative integers.

    NumPy sorts values several times faster than it sorts indexes. So this is a radix sort whose digits are as wide as
    the room that an index leaves in a 64-bit value.
    """
    indexes = np.arange(matrix.shape[1], dtype=np.uint64)
    index_bits = len(indexes).bit_length()
    order = np.arange(len(indexes))
    rows = matrix[::-1].astype(np.uint64)
    *lowest_bits, total_bits = lengths_to_offsets(
        [int(row.max(initial=0)).bit_length() for row in rows]
    ).tolist()
    for done in range(0, total_bits, 64 - index_bits):
        parts = zip(rows, lowest_bits, strict=True)
        digits = sum(
            row << lowest - done if lowest >= done else row >> done - lowest
            for row, lowest in parts
        )
        order = order[
            np.sort(digits[order] << index_bits | indexes).view(np.int64)
            & (1 << index_bits) - 1
        ]
    return order


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each non-negative label in ascending order, with the ascending positions that hold it."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(changes(labels[order]))
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield int(labels[order[start]]), order[start:end]


def compress_arrays(*rows: np.ndarray) -> bytes:
    """Compress equally long arrays of non-negative integers. Each byte place of each is entropy-coded by itself."""
    width = max(int(row.max(initial=1)).bit_length() + 7 for row in rows) // 8
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(rows) * len(rows[0]) * width
    )
    parts = [bytes([len(rows), width])]
    for row in rows:
        for plane in row.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]:
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """The packed arrays as the rows of a matrix."""
    count, width = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        count, width, -1
    )
    values = np.zeros((count, planes.shape[2], 8), np.uint8)
    for place in range(width):
        values[:, :, place] = planes[:, place]
    return values.view("<i8")[:, :, 0]


class HashIndex:
    """Looks up many 64-bit hashes among a few. A table of their leading bits turns most strangers away at once."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._shift = 64 - min(len(hashes).bit_length() + 6, 26)
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these hashes are known, and their places among the known ones."""
        likely = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        places = np.minimum(
            np.searchsorted(self._sorted, hashes[likely]), len(self._sorted) - 1
        )
        known = self._sorted[places] == hashes[likely]
        return likely[known], self._order[places[known]]
