"""A single shard of an n-gram trie, using the layout of Pibiri and Venturini (2017).

Each level stores its nodes in sorted order. Word ids form one Elias-Fano sequence, made monotone by offsetting each
sibling group by the last value before it; child pointers form another. Each node has a one-byte discounted
probability and a one-byte backoff weight, applied to the next lower order when the node is used as a context.

N-grams are the columns of a matrix of word ids. A shard holds a contiguous range of them, so only the nodes on its
first and last paths can span other shards. The statistics of these border nodes are aggregated across all shards.
"""

import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from folioscope.llm import elias_fano
from folioscope.llm.arrays import (
    changes,
    argsort_columns,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    segment_sums,
)
from folioscope.llm.elias_fano import EliasFano

# Marks both the start and the end of a text, and pads n-grams that extend past the end.
BOUNDARY_TOKEN = 0

# Separate discounts apply to n-grams with counts of 1, 2, and 3 or more.
DISCOUNT_CLASSES = 3

# Maps byte codes to probabilities. Resolution is finest near 1, and the last code represents 0.
_LOG10_RANGE = 14
PROBABILITY_CODEBOOK = np.append(10 ** (-_LOG10_RANGE * np.linspace(0, 1, 255) ** 2), 0)

# Small enough for the arrays used in a traversal to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 60_000

Path = tuple[int, ...]


class TrieLevel(NamedTuple):
    """The nodes at one depth. `statistics` has a row of n-gram counts, then a row of child counts per discount class."""

    words: np.ndarray
    pointers: np.ndarray
    statistics: np.ndarray
    borders: dict[Path, int]

    def inner_counts(self) -> np.ndarray:
        """Return the n-gram counts with border nodes set to 0."""
        counts = self.statistics[0].copy()
        counts[list(self.borders.values())] = 0
        return counts


def extract_ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-grams beginning at each text's start token and at each word. Row 1 holds the target tokens."""
    ngrams = [np.insert(tokens, lengths_to_offsets(lengths)[:-1], BOUNDARY_TOKEN)]
    ngrams.append(np.roll(ngrams[0], -1))
    while len(ngrams) < order:
        ngrams.append(
            np.where(
                ngrams[-1] == BOUNDARY_TOKEN,
                BOUNDARY_TOKEN,
                np.roll(ngrams[0], -len(ngrams)),
            )
        )
    return np.stack(ngrams)


def sort_distinct(
    ngrams: np.ndarray, splitters: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort and deduplicate n-grams, starting a new partition at each splitter.

    Returns the partitions and the index of each input n-gram among the distinct n-grams.
    """
    sort_indices = argsort_columns(ngrams)
    sorted_ngrams = ngrams.take(sort_indices, axis=1)
    is_run_start = np.logical_or.reduce([changes(row) for row in sorted_ngrams])
    inverse_indices = np.empty_like(sort_indices)
    inverse_indices[sort_indices] = np.cumsum(is_run_start) - 1
    distinct_ngrams = sorted_ngrams.compress(is_run_start, axis=1)
    split_indices = (
        []
        if splitters is None
        else np.searchsorted(_to_sort_keys(distinct_ngrams), _to_sort_keys(splitters))
    )
    return np.split(distinct_ngrams, split_indices, axis=1), inverse_indices


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode n-grams as order-preserving byte strings."""
    return ngrams.T.astype(">i8", order="C").view(f"S{8 * len(ngrams)}").ravel()


def build_trie_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[TrieLevel]:
    """Build a trie from sorted, distinct n-grams. Parents' child counts do not yet include border nodes."""
    is_run_start, is_valid = np.zeros(len(counts), bool), np.ones(len(counts), bool)
    nodes_by_depth = []
    for depth, words in enumerate(ngrams):
        is_run_start |= changes(words)
        offsets = run_offsets(is_run_start)
        is_valid_run = is_valid[offsets[:-1]]
        starts, border_nodes = offsets[:-1][is_valid_run], {
            0: 0,
            -1: int(is_valid_run.sum()) - 1,
        }
        borders = {
            tuple(ngrams[: depth + 1, ngram_idx].tolist()): node
            for ngram_idx, node in border_nodes.items()
            if is_valid[ngram_idx]
        }
        nodes_by_depth.append(
            (
                starts,
                words[starts],
                segment_sums(counts, offsets)[is_valid_run],
                borders,
            )
        )
        if depth:
            is_valid &= words != BOUNDARY_TOKEN
    levels, child_starts, child_classes = (
        [],
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
    )
    for starts, words, totals, borders in reversed(nodes_by_depth):
        pointers = np.searchsorted(child_starts, np.append(starts, len(counts)))
        child_counts = [
            segment_sums(child_classes == class_idx + 1, pointers)
            for class_idx in range(DISCOUNT_CLASSES)
        ]
        levels.insert(
            0, TrieLevel(words, pointers, np.stack([totals, *child_counts]), borders)
        )
        child_starts, child_classes = starts, np.minimum(
            levels[0].inner_counts(), DISCOUNT_CLASSES
        )
    return levels


def write_shard(
    folder: str,
    shard_id: int,
    levels: list[TrieLevel],
    border_stats: Mapping[Path, np.ndarray],
    discounts: np.ndarray,
) -> int:
    """Smooth, encode and write a shard, and return its size in bytes. The write is idempotent across task retries."""
    for level in levels:
        for path, node in level.borders.items():
            level.statistics[:, node] = border_stats[path]
    arrays = _encode_levels(levels, discounts)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays
        }
    )
    file_system, path = _resolve_shard_path(folder, shard_id)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, path)
    return batch.nbytes


def _encode_levels(
    levels: list[TrieLevel], discounts: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    yield "words0", elias_fano.encode(levels[0].words)
    for depth, (contexts, level, discount) in enumerate(
        zip(levels[:-1], levels[1:], discounts, strict=True), 1
    ):
        parents = offsets_to_parent_indices(contexts.pointers)
        has_children = np.diff(contexts.pointers) > 0
        last_words = np.append(0, level.words)[contexts.pointers[1:]] * has_children
        counts = level.statistics[0]
        totals = contexts.statistics[0]
        discounted = (
            counts - discount[np.minimum(counts, DISCOUNT_CLASSES) - 1]
        ) / totals[parents]
        yield f"pointers{depth}", elias_fano.encode(contexts.pointers)
        yield f"words{depth}", elias_fano.encode(
            level.words + lengths_to_offsets(last_words)[parents]
        )
        yield f"weights{depth}", quantise(
            np.where(has_children, discount @ contexts.statistics[1:] / totals, 1)
        )
        yield f"probabilities{depth}", quantise(discounted)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(
        254 * np.sqrt(np.clip(-np.log10(probabilities) / _LOG10_RANGE, 0, 1))
    ).astype(np.uint8)


def _resolve_shard_path(folder: str, shard_id: int) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(f"{folder}/shard-{shard_id:06}.arrow", safe=":/@")
    )


class Shard:
    """Reader for a stored shard. Memory-maps locally mounted files and reads remote files into memory."""

    def __init__(self, folder: str, shard_id: int):
        file_system, path = _resolve_shard_path(folder, shard_id)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        self._parts = {
            name: EliasFano(array) if array.dtype == np.uint64 else array
            for name, array in arrays.items()
        }

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the context's backoff weight code and the probability code for each prefix of two or more words."""
        sort_indices = argsort_columns(ngrams[:2])
        batches = np.array_split(
            ngrams.take(sort_indices, axis=1),
            len(sort_indices) // _LOOKUP_BATCH_SIZE + 1,
            axis=1,
        )
        codes = np.empty((2 * len(ngrams) - 2, len(sort_indices)), np.uint8)
        codes[:, sort_indices] = np.hstack([self._walk(batch) for batch in batches])
        return codes

    def _walk(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Traverse the trie, sharing lookups between adjacent n-grams with the same prefix. Node -1 means not found."""
        codes = []
        is_run_start = np.zeros(ngrams.shape[1], bool)
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for depth, words in enumerate(ngrams):
            is_run_start |= changes(words)
            offsets = run_offsets(is_run_start)
            level = self._parts[f"words{depth}"]
            active_runs = np.flatnonzero(nodes[offsets[:-1]] >= 0)
            parents = nodes[offsets[active_runs]]
            children = np.full(len(offsets) - 1, -1)
            pointers = (
                self._parts[f"pointers{depth}"] if depth else np.array([0, level.count])
            )
            matched_indices, matched_nodes = _find_child_nodes(
                level,
                pointers[parents],
                pointers[parents + 1],
                words[offsets[active_runs]],
            )
            children[active_runs[matched_indices]] = matched_nodes
            contexts = nodes
            nodes = np.repeat(children, np.diff(offsets))
            if depth:
                codes.append(_lookup_codes(self._parts[f"weights{depth}"], contexts, 0))
                codes.append(
                    _lookup_codes(
                        self._parts[f"probabilities{depth}"],
                        nodes,
                        len(PROBABILITY_CODEBOOK) - 1,
                    )
                )
        return codes


def _lookup_codes(
    stored_codes: np.ndarray, nodes: np.ndarray, default: int
) -> np.ndarray:
    codes = np.full(len(nodes), default, np.uint8)
    codes[nodes >= 0] = stored_codes[nodes[nodes >= 0]]
    return codes


def _find_child_nodes(
    level: EliasFano, starts: np.ndarray, ends: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each word in its sibling range by successor search. Return the matched words' indices and their nodes."""
    nonempty_indices = np.flatnonzero(starts < ends)
    starts = starts[nonempty_indices]
    ends = ends[nonempty_indices]
    targets = words[nonempty_indices] + np.where(
        starts > 0, level[np.maximum(starts - 1, 0)], 0
    )
    nodes = np.clip(level.successor(targets), starts, ends - 1)
    found = level[nodes] == targets
    return nonempty_indices[found], nodes[found]
