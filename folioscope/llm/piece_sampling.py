"""Sample distinct SentencePiece segmentations of each document for subword regularisation, and decode them.

Adding Gumbel noise to every segmentation's log probability and taking the top k yields k samples without replacement
(Kool et al., 2019). An A* search finds them without enumerating all segmentations. Each node represents a set of
segmentations and holds their maximum perturbed score, drawn from a Gumbel distribution located at the set's total log
probability and truncated at the parent's score (Maddison et al., 2014).

The job runs in a single pass without a shuffle. Each row's noise depends only on its id and the seed, so samples are
deterministic across task retries and repartitioning.
"""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.arrays import lengths_to_offsets
from folioscope.llm.documents import doc_id, encode_utf8
from folioscope.llm.piece_lattice import Lattice, PieceMatcher, PieceModel
from folioscope.llm.tasks import (
    Columns,
    flatten_list_column,
    build_list_column,
    map_partitions,
)

NUM_SAMPLES = 2
ALPHA = 0.5

_SEGMENTATIONS_SCHEMA = (
    "doc_id bigint, text_crc32 bigint, sample_no int, piece_ids array<int>, "
    "log_probability double, perturbed_score double, log_inclusion double"
)


def sample_segmentations(
    documents: DataFrame,
    model: PieceModel,
    num_samples: int = NUM_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `num_samples` distinct segmentations of each row's full text.

    Samples are numbered from 1 by descending `perturbed_score`. Each has `piece_ids`, `log_probability` (natural log,
    normalised over all segmentations) and `log_inclusion` (the log of its inclusion probability). Dividing probability
    by inclusion probability gives an unbiased importance weight. A smaller `alpha` flattens the distribution. Texts
    are not normalised, so decoding restores the original bytes, whose checksum is `text_crc32`.

    A text with fewer segmentations returns all of them, each with inclusion probability 1. A null or empty text has
    one empty segmentation. Rows with the same id, including null, use the same noise, so duplicate rows get identical
    samples. Empty input returns no rows.
    """
    if num_samples < 1:
        raise ValueError("at least one sample is needed")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matcher = PieceMatcher(model)
        for batch in batches:
            texts = [
                text and model.opening + text for text in batch["data"].to_pylist()
            ]
            samples = _sample_top_k(
                Lattice(matcher, texts, alpha),
                batch["key"].to_numpy().view(np.uint64),
                num_samples,
            )
            row_indices, sample_numbers, id_arrays, *scores = zip(*samples, strict=True)
            piece_ids = build_list_column(
                np.concatenate(id_arrays),
                lengths_to_offsets([len(ids) for ids in id_arrays]),
            )
            yield *batch.select(["doc_id", "text_crc32"]).take(
                list(row_indices)
            ).columns, sample_numbers, piece_ids, *scores

    row_seed = F.xxhash64(doc_id(), F.lit(seed)).alias("key")
    checksum = F.crc32(encode_utf8("text")).alias("text_crc32")
    return map_partitions(
        documents.select(
            doc_id(), row_seed, checksum, encode_utf8("text").alias("data")
        ),
        sample_partition,
        _SEGMENTATIONS_SCHEMA,
    )


def decode_pieces(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode piece id arrays to text, preserving nulls. Control pieces are skipped and invalid UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            model.decode(*flatten_list_column(id_lists)), pa.string(), mask=is_null
        )

    return decode(piece_ids)


def _sample_top_k(
    lattice: Lattice, seeds: np.ndarray, num_samples: int
) -> Iterator[tuple]:
    """Run a batch's searches in lockstep so that lattice traversal is vectorised across texts."""
    searches = [
        _TopKSearch(lattice, text_index, np.random.default_rng(seed))
        for text_index, seed in enumerate(seeds)
    ]
    draws = np.empty(lattice.offsets[-1], np.float32)
    for remaining_samples in range(num_samples, 0, -1):
        suffixes = lattice.descend(
            np.array([search.pop(draws) for search in searches]), draws
        )
        for text_index, search in enumerate(searches):
            search.expand(suffixes.of(text_index), remaining_samples)
    return (
        (text_index, *sample)
        for text_index, search in enumerate(searches)
        for sample in search.results()
    )


class _TopKSearch:
    """A* search for one text. Each node represents the paths that share a prefix and exclude certain next edges.

    A node's best path is distributed as an ordinary sample from that node and inherits its score. Each pop therefore
    leads directly to a leaf and produces one candidate node per branch point along the path.
    """

    def __init__(self, lattice: Lattice, text_index: int, rng: np.random.Generator):
        self._lattice = lattice
        self._noise = rng
        self._arrivals = count()
        self._start, self._end = lattice.offsets[text_index : text_index + 2]
        self._frontier = [
            (-rng.gumbel(), next(self._arrivals), np.zeros(0, np.int64), [])
        ]
        self._leaves, self._current = [], None

    def pop(self, draws: np.ndarray) -> int:
        """Pop the highest-scoring node, sample its next edge, and return the byte position to resume traversal from."""
        if not self._frontier:
            self._current = None
            return self._end
        neg_score, _, prefix, excluded_edges = heapq.heappop(self._frontier)
        log_probabilities = self._lattice.log_probabilities
        if excluded_edges:
            candidates = [
                edge
                for edge in self._lattice.siblings(excluded_edges[0])
                if edge not in excluded_edges
            ]
            next_edge = candidates.pop(
                np.argmax(
                    log_probabilities[candidates]
                    + self._noise.gumbel(size=len(candidates))
                )
            )
            remaining_log_mass = log_probabilities[prefix].sum() + np.logaddexp.reduce(
                log_probabilities[candidates]
            )
            self._push(
                remaining_log_mass + self._noise.gumbel(),
                -neg_score,
                prefix,
                [*excluded_edges, next_edge],
            )
            prefix = np.append(prefix, next_edge)
        self._current = -neg_score, prefix
        self._noise.random(dtype=np.float32, out=draws[self._start : self._end])
        return self._start + self._lattice.lengths[prefix].sum()

    def expand(self, suffix: np.ndarray, remaining_samples: int) -> None:
        """Record the completed path and push its top `remaining_samples` alternative branches onto the frontier."""
        if self._current is None:
            return
        score, prefix = self._current
        path = np.append(prefix, suffix)
        edge_log_probs = self._lattice.log_probabilities[suffix]
        cumulative_log_probs = np.cumsum(
            np.append(self._lattice.log_probabilities[prefix].sum(), edge_log_probs)
        )
        self._leaves.append((path, cumulative_log_probs[-1], score))
        branches = np.flatnonzero(edge_log_probs < 0)
        # The negative log of an exponential variate is a Gumbel variate.
        perturbed_scores = cumulative_log_probs[branches] + np.log(
            -np.expm1(edge_log_probs[branches])
            / self._noise.standard_exponential(len(branches))
        )
        for _ in range(min(remaining_samples, len(branches))):
            best = np.argmax(perturbed_scores)
            self._push(
                perturbed_scores[best],
                score,
                path[: len(prefix) + branches[best]],
                [suffix[branches[best]]],
            )
            perturbed_scores[best] = -np.inf

    def _push(
        self,
        score: float,
        upper_bound: float,
        prefix: np.ndarray,
        excluded_edges: list[int],
    ) -> None:
        if score > -np.inf:
            heapq.heappush(
                self._frontier,
                (
                    np.logaddexp(-upper_bound, -score),
                    next(self._arrivals),
                    prefix,
                    excluded_edges,
                ),
            )

    def results(self) -> Iterator[tuple]:
        """Yield the samples and their scores. The inclusion threshold is the highest unsampled perturbed score."""
        threshold = -self._frontier[0][0] if self._frontier else -np.inf
        for sample_no, (path, log_probability, score) in enumerate(self._leaves, 1):
            margin = min(log_probability - threshold, 30)
            log_inclusion = (
                margin if margin < -30 else np.log(-np.expm1(-np.exp(margin)))
            )
            yield sample_no, self._lattice.pieces[
                path
            ], log_probability, score, log_inclusion
