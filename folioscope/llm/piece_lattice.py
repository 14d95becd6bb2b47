"""Build the lattice of all SentencePiece segmentations for a batch of texts.

A piece cannot span a byte pair that never occurs in the vocabulary, so each text splits into independent segments,
roughly one per word. Each distinct segment's lattice is built once per batch, and traversal is vectorised across
all segments.
"""

import os
from typing import NamedTuple

import numpy as np
import sentencepiece

from folioscope.llm.arrays import (
    changes,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from folioscope.llm.words import Words

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_SYMBOL = "▁"
_NO_NODE, _ROOT = 0, 1


class PieceModel(NamedTuple):
    """Array-backed vocabulary: piece bytes and log probabilities indexed by id, plus a byte-level trie."""

    spellings: np.ndarray
    offsets: np.ndarray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    opening: bytes
    trie_edges: np.ndarray
    trie_pieces: np.ndarray

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of piece ids, delimited by `offsets`, into text."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.log_probabilities):
            raise ValueError("a piece id is null or not in the vocabulary")
        lengths = np.diff(self.offsets)[ids]
        data = self.spellings[concat_ranges(self.offsets[ids], lengths)].tobytes()
        ends = lengths_to_offsets(lengths)[offsets].tolist()
        texts = (
            data[start:end].removeprefix(self.opening)
            for start, end in zip(ends[:-1], ends[1:], strict=True)
        )
        return [text.decode(errors="replace") for text in texts]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model with byte fallback. Defaults to `DEFAULT_MODEL_FILE` in $TOKENIZER_DIR.

    Unigram models store log probabilities. BPE models only store ranks, which are converted using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(processor.vocab_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    piece_bytes = [b""] * len(ids)
    edges = {}
    node_to_piece = {}
    for piece_id in ids:
        if not any(
            check(piece_id)
            for check in (
                processor.is_byte,
                processor.is_control,
                processor.is_unknown,
                processor.is_unused,
            )
        ):
            piece_bytes[piece_id], node = (
                processor.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " ").encode(),
                _ROOT,
            )
            for byte in piece_bytes[piece_id]:
                node = edges.setdefault(node << 8 | byte, _ROOT + 1 + len(edges))
            node_to_piece[node] = piece_id
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        ranks = np.full(len(ids), len(ids))
        ranks[list(node_to_piece.values())] = np.arange(1, len(node_to_piece) + 1)
        scores = -np.log(ranks * (1 / ranks).sum())
    return PieceModel(
        np.frombuffer(b"".join(piece_bytes), np.uint8),
        lengths_to_offsets([len(piece) for piece in piece_bytes]),
        scores,
        np.array(byte_ids),
        b" " if processor.normalize("a").startswith(_SPACE_SYMBOL) else b"",
        np.array(list(edges)),
        np.array(
            [node_to_piece.get(node, -1) for node in range(_ROOT + 1 + len(edges))],
            np.int32,
        ),
    )


class PieceMatcher:
    """Trie lookup tables for matching a model's pieces, built once per task."""

    def __init__(self, model: PieceModel):
        self.model = model
        num_nodes = len(model.trie_pieces)
        self._children = np.zeros(num_nodes << 8, np.min_scalar_type(num_nodes))
        self._children[model.trie_edges] = np.arange(_ROOT + 1, num_nodes)
        non_root_edges = model.trie_edges[model.trie_edges >> 8 != _ROOT]
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            (model.trie_edges[(non_root_edges >> 8) - _ROOT - 1] & 255) << 8
            | non_root_edges & 255
        ] = True

    def match(
        self, data: np.ndarray, remaining: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return (length, starts, ids) of matching pieces, longest first. Unmatched positions use byte fallback."""
        matches, unmatched = [], np.ones(len(data), bool)
        starts = np.arange(len(data))
        nodes = np.full(len(data), _ROOT)
        while len(starts):
            nodes = self._children[nodes << 8 | data[starts + len(matches)]].astype(
                np.int64
            )
            piece_ids = self.model.trie_pieces[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.insert(0, (len(matches) + 1, starts[matched], piece_ids[matched]))
            unmatched[matches[0][1]] = False
            active = np.flatnonzero(
                (nodes != _NO_NODE) & (remaining[starts] > len(matches))
            )
            starts, nodes = starts[active], nodes[active]
        return [
            *matches,
            (1, np.flatnonzero(unmatched), self.model.byte_ids[data[unmatched]]),
        ]


class Lattice:
    """Segmentation lattice whose states are byte positions in distinct segments.

    Each edge stores a piece and its transition probability. A segmentation's probability is proportional to the
    product of its piece probabilities raised to `alpha`. Edge weights incorporate the backward scores (the total
    weight of all paths from a state to the end), which give the search an exact heuristic.
    """

    def __init__(self, matcher: PieceMatcher, texts: list[bytes], alpha: float):
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
        is_boundary = np.append(
            True, ~matcher.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )
        is_boundary[self.offsets] = True
        boundaries = run_offsets(is_boundary[: self.offsets[-1]])
        self._segments = boundaries[:-1]
        lengths = np.diff(boundaries)
        unique_hashes, inverse = np.unique(
            hash_spans(data, self._segments, lengths), return_inverse=True
        )
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        lengths = lengths[unique_indices]
        self._first_letters = lengths_to_offsets(lengths)[inverse]
        segment_bytes = data[concat_ranges(self._segments[unique_indices], lengths)]
        remaining = -concat_ranges(-lengths, lengths)
        layer_offsets = self._lay_out(
            matcher.match(segment_bytes, remaining), remaining
        )
        self._weigh(
            (alpha * matcher.model.log_probabilities)[self.pieces], layer_offsets
        )

    def _lay_out(
        self, matches: list[tuple[int, np.ndarray, np.ndarray]], remaining: np.ndarray
    ) -> np.ndarray:
        """Build the edge arrays with states layered by distance to the segment end, and return the layer offsets."""
        order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        self._end, self._states = len(order), np.empty(len(order) + 1, np.int32)
        self._states[order] = np.arange(len(order))
        out_degrees = np.zeros(len(order), np.int16)
        for _, starts, _ in matches:
            out_degrees[starts] += 1
        self._first_edges = lengths_to_offsets(out_degrees[order])
        self.pieces, self.lengths, self._targets = (
            np.empty(self._first_edges[-1], np.int32) for _ in range(3)
        )
        write_offsets = self._first_edges[self._states[:-1]]
        for length, starts, piece_ids in matches:
            edges = write_offsets[starts]
            write_offsets[starts] = edges + 1
            self.pieces[edges], self.lengths[edges] = piece_ids, length
            self._targets[edges] = np.where(
                remaining[starts] > length, self._states[starts + length], self._end
            )
        return run_offsets(changes(remaining[order]))

    def _weigh(self, weights: np.ndarray, layer_offsets: np.ndarray) -> None:
        backward_scores = np.zeros(self._end + 1)
        for start, end in zip(layer_offsets[:-1], layer_offsets[1:], strict=True):
            edges = slice(self._first_edges[start], self._first_edges[end])
            weights[edges] += backward_scores[self._targets[edges]]
            backward_scores[start:end] = np.logaddexp.reduceat(
                weights[edges], self._first_edges[start:end] - edges.start
            )
        weights -= np.repeat(backward_scores[:-1], np.diff(self._first_edges))
        self.log_probabilities, self._shares = weights, np.exp(
            weights, dtype=np.float32
        )
        self._shares[self._first_edges[1:] - 1] = np.inf

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source state as `edge`, including itself."""
        state = np.searchsorted(self._first_edges, edge, "right") - 1
        return range(self._first_edges[state], self._first_edges[state + 1])

    def descend(self, starts: np.ndarray, draws: np.ndarray) -> Words:
        """Sample a path from each text's byte position in `starts` to its end, and return the edges.

        `draws` holds one uniform random value per byte.
        """
        active_starts = starts[starts < self.offsets[1:]]
        start_segments = np.searchsorted(self._segments, active_starts, "right") - 1
        end_segments = np.searchsorted(
            self._segments, self.offsets[1:][starts < self.offsets[1:]]
        )
        later_segments = concat_ranges(
            start_segments + 1, end_segments - start_segments - 1
        )
        positions = np.append(active_starts, self._segments[later_segments])
        byte_indices = np.append(
            self._first_letters[start_segments]
            + active_starts
            - self._segments[start_segments],
            self._first_letters[later_segments],
        )
        states = self._states[byte_indices]
        sampled_edges = np.full(len(draws), -1, np.int32)
        while len(positions):
            edges = self._first_edges[states]
            pending = np.arange(len(edges))
            residuals = draws[positions] - self._shares[edges]
            while len(to_advance := np.flatnonzero(residuals >= 0)):
                pending = pending[to_advance]
                edges[pending] += 1
                residuals = residuals[to_advance] - self._shares[edges[pending]]
            sampled_edges[positions], states = edges, self._targets[edges]
            active = np.flatnonzero(states != self._end)
            positions = positions[active] + self.lengths[edges[active]]
            states = states[active]
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        return Words(
            sampled_edges[piece_starts].astype(np.int64),
            np.searchsorted(piece_starts, self.offsets),
        )
