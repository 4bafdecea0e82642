"""Word segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

import base64
import itertools
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from tipscope.llm.words import utf8_bytes

# Finite stand-in for log(0), so subtracting it from itself does not produce NaN.
_LOG_ZERO = np.float32(-1e30)


class Vocabulary:
    """A trie of byte-string pieces. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self.piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in nodes], np.int32
        )
        self._links = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a local ``tiktoken`` file, with a Base64-encoded piece and its rank on each line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0 (the root) if there is no such child."""
        bitmap, rank_offsets = self._bitmap
        block = nodes * 4 + (next_bytes >> 6)
        shift = (63 - (next_bytes & 63)).astype(np.uint64)
        # Nodes are numbered in link order, so a node's id is the number of set bits up to and including its link.
        bits_up_to_link = bitmap[block] << shift
        return (rank_offsets[block] + np.bitwise_count(bits_up_to_link)) * (
            bits_up_to_link.view(np.int64) < 0
        )

    @cached_property
    def _bitmap(self) -> tuple[np.ndarray, np.ndarray]:
        bitmap = np.zeros(4 * len(self.piece_at), np.uint64)
        np.bitwise_or.at(
            bitmap,
            self._links >> 6,
            np.uint64(1) << (self._links & 63).astype(np.uint64),
        )
        popcounts = np.bitwise_count(bitmap).astype(np.int64)
        return bitmap, popcounts.cumsum() - popcounts


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        # Sort longest first, so the words that reach a given position form a prefix, as do their nodes.
        self._order = np.argsort(-lengths, kind="stable")
        starts = offsets[self._order]
        lengths = lengths[self._order]
        node_counts = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        node_offsets = node_counts.cumsum() - node_counts
        self._nodes = node_counts.sum()
        self._ends = node_offsets[lengths] + np.arange(len(lengths))

        self._edges = []
        for position in range(len(node_counts) - 1):
            word_ids = np.arange(node_counts[position + 1])
            states = np.zeros_like(word_ids)
            for end in itertools.takewhile(
                lambda _: word_ids.size, range(position + 1, len(node_counts))
            ):
                num_in_bounds = np.searchsorted(word_ids, node_counts[end])
                states = vocabulary.children(
                    states[:num_in_bounds],
                    data[starts[word_ids[:num_in_bounds]] + end - 1],
                )
                active = np.flatnonzero(states)
                word_ids, states = word_ids[active], states[active]
                piece_ids = vocabulary.piece_at[states]
                matches = np.flatnonzero(piece_ids >= 0)
                if matches.size:
                    self._edges.append(
                        (
                            node_offsets[position],
                            node_offsets[end],
                            word_ids[matches],
                            piece_ids[matches],
                        )
                    )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalized over segmentations, for each column of ``log_probabilities``."""
        return self._forward(log_probabilities)[self._ends][self._order.argsort()]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the expected piece counts and the total log likelihood, with words weighted by ``weights``."""
        forward = self._forward(log_probabilities)
        log_likelihoods = forward[self._ends]
        weights = weights[self._order]
        backward = np.full_like(forward, _LOG_ZERO)
        backward[self._ends] = 0
        counts = np.zeros(len(log_probabilities))
        for source, target, word_ids, piece_ids in reversed(self._edges):
            outgoing = backward[target + word_ids] + log_probabilities[piece_ids]
            backward[source + word_ids] = _logaddexp(
                backward[source + word_ids], outgoing
            )
            np.add.at(
                counts,
                piece_ids,
                weights[word_ids]
                * np.exp(
                    forward[source + word_ids] + outgoing - log_likelihoods[word_ids]
                ),
            )
        return counts, float(weights @ log_likelihoods)

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full((self._nodes, *log_probabilities.shape[1:]), _LOG_ZERO)
        forward[: len(self._order)] = 0
        for source, target, word_ids, piece_ids in self._edges:
            incoming = forward[source:].take(word_ids, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            forward[target:][word_ids] = _logaddexp(
                forward[target:].take(word_ids, axis=0), incoming
            )
        return forward


def _logaddexp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``numpy.logaddexp`` using vectorized operations."""
    return np.maximum(left, right) + np.log(1 + np.exp(-np.abs(left - right)))
