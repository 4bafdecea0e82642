"""Per-task nearest-neighbour scan using adaptive dimension sampling (ADSampling; Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions of a difference vector account for about ``d / D`` of
its squared norm. Dimensions are therefore read in blocks. After each block, a hypothesis test prunes candidates whose
estimated distance exceeds the query's k-th best distance by a factor of ``1 + epsilon / sqrt(d)``.
The probability of pruning a true neighbour decays like ``exp(-epsilon ** 2)``.
"""

from dataclasses import dataclass

import numpy as np

from tipscope.llm.ragged import run_starts

# Allows for float32 rounding error in the blocks, so candidates tied with the k-th best are never pruned.
_TOLERANCE = 1e-5
_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Vectors:
    """Vector ``ids``, original values (``exact``) and column ``blocks`` of the normalized, rotated values."""

    ids: np.ndarray
    exact: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def rotate(
        cls, ids: np.ndarray, exact: np.ndarray, rotation: np.ndarray, block_width: int
    ) -> "Vectors":
        """Normalize and rotate the rows of ``exact``, then split them into column blocks for scanning."""
        rotated = (l2_normalize(exact) @ rotation).astype(np.float32)
        starts = range(0, rotated.shape[1], block_width)
        return cls(
            ids,
            exact,
            [
                np.ascontiguousarray(rotated[:, start : start + block_width])
                for start in starts
            ],
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(
            self.ids[rows], self.exact[rows], [block[rows] for block in self.blocks]
        )


class TopKNeighbours:
    """Running top ``k`` candidates for each vector in ``queries``."""

    def __init__(self, queries: Vectors, k: int, epsilon: float):
        self._queries = queries
        self._k = k
        self._epsilon = epsilon
        self._scores = np.full((len(queries.ids), k), -np.inf)
        self._ids = np.zeros(self._scores.shape, np.int64)

    def scan(self, active_query_idx: np.ndarray, candidates: Vectors) -> int:
        """Scan ``candidates`` for the queries at ``active_query_idx`` and return the number of fully scored pairs."""
        batch_size = max(
            _VALUES_PER_BATCH
            // (max(len(active_query_idx), 1) * candidates.exact.shape[1]),
            1,
        )
        num_scored = 0
        for start in range(0, len(candidates.ids), batch_size):
            batch = candidates[start : start + batch_size]
            query_idx, candidate_idx = self._survivors(active_query_idx, batch)
            self._merge(
                query_idx,
                batch.ids[candidate_idx],
                rowwise_cosine_similarity(
                    self._queries.exact[query_idx], batch.exact[candidate_idx]
                ),
            )
            num_scored += len(query_idx)
        return num_scored

    def results(self) -> list[np.ndarray]:
        """Return parallel arrays of query ids, candidate ids and scores."""
        query_idx, rank = np.nonzero(np.isfinite(self._scores))
        return [
            self._queries.ids[query_idx],
            self._ids[query_idx, rank],
            self._scores[query_idx, rank],
        ]

    def _survivors(
        self, active_query_idx: np.ndarray, batch: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        row_idx, candidate_idx = np.nonzero(
            self._queries.ids[active_query_idx, None] != batch.ids
        )
        query_idx = active_query_idx[row_idx]
        # The squared distance between two unit vectors is 2 - 2 * cosine similarity.
        sq_radius = np.maximum(2 - 2 * self._scores[:, -1], 0) + _TOLERANCE
        partial_sq_dist = np.zeros(len(query_idx), np.float32)
        dims_read = 0
        total_dims = batch.exact.shape[1]
        for query_block, candidate_block in zip(self._queries.blocks, batch.blocks):
            diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
                candidate_idx, axis=0
            )
            partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
            dims_read += candidate_block.shape[1]
            threshold_ratio = min(
                dims_read / total_dims * (1 + self._epsilon / dims_read**0.5) ** 2, 1
            )
            unpruned = np.flatnonzero(
                partial_sq_dist <= (threshold_ratio * sq_radius)[query_idx]
            )
            query_idx = query_idx[unpruned]
            candidate_idx = candidate_idx[unpruned]
            partial_sq_dist = partial_sq_dist[unpruned]
        return query_idx, candidate_idx

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(affected_queries, self._k)])
        ids = np.concatenate([ids, self._ids[affected_queries].ravel()])
        scores = np.concatenate([scores, self._scores[affected_queries].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[run_starts(query_idx[order])[:, None] + np.arange(self._k)]
        self._ids[affected_queries], self._scores[affected_queries] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity per row. Unlike matmul, this scores equal vectors identically at any position."""
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
