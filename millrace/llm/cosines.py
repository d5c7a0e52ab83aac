"""Exact nearest-neighbour search by cosine similarity within a block of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of similarity scores per matrix multiplication; bounds task memory.
TILE_CELLS = 1 << 20
# Floating-point rounding in matrix products varies between blocks, but stays well within this tolerance.
ROUNDING_TOLERANCE = 1e-12


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero, equal-length vectors to a float64 matrix, scaled by powers of two so squares can't overflow."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class CandidateBlock:
    """A searchable block of candidate vectors, built from ``id`` and ``vector`` columns."""

    def __init__(self, candidates: pa.Table | pa.RecordBatch):
        candidates = candidates.sort_by("id")
        self._ids = candidates["id"].to_numpy()
        self._vectors = to_scaled_matrix(candidates["vector"])
        self._units = l2_normalize(self._vectors)

    def nearest(
        self, queries: pa.Table | pa.RecordBatch, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of (``query``, ``id``, ``score``) containing at least each query's ``k`` nearest neighbours.

        Ties are broken by smallest id. A pair's score is identical regardless of which block computes it.
        """
        query_ids = queries["id"].to_numpy()
        query_vectors = to_scaled_matrix(queries["vector"])
        effective_k = min(k, len(self._ids))
        batch_size = max(1, TILE_CELLS // len(self._ids))
        for offset in range(0, len(query_vectors), batch_size):
            approx_scores = (
                l2_normalize(query_vectors[offset : offset + batch_size])
                @ self._units.T
            )
            cutoffs = np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            query_idx, row_idx = np.nonzero(
                approx_scores >= cutoffs[:, None] - ROUNDING_TOLERANCE
            )
            # Ties at the cutoff are unbounded. Candidates are sorted by id, so keeping the first few is enough.
            position = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            keep = (position < 2 * k) | (
                approx_scores[query_idx, row_idx]
                > cutoffs[query_idx] + ROUNDING_TOLERANCE
            )
            query_idx = query_idx[keep] + offset
            row_idx = row_idx[keep]
            left = query_vectors[query_idx]
            right = self._vectors[row_idx]
            scores = (left * right).sum(axis=1) / np.sqrt(
                (left * left).sum(axis=1) * (right * right).sum(axis=1)
            )
            yield pa.record_batch(
                {
                    "query": query_ids[query_idx],
                    "id": self._ids[row_idx],
                    "score": scores,
                }
            )
