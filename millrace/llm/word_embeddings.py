"""Hashed word embeddings: a fixed-size table indexed by hashes of words and their prefixes.

A word's vector is the sum of its feature rows, so an unseen inflection still gets the vector of its stem.
Each row stores the full hash of the feature it was trained for. Any other feature that maps to that row
gets a zero vector, so hash collisions cannot make any of billions of rare words look toxic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import distinct_per_row, mix64
from millrace.llm.words import PREFIX_MASKS, NON_ALPHANUMERIC_BYTES, Words

PREFIX_BYTES = np.arange(4, 9)
# A feature gets a row if its document frequency or the z-score of its association with class 1 reaches these values.
COMMON_SHARE = 0.05
SIGNIFICANCE_THRESHOLD = 4.0


@dataclass(frozen=True)
class Featured:
    """Featurized texts: a ragged array of word ids, plus each distinct word's feature hashes (0 means no feature)."""

    words: np.ndarray
    bounds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Featured":
        words = Words.split(pc.utf8_lower(texts), NON_ALPHANUMERIC_BYTES)
        word_ids, hashes = pd.factorize(words.hashes())
        word_positions = np.empty(len(hashes), np.intp)
        word_positions[word_ids] = np.arange(len(word_ids))
        lengths = words.lengths[word_positions]
        prefix_hashes = mix64(
            words.load(words.starts[word_positions], lengths)[:, None]
            & PREFIX_MASKS[PREFIX_BYTES]
        )
        features = np.column_stack(
            [hashes, prefix_hashes * (lengths[:, None] >= PREFIX_BYTES)]
        )
        return cls(word_ids.astype(np.int32), words.bounds, features)


@dataclass(frozen=True)
class Embeddings:
    """Embedding table. ``owners`` holds each row's feature hash; ``vectors`` has an extra last row that stays zero."""

    owners: np.ndarray
    vectors: np.ndarray

    @classmethod
    def initial(
        cls,
        chunks: Sequence[Featured],
        labels: np.ndarray,
        n_rows: int,
        dimensions: int,
        rng: np.random.Generator,
    ) -> "Embeddings":
        """Initialize small random vectors, with the first component set to the feature's evidence for class 1.

        Max pooling propagates gradients to only a few words of a long text. Without this warm start, the
        network overfits to rare words in the training set before it finds the few predictive ones.
        """
        features, positive_counts, doc_counts = _count_document_frequencies(
            chunks, labels
        )
        z_scores = _signed_root_deviance(positive_counts, doc_counts, labels.mean())
        is_significant = z_scores >= SIGNIFICANCE_THRESHOLD
        purity = (
            (positive_counts + labels.mean()) / (doc_counts + 1) - labels.mean()
        ) / (1 - labels.mean())
        evidence = np.where(is_significant, purity, 0) ** 4

        selected = np.flatnonzero(
            is_significant | (doc_counts >= COMMON_SHARE * len(labels))
        )
        selected = selected[np.argsort(-z_scores[selected], kind="stable")]
        rows, first_indices = np.unique(
            features[selected] % np.uint64(n_rows), return_index=True
        )
        row_hashes = np.ones(n_rows, np.uint64)
        vectors = np.zeros((n_rows + 1, dimensions), np.float32)
        row_hashes[rows] = features[selected[first_indices]]
        vectors[rows] = rng.normal(0, 0.02, (len(rows), dimensions))
        vectors[rows, 0] = evidence[selected[first_indices]]
        return cls(row_hashes, vectors)

    def rows(self, features: np.ndarray) -> np.ndarray:
        rows = (features % np.uint64(len(self.owners))).astype(np.int32)
        return np.where(self.owners[rows] == features, rows, np.int32(len(self.owners)))

    def of_words(self, rows: np.ndarray) -> np.ndarray:
        """Return word vectors by summing the embeddings indexed along the last axis of ``rows``."""
        return sum(
            self.vectors.take(rows[..., feature], axis=0)
            for feature in range(rows.shape[-1])
        )


def _count_document_frequencies(
    chunks: Sequence[Featured], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features found in at least two texts, with their class 1 and total document counts."""
    partial_counts, chunk_start = [], 0
    for chunk in chunks:
        width = chunk.features.shape[1]
        n_texts = len(chunk.bounds) - 1
        word_ids, _, offsets = distinct_per_row(chunk.words, chunk.bounds)
        features, _, offsets = distinct_per_row(
            chunk.features[word_ids].ravel(), width * offsets
        )
        is_positive = np.repeat(
            labels[chunk_start : chunk_start + n_texts].astype(np.int32),
            np.diff(offsets),
        )
        partial_counts.append(
            _sum_by_key(features, is_positive, np.ones_like(is_positive))
        )
        chunk_start += n_texts
    features, positive_counts, doc_counts = _sum_by_key(
        *map(np.concatenate, zip(*partial_counts))
    )
    is_repeated = (doc_counts > 1) & (features != 0)
    return features[is_repeated], positive_counts[is_repeated], doc_counts[is_repeated]


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys and the per-key sum of each column."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], *(
        np.add.reduceat(column[order], starts, dtype=np.int32) for column in columns
    )


def _signed_root_deviance(
    successes: np.ndarray, trials: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the signed square root of the binomial likelihood-ratio statistic against ``base_rate``."""
    failures = trials - successes
    log_likelihood_ratio = successes * np.log(
        np.maximum(successes, 1) / (trials * base_rate)
    )
    log_likelihood_ratio += failures * np.log(
        np.maximum(failures, 1) / (trials * (1 - base_rate))
    )
    return np.sign(successes - trials * base_rate) * np.sqrt(
        2 * np.maximum(log_likelihood_ratio, 0)
    )
