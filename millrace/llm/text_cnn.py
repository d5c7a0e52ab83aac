"""A convolutional text classifier implemented in NumPy.

Based on Kim, "Convolutional neural networks for sentence classification", 2014: filters of several widths are
convolved with the word embeddings, and their pooled responses feed a logistic output layer. Uses k-max pooling
rather than max pooling, so that a single isolated word has less influence than several.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import iter_row_chunks, sigmoid, to_utf8_bytes
from millrace.llm.minhash import TensoredBands, shingle_sets
from millrace.llm.word_embeddings import Embeddings, Featured

CHUNK_BYTES = 1 << 20
# Long texts are convolved in blocks of this many words.
STRETCH_WORDS = 1 << 14


@dataclass(frozen=True)
class TextCnnConfig:
    table_rows: int = 1 << 17
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    pooled: int = 3
    steps: int = 250
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    feature_dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """A text CNN. ``filters`` has axes (filter, word, dimension), zero-padded; ``weights`` has (pool rank, filter)."""

    embeddings: Embeddings
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, embeddings: Embeddings, config: TextCnnConfig, rng: np.random.Generator
    ) -> "TextCnn":
        widths = np.repeat(config.widths, config.filters_per_width)
        filters = rng.normal(
            0, 0.3, (len(widths), widths.max(), config.dimensions)
        ).astype(np.float32)
        filters[:, :, 0] = np.abs(filters[:, :, 0]) + 0.5
        filters[np.arange(widths.max()) >= widths[:, None]] = 0
        weights = np.full((config.pooled, len(widths)), 0.1, np.float32)
        return cls(
            embeddings, filters, np.zeros(len(widths), np.float32), weights, np.zeros(1)
        )

    @classmethod
    def certain(cls, is_positive: bool) -> "TextCnn":
        """Return a constant model that scores every text 1 if ``is_positive``, and 0 otherwise."""
        zero_embeddings = Embeddings(
            np.ones(1, np.uint64), np.zeros((2, 1), np.float32)
        )
        model = cls.untrained(
            zero_embeddings, TextCnnConfig(dimensions=1), np.random.default_rng(0)
        )
        model.bias[0] = np.inf if is_positive else -np.inf
        return model

    def to_bytes(self) -> bytes:
        """Serialize the model to a NumPy archive that :meth:`from_bytes` can load."""
        arrays = vars(self.embeddings) | {
            name: array for name, array in vars(self).items() if name != "embeddings"
        }
        np.savez_compressed(archive := io.BytesIO(), **arrays)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "TextCnn":
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(Embeddings(arrays.pop("owners"), arrays.pop("vectors")), **arrays)

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TextCnnConfig = TextCnnConfig(),
        offset: float = 0.0,
    ) -> "TextCnn":
        """Minimise log loss, then add ``offset`` to the logit. Single-class data gives a constant model (0 if empty)."""
        rng = np.random.default_rng(config.seed)
        keep_mask = _filter_near_duplicates(texts, labels)
        texts, labels = texts.filter(keep_mask), labels[keep_mask]
        if not 0 < labels.sum() < len(labels):
            return cls.certain(labels.any())
        chunks = [
            Featured.of(texts[rows])
            for rows in iter_row_chunks(to_utf8_bytes(texts)[1], CHUNK_BYTES)
        ]
        embeddings = Embeddings.initial(
            chunks, labels, config.table_rows, config.dimensions, rng
        )
        model = cls.untrained(embeddings, config, rng)
        examples = []
        for chunk in chunks:
            embedding_ids = model.embeddings.rows(chunk.features)
            examples += [
                (embedding_ids, chunk.words[start:end])
                for start, end in pairwise(chunk.bounds)
            ]

        optimizer = _Adam(
            [model.filters, model.filter_biases, model.weights, model.bias]
        )
        for step, batch in enumerate(
            islice(
                _iter_minibatches(len(labels), config.batch_texts, rng), config.steps
            )
        ):
            inputs = [examples[idx][0][examples[idx][1]] for idx in batch]
            for embedding_ids in inputs:
                embedding_ids[
                    rng.random(embedding_ids.shape, np.float32) < config.feature_dropout
                ] = config.table_rows
            decay = 1 - step / config.steps
            optimizer.step(
                model._learn(inputs, labels[batch], decay * config.embedding_rate),
                decay * config.learning_rate,
            )
        model.bias[0] += offset
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text, independent of the other texts in the batch."""
        chunk = Featured.of(texts)
        vectors = self.embeddings.of_words(self.embeddings.rows(chunk.features))
        responses = np.empty((len(texts), *self.weights.shape), np.float32)
        for idx, (start, end) in enumerate(pairwise(chunk.bounds.tolist())):
            responses[idx], _ = self._strongest(
                self._padded(vectors.take(chunk.words[start:end], axis=0), 0)
            )
        return self._head(responses)[1]

    @property
    def _span(self) -> int:
        return self.filters.shape[1]

    @property
    def _pooled(self) -> int:
        return len(self.weights)

    def _padded(self, words: np.ndarray, pad_value: int) -> np.ndarray:
        """Pad both ends so that every filter covers every word and an empty text has enough windows to pool."""
        padding = np.full(
            (self._span + self._pooled, words.shape[1]), pad_value, words.dtype
        )
        return np.concatenate([padding[: self._span - 1], words, padding])

    def _strongest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and k-max pool one text, returning each filter's top responses and their window start offsets."""
        n_windows = len(vectors) - self._span + 1
        filter_ids = np.arange(len(self.filters))
        responses, starts = [], []
        for block_start in range(0, n_windows, STRETCH_WORDS):
            block_end = min(block_start + STRETCH_WORDS, n_windows)
            convolved = self.filters[:, 0] @ vectors[block_start:block_end].T
            for offset in range(1, self._span):
                convolved += (
                    self.filters[:, offset]
                    @ vectors[block_start + offset : block_end + offset].T
                )
            for _ in range(self._pooled):
                max_positions = convolved.argmax(axis=1)
                responses.append(convolved[filter_ids, max_positions])
                starts.append(block_start + max_positions)
                convolved[filter_ids, max_positions] = -np.inf
        responses = np.array(responses)
        starts = np.array(starts)
        top_k = np.argsort(-responses, axis=0, kind="stable")[: self._pooled]
        return responses[top_k, filter_ids], starts[top_k, filter_ids]

    def _head(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(responses + self.filter_biases)
        return activations, sigmoid(
            (activations * self.weights).sum(axis=(1, 2), dtype=np.float64) + self.bias
        )

    def _learn(
        self, inputs: list[np.ndarray], labels: np.ndarray, embedding_rate: float
    ) -> list[np.ndarray]:
        """Apply an SGD step to the embeddings of the pooled windows, and return the other parameters' gradients."""
        table = self.embeddings.vectors
        responses, windows = [], []
        for embedding_ids in inputs:
            embedding_ids = self._padded(embedding_ids, len(table) - 1)
            top_responses, starts = self._strongest(
                self.embeddings.of_words(embedding_ids)
            )
            responses.append(top_responses)
            windows.append(embedding_ids[starts[..., None] + np.arange(self._span)])
        # Axes: (text, pool rank, filter, word in window, feature or dimension).
        windows = np.array(windows)
        activations, predicted = self._head(np.array(responses))
        grad_logits = ((predicted - labels) / len(labels)).astype(np.float32)[
            :, None, None
        ]
        grad_responses = grad_logits * self.weights * (1 - activations**2)
        grad_filters = (
            grad_responses[..., None, None] * self.embeddings.of_words(windows)
        ).sum(axis=(0, 1))
        grad_words = grad_responses[..., None, None] * self.filters
        *word_indices, _ = feature_indices = np.nonzero(windows < len(table) - 1)
        np.subtract.at(
            table,
            windows[feature_indices],
            embedding_rate * grad_words[tuple(word_indices)],
        )
        grad_weights = (grad_logits * activations).sum(axis=0)
        return [
            grad_filters * (self.filters != 0),
            grad_responses.sum(axis=(0, 1)),
            grad_weights,
            grad_logits.sum(),
        ]


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


def _filter_near_duplicates(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that excludes near-duplicates within a class, to avoid overfitting to their shared rare words."""
    bands = TensoredBands(n_halves=8, half_size=3)
    seen_by_class = (set(), set())
    keep_mask = np.ones(len(texts), bool)
    for rows in iter_row_chunks(to_utf8_bytes(texts)[1], CHUNK_BYTES):
        shingles, offsets = shingle_sets(texts[rows], 3)
        non_empty = np.flatnonzero(np.diff(offsets))
        for idx, keys in zip(
            rows.start + non_empty, bands.halves(shingles, offsets[non_empty]).tolist()
        ):
            keep_mask[idx] = seen_by_class[labels[idx]].isdisjoint(keys)
            seen_by_class[labels[idx]].update(keys)
    return keep_mask


def _iter_minibatches(
    n_rows: int, size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(rng.permutation(n_rows), -(-n_rows // size))
