"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    GOLDEN_RATIO_64,
    to_string_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_utf8_bytes,
)

SPACE_BYTE = ord(" ")
WHITESPACE_BYTES = string.whitespace.encode()
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())

# Masks for the first 0 to 8 bytes of a little-endian integer.
PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts.

    ``edges`` holds each word's start and end byte offsets in ``data``. ``bounds`` holds each text's word offsets.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase A to Z and split on runs of ``separators``, which must be ASCII and include the space."""
        translation_table = (
            bytes(range(256))
            .lower()
            .translate(bytes.maketrans(separators, b" " * len(separators)))
        )
        raw, byte_offsets = to_utf8_bytes(prepend_space(texts))
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != SPACE_BYTE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(data, edges, np.searchsorted(edges, byte_offsets, side="right") // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def lengths(self) -> np.ndarray:
        """Length of each word in bytes."""
        return self.edges[1::2] - self.starts

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as a string array."""
        if not len(positions):
            return pa.array([], pa.large_string())
        return to_string_array(self.data, self.edges).take(2 * positions)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        starts, lengths = self.starts, self.lengths
        hashes = mix64(
            self.load(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tails = (
            self.load(starts[indices] + offsets, lengths[indices] - offsets)
            - offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(mix64(tails), lengths_to_offsets(n_tail_blocks)[:-1])
        )
        return hashes


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def dictionary_encode_segments(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each run of spaces and dictionary-encode the segments.

    This lets expensive work run once per distinct segment. Returns the distinct segments, followed by the
    indices and offsets that represent the texts as a ragged array.
    """
    data, byte_offsets = to_utf8_bytes(texts)
    is_space = data == SPACE_BYTE
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[byte_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    encoded = to_string_array(data, segment_offsets).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(segment_offsets, byte_offsets),
    )


def ngram_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words beginning at each position in ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset:][starts]
    return mix64(combined)


def shingle_hashes(
    hashes: np.ndarray, word_counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles, and the per-text offsets.

    A text shorter than ``size`` yields one shingle, or none if it has no words.
    """
    padded_offsets = lengths_to_offsets(word_counts + size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    n_shingles = np.maximum(word_counts - size + 1, word_counts > 0)
    return ngram_hashes(
        padded, concat_ranges(padded_offsets[:-1], n_shingles), size
    ), lengths_to_offsets(n_shingles)
