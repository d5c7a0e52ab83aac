"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import distinct_per_row, reduce_rows, to_utf8_bytes
from millrace.llm.words import WHITESPACE_BYTES, Words, shingle_hashes

# Bytes outside these classes are control characters or UTF-8 continuation bytes.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_end": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
SHORT_WORD_LENGTH = 3


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each statistic as an array with one value per text. All statistics are 0 for an empty text."""
    class_counts = _count_byte_classes(texts)
    n_characters = sum(class_counts.values())
    words = Words.split(texts, WHITESPACE_BYTES)
    hashes = words.hashes()
    lengths = words.lengths
    n_words = words.counts
    _, frequencies, distinct_offsets = distinct_per_row(hashes, words.bounds)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.bounds] = False

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(reduce_rows(np.add, values, words.bounds), n_words)

    def duplicate_ngram_ratio(ngram_size: int) -> np.ndarray:
        ngrams, offsets = shingle_hashes(hashes, n_words, ngram_size)
        return _safe_ratio(
            np.diff(offsets - distinct_per_row(ngrams, offsets)[2]), np.diff(offsets)
        )

    return {
        **{
            f"{name}_share": _safe_ratio(count, n_characters)
            for name, count in class_counts.items()
        },
        "words": n_words,
        "words_per_line": n_words / (class_counts["line_end"] + 1),
        "words_per_sentence": n_words / (class_counts["full_stop"] + 1),
        "mean_word_bytes": mean_per_word(lengths),
        "longest_word_bytes": reduce_rows(np.maximum, lengths, words.bounds),
        "short_word_share": mean_per_word(lengths <= SHORT_WORD_LENGTH),
        "echoed_word_share": mean_per_word(repeats_previous[:-1]),
        "repeated_word_share": _safe_ratio(
            n_words - np.diff(distinct_offsets), n_words
        ),
        "top_word_share": _safe_ratio(
            reduce_rows(np.maximum, frequencies - 1, distinct_offsets), n_words
        ),
        "repeated_pair_share": duplicate_ngram_ratio(2),
        "repeated_phrase_share": duplicate_ngram_ratio(5),
    }


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_bytes(texts)
    membership = np.array(
        [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
        np.int64,
    )
    counts = np.zeros((len(texts), len(BYTE_CLASSES)), np.int64)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        counts[row] = (
            np.bincount(data[offsets[row] : offsets[row + 1]], minlength=256)
            @ membership
        )
    return dict(zip(BYTE_CLASSES, counts.T))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
