"""Compute exact token counts for SentencePiece BPE models with vectorized merges in rank order, without a shuffle."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from millrace.llm.arrays import lengths_to_offsets, to_code_points, reduce_rows
from millrace.llm.frames import map_texts
from millrace.llm.merging import MergeRules
from millrace.llm.words import prepend_space, dictionary_encode_segments

# SentencePiece's whitespace marker. A literal occurrence in the input is also treated as a space.
SPACE_MARKER = "▁"
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = [0x80, 0x800, 0x10000]
# Sample texts used to detect normalisation or an unsupported model type.
VALIDATION_TEXTS = [
    "",
    " ",
    "  Two  Spaces ",
    "Ａﬁ é\t\n",
    "\U0010fffd 1234",
    "uncharacteristicallyunbelievable",
]
# Each distinct pre-token is merged once per chunk, so larger chunks benefit more from deduplication.
CHUNK_BYTES = 8 << 20


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add or replace the ``n_tokens`` column, preserving all rows. See :func:`token_count`."""
    return docs.withColumn("n_tokens", token_count(text_col, model_path))


def token_count(text: Column | str, model_path: str) -> Column:
    """Return the number of SentencePiece tokens in the full text, excluding BOS and EOS tokens.

    A null or empty text has 0 tokens. Strings such as ``<s>`` are treated as plain text. Executors do not need the
    model file. Raises ``ValueError`` unless the model is BPE with byte fallback and no normalisation.
    """
    return map_texts(text, PieceCounter(model_path).count, "long", CHUNK_BYTES)


class PieceCounter:
    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        self._size = model.get_piece_size()
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(self._size)
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        }
        _, ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(self._size)],
            return_inverse=True,
        )
        self._rules = MergeRules(
            (vocab[piece[:split]], vocab[piece[split:]], ranks[piece_id], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        char_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._characters = pd.Index(char_to_id, np.int32)
        self._character_ids = np.array([*char_to_id.values()])

        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
        if has_multiword_pieces or self.count(
            pa.array(VALIDATION_TEXTS)
        ).to_pylist() != [len(model.encode(text)) for text in VALIDATION_TEXTS]:
            raise ValueError(
                f"{model_path} is not a word-bounded BPE model with byte fallback and no normalisation"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, indices, offsets = dictionary_encode_segments(
            prepend_space(pc.replace_substring(texts, SPACE_MARKER, " "))
        )
        symbols, lengths = self._rules.apply(
            self._symbols(pre_tokens), pc.utf8_length(pre_tokens).to_numpy()
        )
        token_counts = reduce_rows(
            np.add, np.maximum(symbols - self._size, 1), lengths_to_offsets(lengths)
        )
        return pa.array(
            reduce_rows(np.add, token_counts[indices], offsets)
            * (pc.binary_length(texts).to_numpy() > 0)
        )

    def _symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Map each character to its id. Unknown characters get the vocabulary size plus their fallback byte count."""
        code_points = to_code_points(pre_tokens)
        char_indices = self._characters.get_indexer(code_points)
        symbols = self._character_ids[char_indices]
        unknown = np.flatnonzero(char_indices < 0)
        symbols[unknown] = (
            self._size
            + 1
            + np.searchsorted(
                UTF8_LENGTH_BOUNDARIES, code_points[unknown], side="right"
            )
        )
        return symbols
