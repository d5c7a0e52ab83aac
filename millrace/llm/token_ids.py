"""The token ids of whole texts, exactly as the ``tokenizers`` library gives them without special tokens."""

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_code_points,
    iter_row_chunks,
    reduce_rows,
    to_utf8_bytes,
)
from millrace.llm.merging import MergeRules
from millrace.llm.words import dictionary_encode_segments

# The text handling of lower-casing word-end BPE vocabularies, as their files state it.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Below the first combining mark, normalisation treats each character by itself.
FIRST_COMBINING_CODE_POINT = 0x300
BLANK, LETTER, NUMBER, SIGN, IRREGULAR = range(5)
# The library keeps some hundred bytes per token, so it gets little text at a time.
LIBRARY_CHUNK_BYTES = 1 << 18


def load_encoder(tokenizer_path: str) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to their lists of ids, which can be sent to tasks."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    spec = json.loads(tokenizer.to_str())
    if _supports_word_encoding(spec):
        return _WordEncoder(tokenizer, spec).encode
    return lambda texts: _encode_with_library(tokenizer, texts)


def _supports_word_encoding(spec: dict) -> bool:
    model = spec["model"]
    return (
        (spec["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token["normalized"] or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )


def _encode_with_library(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    lists = [pa.array([], pa.list_(pa.int32()))]
    for rows in iter_row_chunks(to_utf8_bytes(texts)[1], LIBRARY_CHUNK_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        lists.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(lists)


def _byte_level_alphabet() -> list[str]:
    """How byte-level vocabularies spell each byte: visible Latin-1 as itself, the others from U+0100 on."""
    visible = set(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    stand_ins = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(stand_ins)) for byte in range(256)]


class _WordEncoder:
    """Encodes each distinct word of a batch once, several times faster than the library encodes running text.

    Words whose characters need no context are merged as arrays. The library takes the others: those with an
    apostrophe, the start of a special token, or a character that normalisation may combine.
    """

    def __init__(self, tokenizer: Tokenizer, spec: dict):
        self._tokenizer = tokenizer
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        self._rules = MergeRules(
            (vocabulary[left], vocabulary[right], rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(spec["model"]["merges"])
        )
        self._byte_ids = np.array(
            [vocabulary[byte] for byte in _byte_level_alphabet()], np.int32
        )
        self._last_byte_ids = np.array(
            [vocabulary[byte + suffix] for byte in _byte_level_alphabet()], np.int32
        )

        # Case and class of each character are read off the library, so they cannot differ from its Unicode tables.
        needs_context = {"'", *(token["content"][0] for token in spec["added_tokens"])}
        self._lower = np.zeros(FIRST_COMBINING_CODE_POINT + 1, "<u2")
        self._kinds = np.full(FIRST_COMBINING_CODE_POINT + 1, IRREGULAR, np.uint8)
        for point in range(FIRST_COMBINING_CODE_POINT):
            lower = tokenizer.normalizer.normalize_str(chr(point))
            if (
                len(lower) == 1
                and ord(lower) < FIRST_COMBINING_CODE_POINT
                and chr(point) not in needs_context
            ):
                self._lower[point], self._kinds[point] = ord(lower), self._kind_of(
                    lower
                )

    def _kind_of(self, character: str) -> int:
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if not split(character):
            return BLANK
        if len(split("a" + character)) == 1:
            return LETTER
        return SIGN if len(split("!" + character)) == 1 else NUMBER

    def encode(self, texts: pa.Array) -> pa.Array:
        words, indexes, bounds = dictionary_encode_segments(texts)
        return _concat_lists(self._encode_words(words).take(indexes), bounds)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        points = np.minimum(to_code_points(words), FIRST_COMBINING_CODE_POINT)
        lengths = pc.utf8_length(words).to_numpy()
        kinds = self._kinds[points]
        bounds = lengths_to_offsets(lengths)
        irregular = reduce_rows(np.maximum, kinds, bounds) == IRREGULAR
        kinds[np.repeat(irregular, lengths)] = BLANK
        pre_tokens, pre_token_bounds = self._pre_tokens(points, kinds, bounds)
        distinct = pre_tokens.dictionary_encode()
        merged = _concat_lists(
            self._merge(distinct.dictionary).take(distinct.indices), pre_token_bounds
        )
        if not irregular.any():
            return merged
        both = pa.concat_arrays(
            [merged, _encode_with_library(self._tokenizer, words.filter(irregular))]
        )
        return both.take(
            np.where(
                irregular, len(words) + np.cumsum(irregular) - 1, np.arange(len(words))
            )
        )

    def _pre_tokens(
        self, points: np.ndarray, kinds: np.ndarray, bounds: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Lower-case the words, and cut them into runs of letters, runs of signs and single numerals."""
        opens = np.ones(len(points), bool)
        opens[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        opens[bounds[:-1]] = True
        visible = kinds != BLANK
        # No pre-token holds a space, so spaces can stand between them.
        spaced = np.insert(
            self._lower[points[visible]], np.flatnonzero(opens[visible]), ord(" ")
        )
        pre_tokens = pc.split_pattern(
            pa.array([spaced.tobytes().decode("utf-16-le")]), " "
        ).values[1:]
        return pre_tokens, np.searchsorted(np.flatnonzero(opens & visible), bounds)

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        data, bounds = to_utf8_bytes(pre_tokens)
        symbols = self._byte_ids[data]
        lasts = bounds[1:] - 1
        symbols[lasts] = self._last_byte_ids[data[lasts]]
        ids, lengths = self._rules.apply(symbols, np.diff(bounds))
        return to_list_array(ids, lengths_to_offsets(lengths))


def _concat_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join the lists between each two bounds into one."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[bounds])
