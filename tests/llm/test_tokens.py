"""Test vectorized BPE merging against the reference tokenizer libraries."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.tables import COUNTING_TOKENIZER, PACKING_TOKENIZER, tokenizer_path
from millrace.llm.token_counts import PieceCounter, count_tokens
from millrace.llm.token_ids import load_encoder
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_TEXTS, with_edge_case_rows
from tests.support import run_duckdb_query, collect_sorted_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(COUNTING_TOKENIZER))


def random_texts() -> list[str]:
    rng = random.Random(9)
    alphabets = [
        "ab ",
        " ▁\n",
        "the ing'sd.1<|>",
        [chr(code_point) for code_point in range(0x380)] + [" "] * 200,
    ]
    alphabets.append([chr(rng.randrange(0xD800)) for _ in range(3000)])
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(60)))
        for alphabet in alphabets
        for _ in range(600)
    ]


def test_token_counts_match_reference_on_random_texts(library):
    counts = PieceCounter(tokenizer_path(COUNTING_TOKENIZER)).count(
        pa.array(texts := random_texts())
    )
    assert counts.to_pylist() == [len(ids) for ids in library.encode(texts)]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_random_and_edge_case_texts(name):
    encode = load_encoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for texts in (random_texts(), *([text] for text in EDGE_CASE_TEXTS[1:])):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encode(pa.array(texts)).to_pylist() == expected


def test_handles_edge_case_rows(table, library):
    rows = with_edge_case_rows(["one", "two words", "three more words"])
    counts = count_tokens(
        table(DOC_SCHEMA, rows, clashing="n_tokens"), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert Counter(collect_sorted_rows(counts)) == Counter(
        (*row, len(library.encode(row[1] or ""))) for row in rows
    )


def test_invalid_utf8_and_empty_table(spark, table, library):
    path = tokenizer_path(COUNTING_TOKENIZER)
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(invalid_df, path).select("n_tokens").first()[0] == len(
        library.encode("a�b")
    )
    assert count_tokens(table(DOC_SCHEMA, []), path).collect() == []


def test_query_matches_reference_tokenizer(spark, medium_data, library):
    rows = collect_sorted_rows(
        run_duckdb_query(medium_data, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (doc_id, len(text.encode()), n := len(library.encode(text)), n > 4096)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(queries.document_tokens(spark, medium_data)) == expected
