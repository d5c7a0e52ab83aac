"""Test bin completion against exhaustive search and sequence packing by an exact round trip."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from millrace.llm.packing import assemble_sequences, split_documents, pack
from millrace.llm.tables import PACKING_TOKENIZER, tokenizer_path
from tests.llm.texts import DOC_SCHEMA, with_edge_case_rows
from tests.support import run_duckdb_query, collect_sorted_rows


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by dynamic programming over subsets, breaking ties by the last bin's load."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def count_sequences(packed, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += max(length or 0, 0)
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_small_instances_are_solved_optimally():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        min_size = rng.choice([1, 15, 20])
        sizes = [
            rng.randrange(min_size, rng.choice([45, 60, 101]))
            for _ in range(rng.randrange(1, 12))
        ]
        bins = pack_sizes(sizes, 100, max_steps=10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert max(map(sum, bins)) <= 100
        assert lower_bound(sizes, 100) <= len(bins) == optimal_bin_count(sizes, 100)
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert n_improved >= 3


@pytest.mark.parametrize("max_steps", [0, 300, 100_000])
def test_step_limited_search_packs_all_items_and_is_no_worse_than_best_fit(max_steps):
    sizes = random.Random(2).choices(range(600, 2000), k=2000)
    bins = pack_sizes(sizes, 4096, max_steps)
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert max(map(sum, bins)) <= 4096
    assert len(bins) <= len(best_fit_decreasing(sizes, 4096)) * (
        0.99 if max_steps > 300 else 1
    )


def test_documents_round_trip_through_packed_sequences(table):
    rows = with_edge_case_rows(["one", "a " * 511, "a " * 512])
    pieces = split_documents(
        table(DOC_SCHEMA, rows, clashing="piece ids pieces"),
        tokenizer_path(PACKING_TOKENIZER),
        512,
        1,
    )
    packed = pack(pieces, 512)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    layout = collect_sorted_rows(
        packed.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    actual = [
        (*piece, n, sequences[sequence_id][4 * offset : 4 * (offset + n)])
        for *piece, n, sequence_id, offset in layout
    ]
    assert Counter(actual) == Counter(expected_pieces(rows, 512))
    assert count_sequences(packed, 512) == len(sequences)


def test_packing_in_many_groups_is_near_optimal(table):
    lengths = [*random.Random(3).choices(range(1, 60), k=3000), *[7] * 1500]
    df = table(
        "length long", zip([*lengths, 0, None, -1]), clashing="no size grp offset row"
    )
    packed = pack(df, 100, group_pieces=150)
    assert packed.columns == [
        "length",
        "no",
        "size",
        "grp",
        "row",
        "sequence_id",
        "offset",
    ]
    assert packed.count() == len(lengths) + 3
    assert count_sequences(packed, 100) <= 1.005 * math.ceil(sum(lengths) / 100)


def test_empty_table_and_oversized_piece(table):
    assert queries.packing_layout(table(DOC_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        pack(table("length long", [(11,)]), 10)


def test_query_packs_all_pieces_near_optimally(spark, medium_data):
    packed = queries.packed_pieces(spark, medium_data)
    expected = expected_pieces(
        collect_sorted_rows(
            run_duckdb_query(medium_data, "SELECT doc_id, text FROM documents")
        ),
        4096,
    )
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    ]
    assert (
        count_sequences(packed, 4096)
        <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1
    )
