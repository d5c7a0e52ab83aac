"""Test Wu-Manber search against a brute-force scan of every window at every position."""

import random
import re
from collections import Counter, defaultdict

import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import DOC_SCHEMA, ascii_lower, random_words, with_edge_case_rows
from tests.support import assert_same_result, run_duckdb_query, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        size = min(window, len(item_words := split_words(item_text)))
        for start in range(len(item_words) - size + 1 if size else 0):
            ngram_index[tuple(item_words[start : start + size])].add(item_id)
    words = split_words(text)
    covered = set()
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if ids := ngram_index.get(tuple(words[start : start + size])):
                covered.update(range(start, start + size))
                matched_ids |= ids - {None}
    starts = sorted(i for i in covered if i - 1 not in covered)
    ends = sorted(i + 1 for i in covered if i + 1 not in covered)
    return len(words), tuple(zip(starts, ends)), tuple(sorted(matched_ids))


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(10, 1 << 20), (4, 1 << 20), (7, 500)]
)
def test_matches_brute_force(table, window, part_bytes):
    rng = random.Random(window)
    items = [
        (i % 11, " ".join(random_words(rng, size, 4)))
        for i, size in enumerate([*range(4, 14), 30, 30])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "İstanbul"),
        (None, "very LONG"),
        (23, items[-1][1]),
    ]
    texts = [", ".join(random_words(rng, rng.randrange(400), 5)) for _ in range(30)]
    texts += [
        f"{texts[i]} {item_text.upper()}" for i, (_, item_text) in enumerate(items[:12])
    ] + items[11][1].split(" ", 1)
    rows = with_edge_case_rows(texts)
    results = find_contamination(
        table(DOC_SCHEMA, rows),
        table(ITEM_SCHEMA, items),
        window,
        part_bytes=part_bytes,
    ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in results
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force(text, items, window)) for doc_id, text in rows
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(table):
    docs = table(
        DOC_SCHEMA,
        [(1, "a b"), (2, None), (2, None), (3, "x, A-c")],
        clashing="spans row found a.b",
    )
    filtered = drop_contaminated(
        docs, table("item_id string, text string", [("q", "a c")])
    )
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        docs.filter("doc_id < 3")
    )


def test_empty_tables(table):
    assert (
        find_contamination(
            table(DOC_SCHEMA, []), table(ITEM_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        find_contamination(table(DOC_SCHEMA, [(1, "a")]), table(ITEM_SCHEMA, []))
    ) == [(1, "a", 1, [], [])]


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_result(
        queries.benchmark_overlap(spark, medium_data),
        run_duckdb_query(medium_data, queries_sql.BENCHMARK_OVERLAP),
    )
