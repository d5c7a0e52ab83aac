"""Test near-duplicate components against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import near_duplicates, queries, queries_sql
from millrace.llm.minhash import TensoredBands, shingle_sets
from millrace.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.texts import DOC_SCHEMA, ascii_lower, random_words, with_edge_case_rows
from tests.support import assert_same_result, run_duckdb_query, collect_sorted_rows


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    doc_shingles = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        doc_shingles.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(rows)))
    for (left, a), (right, b) in combinations(enumerate(doc_shingles), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    ids = [doc_id for doc_id, _ in rows]
    min_ids = {
        label: min(
            i
            for i, doc_label in zip(ids, labels)
            if doc_label == label and i is not None
        )
        for label in set(labels)
    }
    return [
        (i, len(shingles), min_ids[label], i == min_ids[label])
        for i, shingles, label in zip(ids, doc_shingles, labels)
    ]


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus with a near-threshold cluster, a transitive chain, a shared passage, duplicates and an 85%-similar pair."""
    rng = random.Random(5)
    base, chain, passage = (random_words(rng, count) for count in (100, 300, 60))
    texts = [
        [rng.choice(base) if rng.random() < 0.025 else word for word in base]
        for _ in range(70)
    ]
    texts += [chain[start : start + 80] for start in range(0, 200, 5)]
    texts += [passage + random_words(rng, rng.randrange(3, 30)) for _ in range(50)]
    texts += [["same", "text"]] * 30 + [["SAME\ttext"], chain[-22:], chain[-19:]]
    rng.shuffle(texts)
    return with_edge_case_rows([" ".join(words) for words in texts])


def test_matches_brute_force(table):
    rows = make_edge_case_corpus()
    components = find_near_duplicate_components(
        table(DOC_SCHEMA, rows, clashing="id size digest node kept"),
        Similarity(3, 0.85),
    )
    assert Counter(collect_sorted_rows(components)) == Counter(brute_force(rows, 3, 85))


def test_matches_brute_force_when_convergence_takes_multiple_rounds(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_PIVOTS", 2)
    rows = make_edge_case_corpus()
    assert Counter(
        collect_sorted_rows(find_near_duplicate_components(table(DOC_SCHEMA, rows)))
    ) == Counter(brute_force(rows, 5, 80))


def test_keeps_exactly_one_row_per_group(table, at_scale):
    text = " ".join(random_words(random.Random(1), 200))
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (5, text + " more"),
        (7, None),
        (8, ""),
        (9, "alone"),
    ]
    docs = table(DOC_SCHEMA, rows + [(None, "no id")] * 20, clashing="id row digest")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [None, 5, 7, 8, 9]


def test_empty_table(table):
    assert find_near_duplicate_components(table(DOC_SCHEMA, [])).count() == 0


def test_half_band_collision_rate_matches_theory():
    rng = random.Random(2)
    bands = TensoredBands.for_threshold(0.8, 1e-5)
    word_lists = [random_words(rng, 100, 10**9) for _ in range(2000)]
    shingles, offsets = shingle_sets(
        pa.array(
            [" ".join(words[:size]) for words in word_lists for size in (100, 80)]
        ),
        1,
    )
    half_bands = bands.halves(shingles, offsets[:-1])
    collisions = (half_bands[::2] == half_bands[1::2]).sum(axis=1)
    collision_prob = 0.8**bands.half_size
    assert collisions.mean() == pytest.approx(bands.n_halves * collision_prob, rel=0.02)
    assert np.var(collisions) == pytest.approx(
        bands.n_halves * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert collisions.min() >= 2


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_duckdb_query(medium_data, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_result(queries.near_duplicate_groups(spark, medium_data), expected)


def test_large_group_is_not_replicated_per_hash_table(table, monkeypatch):
    rng = random.Random(9)
    join_row_counts = []
    original_lookup = near_duplicates.lookup
    base = random_words(rng, 200)
    texts = [base[:i] + [f"changed{i}"] + base[i + 1 :] for i in range(200)]
    texts += [base[:165] + random_words(rng, 35) for _ in range(5)]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]

    def counting_lookup(left, right, keys, *args, **kwargs):
        result = original_lookup(left, right, keys, *args, **kwargs)
        if {"bucket", "half"} & set(keys):
            join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(near_duplicates, "lookup", counting_lookup)
    assert Counter(
        collect_sorted_rows(find_near_duplicate_components(table(DOC_SCHEMA, rows)))
    ) == Counter(brute_force(rows, 5, 80))
    assert (
        0
        < max(join_row_counts)
        <= len(rows) * TensoredBands.for_threshold(0.8, 1e-5).n_halves
    )
