"""Test Hilbert-curve nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.hilbert import ShiftedCurves, hilbert_index
from millrace.llm.neighbours import (
    CurveSearchConfig,
    find_exact_neighbours,
    find_nearest_neighbours,
)
from tests.support import run_duckdb_query, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors: np.ndarray, query_ids, k: int) -> dict[tuple[int, int], float]:
    """Return the cosine similarity of each (query, neighbour) pair, ordered by query and rank. Ids are row numbers."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k = {}
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable").tolist()
            if vec_id != query_id
        ]
        top_k |= {(query_id, vec_id): cosines[vec_id] for vec_id in ranked[:k]}
    return top_k


def recall(neighbours, ground_truth: dict[tuple[int, int], float]) -> float:
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_rows(neighbours)
    }
    assert len(scores) == len(ground_truth)
    assert all(
        scores[pair] == pytest.approx(ground_truth[pair], abs=1e-12)
        for pair in scores.keys() & ground_truth.keys()
    )
    return len(scores.keys() & ground_truth.keys()) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (4, 2), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint16)
    indices = [int.from_bytes(key.tobytes()) for key in hilbert_index(cells, bits)]
    assert sorted(indices) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(indices)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_recall_on_queries_not_used_for_window_tuning(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 32))[rng.integers(60, size=6000)] + 0.3 * rng.normal(
        size=(6000, 32)
    )
    vectors[::3] = vectors[0]
    df = table(
        VECTOR_SCHEMA, enumerate(vectors.tolist()), clashing="id vector rank score"
    )
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 5, CurveSearchConfig(max_trials=60)
    )
    assert recall(neighbours, brute_force(vectors, range(0, 6000, 10), 5)) >= 0.93
    assert [
        row[2] for row in collect_sorted_rows(neighbours.filter("query_id IN (0, 30)"))
    ] == [3, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_identical_vectors_get_distinct_keys_for_range_partitioning():
    keys = ShiftedCurves(4, n_curves=2, seed=0).keys(
        np.full((1000, 4), 0.5), np.arange(1000), curve=1
    )
    assert (keys[:-1] < keys[1:]).all()


def test_scalar_multiples_are_neighbours_regardless_of_curve_batch_size(table):
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = vectors[0] * 2.0 ** np.arange(300)[:, None]
    df = table(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    query_df = df.filter("vec_id % 10 = 0")
    multi_batch, single_batch = (
        find_nearest_neighbours(df, query_df, 5, CurveSearchConfig(curves_at_once=n))
        for n in (3, 8)
    )
    assert collect_sorted_rows(multi_batch) == collect_sorted_rows(single_batch)
    assert recall(single_batch, brute_force(vectors, range(0, 900, 10), 5)) >= 0.93


def test_batched_exact_search_breaks_ties_by_id(table, at_scale):
    vectors = np.vstack([np.eye(30), np.eye(30)[:4]])
    df = table(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    neighbours = find_exact_neighbours(df, df, 3, queries_at_once=16)
    assert [(row[0], row[2]) for row in collect_sorted_rows(neighbours)] == list(
        brute_force(vectors, range(34), 3)
    )


def test_ids_are_deduplicated_before_duplicate_vectors_are_capped(table):
    duplicates = [(i, [1.0, 0.0]) for i in range(1, 8)]
    df = table(
        VECTOR_SCHEMA,
        [(0, [2.0, 0.0]), *duplicates, *[(i, [-1.0, 0.0]) for i in (1, 2, 3)]],
    )
    assert collect_sorted_rows(
        find_exact_neighbours(df, df.filter("vec_id = 0"), 2)
    ) == [(0, 1, 4, 1.0), (0, 2, 5, 1.0)]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
    ]
    df = table(
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    actual = collect_sorted_rows(
        find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"), 5)
    )
    assert actual == [(0, 1, 2, pytest.approx(0.6)), (0, 2, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(table, rows):
    assert (
        find_nearest_neighbours(
            table(VECTOR_SCHEMA, rows), table(VECTOR_SCHEMA, rows), 5
        ).count()
        == 0
    )


def test_query_reaches_minimum_recall(spark, data_root):
    ids, vectors = zip(
        *collect_sorted_rows(
            run_duckdb_query(
                f"{data_root}/sf0.1", "SELECT vec_id, embedding FROM embeddings"
            )
        )
    )
    assert ids == tuple(range(len(ids)))
    ground_truth = brute_force(np.array(vectors), ids[::50], 5)
    assert (
        recall(queries.embedding_neighbours(spark, f"{data_root}/sf0.1"), ground_truth)
        >= 0.9
    )
