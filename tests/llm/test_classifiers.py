"""Test the toxicity and quality classifiers by held-out accuracy. The toxic words are invented for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries, text_cnn
from millrace.llm.boosting import fit_forest
from millrace.llm.labels import sample_labelled_docs
from millrace.llm.quality import drop_low_quality, fit_quality, quality_score
from millrace.llm.text_cnn import TextCnn
from millrace.llm.text_statistics import text_statistics
from millrace.llm.toxicity import (
    apply_thresholds,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.texts import DOC_SCHEMA, random_words, with_edge_case_rows
from tests.support import run_duckdb_query, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, label int"


def make_text_with_phrases(rng: random.Random, *phrases: str) -> str:
    words = random_words(rng, rng.randrange(10, 80), 300)
    for phrase in phrases:
        words.insert(rng.randrange(len(words) + 1), phrase)
    return " ".join(words)


def test_cnn_learns_word_order(monkeypatch):
    rng = random.Random(1)
    labels = np.arange(1200) % 2
    texts = pa.array(
        [
            make_text_with_phrases(
                rng, *(["blarg off"] if label else ["blarg w1", "w2 off"])
            )
            for label in labels
        ]
    )
    model = TextCnn.fit(
        texts[:1000],
        labels[:1000],
        text_cnn.TextCnnConfig(steps=600, embedding_rate=1.0),
    )
    scores = model.probabilities(texts[1000:])
    assert ((scores >= 0.5) == labels[1000:]).mean() >= 0.95
    monkeypatch.setattr(text_cnn, "STRETCH_WORDS", 7)
    assert model.probabilities(texts[1000:]) == pytest.approx(scores, abs=1e-4)


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    values = np.random.default_rng(2).random((3000, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 1] > 0.6)).astype(int)
    forest = fit_forest(values[:2000], labels[:2000])
    scores = forest.probabilities(values[2000:])
    assert ((scores >= 0.5) == labels[2000:]).mean() >= 0.97
    for row, score in zip(values[2000:2020], scores):
        log_odds = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_statistics_do_not_leak_between_texts():
    statistics = text_statistics(pa.array(["", "Go go go\nÉ 12", "12", " "]))
    assert all(values[0] == 0 for values in statistics.values())
    expected = dict(
        words=5,
        echoed_word_share=0.4,
        top_word_share=0.4,
        digit_share=2 / 13,
        words_per_line=2.5,
    )
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert statistics["echoed_word_share"][2] == 0


def test_toxicity_detects_unseen_inflection_at_end_of_long_text(table):
    rng = random.Random(3)
    texts = [
        make_text_with_phrases(
            rng, *[f"Snorgl{rng.randrange(10**6)}"] * 3 * (i % 5 == 0)
        )
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(310)] + [(0, 0), (None, 1), (7, None)]
    model = fit_toxicity(
        table(DOC_SCHEMA, enumerate(texts), clashing="label draw"),
        table(LABEL_SCHEMA, labels),
    )
    rows = with_edge_case_rows([make_text_with_phrases(rng) for _ in range(3)])
    docs = table(
        DOC_SCHEMA,
        [*rows, (99, "w1 " * 100_000 + "snorglish " * 3)],
        clashing="lang score threshold rejected",
    )
    filtered = drop_toxic(docs, model, table("language string, threshold double", []))
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 99")
    )


def test_quality_handles_edge_case_rows(table):
    rng = random.Random(4)
    rows = with_edge_case_rows(
        [make_text_with_phrases(rng) if i % 2 else "$$$ " * (i + 5) for i in range(60)]
    )
    docs = table(DOC_SCHEMA, rows, clashing="score label row")
    model = fit_quality(
        docs,
        table(LABEL_SCHEMA, [(i, i % 2) for i in range(3, 50)] + [(60, 0), (61, 0)]),
    )
    scores = [
        score
        for (score,) in collect_sorted_rows(docs.select(quality_score("text", model)))
    ]
    assert len(scores) == len(rows) and 0 <= min(scores) and max(scores) <= 1
    filtered = drop_low_quality(docs.filter("doc_id BETWEEN 50 AND 59"), model)
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        docs.filter("doc_id IN (51, 53, 55, 57, 59)")
    )


@pytest.mark.parametrize(
    ("rows", "labels", "scores"), [([], [], (0, 1)), ([(1, "a")], [(1, 1)], (1, 1))]
)
def test_models_are_constant_with_fewer_than_two_classes(table, rows, labels, scores):
    training_data = table(DOC_SCHEMA, rows), table(LABEL_SCHEMA, labels)
    score_cols = toxicity_score("text", fit_toxicity(*training_data)).alias(
        "toxic"
    ), quality_score("text", fit_quality(*training_data))
    assert (
        collect_sorted_rows(
            table(DOC_SCHEMA, [(1, None), (2, "b")]).select(*score_cols)
        )
        == [scores] * 2
    )


def test_sample_respects_size_limits(table):
    docs = table(DOC_SCHEMA, [(i, f"{i:010}") for i in range(1000)])
    labels = table(LABEL_SCHEMA, [(i, int(i < 10)) for i in range(1000)])
    sample, offset = sample_labelled_docs(
        docs, labels, max_rows=200, max_bytes=1980, id_col="doc_id", text_col="text"
    )
    assert collect_sorted_rows(sample.groupBy("label").count()) == [(0, 99), (1, 10)]
    assert offset == pytest.approx(np.log(0.1))


def test_thresholds_are_calibrated_per_language(table, at_scale):
    class_scores = {"low": (0.1, 0.25), None: (0.75, 0.9), "clear": (0.0, 1.0)}
    rows = [
        (language, score)
        for language, scores in class_scores.items()
        for _ in range(25)
        for score in scores
    ]
    rows += [("rare", 0.8), ("rare", 0.9)]
    scored = table(
        "doc_id long, lang string, score double",
        [(i, *row) for i, row in enumerate(rows)],
    )
    thresholds = calibrate_thresholds(
        scored, table(LABEL_SCHEMA, [(i, i % 2) for i in range(len(rows))])
    )
    assert collect_sorted_rows(thresholds) == [
        ("", 0.76),
        ("clear", 0.5),
        ("low", 0.25),
    ]
    misclassified = apply_thresholds(scored, thresholds).filter(
        "rejected != (doc_id % 2 = 1)"
    )
    assert collect_sorted_rows(misclassified.select("lang", "threshold")) == [
        ("rare", 0.5)
    ]


@pytest.mark.parametrize(
    ("job", "column", "folds", "fold", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.9),
        (queries.quality_scores, "quality", 4, 2, 0.99),
    ],
    ids=["toxicity", "quality"],
)
def test_queries_reach_minimum_held_out_f1(
    spark, data_root, job, column, folds, fold, least_f1
):
    data_dir = f"{data_root}/sf0.1"
    labels = dict(
        collect_sorted_rows(
            run_duckdb_query(data_dir, f"SELECT doc_id, {column} FROM labels")
        )
    )
    results = job(spark, data_dir).collect()
    assert [(len(results),)] == collect_sorted_rows(
        run_duckdb_query(data_dir, "SELECT count(*) FROM documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in results
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in results
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= least_f1
