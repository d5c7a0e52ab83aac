"""Text quality classifier using gradient-boosted trees over text statistics.

Features are computed on the executors, so only a bounded feature matrix is collected for training.
Scoring takes a single scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from millrace.llm.arrays import to_list_array
from millrace.llm.boosting import BoostingConfig, Forest, fit_forest
from millrace.llm.frames import map_texts, unwrap_rows, wrap_rows
from millrace.llm.labels import sample_labelled_docs
from millrace.llm.text_statistics import text_statistics

MIN_QUALITY_SCORE = 0.7


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 1 << 30,
    config: BoostingConfig = BoostingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Forest:
    """Train the quality classifier on at most ``max_rows`` texts totalling at most ``max_bytes``.

    ``labels`` has the id column and ``label`` (1 for high quality). Null ids and labels are ignored, identical
    texts are deduplicated, and conflicting labels resolve to 1. If only one class occurs, every text gets that
    score; without any labels, every text scores 1.
    """
    sample, offset = sample_labelled_docs(
        docs, labels, max_rows, max_bytes, id_col, text_col
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    features_df = sample.select(
        "draw",
        "label",
        map_texts("text", extract_features, "array<double>").alias("values"),
    )
    table = features_df.toArrow().sort_by("draw")
    features = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(max(len(table), 1), -1)
    )
    return fit_forest(features, table["label"].to_numpy(), config, offset)


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the probability, from 0 to 1, that a text is high quality. Null is scored as an empty string."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )


def drop_low_quality(
    docs: DataFrame,
    model: Forest,
    min_score: float = MIN_QUALITY_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged and with duplicates preserved."""
    scored = wrap_rows(docs, score=quality_score(text_col, model))
    return unwrap_rows(scored.filter(scored["score"] >= min_score))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))
