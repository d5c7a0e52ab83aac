"""Toxicity classification with a single multilingual CNN and per-language thresholds.

The score depends only on the text. The model is less confident in languages with few examples, so the
rejection threshold is calibrated per language, using all labelled rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import map_texts, null_to_empty, unwrap_rows, wrap_rows
from millrace.llm.labels import sample_labelled_docs, join_labels
from millrace.llm.text_cnn import TextCnnConfig, TextCnn
from millrace.operators.skew import lookup
from millrace.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / NUM_THRESHOLD_LEVELS.
NUM_THRESHOLD_LEVELS = 100
# Minimum labelled rows per class for a language to get its own threshold.
MIN_EXAMPLES = 20
SAMPLE_SCHEMA = pa.schema(
    {"draw": pa.int64(), "label": pa.int32(), "text": pa.string()}
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 24 << 20,
    architecture: TextCnnConfig = TextCnnConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextCnn:
    """Train the classifier on a sample of at most ``max_rows`` texts and ``max_bytes`` total bytes.

    ``labels`` has the id column and ``label`` (1 for toxic). Null ids and labels are ignored, texts are
    deduplicated, and conflicting labels resolve to 1. If only one class is present, every text gets that
    score. With no labels, every text scores 0.
    """
    sample, offset = sample_labelled_docs(
        docs, labels, max_rows, max_bytes, id_col, text_col
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(SAMPLE_SCHEMA) for batch in batches), SAMPLE_SCHEMA
        ).sort_by("draw")
        model = TextCnn.fit(
            table["text"].combine_chunks(),
            table["label"].to_numpy(),
            architecture,
            offset,
        )
        yield pa.record_batch({"model": [model.to_bytes()]})

    # Train on the bounded sample in a single task, so only the fitted model is collected to the driver.
    training_df = sample.select(
        "draw", "label", F.make_valid_utf8("text").alias("text")
    ).repartition(1)
    model_rows = training_df.mapInArrow(train, "model binary").collect()
    return (
        TextCnn.from_bytes(model_rows[0].model)
        if model_rows
        else TextCnn.certain(False)
    )


def toxicity_score(text: Column | str, model: TextCnn) -> Column:
    """Return the probability that a text is toxic. Null is scored as an empty string."""
    return map_texts(text, lambda texts: pa.array(model.probabilities(texts)), "double")


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    language_col: str = "lang",
) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximizes F1 for each ``language``, using all labelled rows.

    Ties go to the threshold closest to 0.5. A null language is treated as "", and languages with too few
    examples are omitted. Scores are bucketed and counted first, so language skew adds no cost.
    """
    score_bucket = F.expr(
        f"int(least(floor(score * {NUM_THRESHOLD_LEVELS}), {NUM_THRESHOLD_LEVELS - 1})) AS level"
    )
    bucketed = materialize(
        scored.select(
            id_col, null_to_empty(language_col).alias("language"), score_bucket
        )
    )
    bucket_counts = (
        join_labels(bucketed, labels, id_col, spread_by="level")
        .groupBy("language", "level")
        .agg(F.expr("sum(label) AS toxic"), F.expr("count(*) AS n"))
    )
    agg_exprs = [
        "sum(toxic) AS toxic",
        "sum(n) AS n",
        "sum(IF(level >= cut, toxic, 0)) AS caught",
    ]
    agg_exprs.append("sum(IF(level >= cut, n, 0)) AS rejected")
    sort_order = [
        F.expr("2 * caught / (toxic + rejected)").desc(),
        F.abs(F.col("cut") - NUM_THRESHOLD_LEVELS * DEFAULT_THRESHOLD),
    ]
    return materialize(
        bucket_counts.withColumn(
            "cut", F.expr(f"explode(sequence(1, {NUM_THRESHOLD_LEVELS - 1}))")
        )
        .groupBy("language", "cut")
        .agg(*map(F.expr, agg_exprs))
        .filter(f"least(toxic, n - toxic) >= {MIN_EXAMPLES}")
        .withColumn(
            "choice",
            F.row_number().over(
                Window.partitionBy("language").orderBy(*sort_order, "cut")
            ),
        )
        .filter("choice = 1")
        .selectExpr("language", f"cut / {NUM_THRESHOLD_LEVELS} AS threshold")
    )


def apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, language_col: str = "lang"
) -> DataFrame:
    """Add or replace ``threshold`` (0.5 for unlisted languages) and ``rejected`` (``score >= threshold``)."""
    return unwrap_rows(
        _flag_rejected(scored, F.col("score"), thresholds, language_col),
        "threshold",
        "rejected",
    )


def drop_toxic(
    docs: DataFrame,
    model: TextCnn,
    thresholds: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Return the rows that score below their language's threshold, unchanged and with duplicates preserved."""
    return unwrap_rows(
        _flag_rejected(
            docs, toxicity_score(text_col, model), thresholds, language_col
        ).filter("NOT rejected")
    )


def _flag_rejected(
    df: DataFrame, score: Column, thresholds: DataFrame, language_col: str
) -> DataFrame:
    keyed = wrap_rows(df, score=score, language=null_to_empty(language_col))
    joined = lookup(keyed, thresholds, ["language"], spread_by="score", how="left")
    return joined.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", F.expr("score >= threshold")
    )
