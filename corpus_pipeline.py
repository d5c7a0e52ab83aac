"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
data directory. The classifiers are trained on that directory's ``documents`` and ``labels`` tables, and
``benchmark`` is read from there too. The four filter stages return rows of ``docs`` unchanged, including any
extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.labels import join_labels
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import drop_low_quality, fit_quality
from millrace.llm.queries import packing_layout
from millrace.llm.tables import (
    QUALITY_TARGET,
    TOXICITY_TARGET,
    read_documents,
    read_table,
)
from millrace.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from millrace.operators.skew import ensure_min_parallelism
from millrace.sources.scratch import Workspace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    labels = TOXICITY_TARGET.training_labels(spark, sf_dir)
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    labelled = join_labels(
        read_documents(spark, sf_dir, "lang"), labels, "doc_id", spread_by="text"
    )
    scored = labelled.withColumn("score", toxicity_score("text", model))
    return drop_toxic(
        ensure_min_parallelism(docs), model, calibrate_thresholds(scored, labels)
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below 0.7."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        QUALITY_TARGET.training_labels(spark, sf_dir),
    )
    return drop_low_quality(ensure_min_parallelism(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group."""
    return drop_near_duplicates(ensure_min_parallelism(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(
        ensure_min_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 4096 tokens."""
    return packing_layout(ensure_min_parallelism(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        with workspace.capturing():
            for _, stage in STAGES:
                docs = workspace.save(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(docs)
