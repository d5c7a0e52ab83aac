"""Sample size-limited training sets from labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import null_to_empty
from millrace.operators.skew import lookup
from millrace.sources.scratch import Workspace


def join_labels(
    df: DataFrame, labels: DataFrame, id_col: str, spread_by: str
) -> DataFrame:
    """Inner join the binary ``label`` from ``labels`` on ``id_col``. Nulls are ignored and conflicts resolve to 1."""
    valid_labels = labels.select(
        id_col, F.expr("int(boolean(label)) AS label")
    ).dropna()
    return lookup(
        df,
        valid_labels.groupBy(id_col).agg(F.max("label").alias("label")),
        [id_col],
        spread_by,
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, float]:
    """Sample distinct, untruncated texts with their ``label``, up to ``max_rows`` rows and ``max_bytes`` in total.

    The sample is stratified: each class gets half of both limits, so the minority class stays represented.
    Returns the sample and the offset to add to a model's log odds to correct for this rebalancing. Rows are
    selected by ``draw``, a hash of the text, so the result is independent of input order and partitioning.
    """
    text = null_to_empty(text_col)
    texts = docs.select(id_col, text.alias("text"), F.xxhash64(text).alias("draw"))
    sizes = texts.select(id_col, "draw", F.octet_length("text").alias("bytes")).filter(
        f"bytes <= {max_bytes // 2}"
    )
    with Workspace(docs.sparkSession) as workspace:
        labelled = join_labels(workspace.save(sizes), labels, id_col, spread_by="draw")
        deduped = workspace.save(
            labelled.groupBy("draw").agg(
                F.max("label").alias("label"), F.max("bytes").alias("bytes")
            )
        )
        class_counts = dict(deduped.groupBy("label").count().collect())
        selected, sampling_rates = [], []
        for label in (0, 1):
            rows = (
                deduped.filter(f"label = {label}")
                .orderBy("draw")
                .limit(max_rows // 2)
                .toArrow()
            )
            selected.append(
                rows.filter(
                    np.cumsum(rows["bytes"].to_numpy()) <= max_bytes // 2
                ).drop_columns("bytes")
            )
            sampling_rates.append(
                max(len(selected[-1]), 1) / class_counts.get(label, 1)
            )
    sample_keys = F.broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(selected).combine_chunks())
    )
    sample = (
        texts.join(sample_keys, "draw")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    return sample, float(np.log(sampling_rates[0] / sampling_rates[1]))
