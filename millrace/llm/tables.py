"""Readers for the corpus tables in a data directory, and settings shared by the queries and the pipeline."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.skew import ensure_min_parallelism

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``extra_cols``, partitioned across all cores even if stored in one small file."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: environment variable ``TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


@dataclass(frozen=True)
class Target:
    """A target column of the ``labels`` table, and the fold of documents that is held out from training."""

    column: str
    n_folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        """Test for the held-out fold, using the CRC-32 of ``doc_id`` as a string. A null id belongs to no fold."""
        return F.expr(
            f"crc32(string(doc_id)) % {self.n_folds} <=> {self.held_out_fold}"
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels")
        return labels.filter(~self.is_held_out()).select(
            "doc_id", F.col(self.column).alias("label")
        )


TOXICITY_TARGET = Target("toxic", n_folds=5, held_out_fold=0)
QUALITY_TARGET = Target("quality", n_folds=4, held_out_fold=2)
