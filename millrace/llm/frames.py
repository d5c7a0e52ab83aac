"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import iter_row_chunks, to_utf8_bytes
from millrace.session import overriding
from millrace.sources.scratch import Workspace

CHUNK_BYTES = 1 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def tidy_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in which Spark deletes each step's shuffle files as soon as its table is written."""
    with Workspace(spark) as workspace, overriding(spark, SHUFFLE_CLEANUP_CONF):
        yield workspace


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps an array of texts to one value per text.

    Texts are passed whole, in chunks of about ``chunk_bytes``, which bounds the function's memory regardless of
    Spark's batch size. Nulls are replaced with empty strings and invalid UTF-8 with U+FFFD.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_row_chunks(to_utf8_bytes(batch)[1], chunk_bytes):
                yield func(batch[chunk])
        # Python workers are reused, so release this task's memory before the worker goes idle.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and evaluate it twice.
    return apply_in_chunks.asNondeterministic()(
        F.make_valid_utf8(null_to_empty(text_col))
    )


def null_to_empty(text_col: Column | str) -> Column:
    return F.coalesce(text_col, F.lit(""))


def text_digest(text_col: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of the full text. Null is hashed as the empty string."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text_col), 256), 1, 32))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the original columns from ``row`` and append ``result_cols``, replacing columns of the same name."""
    replaced_names = {result_col.rpartition(".")[2] for result_col in result_cols}
    original_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in original_names], *result_cols
    )
