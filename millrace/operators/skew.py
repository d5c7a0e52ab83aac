"""Utilities for handling data skew caused by hot keys.

A small sample of the input identifies keys with too many rows for one task, along with boundaries
that split their rows into *slices* of roughly equal size. Window functions then run per slice
(:mod:`millrace.operators.scans`), and joins use one salt value per slice. Other keys are
unaffected. Sampling only affects partitioning: results are exact for any choice of boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from millrace.session import get_parallelism
from millrace.sources.scratch import materialize

SLICE = "_slice"
SALT = "_salt"

MIN_SLICE_ROWS_SETTING = "spark.millrace.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
BROADCAST_BYTES_SETTING = "spark.millrace.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Skip sampling when the input size is at most this many bytes times the minimum rows per slice.
SMALL_BYTES_PER_ROW = 100

# Slices are hash-partitioned, so each task needs several of them for the load to balance.
SLICES_PER_TASK = 8
# Sampled rows per slice: enough to keep slice sizes within about 20% of each other.
SAMPLES_PER_SLICE = 32
# Rows per slice that an expensive ``expand`` step must produce; oversampled because its output is clustered.
EXPANDED_ROWS_PER_SLICE = 2000
# Limits the size of the sample, the boundary table and every broadcast derived from it.
MAX_SLICES = 50_000
# Chunk size that ``explode_range`` uses to distribute long ranges across partitions.
RANGE_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys`` and their slice boundaries (``cuts``) on the ``order`` columns.

    Falsy if there are no hot keys. Salting a join is cheap, so every hot key is salted. Slicing a scan
    needs a second pass, which is only worthwhile if a single key overloads a task (``overloads_a_task``).
    ``has_large_ties`` indicates that a single value of ``order`` fills an entire slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    overloads_a_task: bool = False
    has_large_ties: bool = False

    def __bool__(self) -> bool:
        return self.cuts is not None

    def sliced(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add ``_slice``: 0 for non-hot keys, otherwise an ID that increases with ``order`` and is unique across keys.

        With ``how="inner"``, only rows with hot keys are returned.
        """
        if not self:
            return (rows if how == "left" else rows.limit(0)).withColumn(
                SLICE, F.lit(0)
            )
        sort_key = F.expr(f"IF(_cuts IS NULL, NULL, struct({', '.join(self.order)}))")
        sliced_df = self._with_cuts(rows, how).withColumns(
            {"_point": sort_key, SLICE: F.lit(0)}
        )
        # Binary search over the key's boundaries, unrolled so that it stays in Spark's generated code.
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            reaches_boundary = f"get(_cuts, {SLICE} + {step - 1}) <= _point"
            sliced_df = sliced_df.withColumn(
                SLICE, F.expr(f"{SLICE} + IF({reaches_boundary}, {step}, 0)")
            )
        return sliced_df.select(
            *rows.columns, F.expr(f"coalesce(_first + {SLICE}, 0)").alias(SLICE)
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        spread_by: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on ``keys`` and ``also_on``, salting hot keys by ``spread_by``, which should vary within a key."""
        return self.join_salted(self.salted(rows, spread_by), table, how, also_on)

    def salted(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add the salt column. First step of :meth:`join`, for rows that are partitioned once and joined repeatedly."""
        if not self:
            return rows
        salt_expr = (
            f"IF(_cuts IS NULL, 0, pmod(hash({spread_by}), size(_cuts) + 1)) AS {SALT}"
        )
        return self._with_cuts(rows, "left").selectExpr(*rows.columns, salt_expr)

    def join_salted(
        self,
        salted_df: DataFrame,
        table: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Replicate the hot-key rows of ``table`` for each salt value, then join. Second step of :meth:`join`."""
        if self:
            salt_expr = (
                f"explode(sequence(0, IF(_cuts IS NULL, 0, size(_cuts)))) AS {SALT}"
            )
            table = self._with_cuts(table, "left").selectExpr(*table.columns, salt_expr)
        return salted_df.join(table, [*self.salted_keys, *also_on], how).drop(SALT)

    @property
    def salted_keys(self) -> list[str]:
        return [*self.keys, SALT] if self else list(self.keys)

    def refined(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "HotKeys":
        """Find hot keys for a scan on a finer-grained key, skipping sampling if the current key needs no slicing."""
        return (
            find_hot_keys(rows, keys, order)
            if self.overloads_a_task
            else HotKeys(keys, order)
        )

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result if slicing will make the next step read it several times."""
        return materialize(rows) if self.overloads_a_task else rows

    def every_slice(self) -> DataFrame:
        """Return the ``keys`` and ``_slice`` columns for every slice of every hot key."""
        key_exprs = [f"_hot_{key} AS {key}" for key in self.keys]
        return self.cuts.selectExpr(
            *key_exprs, f"explode(sequence(_first, _first + size(_cuts))) AS {SLICE}"
        )

    def _with_cuts(self, rows: DataFrame, how: str) -> DataFrame:
        if not self.keys:
            return rows.withColumns(
                {"_cuts": self.cuts.select("_cuts").scalar(), "_first": F.lit(1)}
            )
        join_condition = reduce(
            and_, [F.expr(f"{key} <=> _hot_{key}") for key in self.keys]
        )
        return rows.join(F.broadcast(self.cuts), join_condition, how)


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough for a single task, without triggering a Spark job.

    Uses the input and output size estimates shown by ``explain("cost")``, which are very large when unknown.
    """
    return max(planned_bytes(rows)) <= _get_min_slice_rows(rows) * SMALL_BYTES_PER_ROW


def planned_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the optimizer's input and output size estimates for ``rows``. PySpark's public API only prints them."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    return (
        sum(
            leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
        ),
        plan.stats().sizeInBytes(),
    )


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> HotKeys:
    """Sample ``rows`` to find keys with too many rows for one task. Null is treated as a regular key.

    Re-reads the key and order columns, so ``rows`` should be cheap to compute: a scan or a materialized result.
    If the keys come from an expensive transformation, pass it as ``expand`` to run it on a sample only.
    With no keys, the whole input is treated as one group and is always sliced.
    """
    if keys and not expand and is_small(rows):
        return HotKeys(keys, order)
    n_slices = min(SLICES_PER_TASK * get_parallelism(rows.sparkSession), MAX_SLICES)
    min_slice_rows = (
        _get_min_slice_rows(rows) if keys else max(1, rows.count() // n_slices)
    )
    sample_rate = min(1.0, SAMPLES_PER_SLICE / min_slice_rows)
    presample_rate = (
        min(1.0, EXPANDED_ROWS_PER_SLICE / min_slice_rows) if expand else 1.0
    )
    if expand:
        rows = expand(rows.sample(presample_rate, seed=1))
    # The sample is dense enough for the smallest slices and also provides the row count estimate.
    sample = (
        rows.select(*dict.fromkeys([*keys, *order]))
        .sample(sample_rate / presample_rate, seed=0)
        .persist()
    )
    try:
        total_rows = int(sample.count() / sample_rate)
        slice_rows = max(min_slice_rows, math.ceil(total_rows / n_slices))
        return (
            _compute_slice_boundaries(
                sample, keys, order, sample_rate, slice_rows, total_rows
            )
            if total_rows >= 2 * slice_rows
            else HotKeys(keys, order)
        )
    finally:
        sample.unpersist()


def _compute_slice_boundaries(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_rate: float,
    slice_rows: int,
    total_rows: int,
) -> HotKeys:
    """Estimate a boundary every ``slice_rows`` rows of each key, from a sample drawn at ``sample_rate``."""
    spark = sample.sparkSession
    step = min(SAMPLES_PER_SLICE, slice_rows)
    boundaries = (
        sample.sample(min(1.0, step / (slice_rows * sample_rate)), seed=2)
        .withColumn(
            "_sample_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(f"_sample_no % {step} = 0")
        .groupBy(*[F.col(key).alias(f"_hot_{key}") for key in keys])
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .withColumn(
            "_tied",
            F.expr(
                "exists(transform(_cuts, (cut, i) -> cut <=> get(_cuts, i + 1)), same -> same)"
            ),
        )
        .toArrow()
    )
    counts = pc.list_value_length(boundaries["_cuts"]).to_pylist()
    if not any(counts):
        return HotKeys(keys, order)
    first_slice_ids = pa.array(
        accumulate((count + 1 for count in counts[:-1]), initial=1), pa.int32()
    )
    boundaries_df = spark.createDataFrame(
        boundaries.drop_columns("_tied").append_column("_first", first_slice_ids)
    )
    overloads_a_task = max(counts) * slice_rows * get_parallelism(spark) >= total_rows
    return HotKeys(
        keys,
        order,
        boundaries_df,
        max(counts),
        overloads_a_task,
        has_large_ties=pc.any(boundaries["_tied"]).as_py(),
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast, scanning it to estimate its size."""
    max_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes = sum(
        (_estimate_bytes(F.col(field.name), field.dataType) for field in table.schema),
        F.lit(16),
    )
    return (table.select(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(8),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        data_bytes = F.array_size(value).cast("long") * 8
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    else:
        data_bytes = F.lit(0)
    return F.coalesce(data_bytes.cast("long"), F.lit(0)) + 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = "pos",
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, broadcasting the table if it fits and shuffling otherwise.

    The shuffle join salts hot keys by the ``spread_by`` column; pass None if the keys cannot be skewed.
    """
    if not is_small(rows):
        if fits_broadcast(table):
            return rows.join(F.broadcast(table), list(keys), how)
        if spread_by:
            return find_hot_keys(rows, keys, [spread_by]).join(
                rows, table, spread_by, how
            )
    return rows.join(table, list(keys), how)


def explode_range(
    rows: DataFrame, output_col: str, first: Column, last: Column, may_be_long: bool
) -> DataFrame:
    """Return one row per integer from ``first`` to ``last`` inclusive. Requires ``first <= last``.

    If ``may_be_long`` is true, long ranges are split into chunks and repartitioned before being exploded,
    which reads ``rows`` twice.
    """
    if not may_be_long:
        return rows.withColumn(output_col, F.explode(F.sequence(first, last)))
    is_long = last - first >= RANGE_CHUNK_SIZE
    start = F.col("_start")
    chunks = rows.filter(is_long).withColumn(
        "_start", F.explode(F.sequence(first, last, F.lit(RANGE_CHUNK_SIZE)))
    )
    repartitioned = chunks.repartition(
        get_parallelism(rows.sparkSession), *chunks.columns
    )
    exploded_chunks = explode_range(
        repartitioned,
        output_col,
        start,
        F.least(last, start + (RANGE_CHUNK_SIZE - 1)),
        may_be_long=False,
    )
    return explode_range(
        rows.filter(~is_long), output_col, first, last, may_be_long=False
    ).union(exploded_chunks.drop("_start"))


def choose_num_partitions(*inputs: DataFrame) -> int:
    """Choose a partition count where Spark cannot coalesce later: the session setting, capped for small inputs."""
    spark = inputs[0].sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if all(map(is_small, inputs))
        else configured
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than there are cores. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def _get_min_slice_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
