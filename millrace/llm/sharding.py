"""Assign documents to shards that are balanced by byte, token and row count.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for vector bin
packing", 2011): largest first, each group goes to the shard whose residual capacity best matches its demand.
The few heavy groups are placed together on the driver. Light groups are hashed into batches, and each batch fills
a proportional share of the residual capacity, so batches run in parallel and still produce balanced shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import text_digest, unwrap_rows, wrap_rows
from millrace.operators.scans import Span, row_count, scan
from millrace.operators.skew import lookup
from millrace.sources.scratch import Workspace, materialize

DIMENSIONS = ["bytes", "tokens", "n_rows"]
# Relative priority of the dimensions when they cannot all be balanced.
DIMENSION_WEIGHTS = np.array([16.0, 1.0, 1.0])
# A group that exceeds this multiple of the shard capacity in any dimension is split into individual rows.
MAX_SHARES = np.array([1.0, 2.0, 2.0])
# A group is heavy above this fraction of the shard capacity, so there are at most 3 * 100 heavy groups per shard.
HEAVY_SHARE = 1 / 100
GROUPS_PER_BATCH = 20_000
# Number of passes that remove and reassign each group, given the placement of all the others.
REFINEMENT_PASSES = 3


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column,
    tokens: Column,
    group: Column,
    batch_groups: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Add or replace ``shard`` (0-based) and ``slot``, the row's contiguous index within its shard.

    ``size`` and ``tokens`` measure each row; null or negative values count as 0. Rows with the same ``group`` (cast
    to string, null as empty) share a shard, unless they exceed one shard's bytes or twice its tokens or rows.
    All rows are preserved, including duplicates. Ties go to the lower shard, and some shards stay empty if there
    are too few groups. The rows are written once and shuffled once, so pass only the columns that you need.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    measured = materialize(
        wrap_rows(
            docs,
            no=F.monotonically_increasing_id(),
            grp=text_digest(group.cast("string")),
            bytes=F.greatest(size.cast("long"), F.lit(0)),
            tokens=F.greatest(tokens.cast("long"), F.lit(0)),
            n_rows=F.lit(1).cast("long"),
        )
    )
    demands = measured.drop("row")
    capacity = np.maximum(_compute_totals(demands)[0], 1) / n_shards
    with Workspace(docs.sparkSession) as workspace:
        # Safe to broadcast: there are fewer than two oversized groups per shard.
        oversized = workspace.save(
            _sum_group_demands(demands)
            .filter(_exceeds_limits(MAX_SHARES * capacity))
            .selectExpr("grp", "true AS is_split")
        )
        group_key = F.expr("IF(is_split, concat(grp, binary(string(no))), grp)")
        demands = demands.join(F.broadcast(oversized), "grp", "left").withColumn(
            "grp", group_key
        )
        group_shards = workspace.save(
            _place_groups(
                workspace.save(_sum_group_demands(demands)),
                capacity,
                n_shards,
                batch_groups,
            )
        )
        row_shards = workspace.save(
            lookup(
                demands.select("no", "grp"), group_shards, ["grp"], spread_by="no"
            ).drop("grp")
        )
        slots = materialize(
            scan(row_shards, ["shard"], ["no"], slot=row_count(Span.BEFORE))
        )
    return unwrap_rows(measured.join(slots, "no"), "shard", "slot")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``shard=<n>/part=<k>`` partitions sorted by slot, one task per part. ``output_dir`` must not exist."""
    parts = sharded.withColumn("part", F.expr(f"slot DIV {rows_per_file}")).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)


def place_by_dot_product(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the bin for each demand. Inputs are in units of shard capacity, and ``residual`` is updated in place."""
    weighted = demands * DIMENSION_WEIGHTS
    largest_first = np.argsort(-weighted.sum(axis=1), kind="stable").tolist()
    bins = np.empty(len(demands), np.int32)
    for is_placed in [False] + [True] * REFINEMENT_PASSES:
        for item in largest_first:
            if is_placed:
                residual[bins[item]] += demands[item]
            bins[item] = best_bin = (residual @ weighted[item]).argmax()
            residual[best_bin] -= demands[item]
    return bins


def _place_groups(
    groups: DataFrame, capacity: np.ndarray, n_shards: int, batch_groups: int
) -> DataFrame:
    def normalize_demands(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) / capacity
        )

    schema = "grp binary, shard int"
    is_heavy = _exceeds_limits(HEAVY_SHARE * capacity)
    residual = np.ones((n_shards, len(DIMENSIONS)))
    heavy = groups.filter(is_heavy).toArrow().sort_by("grp")
    heavy_shards = pa.table(
        {
            "grp": heavy["grp"],
            "shard": place_by_dot_product(normalize_demands(heavy), residual),
        }
    )

    light = groups.filter(~is_heavy)
    light_total, n_light = _compute_totals(light)

    def place_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("grp")
        demands = normalize_demands(batch)
        batch_residual = (
            residual * demands.sum(axis=0) * capacity / np.maximum(light_total, 1)
        )
        # Permute the shards per batch so that small imbalances do not accumulate on the same shards.
        order = (
            np.random.default_rng(batch["batch"][0].as_py())
            .permutation(n_shards)
            .astype(np.int32)
        )
        return pa.table(
            {
                "grp": batch["grp"],
                "shard": order[place_by_dot_product(demands, batch_residual[order])],
            }
        )

    n_batches = max(1, math.ceil(n_light / batch_groups))
    batches = light.withColumn(
        "batch", F.expr(f"pmod(xxhash64(grp), {n_batches})")
    ).groupBy("batch")
    return batches.applyInArrow(place_batch, schema).union(
        groups.sparkSession.createDataFrame(heavy_shards, schema)
    )


def _sum_group_demands(df: DataFrame) -> DataFrame:
    return df.groupBy("grp").agg(*[F.sum(name).alias(name) for name in DIMENSIONS])


def _compute_totals(df: DataFrame) -> tuple[np.ndarray, int]:
    *sums, n_rows = df.selectExpr(
        *[f"coalesce(sum({name}), 0)" for name in DIMENSIONS], "count(*)"
    ).first()
    return np.array(sums, float), n_rows


def _exceeds_limits(limits: np.ndarray) -> Column:
    return F.expr(
        " OR ".join(
            f"{name} > {limit!r}D" for name, limit in zip(DIMENSIONS, limits.tolist())
        )
    )
