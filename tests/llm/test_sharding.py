"""Test that shards preserve all rows, have contiguous slots and are balanced in bytes, tokens and rows."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.sharding import assign_shards, write_shards
from tests.support import run_duckdb_query, collect_sorted_rows

ROW_SCHEMA = "name string, size long, n_tokens long"
MEASURES = {"size": "size", "tokens": "n_tokens", "group": "name"}


def shard(df, n_shards: int, **options):
    return assign_shards(
        df,
        n_shards,
        **{name: F.col(column) for name, column in MEASURES.items()},
        **options,
    )


def measure_imbalance(sharded, n_shards: int) -> list[float]:
    """Return the maximum relative deviation from the mean in bytes, tokens and rows, asserting contiguous slots."""
    slots = defaultdict(list)
    totals = [Counter(), Counter(), Counter()]
    for shard_id, slot, *amounts in collect_sorted_rows(
        sharded.select("shard", "slot", "size", "n_tokens", F.lit(1))
    ):
        slots[shard_id].append(slot)
        for total, amount in zip(totals, amounts):
            total[shard_id] += amount or 0
    assert sorted(slots) == list(range(n_shards))
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return [
        max(abs(n * n_shards / total.total() - 1) for n in total.values())
        for total in totals
    ]


def test_balances_independent_dimensions_and_splits_only_oversized_groups(
    table, at_scale
):
    rng = random.Random(4)
    rows = [
        (f"g{i // 2}", int(rng.lognormvariate(6, 1)), int(rng.lognormvariate(4, 1)))
        for i in range(6000)
    ]
    rows += (
        [("hot", 500, 100)] * 3000
        + [("heavy", 60_000, 10)] * 4
        + [(None, None, None)] * 2
    )
    sharded = shard(
        table(ROW_SCHEMA, rows, clashing="shard no grp bytes row"), 8, batch_groups=500
    )
    assert max(measure_imbalance(sharded, 8)) < 0.02
    assert Counter(
        collect_sorted_rows(sharded.select("name", "size", "n_tokens"))
    ) == Counter(rows)
    shards_per_group = sharded.groupBy("name").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert collect_sorted_rows(shards_per_group.filter("shards > 1")) == [("hot", 8)]


def test_fewer_rows_than_shards_and_empty_table(table):
    assert collect_sorted_rows(
        shard(table(ROW_SCHEMA, [("a", 9, 1), ("b", 5, 1)]), 5).select("shard", "slot")
    ) == [(0, 0), (1, 0)]
    assert shard(table(ROW_SCHEMA, []), 5).count() == 0


def test_query_shards_are_balanced_and_round_trip_through_parquet(
    spark, medium_data, tmp_path
):
    sharded = queries.balanced_shards(spark, medium_data)
    texts = collect_sorted_rows(
        run_duckdb_query(medium_data, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert (
        collect_sorted_rows(sharded.select("doc_id", "size", "text_crc32")) == expected
    )
    measure_imbalance(sharded, 40)
    sizes = [size for _, size, _ in expected]
    max_shard_size = max(
        total for _, total in collect_sorted_rows(sharded.groupBy("shard").sum("size"))
    )
    assert max_shard_size <= max(1.05 * sum(sizes) / 40, max(sizes))

    write_shards(sharded, f"{tmp_path}/shards", rows_per_file=20)
    assignment_cols = ["doc_id", "shard", "slot"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(assignment_cols)
    ) == collect_sorted_rows(sharded.select(assignment_cols))
