"""Test table storage under reruns, retries and compaction."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from millrace.plans.deliveries import route_messages
from millrace.plans.payments import paid_orders
from millrace.plans.words import WordCountTable
from millrace.session import overriding
from millrace.sources import scratch
from millrace.sources.stores import (
    BatchLog,
    HighWaterMark,
    KeyedTable,
    publish,
    read_published,
)
from millrace.sources.timelines import TimeIndexedLog
from millrace.streaming.runner import BATCH_SETTINGS
from tests.support import collect_sorted_rows, count_scanned_rows


def names_in(directory) -> set[str]:
    return {path.name for path in directory.iterdir()}


def test_batch_append_is_idempotent(spark, frame, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", "n long")
    assert collect_sorted_rows(log.read()) == []
    for batch_id, value in [(0, 1), (0, 99), (1, 2)]:
        log.append(batch_id, frame("n long", [(value,)]))
    assert collect_sorted_rows(log.read()) == [(1, 0), (2, 1)]
    with pytest.raises(FileExistsError, match="another state"):
        log.append(0, frame("n long", []))


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, frame, tmp_path, frequent_snapshots
):
    table = KeyedTable(spark, str(tmp_path), "key long, value long", ["key"])
    rng, expected = random.Random(6), {0: -1, 20: -1}
    table.seed(frame("key long, value long", list(expected.items())))
    for batch_id in range(9):
        expected_before = dict(expected)
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
        for _attempt in range(2):
            table.merge(
                batch_id, frame("key long, value long, deleted boolean", changes)
            )
        assert dict(collect_sorted_rows(table.read(before=batch_id))) == expected_before
    assert dict(collect_sorted_rows(table.read())) == expected
    assert names_in(tmp_path / "snapshots") == {"batch=5", "batch=7"}
    assert names_in(tmp_path / "changes") == {"batch=6", "batch=7", "batch=8"}


def test_expired_rows_are_dropped_from_next_snapshot(
    spark, frame, tmp_path, frequent_snapshots
):
    table = KeyedTable(spark, str(tmp_path), "key long", ["key"])
    for batch_id in range(3):
        table.merge(
            batch_id,
            frame("key long", [(batch_id,)]),
            retain=lambda df: df.filter("key > 0"),
        )
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_expire_preserves_batches_from_earlier_runs(spark, frame, tmp_path):
    BatchLog(spark, str(tmp_path), "n long").append(0, frame("n long", []))
    resumed = BatchLog(spark, str(tmp_path), "n long")
    resumed.append(1, frame("n long", []))
    resumed.expire(before=2)
    assert resumed.batches() == [0]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(1, numPartitions=1).selectExpr(
                "bigint(raise_error('broken')) AS id"
            ),
            str(tmp_path),
        )
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,), (1,)]
    assert names_in(tmp_path) == {"v1"}


def test_paid_orders_rerun_is_idempotent(spark, small_data, tmp_path):
    first_result = collect_sorted_rows(paid_orders(spark, small_data, str(tmp_path)))
    paid_orders(spark, small_data, str(tmp_path))
    assert (
        collect_sorted_rows(read_published(spark, f"{tmp_path}/paid_orders"))
        == first_result
    )


def test_routed_messages_are_partitioned_by_branch(spark, small_data, tmp_path):
    route_messages(spark, small_data, str(tmp_path))
    assert {"branch=graph", "branch=update", "branch=other"} <= names_in(
        tmp_path / "routed_messages" / "v1"
    )


def test_repeated_or_overlapping_loads_are_not_double_counted(spark, frame, tmp_path):
    lines = [(1, "a b"), (2, "b"), (3, None), (4, "c a a")]
    for load in (lines[:2], lines[:2], lines[2:3], lines[1:], lines[:1]):
        WordCountTable(spark, str(tmp_path)).add_load(
            frame("pos long, text string", load)
        )
    table = WordCountTable(spark, str(tmp_path))
    assert collect_sorted_rows(table.read()) == [("a", 3, 4), ("b", 2, 2), ("c", 1, 4)]
    assert table.applied_pos() == 4


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in path for path in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def as_in_a_batch(spark):
    with overriding(spark, BATCH_SETTINGS | {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.parametrize("stored", [300_000, 3_000_000])
def test_key_lookup_cost_is_independent_of_table_size(
    spark, frame, tmp_path, as_in_a_batch, stored
):
    table = KeyedTable(
        spark, str(tmp_path), "followee long, follower long", ["followee", "follower"]
    )
    table.seed(
        spark.range(stored).selectExpr(
            f"id % {stored // 10} AS followee", "id AS follower"
        )
    )
    table.merge(0, frame("followee long, follower long", [(0, -1)]))
    matched_df = table.read_matching(
        frame("followee long", zip(range(0, stored // 10, stored // 200)))
    )
    assert count_scanned_rows(matched_df) <= 20 * 1200
    assert matched_df.count() == 20 * 10 + 1


def test_data_skipping_handles_scattered_and_outlier_keys(
    spark, frame, tmp_path, as_in_a_batch
):
    table = KeyedTable(spark, str(tmp_path), "pos long", ["pos"])
    num_rows = 3_000_000
    table.seed(spark.range(num_rows).toDF("pos"))
    scattered_keys = range(0, num_rows, 5000)
    recent_and_outlier_keys = [7, *range(num_rows - 20_000, num_rows)]
    for keys, max_scanned_rows in [
        (scattered_keys, 600 * 1200),
        (recent_and_outlier_keys, 25_000),
        ([], 0),
    ]:
        matched_df = table.read_matching(frame("pos long", zip(keys)))
        assert count_scanned_rows(matched_df) <= max_scanned_rows
        assert collect_sorted_rows(matched_df) == list(zip(keys))


def test_data_skipping_handles_outlier_string_keys(
    spark, frame, tmp_path, as_in_a_batch
):
    table = KeyedTable(spark, str(tmp_path), "order_id string", ["order_id"])
    num_rows = 400_000
    table.seed(
        spark.range(num_rows).selectExpr(
            "'ord-' || lpad(string(id), 6, '0') AS order_id"
        )
    )
    recent_keys = [f"ord-{i:06}" for i in range(num_rows - 10_000, num_rows)]
    for existing_keys, missing_keys in [
        (["ord-000005"], []),
        ([], ["", *map(chr, range(1, 111)), *"pqrsé😀"]),
    ]:
        matched_df = table.read_matching(
            frame("order_id string", zip(existing_keys + missing_keys + recent_keys))
        )
        assert count_scanned_rows(matched_df) <= 15_000
        assert collect_sorted_rows(matched_df) == list(zip(existing_keys + recent_keys))


def test_late_row_adds_only_its_time_bucket_to_scan(spark, tmp_path, as_in_a_batch):
    log = TimeIndexedLog(spark, f"{tmp_path}/log", "ts timestamp", f"{tmp_path}/index")
    day_seconds = 86400
    for batch_id in range(3):
        log.append(
            batch_id,
            spark.range(
                batch_id * day_seconds, (batch_id + 1) * day_seconds
            ).selectExpr("timestamp_seconds(id) AS ts"),
        )
    matched_df = log.near(
        spark.range(2).selectExpr(
            f"timestamp_seconds(id * {3 * day_seconds - 1}) AS ts"
        ),
        before=3,
    )
    assert not any("batch=1" in path for path in matched_df.inputFiles())
    assert matched_df.count() == 2 * 600
    assert count_scanned_rows(matched_df) < 4000


def test_high_water_mark_is_monotonic_and_idempotent_on_retry(spark, tmp_path):
    high_water_mark = HighWaterMark(spark, str(tmp_path))
    assert [
        high_water_mark.advance(*update)
        for update in enumerate([None, -5, -9, 7, None, 8, 9])
    ] == [None, -5, -5, 7, 7, 8, 9]
    resumed = HighWaterMark(spark, str(tmp_path))
    assert (resumed.before(6), resumed.advance(6, 9), resumed.before(7)) == (8, 9, 9)
