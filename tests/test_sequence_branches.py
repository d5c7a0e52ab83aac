"""Test routing messages to in-order and out-of-order logs, including crash recovery and rows scanned."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.operators.skew import BROADCAST_BYTES_SETTING, MIN_SLICE_ROWS_SETTING
from millrace.session import overriding
from millrace.sources import stores
from millrace.sources.files import FileSystem
from millrace.sources.logs import FEED_MESSAGES
from millrace.streaming.sequences import branch_logs, start_sequence_branches
from tests.support import append_to_log, at, collect_sorted_rows

SIZE_CONFIGS = {
    "small": {},
    "broadcast": {MIN_SLICE_ROWS_SETTING: "1"},
    "shuffled": {MIN_SLICE_ROWS_SETTING: "1", BROADCAST_BYTES_SETTING: "-1"},
}


@pytest.fixture
def send(spark, tmp_path):
    """Append a batch of ``(pos, stream_id, seq)`` messages and run the job on it."""

    def run(messages: list[tuple]) -> None:
        input_path = append_to_log(
            tmp_path,
            FEED_MESSAGES,
            [(*message, "Update", 7, None, at(0)) for message in messages],
        )
        start_sequence_branches(
            spark, input_path, f"{tmp_path}/output", f"{tmp_path}/state"
        ).awaitTermination()

    return run


def read_branch_tags(spark, tmp_path: Path) -> list[list[tuple]]:
    return [
        collect_sorted_rows(log.read().select("pos", "expected"))
        for log in branch_logs(spark, f"{tmp_path}/output")
    ]


def test_large_batch_is_not_rescanned_for_every_step(
    spark, tmp_path, send, rows_read, monkeypatch
):
    monkeypatch.setattr(stores, "SCANNED_WHOLE_BYTES", 0)
    messages = [(pos, pos % 100, 1 + pos // 100) for pos in range(10_000)]
    with overriding(spark, {MIN_SLICE_ROWS_SETTING: "500"}):
        send(messages[:100])
        assert rows_read(lambda: send(messages[100:])) < 4 * len(messages)
    assert read_branch_tags(spark, tmp_path) == [
        [(pos, seq) for pos, _, seq in messages],
        [],
    ]


@pytest.mark.parametrize("size", SIZE_CONFIGS)
def test_early_duplicate_and_invalid_sequence_numbers_are_out_of_order(
    spark, tmp_path, send, size
):
    with overriding(spark, SIZE_CONFIGS[size]):
        send([(0, 1, 1), (1, 1, 3), (2, 1, 3), (3, 1, None), (4, 2, 0), (5, 1, 6)])
        send([(6, 1, 1), (7, 1, 2), (8, 1, 2), (9, 1, 4), (10, 2, None), (11, 3, 1)])
        send([(12, 1, 5), (13, 1, 7), (14, 2, 1), (15, 3, -1)])
    assert read_branch_tags(spark, tmp_path) == [
        [(0, 1), (7, 2), (9, 4), (11, 1), (12, 5), (13, 7), (14, 1)],
        [(1, 2), (2, 2), (3, 2), (4, 1), (5, 2), (6, 2), (8, 4), (10, 1), (15, 2)],
    ]


def test_empty_branch_log_is_readable(spark, tmp_path, send):
    send([])
    send([(0, 1, None)])
    in_order_df, out_of_order_df = (
        spark.read.parquet(str(log_dir))
        for log_dir in sorted((tmp_path / "output").iterdir())
    )
    assert in_order_df.schema == out_of_order_df.schema
    assert collect_sorted_rows(in_order_df) == []
    assert collect_sorted_rows(out_of_order_df.drop("batch")) == [
        (1, 0, None, "Update", 7, None, at(0), 1)
    ]


def test_crash_between_branch_writes_preserves_exactly_once_output(
    spark, tmp_path, send, monkeypatch
):
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        if Path(target).parent.name == "out_of_order":
            raise OSError("the test cut the power")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test cut the power"
    ):
        patch.setattr(FileSystem, "rename", failing_rename)
        send([(0, 1, 2), (1, 1, 1)])
    assert read_branch_tags(spark, tmp_path) == [[(1, 1)], []]
    send([(2, 1, 3)])
    assert read_branch_tags(spark, tmp_path) == [[(1, 1), (2, 3)], [(0, 1)]]
    assert not list((tmp_path / "output").rglob(".pending-*"))
