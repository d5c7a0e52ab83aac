"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import format_duration, to_micros
from millrace.operators.changelog import union_all
from millrace.operators.skew import is_small
from millrace.session import overriding
from millrace.sources.scratch import Workspace
from millrace.sources.stores import BatchLog

PARALLEL_WRITES = 8

# Applied to a query unless already set on the session. RocksDB keeps state off-heap; tracking its row
# count would cost a lookup per write. No job emits output on a watermark advance alone, so state
# eviction can wait for the next non-empty batch.
QUERY_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Applied within a micro-batch. Spark disables adaptive execution for stateful queries, but batch work needs it.
# The default Parquet timestamp type has no statistics for data skipping.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    With an ``interval``, the job keeps running on a processing-time trigger; otherwise it processes the
    available data and stops. ``max_files`` limits the files per batch for each source, and ``max_records``
    limits the Kafka records per batch.
    """

    interval: timedelta | None = None
    max_files: int | None = None
    max_records: int | None = None


AVAILABLE_NOW = TriggerConfig()


class MicroBatch:
    """A micro-batch whose ``rows`` include ``pos`` and ``ts``. A retry has the same batch ID (``number``) and rows."""

    def __init__(
        self,
        batch_id: int,
        df: DataFrame,
        workspace: Workspace,
        thread_pool: ThreadPoolExecutor,
    ):
        self.number = batch_id
        self.rows = df
        self._work = workspace
        self._threads = thread_pool
        self._writes: list[Future] = []
        # This also consumes the whole batch, which upstream stateful operators need in order to commit.
        self._extent = df.selectExpr(
            "count(*) AS size",
            "min(pos) AS first_pos",
            "max(pos) AS last_pos",
            "unix_micros(min(ts)) AS earliest",
            "unix_micros(max(ts)) AS latest",
        ).first()

    @property
    def is_empty(self) -> bool:
        return self._extent.size == 0

    @property
    def first_pos(self) -> int:
        return self._extent.first_pos

    @property
    def last_pos(self) -> int:
        return self._extent.last_pos

    def spans_position(self) -> Column:
        """Return a predicate for ``pos`` within the batch's range, which scans can use to skip files."""
        return F.col("pos").between(self._extent.first_pos, self._extent.last_pos)

    def time_bounds(self, margin: timedelta = timedelta(0)) -> tuple[Column, Column]:
        """Return the batch's lower and upper ``ts`` bounds, widened by ``margin``."""
        earliest = self._extent.earliest - to_micros(margin)
        latest = self._extent.latest + to_micros(margin)
        return F.timestamp_micros(F.lit(earliest)), F.timestamp_micros(F.lit(latest))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a reused DataFrame in the shared scratch directory until the batch ends."""
        return self._work.save(df)

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize a single-use DataFrame if it is large enough to also be sampled for hot keys."""
        return df if is_small(df) else self.keep(df)

    def write(self, write_fn: Callable[..., None], df: DataFrame, **options) -> None:
        """Run ``write_fn(batch_id, df)`` in a background thread.

        Outputs can be written concurrently because a batch only reads data stored by earlier batches.
        """
        thread_target = inheritable_thread_target(df.sparkSession)(write_fn)
        self._writes.append(
            self._threads.submit(thread_target, self.number, df, **options)
        )

    def wait(self) -> None:
        """Wait for all submitted writes to finish, raising the first failure."""
        for future in self._writes:
            future.result()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    state_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each non-empty micro-batch and checkpoints under ``state_dir``."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with ExitStack() as stack:
            stack.enter_context(overriding(spark, BATCH_SETTINGS))
            stack.callback(batch_df.unpersist)
            workspace = stack.enter_context(Workspace(spark))
            stack.enter_context(workspace.capturing())
            thread_pool = stack.enter_context(ThreadPoolExecutor(PARALLEL_WRITES))
            batch = MicroBatch(batch_id, batch_df.persist(), workspace, thread_pool)
            if not batch.is_empty:
                process_batch(batch)
                batch.wait()

    return _start(stream, handle_batch, "append", state_dir, trigger_config)


def stream_to_log(
    stream: DataFrame,
    log: BatchLog,
    state_dir: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
    append: Callable[[int, DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch to ``log`` exactly once, using the ``append`` wrapper if given."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if log.holds(batch_id):
            # A retried batch must still be computed so that the state store commits it.
            batch_df.write.format("noop").mode("append").save()
        (append or log.append)(batch_id, batch_df)

    return _start(stream, handle_batch, mode, state_dir, trigger_config)


def _start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str,
    state_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    spark = stream.sparkSession
    trigger = (
        {"processingTime": format_duration(trigger_config.interval)}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    missing_defaults = {
        name: value
        for name, value in QUERY_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    with overriding(spark, missing_defaults):
        return writer.foreachBatch(handle_batch).trigger(**trigger).start()


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, recording each row's source name in the ``log`` column."""
    return union_all(
        stream.withColumn("log", F.lit(name)) for name, stream in streams.items()
    )
