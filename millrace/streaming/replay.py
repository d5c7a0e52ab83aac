"""Utilities for backfilling a streaming job from stored logs.

A stored log has no meaningful file order, but a streaming job expects later batches to contain later
records. The logs are therefore split into segments, which are moved into input directories one at a time.
The job processes each segment and stops, just like a scheduled run, and the next run resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.skew import choose_num_partitions, planned_bytes
from millrace.session import overriding, get_parallelism
from millrace.sources.files import FileSystem
from millrace.sources.scratch import new_folder
from millrace.sources.segments import segment_filters

SEGMENTS_SETTING = "spark.millrace.replaySegments"
DEFAULT_SEGMENTS = 2
# Each segment is one cached micro-batch, so large logs use enough segments to keep the data per task below this size.
SEGMENT_BYTES_PER_TASK = 64 << 20
# The optimizer reports at least this size for an input with no size estimate.
UNKNOWN_BYTES = 1 << 60
# Small row groups let many tasks read a segment in parallel even if it has few files.
ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class JobLocations:
    """Output and state paths for a job."""

    output: str
    state: str


def catch_up(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    inputs: Sequence[str],
    run: JobLocations,
) -> None:
    """Start or resume a job and block until it has processed all available input."""
    start(spark, *inputs, run.output, run.state).awaitTermination()


def replay(
    start: Callable[..., StreamingQuery],
    logs: Sequence[DataFrame],
    order: str = "pos",
    least_segments: int = 1,
    into: JobLocations | None = None,
) -> JobLocations:
    """Replay ``logs`` through ``start(spark, *inputs, output, state)`` in segments aligned on the ``order`` column.

    Output and state go to scratch directories by default. Pass ``into`` to backfill the locations of a live job.
    """
    spark = logs[0].sparkSession
    total_bytes = sum(
        size for size, _ in map(planned_bytes, logs) if size < UNKNOWN_BYTES
    )
    segments_by_size = -(
        -total_bytes // (SEGMENT_BYTES_PER_TASK * get_parallelism(spark))
    )
    num_segments = max(
        least_segments,
        segments_by_size,
        int(spark.conf.get(SEGMENTS_SETTING, str(DEFAULT_SEGMENTS))),
    )
    locations = into or JobLocations(
        output=new_folder(spark, "output"), state=new_folder(spark, "state")
    )
    # The state store's partition count is fixed at first start, so only reduce it for jobs that end with this replay.
    conf_overrides = (
        {}
        if into
        else {"spark.sql.shuffle.partitions": str(choose_num_partitions(*logs))}
    )
    staging_dir = new_folder(spark, "replay")
    fs = FileSystem(spark, staging_dir)
    pending_dirs = [f"{staging_dir}/waiting-{index}" for index in range(len(logs))]
    input_dirs = [f"{staging_dir}/inbox-{index}" for index in range(len(logs))]
    try:
        range_filters = enumerate(segment_filters(logs[0], order, num_segments))
        segment_column = F.coalesce(
            *[F.when(in_range, segment_id) for segment_id, in_range in range_filters]
        )
        for log, pending_dir, input_dir in zip(
            logs, pending_dirs, input_dirs, strict=True
        ):
            writer = log.withColumn("segment", segment_column).write.option(
                "parquet.block.size", ROW_GROUP_BYTES
            )
            writer.partitionBy("segment").parquet(pending_dir)
            fs.make_folder(input_dir)
        for segment_id in range(num_segments):
            for pending_dir, input_dir in zip(pending_dirs, input_dirs, strict=True):
                if fs.exists(f"{pending_dir}/segment={segment_id}"):
                    fs.rename(
                        f"{pending_dir}/segment={segment_id}",
                        f"{input_dir}/segment-{segment_id}",
                    )
            with overriding(spark, conf_overrides):
                catch_up(spark, start, input_dirs, locations)
    finally:
        fs.remove(staging_dir)
    return locations
