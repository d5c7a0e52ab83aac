"""Streaming job that forwards another job's output log to the Kafka topic of the same name."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sources import kafka, topics
from millrace.sources.logs import Log
from millrace.sources.stores import BATCH
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)

# Each wire-format log has a subset of these columns; missing columns are read as null.
WIRE_SCHEMA = "record_key binary, record_value binary, partition_no int, release_pos long, seq long, pos long, ts timestamp"
WIRE_SORT_COLUMNS = [BATCH, "release_pos", "seq", "pos"]


def start_forward(
    spark: SparkSession,
    log: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    routing: str | None = None,
) -> StreamingQuery:
    """Send every record of a wire-format log to the Kafka cluster ``output``, preserving log order per key.

    ``routing`` is by ``key`` or by stored ``partition``; the latter is the default for the topics of resequenced
    messages and re-keyed orders. There is no limit on files per trigger, so a stored batch is never split.
    """
    topic = log.rstrip("/").rpartition("/")[2]
    if routing not in (None, "key", "partition"):
        raise ValueError(f"routing must be 'key' or 'partition', not {routing!r}")
    keep_partitions = (
        routing == "partition"
        if routing
        else topic in (topics.ORDERED_MESSAGES, topics.ORDERS_BY_ID)
    )
    source_batch_id = F.regexp_extract(
        "_metadata.file_path", f"{BATCH}=([0-9]+)/[^/]*$", 1
    ).cast("long")

    def process_batch(batch: MicroBatch) -> None:
        records = kafka.to_producer_records(
            batch.rows, WIRE_SORT_COLUMNS, keep_partitions
        )
        kafka.send(records, output, topic)

    stream = (
        Log(topic, WIRE_SCHEMA).stream(spark, log).withColumn(BATCH, source_batch_id)
    )
    return start_foreach_batch(stream, process_batch, state, pace)
