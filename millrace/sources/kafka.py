"""Kafka source and sink for raw records. Requires Spark's Kafka connector on the classpath.

A cluster is specified in place of a path, as ``kafka://host:port[,host:port...]``. Parquet files with the
connector's schema, such as a cluster dump, are specified as ``kafka-dump:<directory>`` and need no connector.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.logs import Log

SCHEME = "kafka://"
DUMP_SCHEME = "kafka-dump:"
DUMP = Log(
    "kafka_dump",
    "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
)
MAX_TOPICS = 8
MAX_PARTITIONS = 1 << 16


def has_offsets(location: str) -> bool:
    """Return whether positions at ``location`` derive from offsets, and so only order records within a partition."""
    return location.startswith((SCHEME, DUMP_SCHEME))


def read_topics(spark: SparkSession, location: str, names: Sequence[str]) -> DataFrame:
    """Batch read the current contents of the given topics into the raw log schema."""
    if location.startswith(DUMP_SCHEME):
        return to_raw_log(
            DUMP.read_at(spark, location.removeprefix(DUMP_SCHEME)), names
        )
    return to_raw_log(
        spark.read.format("kafka")
        .options(**_subscription_options(location, names))
        .load(),
        names,
    )


def stream_topics(
    spark: SparkSession,
    location: str,
    names: Sequence[str],
    max_files: int | None,
    max_records: int | None,
) -> DataFrame:
    """Stream the given topics from their earliest offsets.

    Micro-batch size is limited by ``max_files`` for a dump and by ``max_records`` for a cluster.
    """
    if location.startswith(DUMP_SCHEME):
        return to_raw_log(
            DUMP.stream(spark, location.removeprefix(DUMP_SCHEME), max_files), names
        )
    options = _subscription_options(location, names) | (
        {"maxOffsetsPerTrigger": max_records} if max_records else {}
    )
    return to_raw_log(spark.readStream.format("kafka").options(**options).load(), names)


def to_raw_log(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert connector rows to the raw log schema, with a unique ``pos`` that preserves per-partition offset order.

    ``pos`` encodes the topic's index in ``names``. Kafka has no ordering across partitions, so between them ``pos``
    is only a deterministic tie-breaker within a batch, and a later batch must take precedence over an earlier one.
    """
    if len(names) > MAX_TOPICS:
        raise ValueError(f"a job can read at most {MAX_TOPICS} topics")
    topic_partition_id = (
        F.array_position(F.lit(list(names)), F.col("topic")) - 1
    ) * MAX_PARTITIONS + F.col("partition")
    pos = F.col("offset") * (MAX_TOPICS * MAX_PARTITIONS) + topic_partition_id
    topic_records = records.filter(F.col("topic").isin(*names)).select(
        pos, "topic", "partition", "key", "value", "timestamp"
    )
    return topic_records.toDF(
        "pos", "topic", "partition_no", "record_key", "record_value", "ts"
    )


def to_producer_records(
    records: DataFrame, order: Sequence[str], keep_partitions: bool = False
) -> DataFrame:
    """Convert raw records to the Kafka sink schema, routed by key, or by ``partition_no`` if ``keep_partitions`` is set.

    Repartitions so that a single task sends all records for a key or partition, which preserves their order.
    """
    sorted_records = records.repartition(
        "partition_no" if keep_partitions else "record_key"
    ).sortWithinPartitions(*order)
    partition_exprs = ["partition_no AS partition"] if keep_partitions else []
    return sorted_records.selectExpr(
        "record_key AS key", "record_value AS value", *partition_exprs
    )


def send(records: DataFrame, location: str, topic: str) -> None:
    """Write the output of :func:`to_producer_records` to a topic with at-least-once delivery."""
    records.write.format("kafka").options(
        **_connection_options(location), topic=topic
    ).save()


def _subscription_options(location: str, names: Sequence[str]) -> dict[str, str]:
    return {
        **_connection_options(location),
        "subscribe": ",".join(names),
        "startingOffsets": "earliest",
    }


def _connection_options(location: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": location.removeprefix(SCHEME)}
