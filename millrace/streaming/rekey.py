"""Streaming job that re-keys orders by order id to co-partition them with their payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.binary import decode_text, encode_text
from millrace.sources import topics
from millrace.sources.logs import TOPIC_RECORDS
from millrace.sources.stores import BatchLog
from millrace.streaming.raw import (
    PositionDeduplicator,
    make_producer,
    rejects_log,
    subscribe,
)
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)


def rekeyed_log(
    spark: SparkSession, output: str, topic: str = topics.ORDERS_BY_ID
) -> BatchLog:
    """Return the log of re-keyed orders. It uses the raw log schema, so other jobs can read its directory as input."""
    return BatchLog(spark, f"{output}/{topic}", TOPIC_RECORDS.schema)


def start_rekey_orders(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_topic: str = topics.ORDERS,
    output_topic: str = topics.ORDERS_BY_ID,
    partitions: int = 12,
    cluster: str | None = None,
) -> StreamingQuery:
    """Publish each valid order keyed by its order id and partitioned by the id's CRC-32.

    Value, timestamp and position are preserved. Duplicates are dropped however late they arrive.
    """
    deduplicator = PositionDeduplicator(spark, state)
    rejects = rejects_log(spark, output)
    produce = make_producer(
        rekeyed_log(spark, output, output_topic),
        output_topic,
        cluster,
        ["pos"],
        keep_partitions=True,
    )
    key = encode_text("order_id")
    routing_columns = {
        "topic": F.lit(output_topic),
        "record_key": key,
        "partition_no": (F.crc32(key) % partitions).cast("int"),
    }

    def process_batch(batch: MicroBatch) -> None:
        decoded = topics.decode_orders(deduplicator.first_arrivals(batch), input_topic)
        orders = batch.keep(decoded.select(*topics.RAW_COLUMNS, "order_id", "reason"))
        batch.write(rejects.append, topics.get_rejected_records(orders))
        batch.write(
            produce,
            topics.filter_valid_records(orders)
            .withColumns(routing_columns)
            .select(topics.RAW_COLUMNS),
        )

    return start_foreach_batch(
        subscribe(spark, records, pace, input_topic), process_batch, state, pace
    )


def rekey_orders_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order topic and return its records re-keyed by order id."""
    locations = replay(
        start_rekey_orders,
        [topics.filter_by_topic(TOPIC_RECORDS.read(spark, data_dir), topics.ORDERS)],
    )
    key = decode_text("record_key").alias("order_id")
    value = F.hex("record_value").alias("value_hex")
    return (
        rekeyed_log(spark, locations.output)
        .read()
        .select("pos", "topic", "partition_no", key, value, "ts")
    )
