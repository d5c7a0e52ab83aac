"""Streaming jobs that resequence messages and validate their sequence order. Input must arrive in ``pos`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.sequencing import with_expected_number
from millrace.sources import topics
from millrace.sources.logs import FEED_MESSAGES, TOPIC_RECORDS
from millrace.sources.stores import BatchLog, staged_branches
from millrace.streaming.raw import make_producer, rejects_log, subscribe, wire_log
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)
from millrace.streaming.state import ArrivalOrderGuard, Resequencer


def ordered_log(
    spark: SparkSession, output: str, topic: str = topics.ORDERED_MESSAGES
) -> BatchLog:
    """Return the log of released records. In batch, then file name order, each sequence is contiguous from 1."""
    return wire_log(
        spark, output, topic, "partition_no int, seq long, pos long, ts timestamp"
    )


def start_resequence(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_topic: str = topics.MESSAGES,
    output_topic: str = topics.ORDERED_MESSAGES,
    cluster: str | None = None,
) -> StreamingQuery:
    """Append each partition's records to the ordered log in gap-free sequence order. Values are not decoded."""
    payload_fields = ["ts timestamp", "record_key binary", "record_value binary"]
    resequencer = Resequencer(spark, state, "partition_no int", payload_fields)
    log = ordered_log(spark, output, output_topic)
    rejects = rejects_log(spark, output)
    produce = make_producer(log, output_topic, cluster, ["seq"], keep_partitions=True)

    def process_batch(batch: MicroBatch) -> None:
        batch.write(rejects.append, topics.get_rejected_records(batch.rows))
        valid_records = batch.rows.filter("reason IS NULL").drop("topic", "reason")
        released = resequencer.release(
            batch, resequencer.with_awaited(batch, valid_records)
        )
        batch.write(
            produce, released.drop("release_pos").orderBy("partition_no", "seq")
        )

    messages = topics.with_sequence_number(
        subscribe(spark, records, pace, input_topic), input_topic
    )
    return start_foreach_batch(
        topics.validate_sequence_number(messages, least=1), process_batch, state, pace
    )


def resequence_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored message topic through the resequencing job and return the gap-free log."""
    run = replay(
        start_resequence,
        [topics.filter_by_topic(TOPIC_RECORDS.read(spark, data_dir), topics.MESSAGES)],
    )
    released = ordered_log(spark, run.output).read()
    return released.selectExpr(
        "partition_no", "seq", "pos", "hex(record_value) AS value_hex", "ts"
    )


def branch_logs(spark: SparkSession, output: str) -> tuple[BatchLog, BatchLog]:
    """Return the logs of in-order messages (``seq = expected``) and of all other messages."""
    schema = f"{FEED_MESSAGES.schema}, expected long"
    return BatchLog(spark, f"{output}/in_order", schema), BatchLog(
        spark, f"{output}/out_of_order", schema
    )


def start_sequence_branches(
    spark: SparkSession,
    messages: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Tag each message with the sequence number expected on arrival and route it to one of the two branch logs."""
    resequencer = Resequencer(spark, state, "stream_id long")
    order_guard = ArrivalOrderGuard(spark, output, state)
    in_order_log, out_of_order_log = branch_logs(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        incoming = resequencer.with_awaited(batch, order_guard.admit(batch, batch.rows))
        released = resequencer.release(
            batch, incoming.select("stream_id", "seq", "pos", "awaited")
        )
        tagged = with_expected_number(
            incoming, released, "stream_id", F.col("awaited")
        ).drop("awaited")
        with staged_branches(tagged, "seq = expected", output) as (
            in_order,
            out_of_order,
        ):
            in_order_log.append(batch.number, in_order)
            out_of_order_log.append(batch.number, out_of_order)

    return start_foreach_batch(
        FEED_MESSAGES.stream(spark, messages, pace.max_files),
        process_batch,
        state,
        pace,
    )


def stream_sequence_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored message log and return each sequence's branch counts and next expected sequence number."""
    run = replay(start_sequence_branches, [FEED_MESSAGES.read(spark, data_dir)])
    in_order, out_of_order = (log.read() for log in branch_logs(spark, run.output))
    return (
        in_order.selectExpr("stream_id", "true AS in_order")
        .union(out_of_order.selectExpr("stream_id", "false"))
        .groupBy("stream_id")
        .agg(
            F.expr("count_if(in_order) AS n_in_order"),
            F.expr("count_if(NOT in_order) AS n_out_of_order"),
        )
        .join(
            Resequencer(spark, run.state, "stream_id long").awaited.read(),
            "stream_id",
            "left",
        )
        .selectExpr(
            "stream_id",
            "n_in_order",
            "n_out_of_order",
            "coalesce(awaited, 1) AS expected_next",
        )
    )
