"""Streaming feed delivery. Batches must arrive in ``pos`` order; within a batch, order does not matter."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.binary import decode_long, encode_long, encode_text
from millrace.operators.follows import current_follow_pairs
from millrace.sources import kafka, topics
from millrace.sources.logs import FEED_MESSAGES, TOPIC_RECORDS
from millrace.sources.stores import BATCH, BatchLog, HighWaterMark
from millrace.streaming.raw import (
    PositionDeduplicator,
    make_producer,
    rejects_log,
    subscribe,
    wire_log,
)
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)
from millrace.streaming.state import ArrivalOrderGuard, LiveFeeds, Resequencer


def deliveries_log(
    spark: SparkSession, output: str, topic: str = topics.DELIVERIES
) -> BatchLog:
    """Return the log of deliveries in arrival order, with an 8-byte recipient key and a compact JSON message."""
    return wire_log(spark, output, topic, "pos long")


def start_feed_delivery(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_topic: str = topics.MESSAGES,
    output_topic: str = topics.DELIVERIES,
    cluster: str | None = None,
) -> StreamingQuery:
    """Fan out each update to the sender's followers at that time, and send follow notifications to the followee."""
    feeds = LiveFeeds(spark, state)
    rejects = rejects_log(spark, output)
    deduplicator = PositionDeduplicator(spark, state)
    order_guard = ArrivalOrderGuard(spark, output, state)
    produce = make_producer(
        deliveries_log(spark, output, output_topic), output_topic, cluster, ["pos"]
    )

    def process_batch(batch: MicroBatch) -> None:
        new_records = deduplicator.first_arrivals(batch)
        if not kafka.has_offsets(records):
            new_records = order_guard.admit(batch, new_records)
        messages = batch.keep(
            topics.clear_decoded_bytes(topics.decode_messages(new_records, input_topic))
        )
        batch.write(rejects.append, topics.get_rejected_records(messages))
        batch.write(produce, _encode_deliveries(feeds.deliver(batch, messages)))

    return start_foreach_batch(
        subscribe(spark, records, pace, input_topic), process_batch, state, pace
    )


def feed_delivery_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored message topic through the feed delivery job and return its deliveries."""
    run = replay(
        start_feed_delivery,
        [topics.filter_by_topic(TOPIC_RECORDS.read(spark, data_dir), topics.MESSAGES)],
    )
    return decode_deliveries(deliveries_log(spark, run.output))


def ordered_deliveries_log(
    spark: SparkSession, output: str, topic: str = topics.ORDERED_DELIVERIES
) -> BatchLog:
    """Return the log of resequenced deliveries, whose order is given by ``release_pos``, then ``seq``."""
    return wire_log(
        spark, output, topic, "partition_no int, seq long, release_pos long"
    )


def start_ordered_feed(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_topic: str = topics.MESSAGES,
    output_topic: str = topics.ORDERED_DELIVERIES,
    cluster: str | None = None,
) -> StreamingQuery:
    """Resequence each partition, then deliver. A malformed message is rejected but leaves no gap in the sequence."""
    resequencer = Resequencer(
        spark, state, "partition_no int", ["kind string", "src long", "dst long"]
    )
    feeds = LiveFeeds(spark, state)
    rejects = rejects_log(spark, output)
    order_by = ["release_pos", "seq"]
    produce = make_producer(
        ordered_deliveries_log(spark, output, output_topic),
        output_topic,
        cluster,
        order_by,
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.write(rejects.append, topics.get_rejected_records(batch.rows))
        incoming = batch.rows.select("partition_no", "seq", "pos", "kind", "src", "dst")
        released = resequencer.release(batch, resequencer.with_awaited(batch, incoming))
        batch.write(
            produce,
            _encode_deliveries(
                feeds.deliver(batch, released, order_by, carry=["partition_no"])
            ),
        )

    messages = topics.decode_messages(
        subscribe(spark, records, pace, input_topic), input_topic
    )
    return start_foreach_batch(
        topics.validate_sequence_number(messages, least=1), process_batch, state, pace
    )


def ordered_feed_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored message topic through the ordered feed job and return its deliveries."""
    run = replay(
        start_ordered_feed,
        [topics.filter_by_topic(TOPIC_RECORDS.read(spark, data_dir), topics.MESSAGES)],
    )
    deliveries = decode_deliveries(ordered_deliveries_log(spark, run.output))
    return deliveries.select(
        "partition_no", "seq", "recipient", "release_pos", "kind", "src", "dst"
    )


def typed_deliveries_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output}/deliveries",
        "pos long, recipient long, kind string, src long, dst long",
    )


def start_warm_feed(
    spark: SparkSession,
    messages: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    cut: int | None = None,
    history: str | None = None,
) -> StreamingQuery:
    """Deliver typed messages after the cutoff position ``cut``, bootstrapping follower pairs as of that position.

    The first run builds a snapshot from the ``history`` log (the input by default) up to the cutoff and persists the
    cutoff with it. Restarts need neither argument. Messages at or before the cutoff are never delivered.
    """
    feeds = LiveFeeds(spark, state)
    log = typed_deliveries_log(spark, output)
    order_guard = ArrivalOrderGuard(spark, output, state)
    stored_cutoff = HighWaterMark(spark, f"{state}/cut")
    if cut is not None and stored_cutoff.before(0) is None and feeds.pairs.is_new():
        stored_cutoff.advance(-1, cut)
    if cut not in (None, stored_cutoff.before(0)):
        raise ValueError(
            f"the feed at {state} began with cut {stored_cutoff.before(0)}, not {cut}"
        )

    stream = FEED_MESSAGES.stream(spark, messages, pace.max_files)
    if (cut := stored_cutoff.before(0)) is not None:
        if feeds.pairs.is_new():
            feeds.pairs.seed(
                current_follow_pairs(
                    FEED_MESSAGES.read_at(spark, history or messages).filter(
                        f"pos <= {cut}"
                    )
                )
            )
        stream = stream.filter(f"pos > {cut}")

    def process_batch(batch: MicroBatch) -> None:
        batch.write(
            log.append, feeds.deliver(batch, order_guard.admit(batch, batch.rows))
        )

    return start_foreach_batch(stream, process_batch, state, pace)


def stream_feed_warm_start(
    spark: SparkSession, data_dir: str, cut: int | None = None
) -> DataFrame:
    """Return the deliveries of a feed warm-started after position ``cut`` (the stored log's midpoint by default)."""
    messages = FEED_MESSAGES.read(spark, data_dir)
    if cut is None:
        cut = (
            sum(
                messages.selectExpr(
                    "coalesce(min(pos), 0)", "coalesce(max(pos), 0)"
                ).first()
            )
            // 2
        )
    start_query = partial(
        start_warm_feed, cut=cut, history=FEED_MESSAGES.location(data_dir)
    )
    run = replay(start_query, [messages.filter(F.col("pos") > cut)])
    return (
        typed_deliveries_log(spark, run.output)
        .read()
        .select("pos", "recipient", "kind", "src")
    )


def decode_deliveries(log: BatchLog) -> DataFrame:
    """Decode a log of serialized deliveries into typed rows."""
    message = F.inline(
        F.array(topics.parse_plain_message(F.expr("string(record_value)")))
    )
    decoded = log.read().select(
        "*", decode_long("record_key").alias("recipient"), message
    )
    return decoded.drop("record_key", "record_value", BATCH)


def _encode_deliveries(deliveries: DataFrame) -> DataFrame:
    record_cols = {
        "record_key": encode_long("recipient"),
        "record_value": encode_text(topics.message_json()),
    }
    return deliveries.withColumns(record_cols).drop("recipient", "kind", "src", "dst")
