"""Streaming word count over the text topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.binary import decode_long, decode_text, encode_long, encode_text
from millrace.functions.text import words
from millrace.operators.changelog import latest_per_key
from millrace.sources import topics
from millrace.sources.logs import TOPIC_RECORDS
from millrace.sources.stores import BATCH
from millrace.streaming.raw import make_producer, subscribe, wire_log
from millrace.streaming.replay import replay
from millrace.streaming.runner import AVAILABLE_NOW, TriggerConfig, stream_to_log


def start_word_count(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_topic: str = topics.TEXT_INPUT,
    output_topic: str = topics.WORD_COUNT_OUTPUT,
    cluster: str | None = None,
) -> StreamingQuery:
    """Append each updated count to the output topic's log, as a UTF-8 key and an 8-byte value.

    Records are deduplicated however late a duplicate arrives. If ``cluster`` is set, counts are also sent to Kafka.
    """
    lines = topics.decode_lines(
        subscribe(spark, records, pace, input_topic).dropDuplicates(["pos"]),
        input_topic,
    )
    counts = (
        lines.select(F.explode(words("text")).alias("word")).groupBy("word").count()
    )
    encoded = counts.select(
        encode_text("word").alias("record_key"),
        encode_long("count").alias("record_value"),
    )
    log = wire_log(spark, output, output_topic)
    return stream_to_log(
        encoded,
        log,
        state,
        pace,
        mode="update",
        append=make_producer(log, output_topic, cluster),
    )


def read_word_counts(
    spark: SparkSession, output: str, topic: str = topics.WORD_COUNT_OUTPUT
) -> DataFrame:
    """Return the latest published count for each word."""
    latest_counts = latest_per_key(
        wire_log(spark, output, topic).read(), ["record_key"], [BATCH]
    )
    return latest_counts.select(
        decode_text("record_key").alias("word"),
        decode_long("record_value").alias("n"),
        F.hex("record_value").alias("value_hex"),
    )


def word_count_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored text topic through the streaming word count and return the final counts."""
    run = replay(
        start_word_count,
        [
            topics.filter_by_topic(
                TOPIC_RECORDS.read(spark, data_dir), topics.TEXT_INPUT
            )
        ],
    )
    return read_word_counts(spark, run.output)
