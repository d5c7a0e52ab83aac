"""Shared helpers for jobs that consume raw topics: sources, deduplication, output logs and rejected records."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.skew import lookup
from millrace.sources import kafka, topics
from millrace.sources.logs import TOPIC_RECORDS
from millrace.sources.stores import BATCH, BatchLog, HighWaterMark, KeyedTable
from millrace.streaming.runner import MicroBatch, TriggerConfig


def subscribe(
    spark: SparkSession, location: str, pace: TriggerConfig, *topic_names: str
) -> DataFrame:
    """Read the given topics as a stream from a raw log or from Kafka."""
    if kafka.has_offsets(location):
        return kafka.stream_topics(
            spark, location, topic_names, pace.max_files, pace.max_records
        )
    return topics.filter_by_topic(
        TOPIC_RECORDS.stream(spark, location, pace.max_files), *topic_names
    )


def read_snapshot(spark: SparkSession, location: str, *topic_names: str) -> DataFrame:
    """Read the topics' current contents. Positions match a subscription whose topic list starts with ``topic_names``."""
    if kafka.has_offsets(location):
        return kafka.read_topics(spark, location, topic_names)
    return topics.filter_by_topic(TOPIC_RECORDS.read_at(spark, location), *topic_names)


class PositionDeduplicator:
    """Deduplicates records by ``pos`` across micro-batches, however late the duplicates arrive.

    Only positions at or below the high-water mark are looked up in state, so in-order input needs no lookups.
    """

    def __init__(self, spark: SparkSession, state: str):
        self._table = KeyedTable(spark, f"{state}/seen", "pos long", ["pos"])
        self._highest = HighWaterMark(spark, f"{state}/highest_seen")

    def first_arrivals(self, batch: MicroBatch) -> DataFrame:
        new_records = batch.rows
        max_seen_pos = self._highest.before(batch.number)
        if max_seen_pos is not None and batch.first_pos <= max_seen_pos:
            possible_duplicates = (
                new_records.filter(f"pos <= {max_seen_pos}").select("pos").distinct()
            )
            seen_positions = batch.keep(
                self._table.read_matching(possible_duplicates, batch.number)
            )
            new_records = lookup(new_records, seen_positions, ["pos"], how="left_anti")
        self._highest.advance(batch.number, batch.last_pos)
        batch.write(self._table.merge, new_records.select("pos").distinct())
        return new_records.distinct()


def wire_log(
    spark: SparkSession, output: str, topic: str, *extra_columns: str
) -> BatchLog:
    """Return an output log of binary keys and values."""
    schema = ", ".join([*extra_columns, "record_key binary", "record_value binary"])
    return BatchLog(spark, f"{output}/{topic}", schema)


def make_producer(
    log: BatchLog,
    topic: str,
    cluster: str | None,
    sort_columns: Sequence[str] = (),
    keep_partitions: bool = False,
) -> Callable[[int, DataFrame], None]:
    """Return a function that appends a batch to ``log`` exactly once and sends it to ``cluster``, if set, at least once."""

    def produce(batch_id: int, records: DataFrame) -> None:
        log.append(batch_id, records)
        if cluster:
            kafka.send(
                kafka.to_producer_records(
                    log.read([batch_id]), [BATCH, *sort_columns], keep_partitions
                ),
                cluster,
                topic,
            )

    return produce


def rejects_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the dead-letter log, which stores rejected records with their original bytes and rejection reason."""
    return BatchLog(
        spark, f"{output}/rejects", f"{TOPIC_RECORDS.schema}, reason string"
    )
