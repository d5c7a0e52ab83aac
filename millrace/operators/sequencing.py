"""Resequence out-of-order messages by sequence number.

Messages are numbered 1, 2, 3, ... in ``seq`` and arrive in ``pos`` order. Unlike a sort, this keeps
only the first arrival of each sequence number, and a gap blocks all later messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.scans import highest, row_count, scan
from millrace.operators.skew import HotKeys, find_hot_keys


def filter_valid_sequence_numbers(messages: DataFrame) -> DataFrame:
    """Keep messages with a sequence number of at least 1."""
    return messages.filter("seq >= 1")


def find_hot_sequences(messages: DataFrame, sequence_key: str) -> HotKeys:
    """Find sequences that are too large for one task and range-partition them by ``seq``."""
    return find_hot_keys(
        filter_valid_sequence_numbers(messages), [sequence_key], ["seq"]
    )


def rank_messages(
    messages: DataFrame,
    sequence_key: str,
    first: Column | int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Keep the first arrival of each sequence number and add its release status:

    * ``slot``: the sequence number it would have if the sequence, starting at ``first``, had no gaps;
    * ``released``: whether all earlier sequence numbers have arrived;
    * ``release_pos``: for a released message, the ``pos`` of the arrival that unblocked it.
    """
    aggregates = {"slot": row_count(), "release_pos": highest("pos")}
    return (
        scan(
            filter_valid_sequence_numbers(messages),
            [sequence_key],
            ["seq"],
            hot,
            first_by="pos",
            **aggregates
        )
        .withColumn("slot", F.col("slot") - 1 + first)
        .withColumn("released", F.expr("seq = slot"))
    )


def restore_order(
    messages: DataFrame, sequence_key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the deduplicated messages before each sequence's first gap, with ``release_pos``."""
    return (
        rank_messages(messages, sequence_key, hot=hot)
        .filter("released")
        .drop("slot", "released")
    )


def with_expected_number(
    arrivals: DataFrame, released: DataFrame, sequence_key: str, first: Column | int = 1
) -> DataFrame:
    """Add ``expected``, the next expected sequence number at the time each row arrived.

    ``released`` holds the messages unblocked by these arrivals.
    """
    hot = find_hot_keys(arrivals, [sequence_key], ["pos"])
    next_seq_updates = released.groupBy(
        sequence_key, F.col("release_pos").alias("pos")
    ).agg((F.max("seq") + 1).alias("_next"))
    timeline = arrivals.unionByName(
        hot.settled(next_seq_updates), allowMissingColumns=True
    )
    # An arrival has a null ``_next``, so it sorts before the update it triggers.
    return (
        scan(timeline, [sequence_key], ["pos", "_next"], hot, _awaited=highest("_next"))
        .filter("_next IS NULL")
        .select(
            *arrivals.columns, F.coalesce("_awaited", F.lit(first)).alias("expected")
        )
    )
