"""Resequencing and sequence number audits for the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.follows import PAIR_KEYS, extract_follow_changes
from millrace.operators.scans import Span, highest, lowest, row_count, scan, total
from millrace.operators.sequencing import (
    find_hot_sequences,
    filter_valid_sequence_numbers,
    rank_messages,
    restore_order,
    with_expected_number,
)
from millrace.operators.skew import find_hot_keys
from millrace.sources.logs import FEED_MESSAGES

PAYLOAD_COLUMNS = ["kind", "src", "dst", "ts"]


def resequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's messages from ``seq`` 1 up to the first gap, with the position that released each.

    Deduplication keeps the first arrival of each sequence number, regardless of payload. Sequence numbers
    that are null or below 1 are ignored, and a stream missing ``seq`` 1 produces no rows.
    """
    released = restore_order(FEED_MESSAGES.read(spark, data_dir), "stream_id")
    return released.select("stream_id", "seq", "pos", "release_pos", *PAYLOAD_COLUMNS)


def sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each message's sequence number with the one expected when it arrived.

    ``expected`` is the smallest positive sequence number not yet seen in the stream. The
    ``verdict`` is ``in_order``, ``early``, ``stale`` or ``unnumbered``.
    """
    messages = FEED_MESSAGES.read(spark, data_dir).select("pos", "stream_id", "seq")
    return with_expected_number(
        messages, restore_order(messages, "stream_id"), "stream_id"
    ).selectExpr(
        "*",
        """CASE WHEN seq = expected THEN 'in_order'
                WHEN seq > expected THEN 'early'
                WHEN seq < expected THEN 'stale'
                ELSE 'unnumbered' END AS verdict""",
    )


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages buffered behind a gap, with the missing sequence number that blocks them."""
    messages = FEED_MESSAGES.read(spark, data_dir)
    hot_keys = find_hot_sequences(messages, "stream_id")
    pending = hot_keys.settled(
        rank_messages(messages, "stream_id", hot=hot_keys).filter("NOT released")
    )
    # The rank (``slot``) of the first pending message equals the first missing sequence number.
    with_missing_seq = scan(
        pending, ["stream_id"], ["seq"], hot_keys, waiting_for=lowest("slot")
    )
    return with_missing_seq.select(
        "stream_id", "seq", "waiting_for", "pos", *PAYLOAD_COLUMNS
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing sequence numbers, for requesting resends from producers.

    Both bounds are inclusive. ``n_behind`` counts the distinct sequence numbers received above a gap.
    Only a stream's first gap is ``blocking``.
    """
    sequence_numbers = scan(
        filter_valid_sequence_numbers(FEED_MESSAGES.read(spark, data_dir)).select(
            "stream_id", "seq"
        ),
        ["stream_id"],
        ["seq"],
        first_by="seq",
        previous=highest("seq", Span.BEFORE),
        slot=row_count(),
        n_behind=row_count(Span.FROM),
    )
    return (
        sequence_numbers.withColumn("gap_from", F.expr("coalesce(previous, 0) + 1"))
        .filter("gap_from < seq")
        .selectExpr(
            "stream_id",
            "gap_from",
            "seq - 1 AS gap_to",
            "n_behind",
            "gap_from = slot AS blocking",
        )
    )


def sequence_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's message counts by outcome and its peak backlog size.

    Every row is released, still pending, or dropped for a duplicate or invalid sequence number.
    ``peak_pending`` indicates how much state a streaming resequencer needs.
    """
    messages = FEED_MESSAGES.read(spark, data_dir).select("pos", "stream_id", "seq")
    hot_keys = find_hot_keys(
        filter_valid_sequence_numbers(messages), ["stream_id"], ["pos"]
    )
    # A message enters the backlog at ``pos`` and leaves it at ``release_pos``.
    backlog_deltas = (
        rank_messages(messages, "stream_id")
        .selectExpr(
            "stream_id",
            "stack(2, pos, 1, 0, IF(released, release_pos, NULL), 0, 1) AS (pos, joined, freed)",
        )
        .filter("pos IS NOT NULL")
        .groupBy("stream_id", "pos")
        .agg(F.sum("joined").alias("joined"), F.sum("freed").alias("freed"))
    )
    backlog_stats = (
        scan(
            hot_keys.settled(backlog_deltas),
            ["stream_id"],
            ["pos"],
            hot_keys,
            held=total(F.expr("joined - freed")),
        )
        .groupBy("stream_id")
        .agg(
            F.sum("joined").alias("winners"),
            F.sum("freed").alias("n_released"),
            F.max("held").alias("peak"),
        )
    )
    return (
        messages.groupBy("stream_id")
        .agg(F.count("*").alias("n_rows"))
        .join(backlog_stats, "stream_id", "left")
        .fillna(0)
        .selectExpr(
            "stream_id",
            "n_rows",
            "n_released",
            "winners - n_released AS n_pending",
            "n_rows - winners AS n_dropped",
            "peak AS peak_pending",
        )
    )


def reused_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that resequencing drops as duplicates although their payload differs from the first arrival."""
    messages = filter_valid_sequence_numbers(FEED_MESSAGES.read(spark, data_dir))
    payload_expr = "struct(kind, src, dst)"
    return (
        scan(
            messages,
            ["stream_id", "seq"],
            ["pos"],
            first=lowest(F.expr(f"struct(pos, {payload_expr} AS content)")),
        )
        .filter(f"first.content != {payload_expr}")
        .selectExpr(
            "stream_id", "seq", "pos", "first.pos AS first_pos", *PAYLOAD_COLUMNS
        )
    )


def reorder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follow pairs whose final state differs between arrival order and resequenced order.

    These are the rows to repair in a table that was built without resequencing. Resequenced order covers
    only released messages, sorted by ``release_pos`` and then ``seq``.
    """
    messages = FEED_MESSAGES.read(spark, data_dir).drop("ts")
    arrival_changes = extract_follow_changes(messages)
    resequenced_changes = extract_follow_changes(
        restore_order(messages, "stream_id"), ["struct(release_pos, seq) AS turn"]
    )
    return (
        arrival_changes.unionByName(resequenced_changes, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("max_by(follows, pos) AS by_arrival"),
            F.expr("coalesce(max_by(follows, turn), false) AS by_sequence"),
        )
        .filter("by_arrival != by_sequence")
    )
