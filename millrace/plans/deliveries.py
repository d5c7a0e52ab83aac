"""Feed delivery jobs that replay the message log in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sketches import distinct_sketch
from millrace.operators.fanout import build_feeds, deliver
from millrace.operators.follows import (
    IS_CHANGE,
    IS_UPDATE,
    PAIR_KEYS,
    extract_follow_changes,
    with_deltas,
)
from millrace.operators.rankings import top_per_key
from millrace.operators.scans import highest, scan, total
from millrace.operators.skew import find_hot_keys
from millrace.operators.unread import unread_counts
from millrace.sources.logs import FEED_MESSAGES
from millrace.sources.scratch import resolve_output_dir
from millrace.sources.stores import publish


def feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recipient of each update or follow notification.

    Every Follow, including repeats, is delivered to the followee. An Update is delivered to each user
    who follows its sender at that time. Other message types and incomplete messages are not delivered.
    """
    return deliver(FEED_MESSAGES.read(spark, data_dir))


def inbox_latest(
    spark: SparkSession, data_dir: str, page_length: int = 20
) -> DataFrame:
    """Return the latest ``page_length`` messages delivered to each user. Older updates are never fanned out."""
    deliveries = deliver(FEED_MESSAGES.read(spark, data_dir), newest_only=page_length)
    pages = top_per_key(deliveries, ["recipient"], [F.desc("pos")], page_length)
    return pages.select("recipient", "place", "pos", "kind", "src")


def route_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each message to the ``graph``, ``update`` or ``other`` branch, keyed by feed owner.

    Publishes ``routed_messages`` in one pass, partitioned by branch.
    """
    routed = FEED_MESSAGES.read(spark, data_dir).selectExpr(
        "pos",
        f"CASE WHEN {IS_CHANGE} THEN 'graph' WHEN {IS_UPDATE} THEN 'update' ELSE 'other' END AS branch",
        f"CASE WHEN {IS_CHANGE} THEN dst WHEN {IS_UPDATE} THEN src END AS feed_owner",
        "kind",
        "src",
        "dst",
    )
    return publish(
        routed,
        f"{resolve_output_dir(spark, output)}/routed_messages",
        partition_by=["branch"],
    )


def update_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update with its sender's follower count at that time and whether a follower set existed."""
    messages = FEED_MESSAGES.read(spark, data_dir)
    changes = extract_follow_changes(messages)
    updates = messages.filter(IS_UPDATE).selectExpr("pos", "src AS followee")
    hot_keys = find_hot_keys(
        updates.union(changes.select("pos", "followee")), ["followee"], ["pos"]
    )
    deltas = with_deltas(changes, hot_keys.refined(changes, PAIR_KEYS, ["pos"])).select(
        "pos", "followee", "delta"
    )
    timeline = updates.unionByName(hot_keys.settled(deltas), allowMissingColumns=True)
    return (
        scan(
            timeline,
            ["followee"],
            ["pos"],
            hot_keys,
            n_followers=total("delta"),
            has_set=highest(F.isnotnull("delta")),
        )
        .filter("delta IS NULL")
        .selectExpr("pos", "followee AS sender", "n_followers", "has_set")
    )


def approx_sender_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's exact update delivery count and approximate number of distinct recipients.

    Both are computed from subscriptions alone, without generating individual deliveries.
    """
    subscriptions = build_feeds(FEED_MESSAGES.read(spark, data_dir)).subscriptions
    return subscriptions.groupBy(F.col("owner").alias("sender")).agg(
        F.expr("sum(oldest - newest + 1) AS n_deliveries"),
        F.hll_sketch_estimate(distinct_sketch("follower")).alias("reach_estimate"),
    )


def unread_on_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Connect, count updates, distinct senders and follow notifications since the user's previous Connect."""
    return unread_counts(FEED_MESSAGES.read(spark, data_dir))
