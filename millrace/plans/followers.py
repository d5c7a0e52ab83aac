"""Jobs that compute follower sets and their history from the message log in arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.times import utc_day
from millrace.operators.follows import (
    PAIR_KEYS,
    latest_follow_states,
    extract_follow_changes,
    with_deltas,
)
from millrace.operators.scans import Span, lowest, nearest, scan, total
from millrace.operators.skew import find_hot_keys
from millrace.sources.logs import FEED_MESSAGES


def follower_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's final followers, one per row. An empty set is a single row with a null follower.

    The latest Follow or Unfollow determines each pair's state, and self-follows are allowed. A user who
    was only ever unfollowed has an empty set.
    """
    changes = extract_follow_changes(FEED_MESSAGES.read(spark, data_dir))
    states_with_counts = scan(
        latest_follow_states(changes),
        ["followee"],
        ["follower"],
        find_hot_keys(changes, ["followee"], ["follower"]),
        n_followers=total(F.expr("int(follows)"), Span.ALL),
        stand_in=lowest("follower", Span.ALL),
    )
    # Keep one former follower's row as a placeholder for an empty set.
    members = states_with_counts.filter(
        "follows OR (n_followers = 0 AND follower = stand_in)"
    )
    return members.selectExpr(
        "followee", "IF(follows, follower, NULL) AS follower", "n_followers"
    )


def follower_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Follow or Unfollow with its change to the follower count (``delta``) and the resulting count."""
    changes = extract_follow_changes(FEED_MESSAGES.read(spark, data_dir))
    hot_keys = find_hot_keys(changes, ["followee"], ["pos"])
    deltas = with_deltas(changes, hot_keys.refined(changes, PAIR_KEYS, ["pos"])).select(
        "pos", *PAIR_KEYS, "delta"
    )
    return scan(
        hot_keys.settled(deltas),
        ["followee"],
        ["pos"],
        hot_keys,
        n_followers=total("delta"),
    )


def follow_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each follow relationship, for point-in-time queries on the graph.

    A repeated Follow does not split an interval. ``to_pos`` and ``to_ts`` come from the closing
    Unfollow and are null while the interval is open.
    """
    changes = extract_follow_changes(
        FEED_MESSAGES.read(spark, data_dir), keep=["pos", "ts"]
    )
    hot_keys = find_hot_keys(changes, PAIR_KEYS, ["pos"])
    transitions = hot_keys.settled(with_deltas(changes, hot_keys).filter("delta != 0"))
    return (
        scan(
            transitions,
            PAIR_KEYS,
            ["pos"],
            hot_keys,
            closing=nearest(F.struct("pos", "ts"), Span.AFTER),
        )
        .filter("follows")
        .selectExpr(
            *PAIR_KEYS,
            "pos AS from_pos",
            "closing.pos AS to_pos",
            "ts AS from_ts",
            "closing.ts AS to_ts"
        )
    )


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers gained and lost per user and UTC day, with a running net total."""
    changes = extract_follow_changes(
        FEED_MESSAGES.read(spark, data_dir), keep=["pos", "ts"]
    )
    daily_counts = (
        with_deltas(changes)
        .filter("delta != 0")
        .groupBy("followee", utc_day("ts").alias("utc_day"))
        .agg(
            F.expr("count_if(follows) AS n_gained"),
            F.expr("count_if(NOT follows) AS n_lost"),
        )
    )
    # No skew handling is needed: each user has at most one row per day, regardless of follower count.
    running_window = Window.partitionBy("followee").orderBy("utc_day")
    return daily_counts.withColumn(
        "net_total", F.sum(F.expr("n_gained - n_lost")).over(running_window)
    )
