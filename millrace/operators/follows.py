"""Follower sets, stored as one row per (followee, follower) pair so they scale to any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.scans import Span, nearest, scan
from millrace.operators.skew import HotKeys

PAIR_KEYS = ["followee", "follower"]

IS_CHANGE = "kind IN ('Follow', 'Unfollow') AND src IS NOT NULL AND dst IS NOT NULL"
IS_UPDATE = "kind = 'Update' AND src IS NOT NULL"


def extract_follow_changes(
    messages: DataFrame, keep: Sequence[str] = ("pos",)
) -> DataFrame:
    """Return Follow and Unfollow messages with non-null user ids as ``followee``, ``follower`` and ``follows``."""
    return messages.filter(IS_CHANGE).selectExpr(
        *keep, "dst AS followee", "src AS follower", "kind = 'Follow' AS follows"
    )


def latest_follow_states(
    changes: DataFrame, order: Sequence[str] = ("pos",)
) -> DataFrame:
    """Return the latest ``follows`` value for each (followee, follower) pair."""
    sort_key = F.struct(*order) if len(order) > 1 else order[0]
    return changes.groupBy(*PAIR_KEYS).agg(
        F.max_by("follows", sort_key).alias("follows")
    )


def current_follow_pairs(messages: DataFrame) -> DataFrame:
    """Return the active follow pairs after applying all messages, including self-follows."""
    return (
        latest_follow_states(extract_follow_changes(messages))
        .filter("follows")
        .select(*PAIR_KEYS)
    )


def with_deltas(changes: DataFrame, hot_pairs: HotKeys | None = None) -> DataFrame:
    """Add ``delta``: 1 if the change added a follower, -1 if it removed one, else 0."""
    history = scan(
        changes,
        PAIR_KEYS,
        ["pos"],
        hot_pairs,
        _followed=nearest("follows", Span.BEFORE),
    )
    return history.selectExpr(
        *changes.columns, "int(follows) - int(coalesce(_followed, false)) AS delta"
    )
