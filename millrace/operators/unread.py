"""Unread message counts at each Connect, computed without enumerating every delivery.

Each row gets two reverse indexes, or *ages*: the number of later updates by its ``owner`` and the number of later
connects by its ``reader``. A follow period then maps to a range of updates and a range of connects, and only the
shorter range is exploded. Either each update is matched to the connect that reads it, or each connect is matched
to the number of remaining updates, and the count is the difference between consecutive connects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.changelog import union_all
from millrace.operators.follows import IS_CHANGE, IS_UPDATE
from millrace.operators.scans import (
    RunningAggregate,
    Span,
    highest,
    nearest,
    scan,
    total,
)
from millrace.operators.skew import (
    RANGE_CHUNK_SIZE,
    HotKeys,
    explode_range,
    find_hot_keys,
    lookup,
)
from millrace.sources.scratch import materialize, materialize_partitioned

PAIR_KEYS = ["owner", "reader"]
AGE_COLUMNS = {"owner": "later_updates", "reader": "later_connects"}

IS_CONNECT = "kind = 'Connect' AND src IS NOT NULL"


def unread_counts(messages: DataFrame) -> DataFrame:
    """Return ``pos``, ``user_id``, ``previous_pos``, ``n_updates``, ``n_follows`` and ``n_senders`` per Connect."""
    owner_events = materialize_partitioned(_with_owner_age(messages), "kind")
    owner_as_reader = owner_events.selectExpr(
        "pos", "kind", "owner AS reader", "later_owner_connects AS later_connects"
    )
    updates = owner_events.filter("kind = 'Update'")
    connects = owner_as_reader.filter("kind = 'Connect'").drop("kind")
    reader_events = owner_events.filter("kind != 'Update'").drop("later_owner_connects")
    hot_readers = find_hot_keys(reader_events, ["reader"], ["pos"])
    changes = hot_readers.settled(_with_reader_age(reader_events, hot_readers))
    periods = materialize(
        _build_follow_periods(changes, hot_readers.refined(changes, PAIR_KEYS, ["pos"]))
    )

    has_few_updates = F.expr(
        "later_updates - last_later_updates <= later_connects - last_later_connects"
    )
    period_updates = _expand_periods_to_events(
        periods.filter(has_few_updates), updates, "owner", connects, "reader"
    )
    period_connects = _expand_periods_to_events(
        periods.filter(~has_few_updates), connects, "reader", updates, "owner"
    )
    # An interval's update count is the number of updates after its start minus the number after its end.
    connect_deltas = (
        "stack(2, later_connects, later_updates, later_connects + 1, -later_updates)"
    )
    boundary_deltas = "stack(2, later_connects, later_updates, last_later_connects, -last_later_updates)"
    sender_counts = (
        period_updates.selectExpr(*PAIR_KEYS, "later_connects", "1L AS n")
        .union(period_connects.selectExpr(*PAIR_KEYS, connect_deltas))
        .union(periods.filter(~has_few_updates).selectExpr(*PAIR_KEYS, boundary_deltas))
        .groupBy(*PAIR_KEYS, "later_connects")
        .agg(F.sum("n").alias("n"))
    )

    connect_intervals = scan(
        connects,
        ["reader"],
        ["pos"],
        hot_readers,
        previous_pos=highest("pos", Span.BEFORE),
    )
    # Count the connect itself, so that its age matches that of the deliveries it reads.
    connect_intervals = connect_intervals.withColumn(
        "later_connects", F.col("later_connects") + 1
    )
    notifications = owner_as_reader.filter(
        "kind = 'Follow' AND later_connects > 0"
    ).drop("pos")
    count_exprs = [
        "coalesce(sum(n), 0) AS n_updates",
        "count(kind) AS n_follows",
        "count_if(n > 0) AS n_senders",
    ]
    return (
        union_all([connect_intervals, notifications, sender_counts])
        .groupBy("reader", "later_connects")
        .agg(
            F.max("pos").alias("pos"),
            F.max("previous_pos").alias("previous_pos"),
            *map(F.expr, count_exprs),
        )
        .filter("pos IS NOT NULL")
        .selectExpr(
            "pos",
            "reader AS user_id",
            "previous_pos",
            "n_updates",
            "n_follows",
            "n_senders",
        )
    )


def _with_owner_age(messages: DataFrame) -> DataFrame:
    """Filter to relevant messages and add counts of the owner's later updates and connects.

    Follow notifications go to the owner, so ``later_owner_connects`` identifies the connect that reads each one.
    """
    events = messages.filter(
        f"({IS_CHANGE}) OR ({IS_UPDATE}) OR ({IS_CONNECT})"
    ).selectExpr(
        "pos",
        "kind",
        "IF(kind IN ('Update', 'Connect'), src, dst) AS owner",
        "IF(kind = 'Update', NULL, src) AS reader",
    )
    return scan(
        events,
        ["owner"],
        ["pos"],
        later_updates=_count_later_events("Update"),
        later_owner_connects=_count_later_events("Connect"),
    )


def _with_reader_age(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the follows and unfollows in ``events``, with a count of the reader's later connects."""
    return scan(
        events,
        ["reader"],
        ["pos"],
        hot_keys,
        later_connects=_count_later_events("Connect"),
    ).filter("kind != 'Connect'")


def _count_later_events(kind: str) -> RunningAggregate:
    return total(F.expr(f"int(kind = '{kind}')"), Span.AFTER)


def _build_follow_periods(changes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the start and end ages of each follow period, which runs until the pair's next change.

    Only periods that contain an update and start before one of the reader's connects are kept.
    """
    end_ages = {
        f"last_{age_col}": nearest(age_col, Span.AFTER)
        for age_col in AGE_COLUMNS.values()
    }
    return (
        scan(changes, PAIR_KEYS, ["pos"], hot_keys, **end_ages)
        .fillna(0, list(end_ages))
        .filter(
            "kind = 'Follow' AND later_updates > last_later_updates AND later_connects > 0"
        )
        .select(*PAIR_KEYS, *AGE_COLUMNS.values(), *end_ages)
    )


def _expand_periods_to_events(
    periods: DataFrame,
    events: DataFrame,
    key: str,
    other_events: DataFrame,
    other_key: str,
) -> DataFrame:
    """Explode each period into one row per event, with its ages relative to ``events`` and ``other_events``."""
    age_col = AGE_COLUMNS[key]
    min_age = F.col(f"last_{age_col}")
    max_age = F.col(age_col) - 1
    may_be_long = not periods.filter(max_age - min_age >= RANGE_CHUNK_SIZE).isEmpty()
    event_keys = explode_range(
        periods.filter(min_age <= max_age), age_col, min_age, max_age, may_be_long
    ).select(*PAIR_KEYS, age_col)
    matched = materialize(
        lookup(
            event_keys,
            events.select(key, age_col, "pos"),
            [key, age_col],
            spread_by=other_key,
        )
    )
    timeline = union_all(
        [matched, other_events.selectExpr(other_key, "pos", "1 AS other")]
    )
    return scan(
        timeline,
        [other_key],
        ["pos"],
        **{AGE_COLUMNS[other_key]: total("other", Span.AFTER)},
    ).filter("other IS NULL")
