"""Fan out each update to the users following its sender at the time it was sent.

Joining all of a user's updates to all of their follow intervals would be quadratic even with few
deliveries. Instead, each update gets an *age*: the number of later updates by the same sender.
The updates between a Follow and the pair's next change then form a contiguous range of ages, so
the cost is proportional to the number of deliveries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.follows import IS_CHANGE, IS_UPDATE
from millrace.operators.scans import Span, nearest, scan, total
from millrace.operators.skew import HotKeys, explode_range, find_hot_keys
from millrace.session import get_parallelism
from millrace.sources.scratch import materialize

# Updates are joined to recipients in blocks of this size, so individual deliveries are never shuffled.
BLOCK = 32


@dataclass(frozen=True)
class Feeds:
    """A message log split into each ``owner``'s updates and the age ranges delivered to their followers.

    ``updates`` has ``owner``, ``age`` and the columns passed through from the message. ``subscriptions``
    has ``owner``, ``follower`` and the inclusive age range ``newest`` to ``oldest``.
    """

    updates: DataFrame
    subscriptions: DataFrame
    hot_owners: HotKeys


def build_feeds(
    messages: DataFrame,
    order: Sequence[str] = ("pos",),
    carry: Sequence[str] = (),
    followers: DataFrame | None = None,
) -> Feeds:
    """Build feeds by replaying messages in ``order``, which must be unique, with ``followers`` as the initial state."""
    events = messages.filter(f"({IS_CHANGE}) OR ({IS_UPDATE})").selectExpr(
        *order,
        *carry,
        "IF(kind = 'Update', src, dst) AS owner",
        "IF(kind = 'Update', NULL, src) AS follower",
        "kind = 'Follow' AS follows",
    )
    if followers is not None:
        # These rows have null order columns, so they sort before every message.
        existing_follows = followers.selectExpr(
            "followee AS owner", "follower", "true AS follows"
        )
        events = events.unionByName(existing_follows, allowMissingColumns=True)

    sort_cols = [*order, "follower"]
    hot_keys = find_hot_keys(events, ["owner"], sort_cols)
    later_update_count = total(F.expr("int(follower IS NULL)"), Span.AFTER)
    with_age = hot_keys.settled(
        scan(events, ["owner"], sort_cols, hot_keys, age=later_update_count)
    )

    pair_keys = ["owner", "follower"]
    changes = with_age.filter("follower IS NOT NULL")
    subscriptions = (
        scan(
            changes,
            pair_keys,
            order,
            hot_keys.refined(changes, pair_keys, order),
            next_age=nearest("age", Span.AFTER),
        )
        .filter("follows")
        .selectExpr(*pair_keys, "coalesce(next_age, 0) AS newest", "age - 1 AS oldest")
        .filter("newest <= oldest")
    )
    return Feeds(
        with_age.filter("follower IS NULL").select("owner", "age", *order, *carry),
        subscriptions,
        hot_keys,
    )


def deliver(
    messages: DataFrame,
    order: Sequence[str] = ("pos",),
    carry: Sequence[str] = (),
    followers: DataFrame | None = None,
    newest_only: int | None = None,
) -> DataFrame:
    """Return one row per delivery: the ``order`` and ``carry`` columns, ``recipient``, ``kind``, ``src`` and ``dst``.

    Every Follow is delivered to the followee, and every Update to the sender's followers.
    ``newest_only`` limits each subscription to that many of its latest updates, which is enough
    to build a recipient's page of that size.
    """
    feeds = build_feeds(messages, order, carry, followers)
    message_cols = [*order, *carry]
    updates = (
        _join_subscription_blocks(feeds, message_cols, newest_only)
        .selectExpr("owner", "follower", "newest", "oldest", "inline(updates)")
        .filter("age BETWEEN newest AND oldest")
        .selectExpr(
            *message_cols,
            "follower AS recipient",
            "'Update' AS kind",
            "owner AS src",
            "bigint(NULL) AS dst",
        )
    )
    follow_messages = messages.filter(f"{IS_CHANGE} AND kind = 'Follow'")
    return updates.unionByName(
        follow_messages.selectExpr(
            *message_cols, "dst AS recipient", "kind", "src", "dst"
        )
    )


def _join_subscription_blocks(
    feeds: Feeds, message_cols: Sequence[str], newest_only: int | None
) -> DataFrame:
    """Join each subscription to every block of ``updates`` that overlaps its age range."""
    hot_keys = feeds.hot_owners
    subscriptions = feeds.subscriptions
    if newest_only is not None:
        subscriptions = subscriptions.withColumn(
            "oldest", F.expr(f"least(oldest, newest + {newest_only - 1})")
        )
    blocks = feeds.updates.groupBy(
        "owner", F.expr(f"age div {BLOCK}").alias("block")
    ).agg(F.collect_list(F.struct("age", *message_cols)).alias("updates"))
    first_block = F.expr(f"newest div {BLOCK}")
    last_block = F.expr(f"oldest div {BLOCK}")

    if hot_keys.overloads_a_task:
        # Replicate only heavily subscribed blocks across salts, rather than all of a hot owner's blocks.
        exploded = explode_range(
            materialize(subscriptions),
            "block",
            first_block,
            last_block,
            newest_only is None,
        )
        return find_hot_keys(exploded, ["owner", "block"], ["follower"]).join(
            exploded, blocks, "follower"
        )
    # An owner's messages fit in one task, but the product of their followers and blocks may not.
    repartitioned = subscriptions.repartition(
        get_parallelism(subscriptions.sparkSession), "owner", "follower"
    )
    exploded = explode_range(
        repartitioned, "block", first_block, last_block, may_be_long=False
    )
    return hot_keys.join(exploded, blocks, "follower", also_on=["block"])
