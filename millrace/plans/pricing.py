"""Discount profiles and order pricing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import shop
from millrace.operators.changelog import build_snapshot, latest_per_key
from millrace.operators.joins import asof_join
from millrace.operators.scans import Span, nearest, scan
from millrace.operators.skew import find_hot_keys, lookup
from millrace.sources.logs import DISCOUNT_LOG, PROFILE_LOG, USER_ORDERS
from millrace.sources.scratch import materialize


def read_orders_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid orders with the user's profile as of the order time, keeping ``products`` as an array."""
    return shop.with_profile(
        USER_ORDERS.read(spark, data_dir), PROFILE_LOG.read(spark, data_dir)
    )


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile by arrival order, omitting users whose last change is a delete."""
    profiles = build_snapshot(PROFILE_LOG.read(spark, data_dir), "user_id", "profile")
    return profiles.select("user_id", "profile", "pos", "ts")


def latest_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's latest factor by arrival order, omitting profiles whose last change is a delete."""
    discounts = build_snapshot(DISCOUNT_LOG.read(spark, data_dir), "profile", "factor")
    return discounts.select("profile", "factor", "pos", "ts")


def user_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current discount factor. Pricing drops orders with ``deleted`` or ``unlisted`` profiles."""
    discount_states = latest_per_key(
        DISCOUNT_LOG.read(spark, data_dir), ["profile"]
    ).selectExpr("profile", "factor", "IF(factor IS NULL, 'deleted', 'live') AS state")
    return lookup(
        latest_profiles(spark, data_dir), discount_states, ["profile"], how="left"
    ).selectExpr(
        "user_id", "profile", "factor", "coalesce(state, 'unlisted') AS discount_state"
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of user profiles, with ``valid_from`` and ``valid_to`` in event time.

    Consecutive records with the same profile share one interval unless a delete separates them.
    ``valid_to`` is exclusive, and null for the current version.
    """
    changes = PROFILE_LOG.read(spark, data_dir).filter("user_id IS NOT NULL")
    hot_keys = find_hot_keys(changes, ["user_id"], ["ts"])
    with_previous = scan(
        changes.selectExpr("user_id", "ts", "profile", "~pos AS staleness"),
        ["user_id"],
        ["ts"],
        hot_keys,
        first_by="staleness",
        previous=nearest(F.struct("profile"), Span.BEFORE),
    )
    transitions = with_previous.filter(
        "profile IS DISTINCT FROM previous.profile"
    ).select("user_id", "ts", "profile")
    return (
        scan(
            hot_keys.settled(transitions),
            ["user_id"],
            ["ts"],
            hot_keys,
            valid_to=nearest("ts", Span.AFTER),
        )
        .filter("profile IS NOT NULL")
        .selectExpr("user_id", "ts AS valid_from", "valid_to", "profile")
    )


def orders_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its user's profile as of the order time, dropping orders without a profile.

    A change at the order's exact timestamp applies, and the last arrival wins on timestamp ties.
    Orders with a null id, user or amount are dropped; resent orders are not deduplicated.
    """
    orders = read_orders_with_profile(spark, data_dir)
    return orders.select(
        "pos",
        "order_id",
        "user_id",
        shop.products_as_string(),
        "amount",
        "profile",
        "ts",
    )


def discounted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each order's amount by the current discount factor of the profile it was placed under."""
    orders = shop.apply_discounts(
        read_orders_with_profile(spark, data_dir), latest_discounts(spark, data_dir)
    )
    return orders.select(
        "pos",
        "order_id",
        "user_id",
        shop.products_as_string(),
        "profile",
        "amount",
        "ts",
    )


def discount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that a replay would reprice because the current factor differs from the one at order time."""
    orders = materialize(
        read_orders_with_profile(spark, data_dir).select(
            "pos", "order_id", "profile", "amount", "ts"
        )
    )
    discount_history = DISCOUNT_LOG.read(spark, data_dir).withColumnRenamed(
        "factor", "factor_then"
    )
    with_historical_factor = asof_join(
        orders, discount_history, "profile", ["factor_then"], how="left"
    )
    return (
        shop.with_discount_factor(
            with_historical_factor, latest_discounts(spark, data_dir), how="left"
        )
        .filter("factor_then IS DISTINCT FROM factor")
        .selectExpr(
            "pos",
            "order_id",
            "profile",
            "factor_then",
            "factor AS factor_now",
            "amount * factor_then AS amount_then",
            "amount * factor AS amount_now",
        )
    )
