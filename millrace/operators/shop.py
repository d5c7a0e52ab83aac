"""Transformations for the order pipeline: order views, profile-based pricing and payment matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import initial
from millrace.functions.times import format_duration
from millrace.operators.joins import asof_join, find_hot_keys_by_period, interval_join
from millrace.operators.skew import lookup

# Business rules: high-value threshold, successful payment status, window durations and window retention.
HIGH_VALUE_THRESHOLD = 1000.0
PAID = "PAID"
COUNT_WINDOW = timedelta(seconds=10)
PAYMENT_WINDOW = timedelta(minutes=5)
RETENTION = timedelta(hours=24)


def products_as_string() -> Column:
    """Format ``products`` as a comma-separated string, skipping null elements."""
    return F.array_join("products", ",").alias("products")


def filter_expensive_orders(
    orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Keep orders with ``amount`` of at least ``threshold``, excluding NaN, which Spark ranks above every number."""
    return orders.filter((F.col("amount") >= threshold) & ~F.isnan("amount"))


def explode_purchases(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per non-null product, with its array index in ``item_no``."""
    items = orders.select(
        "*", F.posexplode("products").alias("item_no", "product")
    ).drop("products")
    return items.filter("product IS NOT NULL").withColumn(
        "item_no", F.expr("bigint(item_no)")
    )


def with_product_count(orders: DataFrame) -> DataFrame:
    """Add ``n``, the number of non-null products, and drop orders with no user or no products."""
    with_counts = orders.filter("user_id IS NOT NULL").withColumn(
        "n", F.expr("size(array_compact(products))")
    )
    return with_counts.filter("n > 0")


def count_by_user(orders: DataFrame) -> DataFrame:
    return with_product_count(orders).groupBy("user_id").agg(F.sum("n").alias("n"))


def count_by_initial(orders: DataFrame) -> DataFrame:
    return (
        with_product_count(orders)
        .groupBy(initial("user_id").alias("initial"))
        .agg(F.sum("n").alias("n"))
    )


def count_by_window(orders: DataFrame, length: timedelta = COUNT_WINDOW) -> DataFrame:
    """Count products per user in epoch-aligned tumbling windows on ``ts``, for batch or streaming input."""
    return (
        with_product_count(orders)
        .groupBy("user_id", F.window("ts", format_duration(length)))
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "user_id", "window.start AS window_start", "window.end AS window_end", "n"
        )
    )


def filter_complete_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that have all the fields required for pricing."""
    return orders.filter(
        "order_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL"
    )


def with_profile(
    orders: DataFrame, profile_changes: DataFrame, time: str = "ts"
) -> DataFrame:
    """Add the user's ``profile`` as of each order's ``time``, dropping incomplete or unmatched orders."""
    return asof_join(
        filter_complete_orders(orders), profile_changes, "user_id", ["profile"], time
    )


def with_discount_factor(
    orders_with_profile: DataFrame, discounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up each profile's ``factor`` in a table of current discounts."""
    return lookup(
        orders_with_profile, discounts.select("profile", "factor"), ["profile"], how=how
    )


def apply_discounts(orders_with_profile: DataFrame, discounts: DataFrame) -> DataFrame:
    """Multiply ``amount`` by the profile's discount factor, dropping orders with no matching discount."""
    return with_discount_factor(orders_with_profile, discounts).withColumn(
        "amount", F.expr("amount * factor")
    )


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("status") == PAID)


def find_hot_order_ids(
    orders: DataFrame, payments: DataFrame, window: timedelta = PAYMENT_WINDOW
) -> DataFrame:
    """Return the distinct order IDs with a burst of orders or successful payments in stored logs."""
    hot_in_orders, hot_in_payments = (
        find_hot_keys_by_period(df, "order_id", "ts", window)
        for df in (orders, filter_successful_payments(payments))
    )
    return hot_in_orders.union(hot_in_payments).distinct()


def match_payments(
    orders: DataFrame,
    payments: DataFrame,
    window: timedelta = PAYMENT_WINDOW,
    busy_ids: DataFrame | None = None,
) -> DataFrame:
    """Join each order to its successful payments within ``window``, for batch or streaming input.

    ``pos`` becomes ``order_pos`` and ``payment_pos``, and ``ts`` is the later of the two timestamps.
    Streaming joins salt every order ID, or only those in ``busy_ids`` if provided.
    """
    pairs = interval_join(
        orders.withColumnsRenamed({"pos": "order_pos", "ts": "order_ts"}),
        filter_successful_payments(payments).selectExpr(
            "order_id", "pos AS payment_pos", "ts AS payment_ts"
        ),
        "order_id",
        "order_ts",
        "payment_ts",
        window,
        busy_ids,
    )
    return pairs.withColumn("ts", F.greatest("order_ts", "payment_ts")).drop(
        "order_ts", "payment_ts"
    )
