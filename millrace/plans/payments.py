"""Order-to-payment matching and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import to_micros, seconds_between, utc_day
from millrace.operators import shop
from millrace.operators.changelog import latest_per_key
from millrace.operators.folds import fold_states
from millrace.operators.joins import (
    asof_join,
    interleave,
    with_adjacent_times,
    with_match_flag,
)
from millrace.operators.scans import Span, highest, row_count, scan, total
from millrace.operators.skew import find_hot_keys
from millrace.plans.pricing import latest_discounts, read_orders_with_profile
from millrace.sources.logs import PAYMENTS, PROFILE_LOG, USER_ORDERS
from millrace.sources.scratch import materialize, resolve_output_dir
from millrace.sources.stores import publish

# Accuracy for percentile_approx: the relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Payment state machine, as {state: {status: next_state}}. The first key is the initial state.
PAYMENT_TRANSITIONS = {
    "open": {
        "PENDING": "pending",
        "PAID": "paid",
        "FAILED": "failed",
        "CANCELLED": "cancelled",
    },
    "pending": {"PAID": "paid", "FAILED": "failed", "CANCELLED": "cancelled"},
    "failed": {"PENDING": "pending", "PAID": "paid", "CANCELLED": "cancelled"},
    "cancelled": {"PAID": "refund_due"},
    "paid": {"CANCELLED": "refund_due", "REFUNDED": "refunded"},
    "refund_due": {"REFUNDED": "refunded"},
    "refunded": {"PAID": "paid"},
}


def paid_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join discounted orders to PAID payments within five minutes and publish the ``paid_orders`` table.

    The window is inclusive, and the payment may precede the order. Resent orders and repeat payments
    produce additional rows. ``ts`` is the later of the two timestamps.
    """
    orders = shop.apply_discounts(
        read_orders_with_profile(spark, data_dir), latest_discounts(spark, data_dir)
    )
    matched_orders = shop.match_payments(
        orders.select(
            "pos", "order_id", "user_id", shop.products_as_string(), "amount", "ts"
        ),
        PAYMENTS.read(spark, data_dir),
    ).select(
        "order_pos", "payment_pos", "order_id", "user_id", "products", "amount", "ts"
    )
    return publish(matched_orders, f"{resolve_output_dir(spark, output)}/paid_orders")


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each order is or is not in ``paid_orders``, whose joins drop orders silently.

    ``outcome`` is the first failed check: ``invalid``, ``no_profile`` or ``no_discount``. If all pass,
    it is ``paid``, ``paid_outside_window``, ``not_paid`` (only non-PAID statuses) or ``no_payment``.
    """
    orders = USER_ORDERS.read(spark, data_dir).drop("products")
    enriched_orders = asof_join(
        orders, PROFILE_LOG.read(spark, data_dir), "user_id", ["profile"], how="left"
    )
    drop_reason_expr = """CASE WHEN order_id IS NULL OR user_id IS NULL OR amount IS NULL THEN 'invalid'
                         WHEN profile IS NULL THEN 'no_profile'
                         WHEN factor IS NULL THEN 'no_discount' END AS dropped_as"""
    tolerance = F.lit(shop.PAYMENT_WINDOW)
    windows = shop.with_discount_factor(
        enriched_orders, latest_discounts(spark, data_dir), how="left"
    ).select(
        "pos",
        "order_id",
        (F.col("ts") - tolerance).alias("opens"),
        (F.col("ts") + tolerance).alias("ts"),
        F.expr(drop_reason_expr),
    )
    # Orders are sorted by window end, so the running max sees every payment up to that time.
    is_paid = F.col("status").eqNullSafe(shop.PAID).alias("succeeded")
    payment_attempts = PAYMENTS.read(spark, data_dir).select(
        "pos", "order_id", "ts", is_paid
    )
    timeline, sort_order = interleave(
        materialize(windows), payment_attempts, "order_id", "ts"
    )
    payment_aggs = {
        "last_paid": highest(F.expr("IF(succeeded, ts, NULL)")),
        "ever_paid": highest("succeeded", Span.ALL),
    }
    outcome_expr = """CASE WHEN dropped_as IS NOT NULL THEN dropped_as
                      WHEN last_paid >= opens THEN 'paid'
                      WHEN ever_paid THEN 'paid_outside_window'
                      WHEN NOT ever_paid THEN 'not_paid'
                      ELSE 'no_payment' END AS outcome"""
    return (
        scan(timeline, ["order_id"], sort_order, **payment_aggs)
        .filter("_is_event")
        .selectExpr("pos", "order_id", outcome_expr)
    )


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PAID payments with no matching order within five minutes.

    ``gap_seconds`` is the offset from the nearest order with the same id: positive if the payment is
    later, and null if there is no such order. Ties go to the earlier order.
    """
    payments = shop.filter_successful_payments(PAYMENTS.read(spark, data_dir)).select(
        "pos", "order_id", "ts"
    )
    previous_gap = seconds_between("previous_ts", "ts")
    next_gap = seconds_between("next_ts", "ts")
    return (
        with_adjacent_times(payments, USER_ORDERS.read(spark, data_dir), "order_id")
        .withColumn(
            "gap_seconds",
            F.when(-next_gap < previous_gap, next_gap).otherwise(
                F.coalesce(previous_gap, next_gap)
            ),
        )
        .filter(
            f"gap_seconds IS NULL OR abs(gap_seconds) > {shop.PAYMENT_WINDOW.total_seconds()}"
        )
        .selectExpr(
            "pos",
            "order_id",
            "ts",
            """CASE WHEN order_id IS NULL THEN 'no_key'
                    WHEN gap_seconds IS NULL THEN 'unknown_order'
                    ELSE 'outside_window' END AS reason""",
            "gap_seconds",
        )
    )


def repeat_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order ids with multiple payment matches; ``paid_twice`` separates repeat payments from duplicates.

    A sweep-line algorithm counts the pairs without materializing the join. For each order id, every row
    defines an interval of five minutes either side of its timestamp, and matches the rows of the other
    log whose intervals contain that timestamp.
    """
    orders = USER_ORDERS.read(spark, data_dir).selectExpr(
        "order_id", "ts", "1 AS orders", "0 AS payments"
    )
    payments = shop.filter_successful_payments(
        PAYMENTS.read(spark, data_dir)
    ).selectExpr("order_id", "ts", "0", "1")
    events = (
        orders.union(payments)
        .filter("order_id IS NOT NULL")
        .withColumn("moment", F.unix_micros("ts"))
    )
    tolerance_micros = to_micros(shop.PAYMENT_WINDOW)
    sweep_points = (
        events.groupBy("order_id", F.col("moment").alias("own_time"))
        .agg(F.sum("orders").alias("orders"), F.sum("payments").alias("payments"))
        .selectExpr("*", "explode(array(-1, 0, 1)) AS phase")
        .selectExpr("*", f"own_time + phase * {tolerance_micros}L AS moment")
    )
    open_interval_counts = scan(
        sweep_points,
        ["order_id"],
        ["moment", "phase"],
        find_hot_keys(events, ["order_id"], ["moment"]),
        open_orders=total(F.expr("-phase * orders")),
        open_payments=total(F.expr("-phase * payments")),
    )
    return (
        open_interval_counts.filter(
            "phase = 0 AND open_orders > 0 AND open_payments > 0"
        )
        .groupBy("order_id")
        .agg(
            F.expr("sum(orders * open_payments) AS n_pairs"),
            F.expr("sum(orders) AS n_order_rows"),
            F.expr("sum(payments) AS n_payment_rows"),
            F.expr("count_if(payments > 0) > 1 AS paid_twice"),
        )
        .filter("n_pairs >= 2")
    )


def paid_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue before and after discount per UTC day and profile, using each order's latest paid version."""
    priced_orders = shop.with_discount_factor(
        read_orders_with_profile(spark, data_dir), latest_discounts(spark, data_dir)
    )
    orders = materialize(
        priced_orders.select("pos", "order_id", "profile", "amount", "factor", "ts")
    )
    payments = shop.filter_successful_payments(PAYMENTS.read(spark, data_dir))
    matched_orders = with_match_flag(
        orders, payments, "order_id", shop.PAYMENT_WINDOW, "paid"
    ).filter("paid")
    return (
        latest_per_key(matched_orders, ["order_id"])
        .groupBy(utc_day("ts").alias("utc_day"), "profile")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("amount").alias("gross"),
            F.expr("sum(amount * factor) AS net"),
        )
    )


def merge_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union orders and payments and number the rows per order id by event time, with orders first on ties."""
    orders = USER_ORDERS.read(spark, data_dir).selectExpr(
        "'order' AS origin", "pos", "order_id", "amount", "ts"
    )
    payments = PAYMENTS.read(spark, data_dir).selectExpr("'payment' AS origin", "*")
    events = orders.unionByName(payments, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )
    timeline = scan(events, ["order_id"], ["ts", "origin", "pos"], step_no=row_count())
    return timeline.select(
        "origin", "pos", "order_id", "step_no", "amount", "status", "ts"
    )


def payment_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's final payment state, such as ``refund_due``, applying its records in event-time order.

    Payment matching only checks individual PAID records, so it still reports orders later cancelled or refunded.
    """
    payments = PAYMENTS.read(spark, data_dir).filter("order_id IS NOT NULL")
    return fold_states(
        payments, ["order_id"], ["ts", "pos"], "status", PAYMENT_TRANSITIONS
    )


def approx_payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the seconds from order to first PAID payment, for tuning the matching window."""
    orders = USER_ORDERS.read(spark, data_dir).selectExpr("order_id", "ts AS ordered")
    payments = shop.filter_successful_payments(
        PAYMENTS.read(spark, data_dir)
    ).selectExpr("order_id", "ts AS paid")
    delay_percentiles = F.percentile_approx(
        seconds_between("ordered", "paid"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        orders.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.min("ordered").alias("ordered"), F.min("paid").alias("paid"))
        .filter("order_id IS NOT NULL AND ordered IS NOT NULL AND paid IS NOT NULL")
        .groupBy(utc_day("ordered").alias("utc_day"))
        .agg(F.count("*").alias("n_orders"), delay_percentiles.alias("p"))
        .selectExpr(
            "utc_day",
            "n_orders",
            "p[0] AS p50_seconds",
            "p[1] AS p90_seconds",
            "p[2] AS p99_seconds",
        )
    )
