"""Views and aggregations over the order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import format_duration, to_micros
from millrace.operators import shop
from millrace.operators.scans import Span, highest, scan
from millrace.sources.logs import USER_ORDERS


def expensive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a pre-discount amount of at least 1000."""
    orders = shop.filter_expensive_orders(USER_ORDERS.read(spark, data_dir))
    return orders.select(
        "pos", "order_id", "user_id", shop.products_as_string(), "amount", "ts"
    )


def product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer, product list and product count of each order with non-null ``products``."""
    orders = USER_ORDERS.read(spark, data_dir).filter("products IS NOT NULL")
    return orders.select(
        "pos",
        "user_id",
        shop.products_as_string(),
        F.expr("bigint(size(array_compact(products))) AS n_products"),
    )


def purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into one row per purchased product."""
    return shop.explode_purchases(USER_ORDERS.read(spark, data_dir)).select(
        "pos", "item_no", "user_id", "product", "ts"
    )


def products_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchased products per user."""
    return shop.count_by_user(USER_ORDERS.read(spark, data_dir))


def products_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchased products by the first character of the user id."""
    return shop.count_by_initial(USER_ORDERS.read(spark, data_dir))


def products_by_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchased products per user and ten-second tumbling window, including all late-arriving orders."""
    return shop.count_by_window(USER_ORDERS.read(spark, data_dir))


def late_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ten-second window counts into on-time (``n``) and late (``n_late``), as a streaming job would.

    A window closes once any counted order arrives with an event time at least 24 hours after the window start.
    """
    orders = shop.with_product_count(USER_ORDERS.read(spark, data_dir)).select(
        "pos", "user_id", "n", "ts"
    )
    with_stream_time = scan(orders, [], ["pos"], stream_time=highest("ts", Span.BEFORE))
    is_late = f"unix_micros(stream_time) - unix_micros(window_start) >= {to_micros(shop.RETENTION)}"
    return (
        with_stream_time.withColumn(
            "window_start", F.window("ts", format_duration(shop.COUNT_WINDOW)).start
        )
        .groupBy("user_id", "window_start")
        .agg(
            F.expr(f"sum(IF({is_late}, 0, n)) AS n"),
            F.expr(f"sum(IF({is_late}, n, 0)) AS n_late"),
        )
    )
