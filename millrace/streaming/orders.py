"""Windowed counts and deduplication for the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import format_duration
from millrace.operators import shop
from millrace.sources.logs import USER_ORDERS
from millrace.sources.stores import BATCH, BatchLog
from millrace.sources.timelines import TimeIndexedLog
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
    stream_to_log,
)

# Deduplication key: two order rows are duplicates if they match on all of these columns.
ORDER_CONTENT_COLUMNS = ["order_id", "user_id", "products", "amount", "ts"]
CLEAN_ORDERS = "clean_orders"


def window_counts_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of window count updates. A window's current count is the one with the highest batch id."""
    schema = "user_id string, window_start timestamp, window_end timestamp, n long"
    return BatchLog(spark, f"{output}/window_counts", schema)


def start_window_count(
    spark: SparkSession,
    orders: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish updated product counts per ten-second window. A window and its state expire 24 hours after its start."""
    stream = USER_ORDERS.stream(spark, orders, pace.max_files)
    counts = shop.count_by_window(
        stream.withWatermark("ts", format_duration(shop.RETENTION - shop.COUNT_WINDOW))
    )
    log = window_counts_log(spark, output)
    return stream_to_log(counts, log, state, pace, mode="update")


def stream_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order log and return the latest count for each window, open or closed."""
    locations = replay(start_window_count, [USER_ORDERS.read(spark, data_dir)])
    count_updates = window_counts_log(spark, locations.output).read()
    return count_updates.groupBy("user_id", "window_start", "window_end").agg(
        F.max_by("n", BATCH).alias("n")
    )


def clean_orders_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/{CLEAN_ORDERS}", USER_ORDERS.schema)


def start_drop_resent_orders(
    spark: SparkSession,
    orders: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the first occurrence of each order row to the clean log, dropping duplicates however late they arrive.

    The clean log also serves as the deduplication state. Duplicates have the same timestamp as the original,
    so only the time ranges present in a batch are read.
    """
    log = TimeIndexedLog(
        spark, f"{output}/{CLEAN_ORDERS}", USER_ORDERS.schema, f"{state}/index"
    )
    # Join on a struct because, unlike plain columns, its fields are compared null-safely.
    dedup_key = F.struct(*ORDER_CONTENT_COLUMNS).alias("content")

    def process_batch(batch: MicroBatch) -> None:
        existing_orders = log.near(batch.rows, before=batch.number)
        unique_orders = batch.rows.groupBy(dedup_key).agg(F.min("pos").alias("pos"))
        new_orders = unique_orders.join(
            existing_orders.select(dedup_key), "content", "left_anti"
        )
        batch.write(log.append, new_orders.select("pos", "content.*"))

    return start_foreach_batch(
        USER_ORDERS.stream(spark, orders, pace.max_files), process_batch, state, pace
    )


def stream_drop_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order log and return it without the duplicates caused by at-least-once delivery."""
    locations = replay(start_drop_resent_orders, [USER_ORDERS.read(spark, data_dir)])
    clean_orders = clean_orders_log(spark, locations.output).read()
    return clean_orders.select(
        "pos", "order_id", "user_id", shop.products_as_string(), "amount", "ts"
    )
