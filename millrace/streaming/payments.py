"""Streaming jobs that join orders with payments and detect unpaid orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import format_duration
from millrace.operators import shop
from millrace.operators.joins import with_match_flag
from millrace.sources.files import FileSystem
from millrace.sources.logs import PAYMENTS, USER_ORDERS
from millrace.sources.stores import BATCH, DELETED, BatchLog, HighWaterMark, KeyedTable
from millrace.sources.timelines import TimeIndexedLog
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    union_streams,
    start_foreach_batch,
    stream_to_log,
)

ORDER_COLUMNS = ["pos", "order_id", "user_id", "amount", "ts"]
ORDER_SCHEMA = "pos long, order_id string, user_id string, amount double, ts timestamp"


def pairs_log(spark: SparkSession, output: str) -> BatchLog:
    schema = "order_pos long, payment_pos long, order_id string, user_id string, amount double, ts timestamp"
    return BatchLog(spark, f"{output}/order_payment_pairs", schema)


def start_order_payment_pairs(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    busy_ids: DataFrame | None = None,
) -> StreamingQuery:
    """Join orders with PAID payments within five minutes and append each pair. State is evicted after 24 hours.

    Passing hot order ids as ``busy_ids`` greatly reduces state size without changing the result. They determine
    how buffered rows are keyed, so the ids from the first start are reused on every restart.
    """
    hot_ids_log = BatchLog(spark, f"{state}/busy_ids", "order_id string")
    if busy_ids is not None and not FileSystem(spark, state).exists(
        f"{state}/checkpoint"
    ):
        hot_ids_log.append(0, busy_ids.select("order_id").distinct())
    watermark_delay = format_duration(shop.RETENTION - 2 * shop.PAYMENT_WINDOW)
    pairs = shop.match_payments(
        USER_ORDERS.stream(spark, orders, pace.max_files)
        .select(*ORDER_COLUMNS)
        .withWatermark("ts", watermark_delay),
        PAYMENTS.stream(spark, payments, pace.max_files).withWatermark(
            "ts", watermark_delay
        ),
        busy_ids=hot_ids_log.read() if hot_ids_log.holds(0) else None,
    )
    log = pairs_log(spark, output)
    return stream_to_log(pairs, log, state, pace)


def stream_order_payment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the order-payment pairs. Pairs with a row about a day late may be missing."""
    logs = [log.read(spark, data_dir) for log in (USER_ORDERS, PAYMENTS)]
    locations = replay(
        partial(start_order_payment_pairs, busy_ids=shop.find_hot_order_ids(*logs)),
        logs,
    )
    return pairs_log(spark, locations.output).read().drop(BATCH)


def unpaid_orders_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/unpaid_orders", ORDER_SCHEMA, ["order_id", "pos"]
    )


class UnpaidOrderTracker:
    """Marks an order unpaid once payment event time passes its deadline, and retracts it if a match arrives later.

    Late data is never dropped, so all successful payments are kept in state. Each batch reads only the
    payments close in time to its orders, and only the unpaid orders that its payments reference.
    """

    def __init__(self, spark: SparkSession, output: str, state: str):
        self._unpaid = unpaid_orders_table(spark, output)
        self._undecided = KeyedTable(spark, f"{state}/undecided", ORDER_SCHEMA, ["pos"])
        paid_schema = "pos long, order_id string, ts timestamp"
        self._paid = TimeIndexedLog(
            spark, f"{state}/paid", paid_schema, f"{state}/paid_index"
        )
        self._clock = HighWaterMark(spark, f"{state}/payment_clock")

    def process(self, batch: MicroBatch) -> None:
        batch_id = batch.number
        window = shop.PAYMENT_WINDOW
        orders = batch.rows.filter("log = 'orders' AND order_id IS NOT NULL").select(
            *ORDER_COLUMNS
        )
        payments = batch.rows.filter("log = 'payments'")
        successful_payments = (
            shop.filter_successful_payments(payments)
            .filter("order_id IS NOT NULL")
            .select("pos", "order_id", "ts")
        )

        prior_payments = self._paid.near(orders, batch_id, margin=window)
        unpaid_orders = self._unpaid.read_matching(
            successful_payments.select("order_id").distinct(), batch_id
        )
        candidates = batch.settle(
            orders.selectExpr("*", "'new' AS was")
            .unionByName(
                self._undecided.read(before=batch_id).selectExpr(
                    "*", "'undecided' AS was"
                )
            )
            .unionByName(unpaid_orders.selectExpr("*", "'unpaid' AS was"))
        )
        is_overdue = F.unix_micros(
            F.col("ts") + F.lit(window)
        ) < self._clock.advance_to_latest(batch_id, payments)
        flagged_orders = with_match_flag(
            candidates,
            successful_payments.unionByName(prior_payments),
            "order_id",
            window,
            "paid",
        )
        new_status = (
            F.when(F.col("paid"), "paid")
            .when(is_overdue, "unpaid")
            .otherwise("undecided")
        )
        transitions = batch.keep(
            flagged_orders.withColumn("now", new_status).filter("now != was")
        )

        batch.write(self._paid.append, successful_payments)
        for status, table in (("unpaid", self._unpaid), ("undecided", self._undecided)):
            changes = transitions.filter(f"'{status}' IN (was, now)")
            batch.write(
                table.merge,
                changes.selectExpr(*ORDER_COLUMNS, f"was = '{status}' AS {DELETED}"),
            )


def start_unpaid_orders(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the table of orders whose five-minute payment window expired without a PAID payment."""
    stream = union_streams(
        orders=USER_ORDERS.stream(spark, orders, pace.max_files).select(*ORDER_COLUMNS),
        payments=PAYMENTS.stream(spark, payments, pace.max_files),
    )
    return start_foreach_batch(
        stream, UnpaidOrderTracker(spark, output, state).process, state, pace
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the unpaid orders with their missed ``deadline``."""
    locations = replay(
        start_unpaid_orders,
        [log.read(spark, data_dir) for log in (USER_ORDERS, PAYMENTS)],
    )
    deadline = (F.col("ts") + F.lit(shop.PAYMENT_WINDOW)).alias("deadline")
    return (
        unpaid_orders_table(spark, locations.output)
        .read()
        .select("pos", "order_id", "user_id", "amount", deadline)
    )
