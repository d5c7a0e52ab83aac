"""Streaming order pipeline that builds the paid-orders log from four raw topics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.binary import encode_text
from millrace.operators import shop
from millrace.operators.changelog import union_all
from millrace.sources import topics
from millrace.sources.logs import DISCOUNT_LOG, PROFILE_LOG, TOPIC_RECORDS
from millrace.sources.scratch import materialize_partitioned
from millrace.sources.stores import BatchLog, HighWaterMark, KeyedTable
from millrace.streaming.raw import (
    PositionDeduplicator,
    make_producer,
    read_snapshot,
    rejects_log,
    subscribe,
    wire_log,
)
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)
from millrace.streaming.state import LatestValues, VersionHistory

SHOP_TOPICS = (topics.ORDERS, topics.PROFILES, topics.DISCOUNTS, topics.PAYMENTS)
ORDER_VALUE_COLUMNS = [column for column, _ in topics.ORDER_FIELDS.values()]


class OrderPricer:
    """Discounts orders using the user's profile as of the order time and that profile's latest discount factor."""

    def __init__(self, spark: SparkSession, state: str):
        self.discounts = LatestValues(
            spark, f"{state}/discounts", DISCOUNT_LOG.schema, "profile", "factor"
        )
        self._profiles = VersionHistory(
            spark, f"{state}/profiles", PROFILE_LOG.schema, "user_id", "ts"
        )

    def price(
        self,
        batch: MicroBatch,
        orders: DataFrame,
        profiles: DataFrame,
        discounts: DataFrame,
        watermark: Column,
    ) -> DataFrame:
        """Apply a batch's profile and discount changes, and return its discounted orders."""
        batch.write(self.discounts.apply, discounts)
        profile_versions = self._profiles.update(batch, profiles, orders, watermark)
        enriched_orders = shop.with_profile(
            orders.select("pos", "user_id", *ORDER_VALUE_COLUMNS, "ts"),
            profile_versions,
        )
        batch.wait()
        return shop.apply_discounts(
            enriched_orders, self.discounts.current(before=batch.number + 1)
        )


class PaymentMatcher:
    """Joins priced orders with successful payments, buffering both sides across batches."""

    def __init__(self, spark: SparkSession, state: str):
        # Both sides share one table: order rows set ``document`` and payment rows set ``status``.
        schema = "pos long, order_id string, user_id string, document string, status string, ts timestamp"
        self._waiting = KeyedTable(
            spark, f"{state}/waiting", schema, ["order_id", "pos"]
        )

    def match(
        self,
        batch: MicroBatch,
        orders: DataFrame,
        payments: DataFrame,
        max_event_time: Column,
        watermark: Column,
    ) -> DataFrame:
        """Return wire-format records for the order-payment pairs with at least one side in this batch.

        ``max_event_time`` is an upper bound on order and payment times in earlier batches, or null if there were none.
        """
        orders = orders.select(
            "pos", "order_id", "user_id", topics.order_json().alias("document"), "ts"
        )
        new_events = batch.keep(
            union_all(
                [
                    orders,
                    shop.filter_successful_payments(payments).select(
                        "pos", "order_id", "status", "ts"
                    ),
                ]
            )
        )
        # Only these rows can match an earlier batch. For time-ordered input, they are this batch's first few minutes.
        lookback_events = new_events.filter(
            F.col("ts") <= max_event_time + F.lit(shop.PAYMENT_WINDOW)
        )
        lookback_events = batch.settle(
            lookback_events.select("pos", "order_id", "status", "ts")
        )
        in_time_range = F.col("ts").between(
            *batch.time_bounds(margin=shop.PAYMENT_WINDOW)
        )
        lookup_keys = lookback_events.select("order_id").distinct()
        buffered_events = batch.settle(
            self._waiting.read_matching(lookup_keys, batch.number, in_time_range)
        )
        can_still_match = F.coalesce(
            F.col("ts") >= watermark - F.lit(shop.PAYMENT_WINDOW), F.lit(True)
        )
        batch.write(
            self._waiting.merge,
            new_events,
            retain=lambda df: df.filter(can_still_match),
        )

        new_order_matches = shop.match_payments(
            new_events.filter("document IS NOT NULL"),
            new_events.unionByName(buffered_events),
        )
        buffered_order_matches = shop.match_payments(
            buffered_events.filter("document IS NOT NULL"), lookback_events
        )
        key = encode_text("order_id").alias("record_key")
        value = encode_text("document").alias("record_value")
        return new_order_matches.unionByName(buffered_order_matches).select(
            "order_pos", "payment_pos", "user_id", "ts", key, value
        )


def paid_orders_log(
    spark: SparkSession, output: str, topic: str = topics.PAID_ORDERS
) -> BatchLog:
    """Return the log of discounted orders as compact JSON, keyed by order id, with their source record positions."""
    return wire_log(
        spark,
        output,
        topic,
        "order_pos long, payment_pos long, user_id string, ts timestamp",
    )


def start_paid_orders(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    discount_history: str | None = None,
    orders_topic: str = topics.ORDERS,
    profiles_topic: str = topics.PROFILES,
    discounts_topic: str = topics.DISCOUNTS,
    payments_topic: str = topics.PAYMENTS,
    output_topic: str = topics.PAID_ORDERS,
    cluster: str | None = None,
) -> StreamingQuery:
    """Append each discounted order to the paid-orders log for every PAID payment within five minutes.

    Before any order is processed, the whole discount topic is loaded from ``discount_history``, a raw log that
    defaults to the input. Orders use the profile changes received by the end of their batch, so batches
    should be in event-time order and must not split records with the same timestamp.

    The watermark is 24 hours behind the maximum event time of the valid orders and payments in earlier batches.
    Older orders and payments are rejected as late; all others are fully matched regardless of state compaction.
    """
    deduplicator = PositionDeduplicator(spark, state)
    pricer = OrderPricer(spark, state)
    matcher = PaymentMatcher(spark, state)
    event_time_tracker = HighWaterMark(spark, f"{state}/clock")
    rejects = rejects_log(spark, output)
    produce = make_producer(
        paid_orders_log(spark, output, output_topic), output_topic, cluster, ["ts"]
    )
    discount_snapshot = read_snapshot(
        spark, discount_history or records, discounts_topic
    )
    pricer.discounts.seed(
        topics.decode_discounts(discount_snapshot, discounts_topic).filter(
            "reason IS NULL"
        )
    )
    decoders = {
        discounts_topic: topics.decode_discounts,
        profiles_topic: topics.decode_profiles,
        orders_topic: topics.decode_orders,
        payments_topic: topics.decode_payments,
    }
    is_valid = F.expr(
        "reason IS NULL AND record_key IS NOT NULL AND record_value IS NOT NULL"
    )
    is_valid_event = F.col("topic").isin(orders_topic, payments_topic) & is_valid

    def process_batch(batch: MicroBatch) -> None:
        max_event_time = F.timestamp_micros(
            F.lit(event_time_tracker.before(batch.number)).cast("long")
        )
        watermark = max_event_time - F.lit(shop.RETENTION)
        new_records = deduplicator.first_arrivals(batch)
        decoded = union_all(
            decode(new_records, topic) for topic, decode in decoders.items()
        )
        reject_reason = F.when(
            is_valid_event & (F.col("ts") < watermark), topics.LATE
        ).otherwise(F.col("reason"))
        decoded = materialize_partitioned(
            topics.clear_decoded_bytes(decoded.withColumn("reason", reject_reason)),
            "reason",
        )
        batch.write(rejects.append, topics.get_rejected_records(decoded))
        batch.write(
            event_time_tracker.advance_to_latest, decoded.filter(is_valid_event)
        )
        discounts, profiles, orders, payments = (
            topics.filter_by_topic(decoded.filter("reason IS NULL"), topic)
            for topic in decoders
        )
        priced_orders = pricer.price(
            batch, topics.filter_valid_records(orders), profiles, discounts, watermark
        )
        batch.write(
            produce,
            matcher.match(batch, priced_orders, payments, max_event_time, watermark),
        )

    return start_foreach_batch(
        subscribe(spark, records, pace, *decoders), process_batch, state, pace
    )


def read_paid_orders(
    spark: SparkSession, output: str, topic: str = topics.PAID_ORDERS
) -> DataFrame:
    """Read and decode the paid-orders log."""
    parsed_order = F.from_json(
        F.col("record_value").cast("string"),
        "orderId string, products array<string>, amount double",
    )
    return (
        paid_orders_log(spark, output, topic)
        .read()
        .select("*", F.inline(F.array(parsed_order)))
        .withColumnRenamed("orderId", "order_id")
        .select(
            "order_pos",
            "payment_pos",
            "order_id",
            "user_id",
            shop.products_as_string(),
            "amount",
            "ts",
        )
    )


def paid_orders_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored shop topics in event-time order and return the published paid orders."""
    records = topics.filter_by_topic(TOPIC_RECORDS.read(spark, data_dir), *SHOP_TOPICS)
    start_query = partial(
        start_paid_orders, discount_history=TOPIC_RECORDS.location(data_dir)
    )
    return read_paid_orders(spark, replay(start_query, [records], order="ts").output)
