"""Streaming jobs that maintain profile and discount tables and price orders as of their arrival.

As-of joins use ``pos``, and a change applies before an order at the same position. Only orders are rate-limited: each
batch reads all available changes, so no order is processed before an earlier change. Later changes are kept as versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import shop
from millrace.operators.joins import asof_join
from millrace.sources.logs import DISCOUNT_LOG, PROFILE_LOG, USER_ORDERS
from millrace.sources.stores import BATCH, BatchLog
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    union_streams,
    start_foreach_batch,
)
from millrace.streaming.state import ArrivalOrderGuard, LatestValues, VersionHistory


def profile_table(spark: SparkSession, base_dir: str) -> LatestValues:
    return LatestValues(
        spark, f"{base_dir}/profiles", PROFILE_LOG.schema, "user_id", "profile"
    )


def start_profile_upsert(
    spark: SparkSession,
    profiles: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert profile changes, which may arrive out of order, into the table of current profiles."""
    table = profile_table(spark, output)
    stream = PROFILE_LOG.stream(spark, profiles, pace.max_files)
    return start_foreach_batch(
        stream, lambda batch: batch.write(table.apply, batch.rows), state, pace
    )


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored profile log and return the current profiles."""
    locations = replay(
        start_profile_upsert, [PROFILE_LOG.read(spark, data_dir)], least_segments=3
    )
    return (
        profile_table(spark, locations.output)
        .current()
        .select("user_id", "profile", "pos", "ts")
    )


class ProfileEnricher:
    """Enriches each incoming order with the user's latest profile as of the order's position."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        self._order = ArrivalOrderGuard(spark, output, state)
        self._profiles = VersionHistory(
            spark, f"{state}/profile_versions", PROFILE_LOG.schema, "user_id", "pos"
        )

    def horizon(self, batch: MicroBatch) -> Column:
        """Return the highest order position processed in earlier batches."""
        return F.lit(self._order.applied.before(batch.number))

    def attach(self, batch: MicroBatch) -> DataFrame:
        incoming_orders = batch.rows.filter("log = 'orders'").select(
            "pos", "order_id", "user_id", "amount", "ts"
        )
        orders = self._order.admit(batch, incoming_orders, is_one_log_of_several=True)
        profile_versions = self._profiles.update(
            batch, batch.rows.filter("log = 'profiles'"), orders, self.horizon(batch)
        )
        return shop.with_profile(orders, profile_versions, time="pos")


def profiled_orders_log(spark: SparkSession, output: str) -> BatchLog:
    schema = "pos long, order_id string, user_id string, amount double, profile string, ts timestamp"
    return BatchLog(spark, f"{output}/orders_with_profile", schema)


def start_orders_with_profile(
    spark: SparkSession,
    orders: str,
    profiles: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each order with its user's profile as of arrival. Orders without a profile are dropped permanently."""
    enricher = ProfileEnricher(spark, output, state)
    log = profiled_orders_log(spark, output)
    stream = union_streams(
        orders=USER_ORDERS.stream(spark, orders, pace.max_files).drop("products"),
        profiles=PROFILE_LOG.stream(spark, profiles),
    )
    return start_foreach_batch(
        stream,
        lambda batch: batch.write(log.append, enricher.attach(batch)),
        state,
        pace,
    )


def stream_orders_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the orders enriched with their profile as of arrival."""
    locations = replay(
        start_orders_with_profile,
        [log.read(spark, data_dir) for log in (USER_ORDERS, PROFILE_LOG)],
    )
    return profiled_orders_log(spark, locations.output).read().drop(BATCH)


def discounted_orders_log(spark: SparkSession, output: str) -> BatchLog:
    schema = "pos long, order_id string, user_id string, profile string, factor double, amount double"
    return BatchLog(spark, f"{output}/discounted_orders", schema)


def start_live_discounts(
    spark: SparkSession,
    orders: str,
    profiles: str,
    discounts: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each order, discounted using the profile and factor as of its arrival. Both may change at any time."""
    enricher = ProfileEnricher(spark, output, state)
    log = discounted_orders_log(spark, output)
    discount_history = VersionHistory(
        spark, f"{state}/discount_versions", DISCOUNT_LOG.schema, "profile", "pos"
    )

    def process_batch(batch: MicroBatch) -> None:
        enriched_orders = batch.keep(enricher.attach(batch))
        discount_versions = discount_history.update(
            batch,
            batch.rows.filter("log = 'discounts'"),
            enriched_orders,
            enricher.horizon(batch),
        )
        priced_orders = asof_join(
            enriched_orders, discount_versions, "profile", ["factor"], time="pos"
        ).selectExpr(
            "pos",
            "order_id",
            "user_id",
            "profile",
            "factor",
            "amount * factor AS amount",
        )
        batch.write(log.append, priced_orders)

    stream = union_streams(
        orders=USER_ORDERS.stream(spark, orders, pace.max_files).drop("products"),
        profiles=PROFILE_LOG.stream(spark, profiles),
        discounts=DISCOUNT_LOG.stream(spark, discounts),
    )
    return start_foreach_batch(stream, process_batch, state, pace)


def stream_live_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the orders priced with the profile and discount as of their arrival."""
    logs = [
        log.read(spark, data_dir) for log in (USER_ORDERS, PROFILE_LOG, DISCOUNT_LOG)
    ]
    return (
        discounted_orders_log(spark, replay(start_live_discounts, logs).output)
        .read()
        .drop(BATCH)
    )
