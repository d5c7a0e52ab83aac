"""Per-buyer totals of open, paid and refunded orders, updated as amendments, payments and refunds arrive.

Each batch re-evaluates only the orders it affects. An order's previous contribution is retracted from its buyer's
totals and the new one is added, so the cost does not depend on how many orders a buyer has.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions import exact_sums
from millrace.functions.binary import decode_text, encode_text
from millrace.operators import shop
from millrace.operators.changelog import latest_per_key, union_all
from millrace.operators.joins import with_match_flag
from millrace.sources import topics
from millrace.sources.logs import TOPIC_RECORDS
from millrace.sources.stores import BATCH, KeyedTable
from millrace.streaming.raw import (
    PositionDeduplicator,
    make_producer,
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

REFUNDED = "REFUNDED"
STATES = ["open", "paid", "refunded"]
COUNT_COLUMNS = [f"n_{state}" for state in STATES]
COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
ORDER_COLUMNS = ["order_id", "pos", "user_id", "amount", "ts"]


class OrderStates:
    """Tracks the latest record and state of each order, along with the payments that can affect that state."""

    def __init__(self, spark: SparkSession, state: str):
        schema = "order_id string, pos long, user_id string, amount double, ts timestamp, state string"
        self._orders = KeyedTable(spark, f"{state}/orders", schema, ["order_id"])
        schema = "order_id string, pos long, status string, ts timestamp"
        self._payments = KeyedTable(
            spark, f"{state}/payments", schema, ["order_id", "pos"]
        )

    def revise(
        self, batch: MicroBatch, orders: DataFrame, payments: DataFrame
    ) -> DataFrame:
        """Apply a batch and return the affected orders' previous rows (``sign`` -1) and updated rows (``sign`` 1)."""
        payments = payments.filter(F.col("status").isin(shop.PAID, REFUNDED)).select(
            "order_id", "pos", "status", "ts"
        )
        batch.write(self._payments.merge, payments)
        affected_ids = (
            orders.select("order_id").union(payments.select("order_id")).distinct()
        )
        previous = batch.keep(self._orders.read_matching(affected_ids, batch.number))
        payments = payments.unionByName(
            batch.keep(self._payments.read_matching(affected_ids, batch.number))
        )

        latest = latest_per_key(
            orders.select(ORDER_COLUMNS).union(previous.select(ORDER_COLUMNS)),
            ["order_id"],
        )
        refunds = (
            payments.filter(F.col("status") == REFUNDED)
            .selectExpr("order_id", "true AS is_refunded")
            .distinct()
        )
        state_expr = "CASE WHEN NOT is_paid THEN 'open' WHEN is_refunded THEN 'refunded' ELSE 'paid' END AS state"
        updated = batch.keep(
            with_match_flag(
                batch.settle(latest),
                shop.filter_successful_payments(payments),
                "order_id",
                shop.PAYMENT_WINDOW,
                "is_paid",
            )
            .join(refunds, "order_id", "left")
            .selectExpr(*ORDER_COLUMNS, state_expr)
        )
        batch.write(self._orders.merge, updated)
        return previous.withColumn("sign", F.lit(-1)).unionByName(
            updated.withColumn("sign", F.lit(1))
        )


class BuyerTotals:
    """Maintains order counts and exact sums, with one row per buyer and binary exponent of the amount."""

    def __init__(self, spark: SparkSession, state: str):
        schema = f"user_id string, exponent int, {COUNT_FIELDS}, mantissas {exact_sums.MANTISSA_TYPE}"
        self._table = KeyedTable(
            spark, f"{state}/totals", schema, ["user_id", "exponent"]
        )

    def apply(self, batch: MicroBatch, order_changes: DataFrame) -> DataFrame:
        """Apply signed order changes and return a serialized record for each buyer whose totals changed."""
        amount = F.expr("IF(state = 'paid', amount, 0D)")
        sum_cols = [*COUNT_COLUMNS, "mantissas"]
        deltas = order_changes.select(
            "user_id",
            exact_sums.exponent(amount).alias("exponent"),
            *[
                F.expr(f"IF(state = '{state}', sign, 0L) AS n_{state}")
                for state in STATES
            ],
            (exact_sums.mantissa(amount) * F.col("sign")).alias("mantissas"),
            F.lit(True).alias("is_new"),
        )
        stored = self._table.read_matching(
            order_changes.select("user_id").distinct(), batch.number
        )
        changed = " OR ".join(f"sum(IF(is_new, {name}, 0)) != 0" for name in sum_cols)
        subtotals = union_all([deltas, stored]).groupBy(*self._table.keys)
        subtotals = batch.keep(
            subtotals.agg(
                F.expr(changed).alias("changed"),
                *[F.sum(name).alias(name) for name in sum_cols],
            )
        )
        batch.write(self._table.merge, subtotals.filter("changed").drop("changed"))

        paid_amount = F.sum(
            exact_sums.to_double(F.col("mantissas"), F.col("exponent"))
        ).alias("paid_amount")
        totals = F.struct(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS], paid_amount
        )
        value = F.when(
            F.expr(f"sum({' + '.join(COUNT_COLUMNS)}) > 0"),
            encode_text(F.to_json(totals)),
        )
        by_buyer = subtotals.groupBy(encode_text("user_id").alias("record_key"))
        records = by_buyer.agg(
            value.alias("record_value"), F.expr("any(changed) AS changed")
        )
        return records.filter("changed").drop("changed")


def start_buyer_totals(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    orders_topic: str = topics.ORDERS,
    payments_topic: str = topics.PAYMENTS,
    output_topic: str = topics.BUYER_TOTALS,
    cluster: str | None = None,
) -> StreamingQuery:
    """Publish each buyer's changed totals as compact JSON, or a tombstone once the buyer has no orders left.

    An order's current version is its record with the highest ``pos``. A PAID payment within five minutes of that
    record marks it paid, and a REFUNDED payment at any time marks a paid order refunded. Late data is never dropped.
    """
    deduplicator = PositionDeduplicator(spark, state)
    order_states = OrderStates(spark, state)
    totals = BuyerTotals(spark, state)
    produce = make_producer(
        wire_log(spark, output, output_topic), output_topic, cluster
    )
    rejects = rejects_log(spark, output)
    decoders = {
        orders_topic: topics.decode_orders,
        payments_topic: topics.decode_payments,
    }

    def process_batch(batch: MicroBatch) -> None:
        new_records = deduplicator.first_arrivals(batch)
        decoded = union_all(
            decode(new_records, topic) for topic, decode in decoders.items()
        )
        decoded = batch.keep(topics.clear_decoded_bytes(decoded).drop("products"))
        batch.write(rejects.append, topics.get_rejected_records(decoded))
        valid_records = topics.filter_valid_records(decoded).filter(
            "record_key IS NOT NULL"
        )
        orders, payments = (
            topics.filter_by_topic(valid_records, topic) for topic in decoders
        )
        batch.write(
            produce, totals.apply(batch, order_states.revise(batch, orders, payments))
        )

    return start_foreach_batch(
        subscribe(spark, records, pace, *decoders), process_batch, state, pace
    )


def read_buyer_totals(
    spark: SparkSession, output: str, topic: str = topics.BUYER_TOTALS
) -> DataFrame:
    """Read the latest published totals for each buyer with at least one order."""
    latest = latest_per_key(
        wire_log(spark, output, topic).read(), ["record_key"], [BATCH]
    ).dropna(subset="record_value")
    totals = F.from_json(
        decode_text("record_value"), f"{COUNT_FIELDS}, paid_amount double"
    )
    return latest.select(
        decode_text("record_key").alias("user_id"), F.inline(F.array(totals))
    )


def buyer_totals_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order and payment topics and return each buyer's open, paid and refunded order totals."""
    records = topics.filter_by_topic(
        TOPIC_RECORDS.read(spark, data_dir), topics.ORDERS, topics.PAYMENTS
    )
    return read_buyer_totals(spark, replay(start_buyer_totals, [records]).output)
