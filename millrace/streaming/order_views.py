"""Six materialized views of the order topic, updated incrementally from a single read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import initial
from millrace.operators import shop
from millrace.operators.changelog import union_all
from millrace.operators.skew import lookup
from millrace.sources import topics
from millrace.sources.logs import TOPIC_RECORDS, USER_ORDERS
from millrace.sources.stores import BatchLog, KeyedTable
from millrace.streaming.raw import PositionDeduplicator, rejects_log, subscribe
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)

LOG_SCHEMAS = {
    "expensive_orders": USER_ORDERS.schema,
    "product_lists": "pos long, user_id string, products array<string>",
    "purchased_products": "pos long, item_no long, user_id string, product string, ts timestamp",
}
COUNT_TABLES = {
    "products_by_user": ("user_id string, n long", ["user_id"]),
    "products_by_initial": ("initial string, n long", ["initial"]),
    "products_by_user_window": (
        "user_id string, window_start timestamp, n long",
        ["user_id", "window_start"],
    ),
}


class OrderViews:
    """Three logs and three count tables under one output location.

    A batch's rejected records are written last and act as its commit marker. :meth:`read` returns only
    committed batches, so the six views stay consistent even if the job crashes mid-batch.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._rejects = rejects_log(spark, output)
        self._logs = {
            name: BatchLog(spark, f"{output}/{name}", schema)
            for name, schema in LOG_SCHEMAS.items()
        }
        self._counts = {
            name: KeyedTable(spark, f"{output}/{name}", schema, keys)
            for name, (schema, keys) in COUNT_TABLES.items()
        }

    def update(self, batch: MicroBatch, decoded: DataFrame) -> None:
        """Apply a batch of decoded order records to every view."""
        orders = topics.filter_valid_records(decoded).select(
            "pos", "order_id", "user_id", "products", "amount", "ts"
        )
        rows_by_log = {
            "expensive_orders": shop.filter_expensive_orders(orders),
            "product_lists": orders.select("pos", "user_id", "products"),
            "purchased_products": shop.explode_purchases(orders).select(
                "pos", "item_no", "user_id", "product", "ts"
            ),
        }
        for name, df in rows_by_log.items():
            batch.write(self._logs[name].append, df)
        self._add_counts(batch, "products_by_user", shop.count_by_user(orders))
        self._add_counts(batch, "products_by_initial", shop.count_by_initial(orders))
        window_filter = F.col("window_start").between(
            *batch.time_bounds(margin=shop.COUNT_WINDOW)
        )
        self._add_counts(
            batch,
            "products_by_user_window",
            shop.count_by_window(orders).drop("window_end"),
            window_filter,
        )
        batch.wait()
        batch.write(self._rejects.append, topics.get_rejected_records(decoded))

    def read(self) -> dict[str, DataFrame]:
        """Return all views, keyed by name, as of the last committed batch."""
        next_batch_id = max(self._rejects.batches(), default=-1) + 1
        logs = {
            name: log.read(log.batches(before=next_batch_id))
            for name, log in self._logs.items()
        }
        return logs | {
            name: table.read(before=next_batch_id)
            for name, table in self._counts.items()
        }

    def _add_counts(
        self,
        batch: MicroBatch,
        name: str,
        increments: DataFrame,
        predicate: Column | None = None,
    ) -> None:
        table = self._counts[name]
        increments = batch.settle(increments)
        combined_counts = increments.unionByName(
            table.read_matching(increments, before=batch.number, within=predicate)
        )
        batch.write(
            table.merge, combined_counts.groupBy(*table.keys).agg(F.sum("n").alias("n"))
        )


def start_order_views(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_topic: str = topics.ORDERS,
) -> StreamingQuery:
    """Incrementally update the :class:`OrderViews` at ``output``. Late orders are never dropped."""
    views = OrderViews(spark, output)
    deduplicator = PositionDeduplicator(spark, state)

    def process_batch(batch: MicroBatch) -> None:
        decoded = topics.decode_orders(deduplicator.first_arrivals(batch), input_topic)
        views.update(batch, batch.keep(topics.clear_decoded_bytes(decoded)))

    return start_foreach_batch(
        subscribe(spark, records, pace, input_topic), process_batch, state, pace
    )


def order_views_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order topic and return a per-user summary of the order views."""
    locations = replay(
        start_order_views,
        [topics.filter_by_topic(TOPIC_RECORDS.read(spark, data_dir), topics.ORDERS)],
    )
    views = OrderViews(spark, locations.output).read()
    metrics = {
        "n_orders": views["product_lists"].selectExpr("user_id", "1L AS n_orders"),
        "n_expensive": views["expensive_orders"].selectExpr(
            "user_id", "1L AS n_expensive"
        ),
        "n_products": views["products_by_user"].selectExpr(
            "user_id", "n AS n_products"
        ),
        "n_windows": views["products_by_user_window"].selectExpr(
            "user_id", "1L AS n_windows"
        ),
    }
    user_totals = (
        union_all(metrics.values())
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumn("initial", initial("user_id"))
    )
    counts_by_initial = views["products_by_initial"].withColumnRenamed("n", "n_initial")
    return (
        lookup(
            user_totals, counts_by_initial, ["initial"], spread_by="user_id", how="left"
        )
        .drop("initial")
        .fillna(0)
    )
