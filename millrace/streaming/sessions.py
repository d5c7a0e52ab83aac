"""Streaming sessionization of orders, where late orders can extend or merge existing sessions.

Spark's session windows would drop late orders and send all orders for a hot user to a single task.
Instead, each batch's orders are merged with nearby stored sessions using two skew-aware scans.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import shop
from millrace.operators.scans import Span, highest, scan
from millrace.operators.skew import find_hot_keys
from millrace.sources.logs import USER_ORDERS
from millrace.sources.stores import DELETED, KeyedTable
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)

SESSION_GAP = timedelta(minutes=5)


def sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "user_id string, first_ts timestamp, last_ts timestamp, n_rows long, n_products long"
    return KeyedTable(spark, f"{output}/sessions", schema, ["user_id", "first_ts"])


def start_order_sessions(
    spark: SparkSession,
    orders: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a table of per-user order sessions with a maximum gap of ``pause``. Late orders are never dropped."""
    table = sessions_table(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        n_products = (
            "bigint(coalesce(array_size(array_compact(products)), 0)) AS n_products"
        )
        new_orders = batch.rows.selectExpr(
            "user_id",
            "ts AS first_ts",
            "ts AS last_ts",
            "1L AS n_rows",
            n_products,
            "pos",
        )
        earliest, latest = batch.time_bounds(margin=pause)
        # Sessions only grow, so if a stale version overlaps this range, the current version does too.
        overlaps_batch = (F.col("last_ts") >= earliest) & (F.col("first_ts") <= latest)
        stored = table.read_matching(
            new_orders.select("user_id").distinct(), batch.number, overlaps_batch
        )
        intervals = batch.keep(
            _with_session_start(
                new_orders.unionByName(batch.settle(stored), allowMissingColumns=True),
                pause,
            )
        )

        agg_exprs = [
            "max(last_ts) AS last_ts",
            "sum(n_rows) AS n_rows",
            "sum(n_products) AS n_products",
        ]
        by_session = intervals.groupBy("user_id", F.col("start").alias("first_ts"))
        upserts = (
            by_session.agg(*map(F.expr, agg_exprs), F.count("pos").alias("n_new"))
            .filter("n_new > 0")
            .drop("n_new")
        )
        deletes = intervals.filter("pos IS NULL AND first_ts != start").drop(
            "pos", "start"
        )
        deletes = deletes.withColumn(DELETED, F.lit(True))
        batch.write(table.merge, upserts.unionByName(deletes, allowMissingColumns=True))

    return start_foreach_batch(
        shop.filter_complete_orders(USER_ORDERS.stream(spark, orders, pace.max_files)),
        process_batch,
        state,
        pace,
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order log and return every user's shopping sessions."""
    return sessions_table(
        spark, replay(start_order_sessions, [USER_ORDERS.read(spark, data_dir)]).output
    ).read()


def _with_session_start(intervals: DataFrame, pause: timedelta) -> DataFrame:
    """Add ``start``, the start time of the merged session that each interval belongs to."""
    order_by = ["first_ts", "pos"]
    hot_keys = find_hot_keys(intervals, ["user_id"], order_by)
    intervals = scan(
        intervals,
        ["user_id"],
        order_by,
        hot_keys,
        reached=highest("last_ts", Span.BEFORE),
    )
    is_session_start = F.isnull("reached") | (
        F.col("first_ts") > F.col("reached") + F.lit(pause)
    )
    session_start = highest(F.when(is_session_start, F.col("first_ts")))
    return scan(
        hot_keys.settled(intervals),
        ["user_id"],
        order_by,
        hot_keys,
        start=session_start,
    ).drop("reached")
