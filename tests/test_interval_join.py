"""Tests for the order-payment interval join when one order ID is a hot key on both sides."""

import random

from pyspark.sql import functions as F

from millrace.operators import joins, shop
from millrace.sources.logs import PAYMENTS, USER_ORDERS
from millrace.streaming import replay
from millrace.streaming.payments import (
    pairs_log,
    start_order_payment_pairs,
    stream_order_payment_pairs,
)
from tests.support import append_to_log, at, collect_sorted_rows

EVENT_SCHEMA = "pos long, order_id string, ts timestamp"


def make_event_burst(spark, n_rows: int, start_second: int):
    """Build a DataFrame of events for a single order ID, all within one second."""
    ts_expr = f"timestamp_micros({start_second} * 1000000L + id) AS ts"
    return spark.range(n_rows).selectExpr(
        "id AS pos", "'busy' AS order_id", "'PAID' AS status", ts_expr
    )


def test_rank_based_join_matches_brute_force(frame, monkeypatch, at_scale):
    monkeypatch.setattr(joins, "CROWDED_ROWS", 8)
    monkeypatch.setattr(joins, "BLOCK", 4)
    rng = random.Random(3)
    order_ids = ["busy"] * 12 + ["also busy"] * 6 + ["calm", None]
    orders, payments = (
        [(pos, rng.choice(order_ids), 100 * rng.randrange(50)) for pos in range(150)]
        for _ in range(2)
    )
    pairs_df = shop.match_payments(
        frame(EVENT_SCHEMA, [(*row[:2], at(row[2])) for row in orders]),
        frame(
            f"{EVENT_SCHEMA}, status string",
            [(*row[:2], at(row[2]), "PAID") for row in payments],
        ),
    )
    expected = [
        (order_pos, payment_pos)
        for order_pos, order_id, ordered_at in orders
        for payment_pos, paid_order_id, paid_at in payments
        if order_id and order_id == paid_order_id and abs(ordered_at - paid_at) <= 300
    ]
    assert collect_sorted_rows(pairs_df.select("order_pos", "payment_pos")) == expected


def test_bursts_outside_join_window_are_not_compared(spark):
    assert (
        shop.match_payments(
            make_event_burst(spark, 200_000, 0).drop("status"),
            make_event_burst(spark, 200_000, 1800),
        ).count()
        == 0
    )


def test_batch_join_distributes_hot_key_across_tasks(spark):
    pairs_df = shop.match_payments(
        make_event_burst(spark, 2000, 0).drop("status"),
        make_event_burst(spark, 2000, 1),
    )
    rows_per_task = [
        n
        for _, n in collect_sorted_rows(
            pairs_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(rows_per_task) == 2000 * 2000
    assert max(rows_per_task) <= sum(rows_per_task) / 2


def test_streaming_join_distributes_hot_key_across_tasks(spark, tmp_path):
    orders_path = append_to_log(
        tmp_path,
        USER_ORDERS,
        [(pos, "busy", "ann", [], 1.0, at(0)) for pos in range(400)],
    )
    payments_path = append_to_log(
        tmp_path, PAYMENTS, [(pos, "busy", "PAID", at(1)) for pos in range(400)]
    )
    start_order_payment_pairs(
        spark, orders_path, payments_path, f"{tmp_path}/output", f"{tmp_path}/state"
    ).awaitTermination()
    pairs_df = pairs_log(spark, f"{tmp_path}/output").read()
    rows_per_task = [
        n for _, n in collect_sorted_rows(pairs_df.groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_task) == 400 * 400
    assert max(rows_per_task) <= 0.6 * sum(rows_per_task)


def test_replay_buffers_cold_keys_once_and_distributes_hot_key(
    spark, frame, tmp_path, monkeypatch
):
    indexed_ids = list(
        enumerate(["busy"] * 300 + [f"calm{number}" for number in range(100)])
    )
    state_update_counts = []
    orders_df = frame(
        USER_ORDERS.schema, [(*row, "ann", [], 1.0, at(1800)) for row in indexed_ids]
    )
    orders_df.write.parquet(USER_ORDERS.location(tmp_path))
    frame(
        PAYMENTS.schema, [(*row, "PAID", at(1801)) for row in indexed_ids]
    ).write.parquet(PAYMENTS.location(tmp_path))

    def instrumented_catch_up(spark, start_query, inputs, run):
        query = start_query(spark, *inputs, run.output, run.state)
        query.awaitTermination()
        state_update_counts.extend(
            operator.numRowsUpdated
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )

    monkeypatch.setattr(replay, "catch_up", instrumented_catch_up)
    pairs_df = stream_order_payment_pairs(spark, str(tmp_path))
    rows_per_task = [
        n for _, n in collect_sorted_rows(pairs_df.groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_task) == 300 * 300 + 100
    assert max(rows_per_task) <= 0.6 * sum(rows_per_task)
    assert sum(state_update_counts) == 400 + 100 + 300 * 2 * joins.STREAM_SALTS


def test_restart_with_different_hot_keys_preserves_all_pairs(spark, frame, tmp_path):
    order_rows = [
        (pos, order_id, "ann", [], 1.0, at(3500)) for pos, order_id in enumerate("aaab")
    ]
    payment_rows = [
        (4, "a", "PAID", at(3800)),
        (5, "b", "PAID", at(3800)),
        (6, "b", "PAID", at(3801)),
    ]
    for orders, payments, hot_key in ((order_rows, [], "a"), ([], payment_rows, "b")):
        input_paths = append_to_log(tmp_path, USER_ORDERS, orders), append_to_log(
            tmp_path, PAYMENTS, payments
        )
        job_dirs = (f"{tmp_path}/output", f"{tmp_path}/state")
        hot_keys_df = frame("order_id string", [(hot_key,)] * 2)
        start_order_payment_pairs(
            spark, *input_paths, *job_dirs, busy_ids=hot_keys_df
        ).awaitTermination()
    pairs_df = pairs_log(spark, f"{tmp_path}/output").read()
    assert collect_sorted_rows(pairs_df.select("order_pos", "payment_pos")) == [
        (0, 4),
        (1, 4),
        (2, 4),
        (3, 5),
    ]
