"""Test the streaming order-payment join across micro-batches and the number of rows it scans."""

import json

import pytest

from millrace.operators.skew import MIN_SLICE_ROWS_SETTING
from millrace.session import overriding
from millrace.sources import stores, topics
from millrace.sources.logs import TOPIC_RECORDS
from millrace.streaming.paid_orders import read_paid_orders, start_paid_orders
from millrace.streaming.raw import rejects_log
from tests.support import append_to_log, at, collect_sorted_rows
from tests.test_live_guarantees import (
    make_payment_record,
    make_order_record,
    make_record,
)

NO_DISCOUNT = {"profile": "gold", "amount": 1}
LOOKUP_RECORDS = [
    make_record(1, topics.PROFILES, "a", "gold"),
    make_record(2, topics.DISCOUNTS, "gold", NO_DISCOUNT),
]


@pytest.fixture
def send(spark, tmp_path):
    """Append a batch of records and run the job on it."""

    def run(records: list[tuple]) -> None:
        input_path = append_to_log(tmp_path, TOPIC_RECORDS, records)
        start_paid_orders(
            spark, input_path, f"{tmp_path}/output", f"{tmp_path}/state"
        ).awaitTermination()

    return run


def test_only_start_of_batch_is_joined_with_earlier_batches(
    spark, tmp_path, send, rows_read, monkeypatch
):
    monkeypatch.setattr(stores, "SCANNED_WHOLE_BYTES", 0)
    orders = [
        make_order_record(2 * n, "a", f"o{n}", 5.0, seconds=10 * n)
        for n in range(5, 2005)
    ]
    payments = [
        make_payment_record(2 * n + 1, f"o{n}", seconds=10 * n) for n in range(4, 2005)
    ]
    send([*LOOKUP_RECORDS, make_order_record(8, "a", "o4", 5.0)])
    with overriding(spark, {MIN_SLICE_ROWS_SETTING: "500"}):
        assert rows_read(lambda: send(orders + payments)) < 12 * len(orders + payments)
    pairs_df = read_paid_orders(spark, f"{tmp_path}/output").select(
        "order_pos", "payment_pos"
    )
    assert collect_sorted_rows(pairs_df) == [(2 * n, 2 * n + 1) for n in range(4, 2005)]


@pytest.mark.parametrize("is_large", [False, True])
def test_join_matches_across_batches_up_to_window_boundary(
    request, spark, tmp_path, send, is_large
):
    if is_large:
        request.getfixturevalue("at_scale")
    # Deliberately invalid records: null key, null value and malformed JSON.
    invalid_records = [
        (
            3,
            topics.PAYMENTS,
            0,
            None,
            json.dumps({"orderId": "x", "status": "PAID"}).encode(),
            at(5000),
        ),
        (4, topics.ORDERS, 0, b"a", None, at(1000)),
        make_record(5, topics.PAYMENTS, "x", "garbage", 1000),
    ]
    first_batch = [
        *LOOKUP_RECORDS,
        *invalid_records,
        make_order_record(6, "a", "x", 5.0, 1000),
        make_payment_record(7, "y", seconds=1000),
    ]
    on_boundary = [
        make_payment_record(8, "x", seconds=1300),
        make_order_record(9, "a", "y", 5.0, 1300),
        make_payment_record(10, "x", seconds=700),
    ]
    outside_window = [
        make_payment_record(11, "x", seconds=1301),
        make_order_record(12, "a", "y", 5.0, 1301),
        make_payment_record(13, "x", seconds=699),
    ]
    send(first_batch)
    send(
        [
            *first_batch,
            *on_boundary,
            *on_boundary,
            *outside_window,
            make_payment_record(14, "y", seconds=1601),
        ]
    )
    pairs_df = read_paid_orders(spark, f"{tmp_path}/output").select(
        "order_pos", "payment_pos"
    )
    assert collect_sorted_rows(pairs_df) == [(6, 8), (6, 10), (9, 7), (12, 14)]
    assert collect_sorted_rows(
        rejects_log(spark, f"{tmp_path}/output").read().drop("batch")
    ) == [(*invalid_records[2], "not_json")]
