"""Test streaming jobs across micro-batches: late data, state eviction and output formats."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from millrace.operators.joins import STREAM_SALTS
from millrace.plans import orders_sql, payments_sql
from millrace.sources import kafka, topics
from millrace.sources.logs import PAYMENTS, PROFILE_LOG, TOPIC_RECORDS, USER_ORDERS
from millrace.sources.stores import BatchLog
from millrace.streaming import (
    archive,
    followers,
    forward,
    orders,
    paid_orders,
    payments,
    pricing,
    sequences,
    words,
)
from millrace.streaming.raw import rejects_log, wire_log
from millrace.streaming.replay import JobLocations, replay
from millrace.streaming.runner import TriggerConfig, stream_to_log
from tests.support import (
    append_to_log,
    at,
    long_key,
    run_duckdb_query,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86400
# Dummy URI; the tests never connect to it.
KAFKA_URI = "kafka://broker.invalid:9092"


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def feed(spark, tmp_path, output):
    """Append rows to the input logs, run a job on the available data and return its state store row count."""

    def run(start_job, rows_by_log: dict) -> int:
        input_paths = [
            append_to_log(tmp_path, log, rows) for log, rows in rows_by_log.items()
        ]
        query = start_job(spark, *input_paths, output, f"{tmp_path}/state")
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run


@pytest.fixture
def forwarded(spark, tmp_path, output, monkeypatch):
    """Forward an output log, and return the records that would reach the Kafka connector."""

    def run(log_name: str) -> list[tuple]:
        sent = []

        def fake_send(records, location, topic):
            assert (location, topic) == (KAFKA_URI, log_name)
            sent.extend(map(tuple, records.collect()))

        monkeypatch.setattr(kafka, "send", fake_send)
        forward.start_forward(
            spark, f"{output}/{log_name}", KAFKA_URI, f"{tmp_path}/forward"
        ).awaitTermination()
        return sent

    return run


def order(pos: int, order_id: str, seconds: float) -> tuple:
    return pos, order_id, "u", ["p"], 1.0, at(seconds)


def message(pos: int, key: bytes | None, value: str) -> tuple:
    return pos, topics.MESSAGES, 0, key, value.encode(), at(0)


def make_text_record(pos: int, text: str) -> tuple:
    return pos, topics.TEXT_INPUT, 0, None, text.encode(), at(0)


def test_word_count_publishes_only_changed_counts_and_skips_late_duplicates(
    spark, feed, output
):
    feed(
        words.start_word_count,
        {TOPIC_RECORDS: [make_text_record(1, "a b"), make_text_record(2, "b")]},
    )
    feed(
        words.start_word_count,
        {TOPIC_RECORDS: [make_text_record(1, "a b"), make_text_record(3, "B")]},
    )
    published = collect_sorted_rows(
        wire_log(spark, output, topics.WORD_COUNT_OUTPUT).read()
    )
    assert published == [
        (b"a", long_key(1), 0),
        (b"b", long_key(2), 0),
        (b"b", long_key(3), 1),
    ]


def test_streaming_resumes_from_end_of_backfill(spark, frame, feed, tmp_path, output):
    history_df = frame(
        TOPIC_RECORDS.schema, [make_text_record(1, "a b"), make_text_record(2, "b")]
    )
    replay(
        words.start_word_count,
        [history_df],
        into=JobLocations(output, f"{tmp_path}/state"),
    )
    feed(
        words.start_word_count,
        {TOPIC_RECORDS: [make_text_record(2, "b"), make_text_record(3, "a a")]},
    )
    assert collect_sorted_rows(
        words.read_word_counts(spark, output).select("word", "n")
    ) == [("a", 3), ("b", 2)]


def test_custom_stateful_job_resumes_from_checkpoint(spark, feed, output):
    def number_orders(key, pdf_iter, state):
        (order_count,) = state.get if state.exists else (0,)
        for pdf in pdf_iter:
            yield pdf[["pos"]].assign(
                n=range(order_count + 1, order_count + 1 + len(pdf))
            )
            order_count += len(pdf)
        state.update((order_count,))

    log = BatchLog(spark, output, "pos long, n long")

    def start_job(spark, source, output, state_dir):
        by_user = (
            USER_ORDERS.stream(spark, source)
            .select("user_id", "pos")
            .groupBy("user_id")
        )
        numbered_df = by_user.applyInPandasWithState(
            number_orders, "pos long, n long", "n long", "append", "NoTimeout"
        )
        return stream_to_log(numbered_df, log, state_dir, TriggerConfig())

    for pos in (10, 20):
        feed(start_job, {USER_ORDERS: [order(pos, "o", 0)]})
    assert collect_sorted_rows(log.read().drop("batch")) == [(10, 1), (20, 2)]


def test_running_job_processes_new_files(spark, tmp_path, output):
    profiles_path = append_to_log(
        tmp_path, PROFILE_LOG, [(5, "kept", "new", at(0)), (6, "gone", None, at(0))]
    )
    trigger = TriggerConfig(interval=timedelta(milliseconds=200), max_files=1)
    query = pricing.start_profile_upsert(
        spark, profiles_path, output, f"{tmp_path}/state", trigger
    )
    try:
        query.processAllAvailable()
        stale_updates = [(1, "kept", "old", at(9)), (2, "gone", "old", at(9))]
        append_to_log(tmp_path, PROFILE_LOG, [*stale_updates, (3, "x", "", at(0))])
        query.processAllAvailable()
    finally:
        query.stop()
    profiles_df = pricing.profile_table(spark, output).current()
    assert collect_sorted_rows(profiles_df.select("user_id", "profile")) == [
        ("kept", "new"),
        ("x", ""),
    ]


def test_resequencing_buffers_records_until_gap_is_filled(
    spark, feed, forwarded, tmp_path, output
):
    def make_records(seq_numbers: list[int], first_pos: int) -> list[tuple]:
        return [
            message(pos, long_key(seq), "unread")
            for pos, seq in enumerate(seq_numbers, first_pos)
        ]

    def read_seq_numbers() -> list[int]:
        files = sorted((tmp_path / "output" / "ordered-messages").glob("*/*.parquet"))
        return [seq for path in files for seq in pq.read_table(path)["seq"].to_pylist()]

    feed(
        sequences.start_resequence,
        {TOPIC_RECORDS: [*make_records([2, 1, 5, 4, 9, 0], 0), message(8, b"3", "")]},
    )
    assert read_seq_numbers() == [1, 2]
    feed(sequences.start_resequence, {TOPIC_RECORDS: make_records([6, 4, 3, 1], 10)})
    assert read_seq_numbers() == [1, 2, 3, 4, 5, 6]
    assert collect_sorted_rows(
        rejects_log(spark, output).read().select("pos", "reason")
    ) == [(5, "bad_key"), (8, "bad_key")]
    assert forwarded(topics.ORDERED_MESSAGES) == [
        (long_key(seq), b"unread", 0) for seq in range(1, 7)
    ]


def test_only_changed_follower_sets_are_published_and_forwarded(
    spark, feed, forwarded, output
):
    def make_follow_event(pos: int, kind: str, src: int, dst: int) -> tuple:
        return message(pos, None, json.dumps({kind: {"from": src, "to": dst}}))

    first_batch = [
        make_follow_event(1, "Follow", 12, 2),
        make_follow_event(2, "Follow", 1, 5),
        message(3, None, '{"Follow":{}}'),
    ]
    feed(followers.start_followers, {TOPIC_RECORDS: first_batch})
    second_batch = [
        make_follow_event(4, "Follow", 3, 2),
        make_follow_event(5, "Follow", 1, 5),
        make_follow_event(6, "Unfollow", 1, 7),
    ]
    feed(followers.start_followers, {TOPIC_RECORDS: second_batch})
    expected = [
        (long_key(2), b"[12]"),
        (long_key(2), b"[3,12]"),
        (long_key(5), b"[1]"),
        (long_key(7), b"[]"),
    ]
    assert (
        collect_sorted_rows(
            followers.follower_sets_log(spark, output).read().drop("batch")
        )
        == expected
    )
    assert collect_sorted_rows(
        rejects_log(spark, output).read().select("pos", "reason")
    ) == [(3, "wrong_shape")]
    assert sorted(forwarded("follower-sets"), key=lambda record: record[0]) == expected


def test_paid_order_is_published_when_payment_arrives_in_later_batch(
    spark, feed, output
):
    def make_record(pos: int, topic: str, key: str, value: str, seconds: int) -> tuple:
        return pos, topic, 0, key.encode(), value.encode(), at(seconds)

    order_template = '{"orderId":"o1","user":"stated","products":["tea"],"amount":%s}'
    first_batch = [
        make_record(1, topics.PROFILES, "ann", "gold", 0),
        make_record(2, topics.ORDERS, "ann", order_template % 200, 10),
        make_record(
            3, topics.DISCOUNTS, "gold", '{"profile":"gold","amount":0.25}', 20
        ),
        make_record(4, topics.DISCOUNTS, "gold", "not a discount", 30),
    ]
    feed(paid_orders.start_paid_orders, {TOPIC_RECORDS: first_batch})
    payment = make_record(
        5, topics.PAYMENTS, "o1", '{"orderId":"o1","status":"PAID"}', 310
    )
    feed(paid_orders.start_paid_orders, {TOPIC_RECORDS: [payment, first_batch[1]]})
    published = collect_sorted_rows(paid_orders.paid_orders_log(spark, output).read())
    assert published == [
        (2, 5, "ann", at(310), b"o1", (order_template % 50.0).encode(), 1)
    ]
    assert collect_sorted_rows(
        rejects_log(spark, output).read().select("pos", "reason")
    ) == [(4, "not_json")]


def test_archive_deduplicates_across_batches(spark, feed, output):
    records = [
        make_text_record(1, "a"),
        (2, "odd/topic", 3, b"\xff", None, at(SECONDS_PER_DAY)),
        (3, "", 0, None, b"b", at(0)),
    ]
    feed(archive.start_archive, {TOPIC_RECORDS: records[:2]})
    feed(archive.start_archive, {TOPIC_RECORDS: records})
    assert (
        collect_sorted_rows(
            archive.Archive(spark, output).read().select(*topics.RAW_COLUMNS)
        )
        == records
    )


def test_count_windows_close_after_24_hours_and_evict_state(spark, feed, output):
    batches = [
        [order(0, "o", time) for time in times]
        for times in (
            [0, SECONDS_PER_DAY - 1],
            [1],
            [2, SECONDS_PER_DAY],
            [SECONDS_PER_DAY],
            [3],
        )
    ]
    state_row_counts = [
        feed(orders.start_window_count, {USER_ORDERS: batch}) for batch in batches
    ]
    counts = collect_sorted_rows(
        orders.window_counts_log(spark, output).read().select("window_start", "n")
    )
    assert [n for start, n in counts if start == at(0)] == [1, 2, 3]
    assert state_row_counts == [2, 2, 3, 2, 2]


def test_window_counts_are_between_on_time_and_total_counts(spark, data):
    bounds = collect_sorted_rows(run_duckdb_query(data, orders_sql.LATE_WINDOW_COUNT))
    counts = {
        (user, start): n
        for user, start, _, n in collect_sorted_rows(
            orders.stream_window_count(spark, data)
        )
    }
    assert counts.keys() <= {row[:2] for row in bounds}
    assert all(
        n <= counts.get((user, start), 0) <= n + n_late
        for user, start, n, n_late in bounds
    )


def test_stream_join_matches_across_restarts_and_evicts_expired_state(
    spark, feed, output
):
    start_job = payments.start_order_payment_pairs
    feed(
        start_job,
        {USER_ORDERS: [order(1, "a", 1000)], PAYMENTS: [(1, "b", "PAID", at(700))]},
    )
    second_batch = {
        USER_ORDERS: [order(2, "b", 1000), order(3, "c", 3 * SECONDS_PER_DAY)],
        PAYMENTS: [
            (2, "a", "PAID", at(1300)),
            (3, "a", "PAID", at(1301)),
            (4, "d", "PAID", at(3 * SECONDS_PER_DAY)),
        ],
    }
    state_row_count = feed(start_job, second_batch)
    # State retains one order, plus one payment replicated to two time buckets per salt.
    assert (
        feed(start_job, {USER_ORDERS: [], PAYMENTS: []})
        == 1 + 2 * STREAM_SALTS
        < state_row_count
    )
    pairs_df = (
        payments.pairs_log(spark, output)
        .read()
        .select("order_pos", "payment_pos", "ts")
    )
    assert collect_sorted_rows(pairs_df) == [(1, 2, at(1300)), (2, 1, at(1000))]


def test_only_pairs_with_a_late_row_may_be_missing(spark, data):
    sql = f"""
        WITH arrivals AS (SELECT pos, ts FROM user_orders UNION ALL SELECT pos, ts FROM payments),
        late AS (SELECT pos FROM arrivals QUALIFY max(ts) OVER (ORDER BY pos) >= ts + INTERVAL 85800 SECONDS)
        SELECT o.pos, p.pos, o.order_id, user_id, amount, greatest(o.ts, p.ts),
               o.pos IN (FROM late) OR p.pos IN (FROM late)
        FROM user_orders o JOIN payments p ON {payments_sql.PAYMENT_JOIN_CONDITION}"""
    # Compare rows as strings, since NaN is not equal to itself.
    is_late = {
        str(row[:-1]): row[-1]
        for row in collect_sorted_rows(run_duckdb_query(data, sql))
    }
    actual = [
        str(row)
        for row in collect_sorted_rows(payments.stream_order_payment_pairs(spark, data))
    ]
    assert len(actual) == len(set(actual))
    assert (
        {pair for pair in is_late if not is_late[pair]} <= set(actual) <= is_late.keys()
    )


def test_unpaid_order_is_added_at_deadline_and_removed_by_late_payment(
    spark, feed, output
):
    def run_and_read_unpaid(
        order_rows: list[tuple], payment_rows: list[tuple]
    ) -> list[tuple]:
        feed(
            payments.start_unpaid_orders,
            {USER_ORDERS: order_rows, PAYMENTS: payment_rows},
        )
        return collect_sorted_rows(
            payments.unpaid_orders_table(spark, output).read().select("order_id")
        )

    assert run_and_read_unpaid([order(1, "a", 0)], [(1, None, None, at(300))]) == []
    assert run_and_read_unpaid([], [(2, "b", "PAID", at(9 * SECONDS_PER_DAY))]) == [
        ("a",)
    ]
    assert run_and_read_unpaid([], [(3, "a", "PAID", at(300))]) == []
