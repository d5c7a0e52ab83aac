"""Test that streaming results are independent of triggers, storage settings, topic names and duplicate input."""

import json
from functools import partial

import pytest

from millrace import cli
from millrace.operators.fanout import deliver
from millrace.session import overriding
from millrace.sources import kafka, topics
from millrace.sources.logs import (
    DISCOUNT_LOG,
    FEED_MESSAGES,
    PROFILE_LOG,
    TOPIC_RECORDS,
    USER_ORDERS,
)
from millrace.sources.stores import COMPACT_AFTER_SETTING
from millrace.streaming import (
    buyer_totals,
    feed,
    followers,
    paid_orders,
    pricing,
    rekey,
    sessions,
    words,
)
from millrace.streaming.raw import rejects_log, wire_log
from millrace.streaming.runner import TriggerConfig
from tests.support import append_to_log, at, long_key, collect_sorted_rows
from tests.test_examples import FEED, make_feed_rows

SECONDS_PER_DAY = 86400
ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)
# Dummy URI; the tests never connect to it.
KAFKA_URI = "kafka://broker.invalid:9092"


@pytest.fixture
def run(spark, tmp_path):
    """Write each log's input files, run a job with one file per micro-batch and return its output directory."""

    def run_job(start_job, files_by_log: dict, scheme: str = "") -> str:
        input_paths = [
            scheme + [append_to_log(tmp_path, log, rows) for rows in files][0]
            for log, files in files_by_log.items()
        ]
        start_job(
            spark,
            *input_paths,
            f"{tmp_path}/output",
            f"{tmp_path}/state",
            ONE_FILE_PER_TRIGGER,
        ).awaitTermination()
        return f"{tmp_path}/output"

    return run_job


def make_record(
    pos: int, topic: str, key: str, value: str | dict, seconds: int = 0
) -> tuple:
    text = value if isinstance(value, str) else json.dumps(value)
    return pos, topic, 0, key.encode(), text.encode(), at(seconds)


def make_order_record(
    pos: int, user_id: str, order_id: str, amount: float, seconds: int = 0
) -> tuple:
    value = {"orderId": order_id, "user": user_id, "products": [], "amount": amount}
    return make_record(pos, topics.ORDERS, user_id, value, seconds)


def make_payment_record(
    pos: int, order_id: str, status: str = "PAID", seconds: int = 0
) -> tuple:
    return make_record(
        pos, topics.PAYMENTS, order_id, {"orderId": order_id, "status": status}, seconds
    )


def order(pos: int, user_id: str, seconds: int = 0) -> tuple:
    return pos, "o", user_id, ["p"], 8.0, at(seconds)


UNEVEN_LOGS = {
    USER_ORDERS: [[order(10, "a"), order(11, "b")], [order(13, "a")], [order(30, "a")]],
    PROFILE_LOG: [
        [(1, "a", "gold", at(0))],
        [(2, "b", "gold", at(0)), (3, "a", "basic", at(0)), (20, "a", "gold", at(0))],
    ],
}


def test_rate_limited_orders_join_profiles_as_of_their_position(spark, run):
    log = pricing.profiled_orders_log(
        spark, run(pricing.start_orders_with_profile, UNEVEN_LOGS)
    )
    assert collect_sorted_rows(log.read().select("pos", "profile")) == [
        (10, "basic"),
        (11, "gold"),
        (13, "basic"),
        (30, "gold"),
    ]


def test_rate_limited_orders_join_discounts_as_of_their_position(spark, run):
    changes = [
        [(4, "gold", 0.5)],
        [(5, "basic", 1.0)],
        [(12, "basic", 0.75), (14, "basic", None)],
    ]
    discount_files = [[(*change, at(0)) for change in file] for file in changes]
    with overriding(spark, {COMPACT_AFTER_SETTING: "1"}):
        output = run(
            pricing.start_live_discounts, UNEVEN_LOGS | {DISCOUNT_LOG: discount_files}
        )
    discounted_df = pricing.discounted_orders_log(spark, output).read()
    assert collect_sorted_rows(discounted_df.select("pos", "amount")) == [
        (10, 8.0),
        (11, 4.0),
        (13, 6.0),
        (30, 4.0),
    ]


@pytest.mark.parametrize("compact_after", ["1", "16"])
def test_paid_orders_do_not_depend_on_compaction(spark, run, compact_after):
    no_discount = {"profile": "gold", "amount": 1}
    lookup_records = [
        make_record(1, topics.PROFILES, "a", "gold"),
        make_record(2, topics.DISCOUNTS, "gold", no_discount),
    ]
    batches = [
        [*lookup_records, make_order_record(3, "a", "o", 5.0)],
        # This deliberately malformed record must not advance the watermark.
        [make_record(4, topics.ORDERS, "a", "garbage", 3 * SECONDS_PER_DAY)],
        [
            make_payment_record(5, "o", seconds=10),
            make_payment_record(6, "other", seconds=3 * SECONDS_PER_DAY),
        ],
        [make_payment_record(7, "o", seconds=20)],
    ]
    with overriding(spark, {COMPACT_AFTER_SETTING: compact_after}):
        output = run(paid_orders.start_paid_orders, {TOPIC_RECORDS: batches})
    assert collect_sorted_rows(
        paid_orders.read_paid_orders(spark, output).select("order_pos", "payment_pos")
    ) == [(3, 5)]
    assert collect_sorted_rows(
        rejects_log(spark, output).read().select("pos", "reason")
    ) == [(4, "not_json"), (7, "late")]


def test_feed_matches_batch_result_with_one_message_per_trigger(spark, run, frame):
    output = run(
        feed.start_warm_feed, {FEED_MESSAGES: [[row] for row in make_feed_rows(FEED)]}
    )
    expected = collect_sorted_rows(
        deliver(frame(FEED_MESSAGES.schema, make_feed_rows(FEED)))
    )
    assert (
        collect_sorted_rows(
            feed.typed_deliveries_log(spark, output).read().drop("batch")
        )
        == expected
    )
    assert len(expected) == 11


def test_feed_warm_start_cutoff_persists_across_restarts(spark, frame, tmp_path):
    rows = make_feed_rows(FEED)
    output = f"{tmp_path}/output"
    state_dir = f"{tmp_path}/state"
    input_path = append_to_log(tmp_path, FEED_MESSAGES, rows[:7])
    command = [
        "start",
        "warm_feed",
        "--input",
        input_path,
        "--output",
        output,
        "--state",
        state_dir,
    ]
    cli.main([*command, "--set", "cut=4"])
    append_to_log(tmp_path, FEED_MESSAGES, rows[:4] + rows[7:])
    cli.main(command)
    expected = collect_sorted_rows(
        deliver(frame(FEED_MESSAGES.schema, rows)).filter("pos > 4")
    )
    assert (
        collect_sorted_rows(
            feed.typed_deliveries_log(spark, output).read().drop("batch")
        )
        == expected
    )
    with pytest.raises(ValueError, match="began with cut 4"):
        feed.start_warm_feed(spark, input_path, output, state_dir, cut=5)


def test_redelivered_batch_is_reported_and_ignored(spark, run):
    follow = (1, 1, 1, "Follow", 1, 2, at(0))
    unfollow = (9, 1, 2, "Unfollow", 1, 2, at(0))
    output = run(
        followers.start_follow_edge_upsert,
        {FEED_MESSAGES: [[follow], [unfollow], [follow]]},
    )
    assert collect_sorted_rows(followers.follow_edges_table(spark, output).read()) == []
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/behind").select("pos")
    ) == [(1,)]


def test_later_batch_supersedes_higher_offset_from_another_partition(spark, run):
    def make_follow_event(partition: int, offset: int, kind: str) -> tuple:
        return (
            "edges",
            partition,
            offset,
            None,
            json.dumps({kind: {"from": 1, "to": 2}}).encode(),
            at(0),
        )

    start_job = partial(
        followers.start_followers, input_topic="edges", output_topic="sets"
    )
    output = run(
        start_job,
        {
            kafka.DUMP: [
                [make_follow_event(0, 1000, "Follow")],
                [make_follow_event(1, 5, "Unfollow")],
            ]
        },
        kafka.DUMP_SCHEME,
    )
    published_df = followers.follower_sets_log(spark, output, "sets").read()
    assert collect_sorted_rows(published_df.select("batch", "record_value")) == [
        (0, b"[1]"),
        (1, b"[]"),
    ]


def test_word_count_supports_custom_input_and_output_topics(spark, run, monkeypatch):
    sent = []
    monkeypatch.setattr(
        kafka,
        "send",
        lambda records, _, topic: sent.append((topic, collect_sorted_rows(records))),
    )
    batches = [
        [
            make_record(1, "in", "", "a a"),
            make_record(2, topics.TEXT_INPUT, "", "other"),
        ]
    ]
    start_job = partial(
        words.start_word_count, input_topic="in", output_topic="out", cluster=KAFKA_URI
    )
    counts_df = words.read_word_counts(
        spark, run(start_job, {TOPIC_RECORDS: batches}), "out"
    )
    assert collect_sorted_rows(counts_df.select("word", "n")) == [("a", 2)]
    assert sent == [("out", [(b"a", long_key(2))])]


def test_rekeyed_orders_are_readable_as_topic_and_deduplicated_without_expiry(
    spark, run, tmp_path
):
    first_order = make_order_record(1, "a", "o1", 5.0)
    with overriding(spark, {COMPACT_AFTER_SETTING: "1"}):
        batches = [
            [first_order],
            [make_order_record(2, "a", "", 1.0, 400 * SECONDS_PER_DAY)],
            [first_order],
        ]
        output = run(rekey.start_rekey_orders, {TOPIC_RECORDS: batches})
    second_output = f"{tmp_path}/again"
    topic_options = {"input_topic": "orders", "output_topic": "single"}
    query = rekey.start_rekey_orders(
        spark,
        f"{output}/orders",
        second_output,
        f"{second_output}-state",
        partitions=1,
        **topic_options,
    )
    query.awaitTermination()
    published_df = (
        rekey.rekeyed_log(spark, second_output, "single")
        .read()
        .select("pos", "topic", "partition_no", "record_key")
    )
    assert collect_sorted_rows(published_df) == [
        (1, "single", 0, b"o1"),
        (2, "single", 0, b""),
    ]


def test_buyer_totals_retract_amounts_exactly_and_emit_tombstones(spark, run):
    batches = [
        [
            make_order_record(1, "a", "small", 0.1),
            make_order_record(2, "a", "huge", 1e300),
            make_payment_record(3, "small"),
            make_payment_record(4, "huge"),
        ],
        [
            make_payment_record(5, "huge", "REFUNDED", 9 * SECONDS_PER_DAY),
            make_order_record(6, "b", "moved", 1.0),
        ],
        [
            make_order_record(7, "c", "moved", 1.0),
            make_order_record(8, "a", "small", 0.1),
        ],
    ]
    log = wire_log(
        spark,
        run(buyer_totals.start_buyer_totals, {TOPIC_RECORDS: batches}),
        topics.BUYER_TOTALS,
    )
    one_open_payload = b'{"n_open":1,"n_paid":0,"n_refunded":0,"paid_amount":0.0}'
    assert collect_sorted_rows(log.read([1, 2])) == [
        (b"a", b'{"n_open":0,"n_paid":1,"n_refunded":1,"paid_amount":0.1}', 1),
        (b"b", None, 2),
        (b"b", one_open_payload, 1),
        (b"c", one_open_payload, 2),
    ]


def test_late_order_merges_two_sessions(spark, run):
    batches = [
        [order(1, "a", 0), order(2, "a", 600), order(3, "a", 901)],
        [order(4, "a", 300)],
    ]
    table = sessions.sessions_table(
        spark, run(sessions.start_order_sessions, {USER_ORDERS: batches})
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", at(0), at(600), 3, 3),
        ("a", at(901), at(901), 1, 1),
    ]
