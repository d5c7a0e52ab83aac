"""Small examples with hand-computed results that document job semantics."""

import pytest

from millrace.functions.text import initial, words
from millrace.operators import shop
from millrace.operators.fanout import deliver
from millrace.operators.joins import asof_join
from millrace.operators.sequencing import restore_order, with_expected_number
from millrace.plans.followers import follower_sets
from millrace.plans.orders import late_window_count
from millrace.plans.payments import payment_states
from millrace.plans.words import word_count
from millrace.sources.logs import (
    DOCUMENTS,
    FEED_MESSAGES,
    PAYMENTS,
    PROFILE_LOG,
    USER_ORDERS,
)
from tests.support import append_to_log, at, collect_sorted_rows

FEED = [
    ("Follow", 1, 2),
    ("Follow", 1, 3),
    ("Follow", 4, 2),
    ("Update", 2, None),
    ("Follow", 2, 5),
    ("Update", 5, None),
    ("Follow", 4, 5),
    ("Follow", 3, 5),
    ("Unfollow", 2, 5),
    ("Update", 5, None),
]


def make_feed_rows(messages: list[tuple]) -> list[tuple]:
    """Build feed rows with descending sequence numbers and timestamps, since only arrival order should matter."""
    return [
        (pos, 1, 100 - pos, *message, at(-pos)) for pos, message in enumerate(messages)
    ]


def test_word_count(spark, tmp_path):
    texts = ["Hello Kafka Streams", "All streams lead to Kafka", "Join Kafka Summit"]
    append_to_log(tmp_path, DOCUMENTS, enumerate(texts))
    singleton_counts = dict.fromkeys(
        ["all", "hello", "join", "lead", "summit", "to"], 1
    )
    assert dict(collect_sorted_rows(word_count(spark, str(tmp_path)))) == {
        "kafka": 3,
        "streams": 2,
        **singleton_counts,
    }


def test_tokenization(frame):
    expected = {
        "Hello, World!": ["hello", "world"],
        " a b": ["", "a", "b"],
        "": [""],
        "!!!": [],
        "\n": [],
        "\nx\n": ["", "x"],
        "café naïve": ["caf", "na", "ve"],
        "a_b 4x don't": ["a_b", "4x", "don", "t"],
        "İstanbul \N{KELVIN SIGN}elvin": ["i", "stanbul", "kelvin"],
        None: None,
    }
    assert (
        dict(
            frame("text string", zip(expected)).select("text", words("text")).collect()
        )
        == expected
    )


def test_tokenization_is_locale_independent(spark, frame):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    texts_df = frame("text string", [("IRMAK ş",)])
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert texts_df.select(words("text")).first()[0] == ["irmak"]
    finally:
        locale_class.setDefault(original_locale)


def test_initials(frame):
    expected = {
        "Ann": "a",
        "İx": "i",
        "Émile": "é",
        " pad": " ",
        "": "",
        "\U0001f642!": "\U0001f642",
        "Σ": "σ",
    }
    assert (
        dict(frame("id string", zip(expected)).select("id", initial("id")).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("arrivals", "released_positions", "expected"),
    [
        (
            [1, 2, 5, 4, 3, 6, 7, 8, 9],
            [0, 1, 4, 3, 2, 5, 6, 7, 8],
            [1, 2, 3, 3, 3, 6, 7, 8, 9],
        ),
        ([1, 2, 4, 5], [0, 1], [1, 2, 3, 3]),
        ([2, 3], [], [1, 1]),
        ([0, 2, 2, 1, 1, None], [3, 1], [1, 1, 1, 1, 3, 3]),
    ],
    ids=["shuffled", "gap", "no start", "repeats"],
)
def test_resequencing(frame, arrivals, released_positions, expected):
    messages_df = frame(
        "pos long, stream_id long, seq long",
        [(pos, 1, seq) for pos, seq in enumerate(arrivals)],
    )
    released_df = restore_order(messages_df, "stream_id")
    assert collect_sorted_rows(released_df.select("seq", "pos")) == list(
        enumerate(released_positions, start=1)
    )
    annotated_df = with_expected_number(messages_df, released_df, "stream_id")
    assert collect_sorted_rows(annotated_df.select("pos", "expected")) == list(
        enumerate(expected)
    )


def test_follower_sets(spark, tmp_path):
    append_to_log(tmp_path, FEED_MESSAGES, make_feed_rows([*FEED, ("Unfollow", 1, 9)]))
    expected = [(2, 1, 2), (2, 4, 2), (3, 1, 1), (5, 3, 2), (5, 4, 2), (9, None, 0)]
    assert collect_sorted_rows(follower_sets(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("messages", "expected"),
    [
        (
            FEED,
            [
                (0, 2),
                (1, 3),
                (2, 2),
                (3, 1),
                (3, 4),
                (4, 5),
                (5, 2),
                (6, 5),
                (7, 5),
                (9, 3),
                (9, 4),
            ],
        ),
        (
            [("Follow", 1, 2), ("Follow", 1, 2), ("Update", 2, None)],
            [(0, 2), (1, 2), (2, 1)],
        ),
        ([("Update", 2, None), ("Connect", 1, None), ("Follow", 1, 2)], [(2, 2)]),
        (
            [("Follow", 1, 1), *[("Update", 1, None)] * 70],
            [(pos, 1) for pos in range(71)],
        ),
    ],
    ids=["mixed", "repeated follow", "update first", "self-follow"],
)
def test_delivery(frame, messages, expected):
    deliveries_df = deliver(frame(FEED_MESSAGES.schema, make_feed_rows(messages)))
    assert collect_sorted_rows(deliveries_df) == [
        (pos, recipient, *messages[pos]) for pos, recipient in expected
    ]


def test_asof_join_uses_profile_effective_at_order_time(frame):
    profiles_df = frame(
        PROFILE_LOG.schema,
        [(9, "u", "a", at(10)), (2, "u", "b", at(20)), (3, "u", None, at(30))],
    )
    orders_df = frame(
        "pos long, user_id string, ts timestamp",
        [(time, "u", at(time)) for time in (5, 10, 25, 35)],
    )
    joined_df = asof_join(orders_df, profiles_df, "user_id", ["profile"], how="left")
    assert collect_sorted_rows(joined_df.select("pos", "profile")) == [
        (5, None),
        (10, "a"),
        (25, "b"),
        (35, None),
    ]


def test_apply_discounts_multiplies_amount_and_drops_unmatched_orders(frame):
    orders_df = frame(
        "pos long, profile string, amount double",
        [(1, "gold", 200.0), (2, "other", 200.0)],
    )
    discounts_df = frame("profile string, factor double", [("gold", 0.25)])
    assert collect_sorted_rows(
        shop.apply_discounts(orders_df, discounts_df).select("pos", "amount")
    ) == [(1, 50.0)]


def test_payment_window_bounds_are_inclusive(frame):
    orders_df = frame("pos long, order_id string, ts timestamp", [(1, "o", at(1000))])
    statuses = {
        699: "PAID",
        700: "PAID",
        1000: "paid",
        1001: "PENDING",
        1300: "PAID",
        1301: "PAID",
    }
    payments_df = frame(
        PAYMENTS.schema,
        [(time, "o", status, at(time)) for time, status in statuses.items()],
    )
    pairs_df = shop.match_payments(orders_df, payments_df)
    assert collect_sorted_rows(pairs_df.select("payment_pos", "ts")) == [
        (700, at(1000)),
        (1300, at(1300)),
    ]


def test_window_closes_24_hours_after_start(spark, tmp_path):
    times = [0, 9.999, 86399, 5, 86400, 6, 10]
    append_to_log(
        tmp_path,
        USER_ORDERS,
        [(pos, "o", "u", ["p"], 1.0, at(time)) for pos, time in enumerate(times)],
    )
    counts_df = late_window_count(spark, str(tmp_path)).drop("user_id")
    assert collect_sorted_rows(counts_df) == [
        (at(0), 3, 1),
        (at(10), 1, 0),
        (at(86390), 1, 0),
        (at(86400), 1, 0),
    ]


def test_payment_states_use_event_time_order(spark, tmp_path):
    histories = {
        "a": ["PAID", "CANCELLED"],
        "b": ["FAILED", "PAID", "REFUNDED"],
        "c": ["REFUNDED", None],
    }
    records = [
        (order_id, status, at(time))
        for order_id in histories
        for time, status in enumerate(histories[order_id])
    ]
    records.append((None, "PAID", at(0)))
    append_to_log(
        tmp_path, PAYMENTS, [(-index, *record) for index, record in enumerate(records)]
    )
    expected = [("a", "refund_due", 2), ("b", "refunded", 3), ("c", "open", 2)]
    assert collect_sorted_rows(payment_states(spark, str(tmp_path))) == expected
