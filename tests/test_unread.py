"""Test unread counts against a delivery simulation and on logs whose fan-out is too large to materialize."""

import random
from collections import defaultdict

import pytest

from millrace.operators.unread import unread_counts
from millrace.plans.deliveries import unread_on_connect
from millrace.sources.logs import FEED_MESSAGES
from tests.support import append_to_log, at, collect_sorted_rows

MESSAGE_SCHEMA = "pos long, kind string, src long, dst long"


def simulate_delivery(messages: list[tuple]) -> list[tuple]:
    followers = defaultdict(set)
    senders = defaultdict(list)
    follow_counts = defaultdict(int)
    last_connect_pos = {}
    result = []
    for pos, kind, src, dst in messages:
        if kind == "Follow":
            followers[dst].add(src)
            follow_counts[dst] += 1
        elif kind == "Unfollow":
            followers[dst].discard(src)
        elif kind == "Update":
            for follower in followers[src]:
                senders[follower].append(src)
        else:
            unread = senders.pop(src, [])
            result.append(
                (
                    pos,
                    src,
                    last_connect_pos.get(src),
                    len(unread),
                    follow_counts.pop(src, 0),
                    len(set(unread)),
                )
            )
            last_connect_pos[src] = pos
    return result


def test_unread_counts_match_delivery_simulation(frame):
    rng = random.Random(11)
    kinds = rng.choices(
        ["Follow", "Unfollow", "Update", "Connect"], [2, 1, 8, 8], k=3000
    )
    messages = [
        (pos, kind, rng.randrange(6), rng.randrange(6))
        for pos, kind in enumerate(kinds)
    ]
    assert collect_sorted_rows(
        unread_counts(frame(MESSAGE_SCHEMA, messages))
    ) == simulate_delivery(messages)


def test_skewed_sender_and_reader_do_not_cause_row_explosion(frame):
    """User -1 sends each of ``n`` followers ``n`` updates, and user -2 follows them all and connects ``n`` times."""
    n = 30_000
    events = [("Follow", user, -1) for user in range(n)] + [
        ("Follow", -2, user) for user in range(n)
    ]
    for user in range(n):
        events += [("Update", -1, None), ("Update", user, None), ("Connect", -2, None)]
    events += [("Connect", user, None) for user in range(n)]
    counts_df = unread_counts(
        frame(MESSAGE_SCHEMA, [(pos, *event) for pos, event in enumerate(events)])
    )
    assert collect_sorted_rows(
        counts_df.groupBy("n_updates", "n_follows", "n_senders").count()
    ) == [(1, 0, 1, n), (n, 1, 1, n)]


def test_each_step_reads_only_required_message_kinds(spark, tmp_path, rows_read):
    rng = random.Random(5)
    kinds = rng.choices(["Follow", "Unfollow", "Update", "Connect"], k=4000)
    messages = [
        (pos, kind, rng.randrange(1000), rng.randrange(1000))
        for pos, kind in enumerate(kinds)
    ]
    append_to_log(
        tmp_path,
        FEED_MESSAGES,
        [(pos, 1, pos, *message, at(0)) for pos, *message in messages],
    )

    def assert_unread_counts() -> None:
        assert collect_sorted_rows(
            unread_on_connect(spark, str(tmp_path))
        ) == simulate_delivery(messages)

    assert rows_read(assert_unread_counts) < 5 * len(messages)


@pytest.mark.parametrize("is_sliced", [False, True])
def test_counts_repeated_messages_and_ignores_invalid_messages(
    request, frame, is_sliced
):
    if is_sliced:
        request.getfixturevalue("at_scale")
    incomplete = [
        ("Connect", None, 1),
        ("Update", None, 2),
        ("Follow", None, 1),
        ("Unfollow", 1, None),
    ]
    unknown_kinds = [(None, 2, 1), ("", 2, 1), ("follow", 2, 1)]
    repeated = 2 * [("Follow", 1, 2), ("Follow", 1, 1)] + 2 * [
        ("Update", 2, 9),
        ("Update", 1, None),
    ]
    events = [
        *incomplete,
        *unknown_kinds,
        *repeated,
        ("Connect", 2, None),
        *9 * [("Connect", 1, 2)],
    ]
    counts_df = unread_counts(
        frame(MESSAGE_SCHEMA, [(pos, *event) for pos, event in enumerate(events)])
    )
    zero_count_rows = [(pos, 1, pos - 1, 0, 0, 0) for pos in range(17, 25)]
    assert collect_sorted_rows(counts_df) == [
        (15, 2, None, 0, 2, 0),
        (16, 1, None, 4, 2, 2),
        *zero_count_rows,
    ]


@pytest.mark.parametrize(
    "messages",
    [[], [(0, "Connect", 1, None)], [(0, "Follow", 1, 2), (1, "Update", 2, None)]],
)
def test_handles_logs_with_missing_message_kinds(frame, messages):
    assert collect_sorted_rows(
        unread_counts(frame(MESSAGE_SCHEMA, messages))
    ) == simulate_delivery(messages)
