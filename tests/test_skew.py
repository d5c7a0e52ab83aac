"""Test that splitting hot keys balances partitions without changing results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.operators import folds, skew
from millrace.operators.fanout import build_feeds, deliver
from millrace.operators.scans import (
    Span,
    highest,
    lowest,
    nearest,
    row_count,
    scan,
    total,
)
from millrace.plans.payments import PAYMENT_TRANSITIONS
from millrace.session import overriding, get_parallelism
from tests.support import collect_sorted_rows

SCHEMA = "key string, pos long, value long"


def make_skewed_rows(count: int = 400) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 10 + [""] * 10 + [f"k{i}" for i in range(20)]
    return [
        (rng.choice(keys), pos, rng.choice([None, None, rng.randrange(-9, 10)]))
        for pos in range(count)
    ]


@pytest.mark.parametrize("span", Span, ids=lambda span: span.name)
@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
def test_scans_match_reference_implementation(frame, at_scale, keys, span):
    rows, expected = make_skewed_rows(), []
    for key, pos, _ in rows:
        rows_nearest_last = {
            Span.UP_TO: rows[: pos + 1],
            Span.BEFORE: rows[:pos],
            Span.FROM: rows[pos:][::-1],
            Span.AFTER: rows[pos + 1 :][::-1],
            Span.ALL: rows,
        }[span]
        window_values = [
            value
            for row_key, _, value in rows_nearest_last
            if row_key == key or not keys
        ]
        non_nulls = [value for value in window_values if value is not None]
        max_min_nearest = (
            (max(non_nulls), min(non_nulls), non_nulls[-1])
            if non_nulls
            else (None, None, None)
        )
        expected.append((pos, len(window_values), sum(non_nulls), *max_min_nearest))

    aggregates = {
        agg_fn.__name__: agg_fn("value", span)
        for agg_fn in (total, highest, lowest, nearest)
    }
    hot_keys = skew.find_hot_keys(frame(SCHEMA, rows), keys, ["pos"])
    assert hot_keys.overloads_a_task
    result_df = scan(
        frame(SCHEMA, rows), keys, ["pos"], hot_keys, n=row_count(span), **aggregates
    )
    assert collect_sorted_rows(result_df.drop("key", "value")) == expected


@pytest.mark.parametrize("copies", [0, 3000], ids=["few ties", "a third are copies"])
def test_scan_keeps_the_first_of_tied_rows(spark, frame, copies):
    values = [*range(3000)] * 2 + [1500] * copies
    random.Random(1).shuffle(values)
    df = frame(SCHEMA, [("k", pos, value) for pos, value in enumerate(values)])
    with overriding(spark, {skew.MIN_SLICE_ROWS_SETTING: "200"}):
        hot_keys = skew.find_hot_keys(df, ["key"], ["value"])
    assert hot_keys.overloads_a_task and hot_keys.has_large_ties == (copies > 0)
    result_df = scan(df, ["key"], ["value"], hot_keys, first_by="pos", n=row_count())
    expected = [(value, values.index(value), value + 1) for value in range(3000)]
    assert collect_sorted_rows(result_df.select("value", "pos", "n")) == expected


def test_hot_key_with_a_third_of_rows_is_split_evenly(spark):
    df = spark.range(1_500_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id * id AS pos"
    )
    slice_sizes = dict(
        skew.find_hot_keys(df, ["key"], ["pos"])
        .sliced(df)
        .groupBy(skew.SLICE)
        .count()
        .collect()
    )
    assert slice_sizes.pop(0) == 1_000_000
    assert max(slice_sizes.values()) < 2 * skew.DEFAULT_MIN_SLICE_ROWS


def test_fan_out_with_owners_that_are_salted_but_not_sliced(spark, frame):
    rng = random.Random(9)
    owners = [0] * 2 + list(range(1, 6 * get_parallelism(spark)))
    kinds = rng.choices(
        ["Follow", "Follow", "Unfollow", "Update", "Update"], k=100 * len(owners)
    )
    messages = []
    followers = defaultdict(set)
    expected = []
    for pos, kind in enumerate(kinds):
        owner, user = rng.choice(owners), rng.randrange(9)
        messages.append(
            (pos, kind, owner, None) if kind == "Update" else (pos, kind, user, owner)
        )
        if kind == "Update":
            expected += [(pos, follower) for follower in sorted(followers[owner])]
        else:
            (followers[owner].add if kind == "Follow" else followers[owner].discard)(
                user
            )

    messages_df = frame("pos long, kind string, src long, dst long", messages)
    with overriding(spark, {skew.MIN_SLICE_ROWS_SETTING: "3"}):
        hot_keys = build_feeds(messages_df).hot_owners
        assert hot_keys and not hot_keys.overloads_a_task
        assert (
            collect_sorted_rows(
                deliver(messages_df)
                .filter("kind = 'Update'")
                .select("pos", "recipient")
            )
            == expected
        )


def test_scan_rejects_hot_keys_with_mismatched_sort_order(frame):
    with pytest.raises(ValueError, match="do not fit"):
        scan(
            frame(SCHEMA, []),
            ["key"],
            ["pos"],
            skew.HotKeys(["key"], ["value"]),
            n=row_count(),
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(frame, at_scale, how):
    df = frame(SCHEMA, make_skewed_rows())
    lookup_df = frame(
        "key string, label string",
        [("hot", "h"), ("k1", "one"), (None, "never"), ("absent", "x")],
    )
    assert collect_sorted_rows(
        skew.lookup(df, lookup_df, ["key"], how=how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_broadcast_check_counts_bytes_not_rows(spark, frame):
    with overriding(spark, {skew.BROADCAST_BYTES_SETTING: "1000"}):
        assert skew.fits_broadcast(frame("key string", [("short",)] * 10))
        assert not skew.fits_broadcast(frame("key string", [("long" * 300,)]))


def test_long_ranges_are_fully_exploded(frame):
    ranges_df = frame("low long, high long", [(3, 3), (5, 3 * skew.RANGE_CHUNK_SIZE)])
    exploded_df = skew.explode_range(
        ranges_df, "n", F.col("low"), F.col("high"), may_be_long=True
    )
    assert collect_sorted_rows(exploded_df.select("n")) == list(
        zip([3, *range(5, 3 * skew.RANGE_CHUNK_SIZE + 1)])
    )


def test_state_machine_fold_matches_reference_implementation(
    frame, at_scale, monkeypatch
):
    monkeypatch.setattr(folds, "RUN_LENGTH", 3)
    # "turn" and "swap" are non-commuting permutations: states never converge, so ordering errors affect the result.
    permutations = {
        "a": {"turn": "b", "swap": "b"},
        "b": {"turn": "c", "swap": "a"},
        "c": {"turn": "a"},
    }
    for transitions in (permutations, PAYMENT_TRANSITIONS):
        rng, events = random.Random(5), [
            None,
            "other",
            *(event for outgoing in transitions.values() for event in outgoing),
        ]
        rows = [(key, pos, rng.choice(events)) for key, pos, _ in make_skewed_rows()]
        states = defaultdict(
            lambda initial_state=next(iter(transitions)): initial_state
        )
        for key, _, event in rows:
            states[key] = transitions[states[key]].get(event, states[key])
        counts = Counter(key for key, _, _ in rows)
        result_df = folds.fold_states(
            frame("key string, pos long, event string", rows),
            ["key"],
            ["pos"],
            "event",
            transitions,
        )
        assert set(collect_sorted_rows(result_df)) == {
            (key, state, counts[key]) for key, state in states.items()
        }
