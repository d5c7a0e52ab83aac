"""Generate small random logs with frequent edge cases: hot keys, ties, nulls, duplicates and extreme values.

All data is synthetic, including the deliberately corrupted records.
"""

import json
import math
import random
from pathlib import Path

from millrace.sources import logs, topics
from tests.support import append_to_log, at, long_key

USERS = ["guest"] * 6 + [
    "Guest",
    "guest ",
    "",
    "İnci",
    "ida",
    "\U0001f642",
    "Émile",
    "émile",
    None,
]
PROFILES = ["gold"] * 4 + ["basic", "basic", "GOLD", "", "unlisted", None]
PRODUCTS = ["tea"] * 4 + ["jam", "oat", "Tea", "", 'a "b"', "x,y", "crème"]
PRODUCTS += [
    "\N{TEACUP WITHOUT HANDLE}",
    "\N{HALFWIDTH WHITE CIRCLE}",
    "rye",
    "fig",
    "egg",
]
AMOUNTS = [10.5, 200.0, 999.99, 1000.0, 2500.25, 1e21, 0.0, -25.5]
STATUSES = ["PAID"] * 6 + ["PENDING", "FAILED", "CANCELLED", "REFUNDED", "paid", None]
TEXT_PIECES = ["the"] * 5 + [
    "The",
    "cat",
    "a_b",
    "4x",
    "café",
    "İs",
    "\N{KELVIN SIGN}ey",
    "don't",
]
TEXT_PIECES += [" ", ", ", "\n", "!"]
CORRUPT_VALUES = [
    None,
    b"",
    b"null",
    b"nope",
    b'{"cut":',
    b"\x00\xff",
    b"{}",
    b"[1]",
    b'{"Broadcast":{}}',
]


def write_edge_case_logs(data_dir: Path, seed: int) -> None:
    generator = _LogGenerator(seed)
    lines = [
        (pos, generator.text(), generator.time()) for pos in generator.positions(150)
    ]
    records_by_log = {
        logs.TEXT_LINES: lines,
        logs.DOCUMENTS: [line[:2] for line in lines],
        logs.FEED_MESSAGES: generator.messages(),
        logs.USER_ORDERS: generator.orders(),
        logs.PROFILE_LOG: generator.changes(120, USERS, PROFILES),
        logs.DISCOUNT_LOG: generator.discounts(),
        logs.PAYMENTS: generator.changes(
            300, generator.order_ids + ["stray"], STATUSES
        ),
        logs.TOPIC_RECORDS: generator.raw_records(),
    }
    for log, records in records_by_log.items():
        generator.random.shuffle(records)
        append_to_log(data_dir, log, records[::2])
        append_to_log(data_dir, log, records[1::2])


class _LogGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.order_ids = (
            ["hot"] * 30 + [f"o{i}" for i in range(60)] + ["", "O1", None, None]
        )

    def positions(self, count: int) -> list[int]:
        """Sample sorted positions from a range that starts below zero and is narrow enough for ties across logs."""
        return sorted(self.random.sample(range(-100, max(900, 2 * count)), count))

    def time(self):
        """Return a timestamp near midnight, in steps that often land on or just past the five-minute boundary."""
        day = self.pick([0, 0, 0, 0, 1, 1, 2, 6, -20100])
        return at(
            day * 86400
            + self.random.randrange(-4, 5) * 150
            + self.pick([0, 0, 0, 1 / 64])
        )

    def text(self) -> str | None:
        tokens = self.random.choices(TEXT_PIECES, k=self.random.randrange(8))
        return None if self.random.random() < 0.05 else " ".join(tokens)

    def changes(self, count: int, keys: list, values: list) -> list[tuple]:
        return [
            (pos, self.pick(keys), self.pick(values), self.time())
            for pos in self.positions(count)
        ]

    def discounts(self) -> list[tuple]:
        listed_profiles = [profile for profile in PROFILES if profile != "unlisted"]
        history = self.changes(
            40, listed_profiles, [0.25, 0.5, 0.0, 15.0, math.nan, None]
        )
        return [
            *history,
            (901, "gold", 0.75, at(0)),
            (902, "basic", 0.5, at(0)),
            (903, "GOLD", None, at(0)),
        ]

    def orders(self) -> list[tuple]:
        rows = []
        for pos in self.positions(300):
            products = self.pick(
                [
                    None,
                    *[
                        self.random.choices([*PRODUCTS, None], k=size)
                        for size in range(7)
                    ],
                ]
            )
            amount = self.pick(
                AMOUNTS[:5] * 8 + AMOUNTS[6:] + [None, math.nan, math.inf]
            )
            new_order = (
                self.pick(self.order_ids),
                self.pick(USERS),
                products,
                amount,
                self.time(),
            )
            rows.append(
                (
                    pos,
                    *(
                        self.pick(rows)[1:]
                        if rows and self.random.random() < 0.2
                        else new_order
                    ),
                )
            )
        return rows

    def numbers(self) -> list[tuple[int, int | None]]:
        """Return ``(stream_id, seq)`` in arrival order: a long sequence, one with gaps and one missing its start."""
        sent = [(1, seq) for seq in range(1, 250)] + [
            (2, seq) for seq in range(1, 120) if seq not in (70, 71, 90)
        ]
        sent += [(3, seq) for seq in range(2, 20)] + self.random.choices(sent, k=40)
        arrivals = [
            (
                seq + self.pick([0, 0, 0, 3, 8, 40]) * self.random.random(),
                stream_id,
                seq,
            )
            for stream_id, seq in sent
        ]
        edge_cases = [(1, 5)] * 40 + [
            (1, None),
            (1, 0),
            (2, -3),
            (2, 2**63 - 1),
            (4, None),
            (4, 0),
            (5, 1),
            (5, 2),
        ]
        arrivals += [
            (self.random.uniform(0, 250), stream_id, seq)
            for stream_id, seq in edge_cases
        ]
        return [
            (stream_id, seq)
            for _, stream_id, seq in sorted(arrivals, key=lambda arrival: arrival[0])
        ]

    def message(self) -> tuple:
        kind = self.pick(
            ["Follow"] * 6
            + ["Unfollow"] * 3
            + ["Update"] * 8
            + ["Connect", "follow", None]
        )
        users = [1] * 8 + [2, 3, 4, 5, 0, -6, 10, 2**63 - 1, None]
        return kind, self.pick(users), self.pick(users)

    def messages(self) -> list[tuple]:
        seq_pairs = self.numbers()
        arrivals = zip(self.positions(len(seq_pairs)), seq_pairs)
        return [
            (pos, *seq_pair, *self.message(), self.time()) for pos, seq_pair in arrivals
        ]

    def raw_records(self) -> list[tuple]:
        records = []
        for stream_id, seq in self.numbers():
            kind, src, dst = self.message()
            body = {"Connect": {"user": src}, "Update": {"from": src}}.get(
                kind, {"from": src, "to": dst}
            )
            key = self.pick([None, b"17"]) if seq is None else long_key(seq)
            records.append(
                (topics.MESSAGES, stream_id, key, self.json_value({kind: body}))
            )
        for _ in range(600):
            topic, key, value = self.shop_record()
            index = self.random.randrange(len(records))
            records.insert(
                index,
                (
                    topic,
                    self.pick([0, 0, 1]),
                    None if key is None else key.encode(),
                    value,
                ),
            )
        records.append(
            (topics.DISCOUNTS, 0, b"gold", b'{"profile":"gold","amount":0.75}')
        )
        rows = [
            (pos, *record, self.time())
            for pos, record in zip(self.positions(len(records)), records)
        ]
        return rows + self.random.choices(rows, k=60) + [rows[100]] * 60

    def shop_record(self) -> tuple:
        user = self.pick(USERS)
        order_id = self.pick(self.order_ids)
        profile = self.pick(PROFILES)
        products = self.random.choices([*PRODUCTS, None], k=self.random.randrange(4))
        order = {
            "orderId": order_id,
            "user": self.pick([user, user, "x"]),
            "products": products,
        }
        text = self.text()
        choices = [
            (
                topics.TEXT_INPUT,
                None,
                None if text is None else self.pick([b"", b"\xe9"]) + text.encode(),
            ),
            (
                topics.ORDERS,
                user,
                self.json_value({**order, "amount": self.pick([*AMOUNTS, 7, "7"])}),
            ),
            (topics.PROFILES, user, None if profile is None else profile.encode()),
            (
                topics.DISCOUNTS,
                profile,
                self.json_value({"profile": self.pick(PROFILES), "amount": 0.5}),
            ),
            (
                topics.PAYMENTS,
                order_id,
                self.json_value({"orderId": "hot", "status": self.pick(STATUSES)}),
            ),
        ]
        return self.random.choices(choices, weights=[2, 5, 3, 1, 5])[0]

    def json_value(self, value: dict) -> bytes | None:
        if self.random.random() < 0.1:
            return self.pick(CORRUPT_VALUES)
        dump_options = self.pick(
            [
                {"separators": (",", ":"), "ensure_ascii": False},
                {"indent": 1},
                {"sort_keys": True},
            ]
        )
        return json.dumps(value, **dump_options).encode()
