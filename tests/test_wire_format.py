"""Test decoding against Python's JSON parser and encoding with round trips. The corrupt values are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from millrace.functions.binary import decode_long, decode_text, encode_long
from millrace.plans import topics as topic_jobs
from millrace.sources import kafka, topics
from millrace.sources.logs import FEED_MESSAGES, TOPIC_RECORDS, USER_ORDERS
from millrace.sources.stores import read_published
from tests.support import at, long_key, collect_sorted_rows

ORDER_TEMPLATE = '{"orderId":%s,"user":%s,"products":%s,"amount":%s}'
VALID_ORDER_JSON = ORDER_TEMPLATE % ('"o"', '"u"', '["a","b"]', "12.5")
JSON_VALUES = [
    *[
        "0",
        "-0",
        "7",
        "-7.25",
        "1.0",
        "1e3",
        "1E-2",
        "01",
        "1.",
        ".5",
        "+1",
        "NaN",
        "Infinity",
        "1e999",
        "0x1",
    ],
    *[
        "0.1234567890123456789012345678901234567",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(10**45),
    ],
    *[
        '"7"',
        '""',
        r'"a\"\\\/\b\u00e9\ud83d\ude42"',
        r'"\x41"',
        r'"\u12"',
        '"tab\t"',
        "'single'",
        '"é"',
        '"\x7f"',
    ],
    *[
        "null",
        "true",
        "True",
        "[]",
        '["x"]',
        '["x",null]',
        "[null]",
        '["x",1]',
        '[["x"]]',
        '["x",]',
        '{"k":1,"k":2}',
    ],
]
RAW_PAYLOADS = [
    "",
    " ",
    "[]",
    "{}",
    "{,}",
    "nope",
    "1,2",
    "1]",
    '"a" "b"',
    *JSON_VALUES,
]


def generate_mutations(text: str) -> list[str]:
    """Return variants of the JSON text with single-character edits, leading or trailing content, or an extra field."""
    rng = random.Random(text)
    mutations = []
    for _ in range(400):
        index = rng.randrange(len(text))
        mutations.append(
            text[:index]
            + rng.choice(["", *'"{}[],: \n\\0-.e'])
            + text[index + rng.randrange(2) :]
        )
    wrappers = [
        " %s\r\n",
        "%s x",
        "%s,",
        "%s]",
        "%s}",
        "%s{}",
        "[%s]",
        "%s\x00",
        "/**/%s",
        "%s\f",
    ]
    wrappers.append("\N{BYTE ORDER MARK}%s")
    return [
        *mutations,
        *(wrapper % text for wrapper in wrappers),
        *(f'{text[:-1]},"z":{v}}}' for v in JSON_VALUES),
    ]


def decode_with_stdlib(value: bytes, extract_fields) -> tuple:
    """Decode with the standard library, returning ``(None, *fields)`` if valid or ``(reason,)`` if rejected."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            value.decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return (topics.NOT_JSON,)
    fields = extract_fields(document) if isinstance(document, dict) else None
    return (None, *fields) if fields else (topics.WRONG_SHAPE,)


def order_fields(document: dict) -> tuple | None:
    order_id, user, products, amount = (
        document.get(name) for name in ("orderId", "user", "products", "amount")
    )
    if type(products) is list and {
        type(text) for text in (order_id, user, *products)
    } == {str}:
        return (
            (order_id, user, products, float(amount))
            if type(amount) in (int, float)
            else None
        )
    return None


def message_fields(document: dict) -> tuple | None:
    if len(document) != 1:
        return None
    [(kind, body)] = document.items()
    ids = (
        [body.get(name) for name in topics.MESSAGE_ID_FIELDS.get(kind, ())]
        if isinstance(body, dict)
        else []
    )
    has_valid_ids = ids and all(
        type(user_id) is int and -(2**63) <= user_id < 2**63 for user_id in ids
    )
    return (kind, *ids, None)[:3] if has_valid_ids else None


def assert_decodes_like_python(frame, topic, decode, columns, payloads, extract_fields):
    values = [payload.encode() for payload in payloads] + [
        b"\xff\xfe",
        payloads[0].encode().replace(b'"o"', b'"\xe9\xe2\x82"'),
    ]
    records_df = frame(
        TOPIC_RECORDS.schema,
        [(pos, topic, 0, None, value, at(0)) for pos, value in enumerate(values)],
    )
    decoded_rows = collect_sorted_rows(
        decode(records_df).select("pos", "reason", *columns)
    )
    for value, (_, reason, *fields) in zip(values, decoded_rows, strict=True):
        assert ((reason,) if reason else (None, *fields)) == decode_with_stdlib(
            value, extract_fields
        ), value[:200]
        assert not reason or fields == [None] * len(columns)


def test_order_decoding_matches_stdlib(frame):
    payloads = [
        VALID_ORDER_JSON,
        *RAW_PAYLOADS,
        *generate_mutations(VALID_ORDER_JSON),
        VALID_ORDER_JSON.upper(),
    ]
    for value in JSON_VALUES:
        payloads += [
            ORDER_TEMPLATE % (value, '"u"', "[]", 1),
            ORDER_TEMPLATE % ('"o"', '"u"', value, 1),
        ]
        payloads.append(ORDER_TEMPLATE % ('"o"', '"u"', "[]", value))
        payloads += [
            f'{VALID_ORDER_JSON[:-1]},"amount":{value}}}',
            f'{{"amount":{value},{VALID_ORDER_JSON[1:]}',
        ]
    payloads.append(VALID_ORDER_JSON.replace("user", r"\u0075ser"))
    payloads.append(
        ORDER_TEMPLATE
        % ('"o"', json.dumps("\n" * 50_000), json.dumps(["item"] * 50_000), 1)
    )
    columns = ["order_id", "stated_user", "products", "amount"]
    assert_decodes_like_python(
        frame, topics.ORDERS, topics.decode_orders, columns, payloads, order_fields
    )


def test_message_decoding_matches_stdlib(frame):
    follow_json = '{"Follow":{"from":10,"to":-20}}'
    payloads = [
        follow_json,
        *RAW_PAYLOADS,
        *generate_mutations(follow_json),
        *generate_mutations('{"Connect":{"user":1}}'),
    ]
    for value in JSON_VALUES:
        templates = [
            '{"Update":{"from":%s}}',
            '{"Unfollow":{"to":%s,"from":1}}',
            '{"Update":{"from":1,"to":%s}}',
        ]
        templates += [
            '{"Update":%s}',
            '{"Update":{"from":%s,"from":2}}',
            '{"Update":{"from":1},"Update":%s}',
        ]
        payloads += [
            template % value
            for template in [*templates, '{"Update":%s,"Update":{"from":1}}']
        ]
    payloads += [
        '{"Update":{"from":1},"Connect":{"user":1}}',
        '{"Update":{"from":1},"Update":{"from":2}}',
    ]
    payloads += [
        json.dumps({"Update": '{"from":1}'}),
        '{"Connect":{"from":1}}',
        '{"Update":[{"from":1}]}',
    ]
    columns = ["kind", "src", "dst"]
    assert_decodes_like_python(
        frame,
        topics.MESSAGES,
        topics.decode_messages,
        columns,
        payloads,
        message_fields,
    )


def test_longs_are_eight_big_endian_bytes(frame):
    numbers = [-(2**63), -1, 0, 1, 2**40, 2**63 - 1]
    encoded_df = frame("n long", zip(numbers)).select(
        "n", encode_long("n"), decode_long(encode_long("n"))
    )
    assert collect_sorted_rows(encoded_df) == [
        (number, long_key(number), number) for number in numbers
    ]
    invalid_keys_df = frame(
        "key binary", zip([None, b"", b"1234567", b"123456789" * 3])
    )
    assert (
        collect_sorted_rows(invalid_keys_df.select(decode_long("key"))) == [(None,)] * 4
    )


def test_invalid_utf8_is_replaced(frame):
    values = [b"a\xe2\x82b", b"\xed\xa0\x80", b"\xc0\xaf\xff", b"ok\xf0\x90\x80"]
    decoded_df = frame("data binary", zip(values)).select("data", decode_text("data"))
    assert dict(collect_sorted_rows(decoded_df)) == {
        value: value.decode(errors="replace") for value in values
    }


def test_message_encoding_round_trip(spark, awkward_data, tmp_path):
    topic_jobs.encode_messages(spark, awkward_data, str(tmp_path))
    decoded_df = topics.decode_messages(
        read_published(spark, f"{tmp_path}/message_log")
    )
    rejects_df = read_published(spark, f"{tmp_path}/message_log_rejects")
    expected_df = FEED_MESSAGES.read(spark, awkward_data).join(
        rejects_df, "pos", "left_anti"
    )
    columns = [
        "pos",
        "stream_id",
        "seq",
        "kind",
        "src",
        "IF(kind LIKE '%ollow', dst, NULL)",
    ]
    assert collect_sorted_rows(decoded_df.selectExpr(*columns)) == collect_sorted_rows(
        expected_df.selectExpr(*columns)
    )


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_order_encoding_round_trip(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    orders = collect_sorted_rows(USER_ORDERS.read(spark, data_dir))
    valid_orders = [
        row
        for row in orders
        if None not in row and None not in row[3] and math.isfinite(row[4])
    ]
    encoded_rows = collect_sorted_rows(
        topic_jobs.encode_orders(spark, data_dir, str(tmp_path))
    )
    for (pos, order_id, user, products, amount, ts), row in zip(
        valid_orders, encoded_rows, strict=True
    ):
        assert row == (pos, user, row[2], order_id, ",".join(products), amount, ts)
        expected_fields = [
            ("orderId", order_id),
            ("user", user),
            ("products", products),
            ("amount", amount),
        ]
        assert list(json.loads(row[2]).items()) == expected_fields
    assert read_published(spark, f"{tmp_path}/order_log_rejects").count() == len(
        orders
    ) - len(valid_orders)


def test_every_record_is_decoded_or_rejected(spark, awkward_data, tmp_path):
    records_df = (
        TOPIC_RECORDS.read(spark, awkward_data)
        .filter("record_value IS NOT NULL")
        .distinct()
    )
    for job, table, topic in (
        (topic_jobs.decode_messages, "messages", topics.MESSAGES),
        (topic_jobs.decode_orders, "orders", topics.ORDERS),
    ):
        decoded_df = job(spark, awkward_data, str(tmp_path))
        rejects_df = read_published(spark, f"{tmp_path}/{table}_rejects").select(
            *topics.RAW_COLUMNS
        )
        assert collect_sorted_rows(rejects_df) == collect_sorted_rows(
            topics.filter_by_topic(records_df, topic).join(
                decoded_df, "pos", "left_anti"
            )
        )
    assert (
        dict(read_published(spark, f"{tmp_path}/orders").dtypes)["products"]
        == "array<string>"
    )


def test_kafka_rows_get_unique_positions_in_offset_order(frame):
    topic_names = [f"topic-{number}" for number in range(kafka.MAX_TOPICS)]
    partition_offsets = [
        (topic, partition, offset)
        for offset in (0, 1, 10**12)
        for topic in topic_names
        for partition in (0, 9)
    ]
    records_df = frame(
        kafka.DUMP.schema,
        [(*entry, b"k", long_key(entry[2]), at(0)) for entry in partition_offsets],
    )
    log_df = kafka.to_raw_log(records_df, topic_names)
    assert log_df.dtypes == frame(TOPIC_RECORDS.schema, []).dtypes
    assert log_df.select(F.count_distinct("pos")).first()[0] == len(partition_offsets)
    assert [row[4] for row in collect_sorted_rows(log_df)] == [
        long_key(offset) for _, _, offset in partition_offsets
    ]


def test_order_decoding_accepts_deeply_nested_or_long_extra_fields(frame):
    values = [
        f'{VALID_ORDER_JSON[:-1]},"more":{extra}}}'
        for extra in ("[" * 5000 + "]" * 5000, "9" * 5000)
    ]
    records = [
        (pos, topics.ORDERS, 0, b"u", value.encode(), at(0))
        for pos, value in enumerate(values)
    ]
    decoded_df = topics.decode_orders(frame(TOPIC_RECORDS.schema, records))
    assert (
        collect_sorted_rows(decoded_df.select("reason", "amount")) == [(None, 12.5)] * 2
    )


def test_message_decoding_accepts_deeply_nested_or_long_extra_fields(frame):
    values = [
        '{"Update":{"more":%s,"from":7}}' % extra
        for extra in ("[" * 5000 + "]" * 5000, "9" * 5000)
    ]
    records = [
        (pos, topics.MESSAGES, 0, None, value.encode(), at(0))
        for pos, value in enumerate(values)
    ]
    decoded_df = topics.decode_messages(frame(TOPIC_RECORDS.schema, records))
    assert collect_sorted_rows(decoded_df.select("reason", "src")) == [(None, 7)] * 2
