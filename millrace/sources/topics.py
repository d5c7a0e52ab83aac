"""Serialization and deserialization between raw topic records and typed rows.

A decoder filters a raw log to one topic, keeps the raw columns, and adds typed columns plus
``reason``: null for a valid record, otherwise the rejection reason. A null value is not an error,
since it is a tombstone in changelog topics. Decoders work on both streaming and batch DataFrames.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import strict_json
from millrace.functions.binary import decode_long, decode_text
from millrace.functions.strict_json import (
    INTEGER,
    NUMBER,
    STRING,
    STRING_LIST,
    JsonType,
)

# Default topic names used by producers and consumers.
TEXT_INPUT = "streams-plaintext-input"
WORD_COUNT_OUTPUT = "streams-wordcount-output"
MESSAGES = "feed-messages"
ORDERED_MESSAGES = "ordered-messages"
ORDERS = "orders-by-user"
PROFILES = "discount-profiles-by-user"
DISCOUNTS = "discounts"
PAYMENTS = "payments"
PAID_ORDERS = "paid-orders"
ORDERS_BY_ID = "orders"
BUYER_TOTALS = "buyer-totals"
FOLLOWER_SETS = "follower-sets"
DELIVERIES = "deliveries"
ORDERED_DELIVERIES = "ordered-deliveries"

# JSON fields in serialization order, mapped to their output column and type.
ORDER_FIELDS = {
    "orderId": ("order_id", STRING),
    "user": ("stated_user", STRING),
    "products": ("products", STRING_LIST),
    "amount": ("amount", NUMBER),
}
DISCOUNT_FIELDS = {"profile": ("stated_profile", STRING), "amount": ("factor", NUMBER)}
PAYMENT_FIELDS = {"orderId": ("stated_order_id", STRING), "status": ("status", STRING)}
# ID fields of each message kind: the first maps to ``src`` and the second, if any, to ``dst``.
MESSAGE_ID_FIELDS = {
    "Connect": ("user",),
    "Follow": ("from", "to"),
    "Unfollow": ("from", "to"),
    "Update": ("from",),
}

IS_VALID_MESSAGE = """
src IS NOT NULL AND (kind IN ('Connect', 'Update') OR (kind IN ('Follow', 'Unfollow') AND dst IS NOT NULL))
"""

NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"
BAD_KEY = "bad_key"
LATE = "late"

RAW_COLUMNS = ["pos", "topic", "partition_no", "record_key", "record_value", "ts"]


def filter_by_topic(records: DataFrame, *topic_names: str) -> DataFrame:
    return records.filter(F.col("topic").isin(*topic_names))


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the records with a non-null, well-formed value."""
    return decoded.filter("record_value IS NOT NULL AND reason IS NULL")


def get_rejected_records(*decoded_dfs: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records of the decoded topics, with their raw bytes and rejection reason."""
    rejected_dfs = [
        df.filter("reason IS NOT NULL").select(*RAW_COLUMNS, "reason")
        for df in decoded_dfs
    ]
    return reduce(DataFrame.union, rejected_dfs).distinct()


def clear_decoded_bytes(decoded: DataFrame) -> DataFrame:
    """Replace successfully decoded values with empty bytes before storage; only rejects need their raw payload."""
    value_expr = "IF(reason IS NULL AND record_value IS NOT NULL, X'', record_value)"
    return decoded.withColumn("record_value", F.expr(value_expr))


def decode_lines(records: DataFrame, topic: str = TEXT_INPUT) -> DataFrame:
    """Add the ``text`` column. Plain text is never rejected as malformed."""
    return filter_by_topic(records, topic).withColumn(
        "text", decode_text("record_value")
    )


def decode_profiles(records: DataFrame, topic: str = PROFILES) -> DataFrame:
    """Add ``user_id`` (the key) and ``profile``, which is plain text, or null for a tombstone."""
    return filter_by_topic(records, topic).withColumns(
        {"user_id": decode_text("record_key"), "profile": decode_text("record_value")}
    )


def decode_orders(records: DataFrame, topic: str = ORDERS) -> DataFrame:
    """Add ``user_id`` (the key), ``order_id``, ``stated_user``, ``products`` and ``amount``."""
    return _decode_object(filter_by_topic(records, topic), "user_id", ORDER_FIELDS)


def decode_discounts(records: DataFrame, topic: str = DISCOUNTS) -> DataFrame:
    """Add ``profile`` (the key), ``stated_profile`` and ``factor``, which is null for a tombstone."""
    return _decode_object(filter_by_topic(records, topic), "profile", DISCOUNT_FIELDS)


def decode_payments(records: DataFrame, topic: str = PAYMENTS) -> DataFrame:
    """Add ``order_id`` (the key), ``stated_order_id`` and ``status``."""
    return _decode_object(filter_by_topic(records, topic), "order_id", PAYMENT_FIELDS)


def with_sequence_number(records: DataFrame, topic: str = MESSAGES) -> DataFrame:
    """Add ``seq``, which is null unless the key is eight bytes long. Values are not parsed, so none is rejected."""
    new_columns = {
        "seq": decode_long("record_key"),
        "reason": F.lit(None).cast("string"),
    }
    return filter_by_topic(records, topic).withColumns(new_columns)


def validate_sequence_number(
    messages: DataFrame, least: int | None = None
) -> DataFrame:
    """Mark messages as rejected if ``seq`` is null or below ``least``, preserving any existing ``reason``."""
    is_valid = "seq IS NOT NULL" if least is None else f"seq >= {least}"
    return messages.withColumn(
        "reason", F.expr(f"coalesce(reason, IF({is_valid}, NULL, '{BAD_KEY}'))")
    )


def decode_messages(records: DataFrame, topic: str = MESSAGES) -> DataFrame:
    """Add ``seq``, ``kind``, ``src`` and ``dst``. ``reason`` reports errors in the value only, not the key."""
    patterns = [
        strict_json.object_pattern(
            {
                kind: strict_json.object_pattern(
                    dict.fromkeys(id_fields, INTEGER.plain_pattern)
                )
            }
        )
        for kind, id_fields in MESSAGE_ID_FIELDS.items()
    ]
    all_id_fields = ["user", "from", "to"]
    wrapper = strict_json.extract_all_member_tokens(
        strict_json.mark_strings(F.col("_irregular")), all_id_fields
    )
    wrapper_key = F.expr(
        "IF(size(array_distinct(map_keys(_wrapper))) = 1, map_keys(_wrapper)[0], NULL)"
    )
    body_tokens = strict_json.extract_member_tokens(
        F.expr("try_element_at(map_values(_wrapper), -1)"), all_id_fields
    )
    tokenised = (
        _split_by_pattern(with_sequence_number(records, topic), "|".join(patterns))
        .withColumn("_wrapper", wrapper)
        .withColumns(
            {"_kind": strict_json.unmarked(wrapper_key), "_tokens": body_tokens}
        )
    )
    strict_cols = {
        "kind": F.col("_kind"),
        "src": INTEGER.from_token(
            F.expr("IF(_kind = 'Connect', _tokens.`user`, _tokens.`from`)")
        ),
        "dst": INTEGER.from_token(
            F.expr("IF(_kind IN ('Follow', 'Unfollow'), _tokens.`to`, NULL)")
        ),
    }
    return _merge_parsed_columns(
        tokenised,
        parse_plain_message(F.col("_plain_text")),
        strict_cols,
        complete=IS_VALID_MESSAGE,
    )


def parse_plain_message(text: Column) -> Column:
    """Parse a message into a ``kind``, ``src``, ``dst`` struct. It must contain only its ID fields, in order."""
    return F.struct(
        F.regexp_extract(text, "[A-Za-z]+", 0).alias("kind"),
        F.regexp_extract(text, "[-0-9]+", 0).cast("long").alias("src"),
        F.when(
            text.contains(","),
            F.regexp_extract(text, ",[^-0-9]+([-0-9]+)", 1).cast("long"),
        ).alias("dst"),
    )


def message_json() -> Column:
    """Serialize ``kind``, ``src`` and ``dst`` as JSON. The result is null for an incomplete message."""
    json_exprs = []
    for kind, id_fields in MESSAGE_ID_FIELDS.items():
        parts = [F.lit(f'{{"{kind}":{{"{id_fields[0]}":'), F.col("src").cast("string")]
        if len(id_fields) > 1:
            parts += [F.lit(f',"{id_fields[1]}":'), F.col("dst").cast("string")]
        json_exprs.append(F.when(F.col("kind") == kind, F.concat(*parts, F.lit("}}"))))
    return F.coalesce(*json_exprs)


def order_json() -> Column:
    """Serialize ``order_id``, ``stated_user``, ``products`` and ``amount`` as JSON."""
    return F.to_json(
        F.struct(
            *[F.col(column).alias(field) for field, (column, _) in ORDER_FIELDS.items()]
        )
    )


def _decode_object(
    records: DataFrame, key_col: str, fields: Mapping[str, tuple[str, JsonType]]
) -> DataFrame:
    pattern = strict_json.object_pattern(
        {field: dtype.plain_pattern for field, (_, dtype) in fields.items()}
    )
    json_schema = ", ".join(
        f"`{field}` {dtype.spark_type}" for field, (_, dtype) in fields.items()
    )
    output_schema = ", ".join(
        f"{column} {dtype.spark_type}" for column, dtype in fields.values()
    )
    plain_struct = strict_json.parse(F.col("_plain_text"), json_schema).cast(
        f"struct<{output_schema}>"
    )

    tokens = strict_json.extract_member_tokens(
        strict_json.mark_strings(F.col("_irregular")), fields
    )
    strict_cols = {
        column: dtype.from_token(F.col(f"_tokens.{field}"))
        for field, (column, dtype) in fields.items()
    }
    tokenised = _split_by_pattern(records, pattern).withColumn("_tokens", tokens)
    complete = " AND ".join(f"{column} IS NOT NULL" for column in strict_cols)
    return _merge_parsed_columns(
        tokenised, plain_struct, strict_cols, complete
    ).withColumn(key_col, decode_text("record_key"))


def _split_by_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Decode each value into ``_plain_text`` if it matches ``pattern``, otherwise into ``_irregular``."""
    return (
        records.withColumn("_text", decode_text("record_value"))
        .withColumn(
            "_is_plain", F.col("_text").rlike(strict_json.anchor_pattern(pattern))
        )
        .selectExpr(
            "*",
            "IF(_is_plain, _text, NULL) AS _plain_text",
            "IF(_is_plain, NULL, _text) AS _irregular",
        )
    )


def _merge_parsed_columns(
    records: DataFrame,
    plain_struct: Column,
    strict_cols: Mapping[str, Column],
    complete: str,
) -> DataFrame:
    """Add typed columns from ``plain_struct``, falling back to ``strict_cols`` if they satisfy ``complete``."""
    strict_struct = F.struct(
        strict_json.is_json(F.col("_irregular")).alias("_is_json"),
        *[value.alias(column) for column, value in strict_cols.items()],
    )
    reason = f"""CASE WHEN _irregular IS NULL THEN NULL
                      WHEN NOT _is_json THEN '{NOT_JSON}'
                      WHEN ({complete}) IS NOT TRUE THEN '{WRONG_SHAPE}' END"""
    # The generator blocks predicate pushdown, which would duplicate the validation in every downstream filter.
    decoded = (
        records.select("*", F.inline(F.array(strict_struct)))
        .withColumns({"reason": F.expr(reason), "_plain": plain_struct})
        .withColumns(
            {
                name: F.expr(
                    f"IF(reason IS NULL, coalesce(_plain.{name}, {name}), NULL)"
                )
                for name in strict_cols
            }
        )
    )
    return decoded.drop(
        *[column for column in decoded.columns if column.startswith("_")]
    )
