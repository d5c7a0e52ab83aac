"""Jobs that convert between raw topics and typed tables, and run data quality checks on the raw log.

The raw log may contain duplicate records with the same ``pos``; all jobs count them once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.binary import decode_text, encode_long, encode_text
from millrace.functions.times import seconds_between
from millrace.operators import shop
from millrace.operators.changelog import latest_per_key, union_all
from millrace.operators.scans import highest, scan
from millrace.sources import topics
from millrace.sources.logs import FEED_MESSAGES, TOPIC_RECORDS, USER_ORDERS
from millrace.sources.scratch import resolve_output_dir
from millrace.sources.stores import publish


def decode_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the message topic into typed rows. Publishes ``messages`` and ``messages_rejects``."""
    decoded = topics.decode_messages(TOPIC_RECORDS.read(spark, data_dir))
    messages = topics.filter_valid_records(decoded).select(
        "pos", "partition_no", "seq", "kind", "src", "dst", "ts"
    )
    return _publish_with_rejects(
        messages.distinct(), topics.get_rejected_records(decoded), output, "messages"
    )


def decode_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the order topic into typed rows. Publishes ``orders`` (products as an array) and ``orders_rejects``."""
    decoded = topics.decode_orders(TOPIC_RECORDS.read(spark, data_dir))
    orders = topics.filter_valid_records(decoded).select(
        "pos", "order_id", "user_id", "stated_user", "products", "amount", "ts"
    )
    published = _publish_with_rejects(
        orders.distinct(), topics.get_rejected_records(decoded), output, "orders"
    )
    return published.withColumn("products", shop.products_as_string())


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the JSON topic records that fail to decode. Publishes ``quarantine``, partitioned by topic.

    The rejection reason is ``not_json``, ``wrong_shape`` for JSON with a missing or wrongly typed
    field, or ``bad_key`` for a message whose key is not eight bytes. A null value is not an error.
    """
    records = TOPIC_RECORDS.read(spark, data_dir)
    rejects = topics.get_rejected_records(
        topics.validate_sequence_number(topics.decode_messages(records)),
        topics.decode_orders(records),
        topics.decode_discounts(records),
        topics.decode_payments(records),
    )
    location = f"{resolve_output_dir(spark, output)}/quarantine"
    return publish(rejects, location, partition_by=["topic"]).selectExpr(
        "pos",
        "topic",
        "reason",
        "hex(record_key) AS key_hex",
        "hex(record_value) AS value_hex",
    )


def key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose key differs from the ID in their payload. Joins use only the key, so these join incorrectly."""
    records = TOPIC_RECORDS.read(spark, data_dir)
    decoded_by_id_column = {
        "stated_user": topics.decode_orders(records),
        "stated_profile": topics.decode_discounts(records),
        "stated_order_id": topics.decode_payments(records),
    }
    key = decode_text("record_key").alias("record_key")
    key_dfs = [
        topics.filter_valid_records(decoded).select(
            "pos", "topic", key, F.col(id_column).alias("stated_key")
        )
        for id_column, decoded in decoded_by_id_column.items()
    ]
    return (
        union_all(key_dfs).filter("record_key IS DISTINCT FROM stated_key").distinct()
    )


def encode_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Typed messages as wire records. Publishes ``message_log`` and ``message_log_rejects``."""
    messages = FEED_MESSAGES.read(spark, data_dir)
    key = encode_long("seq")
    value = topics.message_json()
    records = _to_topic_records(
        messages.filter(topics.IS_VALID_MESSAGE),
        topics.MESSAGES,
        key,
        value,
        "stream_id",
    )
    rejects = messages.filter(f"({topics.IS_VALID_MESSAGE}) IS NOT TRUE")
    log = _publish_with_rejects(records, rejects, output, "message_log")
    return log.selectExpr(
        "pos", "hex(record_key) AS key_hex", "string(record_value) AS value_json", "ts"
    )


def encode_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize typed orders to the wire format, then decode the written log to show a lossless round trip.

    Publishes ``order_log`` and ``order_log_rejects``.
    """
    orders = USER_ORDERS.read(spark, data_dir)
    is_encodable = F.expr(
        """(order_id IS NOT NULL AND user_id IS NOT NULL AND abs(amount) < double('Infinity')
            AND forall(products, product -> product IS NOT NULL)) IS TRUE"""
    )
    valid_orders = orders.filter(is_encodable).withColumn(
        "stated_user", F.col("user_id")
    )
    records = _to_topic_records(
        valid_orders, topics.ORDERS, encode_text("user_id"), topics.order_json()
    )
    log = _publish_with_rejects(
        records, orders.filter(~is_encodable), output, "order_log"
    )
    value = decode_text("record_value").alias("value_json")
    return topics.decode_orders(log).select(
        "pos", "user_id", value, "order_id", shop.products_as_string(), "amount", "ts"
    )


def compact_table_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the profile and discount topics to the latest record per key, so jobs can skip their history.

    Publishes ``compacted_records`` with the raw log schema.
    """
    records = topics.filter_by_topic(
        TOPIC_RECORDS.read(spark, data_dir), topics.PROFILES, topics.DISCOUNTS
    )
    keyed_records = records.filter("record_key IS NOT NULL")
    key_columns = ["topic", "record_key"]
    compacted = (
        latest_per_key(keyed_records, key_columns)
        .filter("record_value IS NOT NULL")
        .select(*topics.RAW_COLUMNS)
    )
    replaced_counts = keyed_records.groupBy(*key_columns).agg(
        F.expr("count(DISTINCT pos) - 1 AS n_replaced")
    )
    return (
        publish(compacted, f"{resolve_output_dir(spark, output)}/compacted_records")
        .join(replaced_counts, key_columns)
        .selectExpr(
            "topic",
            "hex(record_key) AS key_hex",
            "hex(record_value) AS value_hex",
            "pos",
            "ts",
            "n_replaced",
        )
    )


def log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record lag behind each partition's running max event time, to estimate what a watermark would drop."""
    partition_columns = ["topic", "partition_no"]
    records = TOPIC_RECORDS.read(spark, data_dir).select(
        *partition_columns, "pos", "ts"
    )
    return (
        scan(
            records,
            partition_columns,
            ["pos"],
            first_by="pos",
            stream_time=highest("ts"),
        )
        .withColumn("lag", seconds_between("ts", "stream_time"))
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("n_records"),
            F.expr("count_if(lag > 0) AS n_behind"),
            F.expr("count_if(lag > 5 * 60) AS n_over_5_minutes"),
            F.expr("count_if(lag > 24 * 60 * 60) AS n_over_day"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def _to_topic_records(
    df: DataFrame, topic: str, key: Column, value: Column, *extra_columns: str
) -> DataFrame:
    record_columns = [
        F.lit(topic).alias("topic"),
        key.alias("record_key"),
        encode_text(value).alias("record_value"),
    ]
    return df.select("pos", *extra_columns, *record_columns, "ts")


def _publish_with_rejects(
    valid_df: DataFrame, rejected_df: DataFrame, output: str | None, table_name: str
) -> DataFrame:
    output = resolve_output_dir(valid_df.sparkSession, output)
    publish(rejected_df, f"{output}/{table_name}_rejects")
    return publish(valid_df, f"{output}/{table_name}")
