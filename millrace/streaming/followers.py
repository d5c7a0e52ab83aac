"""Streaming jobs that maintain follower sets from the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.binary import decode_long, encode_long, encode_text
from millrace.operators.changelog import latest_per_key, union_all
from millrace.operators.follows import PAIR_KEYS, extract_follow_changes, with_deltas
from millrace.operators.skew import SLICE, find_hot_keys
from millrace.sources import kafka, topics
from millrace.sources.logs import FEED_MESSAGES, TOPIC_RECORDS
from millrace.sources.stores import BATCH, DELETED, BatchLog, KeyedTable
from millrace.streaming.raw import make_producer, rejects_log, subscribe, wire_log
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)
from millrace.streaming.state import ArrivalOrderGuard


def follower_sets_log(
    spark: SparkSession, output: str, topic: str = topics.FOLLOWER_SETS
) -> BatchLog:
    """Return the log of changed follower sets, each an 8-byte followee key and an ascending JSON array."""
    return wire_log(spark, output, topic)


def start_followers(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_topic: str = topics.MESSAGES,
    output_topic: str = topics.FOLLOWER_SETS,
    cluster: str | None = None,
) -> StreamingQuery:
    """Append every follower set that a batch has changed or created to the follower-sets log.

    The state is one row per pair with the ``pos`` that decided it, so stored copies change nothing. Kafka's
    positions do not order its partitions, so there a later batch outranks an earlier one.
    """
    schema = "followee long, follower long, follows boolean, epoch long, pos long"
    pairs_table = KeyedTable(spark, f"{state}/pairs", schema, PAIR_KEYS)
    rejects = rejects_log(spark, output)
    produce = make_producer(
        follower_sets_log(spark, output, output_topic), output_topic, cluster
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.write(rejects.append, topics.get_rejected_records(batch.rows))
        epoch = F.lit(batch.number if kafka.has_offsets(records) else 0).cast("long")
        changes = extract_follow_changes(batch.rows).withColumn("epoch", epoch)
        existing_pairs = pairs_table.read_matching(
            changes.select("followee").distinct(), before=batch.number
        )
        merged_pairs = batch.keep(
            union_all([changes, existing_pairs.withColumn("is_stored", F.lit(True))])
            .withColumn("version", F.struct("epoch", "pos", "follows"))
            .groupBy(*PAIR_KEYS)
            .agg(
                F.expr("max(version) AS now"),
                F.expr("max(IF(is_stored, version, NULL)) AS was"),
            )
            .selectExpr(
                *PAIR_KEYS,
                "now.*",
                "NOT now <=> was AS is_newer",
                "NOT now.follows <=> was.follows AS changed",
            )
        )
        batch.write(
            pairs_table.merge,
            merged_pairs.filter("is_newer").select(
                *PAIR_KEYS, "follows", "epoch", "pos"
            ),
        )
        batch.write(produce, _encode_changed_sets(merged_pairs))

    messages = topics.decode_messages(
        subscribe(spark, records, pace, input_topic), input_topic
    )
    return start_foreach_batch(messages, process_batch, state, pace)


def _encode_changed_sets(pairs: DataFrame) -> DataFrame:
    """Serialize the follower set of each followee with a changed pair as one wire-format record.

    The wire format requires the whole set in a single value. Large sets are split into slices that are
    sorted and serialized in parallel, so the final aggregation only concatenates strings.
    """
    sliced_pairs = find_hot_keys(pairs, ["followee"], ["follower"]).sliced(pairs)
    serialized_slices = sliced_pairs.groupBy("followee", SLICE).agg(
        F.expr(
            "nullif(array_join(sort_array(collect_list(IF(follows, follower, NULL))), ','), '') AS piece"
        ),
        F.expr("any(changed) AS changed"),
    )
    follower_sets = serialized_slices.groupBy("followee").agg(
        F.expr(
            f"'[' || array_join(sort_array(collect_list(struct({SLICE}, piece))).piece, ',') || ']' AS members"
        ),
        F.expr("any(changed) AS changed"),
    )
    key = encode_long("followee").alias("record_key")
    value = encode_text("members").alias("record_value")
    return follower_sets.filter("changed").select(key, value)


def followers_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored message topic and return the latest published follower set for each user."""
    locations = replay(
        start_followers,
        [topics.filter_by_topic(TOPIC_RECORDS.read(spark, data_dir), topics.MESSAGES)],
    )
    return (
        latest_per_key(
            follower_sets_log(spark, locations.output).read(), ["record_key"], [BATCH]
        )
        .select(
            decode_long("record_key").alias("followee"),
            F.expr("string(record_value) AS followers"),
        )
        .selectExpr("*", "bigint(json_array_length(followers)) AS n_followers")
    )


def follow_edges_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of current follow edges, each with the position and time of the Follow that last inserted it."""
    schema = "followee long, follower long, since_pos long, since_ts timestamp"
    return KeyedTable(spark, f"{output}/follow_edges", schema, PAIR_KEYS)


def start_follow_edge_upsert(
    spark: SparkSession,
    messages: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge follows and unfollows, which must arrive in ``pos`` order, into the follow edges table.

    Redelivered and out-of-order rows are skipped and reported.
    """
    edges_table = follow_edges_table(spark, output)
    order_guard = ArrivalOrderGuard(spark, output, state)

    def process_batch(batch: MicroBatch) -> None:
        new_events = order_guard.admit(batch, batch.rows)
        existing_edges = edges_table.read_matching(
            new_events.select(*PAIR_KEYS).distinct(), before=batch.number
        )
        initial_state = existing_edges.selectExpr(
            *PAIR_KEYS,
            "since_pos AS pos",
            "since_ts AS ts",
            "true AS follows",
            "true AS stored",
        )
        history = with_deltas(
            new_events.unionByName(
                batch.settle(initial_state), allowMissingColumns=True
            )
        )
        latest_transitions = latest_per_key(
            history.filter("delta != 0 AND stored IS NULL"), PAIR_KEYS
        )
        changes = latest_transitions.selectExpr(
            *PAIR_KEYS,
            "pos AS since_pos",
            "ts AS since_ts",
            f"NOT follows AS {DELETED}",
        )
        batch.write(edges_table.merge, changes)

    stream = extract_follow_changes(
        FEED_MESSAGES.stream(spark, messages, pace.max_files), keep=["pos", "ts"]
    )
    return start_foreach_batch(stream, process_batch, state, pace)


def stream_follow_edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored message log and return the resulting follow edges."""
    locations = replay(start_follow_edge_upsert, [FEED_MESSAGES.read(spark, data_dir)])
    return follow_edges_table(spark, locations.output).read()
