"""Streaming state persisted across micro-batches in keyed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changelog import latest_per_key
from millrace.operators.fanout import deliver
from millrace.operators.follows import (
    IS_UPDATE,
    PAIR_KEYS,
    latest_follow_states,
    extract_follow_changes,
)
from millrace.operators.sequencing import rank_messages
from millrace.operators.skew import fits_broadcast, is_small, lookup
from millrace.sources.scratch import materialize_partitioned
from millrace.sources.stores import DELETED, BatchLog, HighWaterMark, KeyedTable
from millrace.streaming.runner import MicroBatch


class ArrivalOrderGuard:
    """Enforces ``pos`` order across a job's batches.

    A row at or below the high-water mark of earlier batches is either a duplicate or too late to apply
    in order. It is skipped and written to the ``behind`` log under the job's output.
    """

    def __init__(self, spark: SparkSession, output: str, state: str):
        self._spark = spark
        self._report = f"{output}/behind"
        self.applied = HighWaterMark(spark, f"{state}/applied")

    def admit(
        self, batch: MicroBatch, df: DataFrame, is_one_log_of_several: bool = False
    ) -> DataFrame:
        """Return the rows of ``df`` above the high-water mark. Positions from other logs in the batch are ignored."""
        high_water_mark = self.applied.before(batch.number)
        last_pos = (
            df.agg(F.max("pos")).first()[0] if is_one_log_of_several else batch.last_pos
        )
        self.applied.advance(batch.number, last_pos)
        if high_water_mark is None or batch.first_pos > high_water_mark:
            return df
        late_rows = df.filter(f"pos <= {high_water_mark}")
        if not late_rows.isEmpty():
            batch.write(
                BatchLog(self._spark, self._report, df.schema.toDDL()).append, late_rows
            )
        return df.filter(f"pos > {high_water_mark}")


class VersionHistory:
    """Retains the changelog versions still needed for as-of lookups on the ``time`` column."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: str, time: str
    ):
        self._table = KeyedTable(spark, location, schema, [key, "pos"])
        self._key, self._time = key, time
        self._columns = [field.split()[0] for field in schema.split(", ")]

    def update(
        self,
        batch: MicroBatch,
        changes: DataFrame,
        events: DataFrame,
        watermark: Column,
    ) -> DataFrame:
        """Store a batch's changes and return all versions that its events may need.

        ``watermark`` is the lower bound for future events, or null if not yet known. Only the latest
        version before it needs to be retained for each key.
        """
        changes = changes.filter(F.isnotnull(self._key)).select(self._columns)
        is_before_watermark = F.coalesce(F.col(self._time) < watermark, F.lit(False))

        def prune_versions(versions: DataFrame) -> DataFrame:
            effective = latest_per_key(
                versions.filter(is_before_watermark),
                [self._key],
                list(dict.fromkeys([self._time, "pos"])),
            )
            return effective.unionByName(versions.filter(~is_before_watermark))

        batch.write(self._table.merge, changes, retain=prune_versions)
        stored = self._table.read_matching(
            events.select(self._key).distinct(), before=batch.number
        )
        return changes.unionByName(batch.settle(stored))


class LatestValues:
    """Tracks the latest changelog record per key. Batches may arrive in any order: the highest ``pos`` wins.

    A delete is stored as a tombstone (null value) so that an older change cannot restore the key.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: str, value: str
    ):
        self._table = KeyedTable(spark, location, schema, [key])
        self._key = key
        self._value = value

    def seed(self, changes: DataFrame) -> None:
        self._table.seed(self._latest(changes))

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        stored = self._table.read_matching(
            changes.select(self._key).distinct(), before=batch_id
        )
        stored = stored.selectExpr(self._key, "pos AS stored_pos")
        upserts = (
            self._latest(changes)
            .join(stored, self._key, "left")
            .filter("stored_pos IS NULL OR pos > stored_pos")
        )
        self._table.merge(batch_id, upserts.drop("stored_pos"))

    def current(self, before: int | None = None) -> DataFrame:
        return self._table.read(before).filter(F.isnotnull(self._value))

    def _latest(self, changes: DataFrame) -> DataFrame:
        keyed = changes.filter(F.isnotnull(self._key)).select(
            self._key, self._value, "pos", "ts"
        )
        return latest_per_key(keyed, [self._key])


class Resequencer:
    """Buffers out-of-order messages until the sequence gap before them is filled.

    A sequence's backlog is loaded only when its next expected number arrives, so messages blocked by a
    long-lived gap are not reshuffled in every batch. State never expires, since that would lose messages.
    Fields are given as DDL strings, such as ``"stream_id long"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        sequence_field: str,
        payload_fields: Sequence[str] = (),
    ):
        self._sequence = sequence_field.split()[0]
        self._identity = [self._sequence, "seq", "pos"]
        buffer_schema = ", ".join(
            [sequence_field, "seq long", "pos long", *payload_fields]
        )
        self._held = KeyedTable(spark, f"{state}/held", buffer_schema, self._identity)
        self.awaited = KeyedTable(
            spark,
            f"{state}/awaited",
            f"{sequence_field}, awaited long",
            [self._sequence],
        )

    def with_awaited(self, batch: MicroBatch, messages: DataFrame) -> DataFrame:
        """Add ``awaited``, the next expected number in each message's sequence as of the start of the batch."""
        expected_seqs = batch.settle(
            self.awaited.read_matching(
                messages.select(self._sequence).distinct(), batch.number
            )
        )
        joined = lookup(messages, expected_seqs, [self._sequence], how="left").fillna(
            {"awaited": 1}
        )
        # The batch is already cached, so materializing the join only helps if it avoids repeating a shuffle.
        is_broadcast = not is_small(messages) and fits_broadcast(expected_seqs)
        return joined if is_broadcast else batch.keep(joined)

    def release(self, batch: MicroBatch, incoming: DataFrame) -> DataFrame:
        """Process the output of :meth:`with_awaited` and return the messages ready to emit, with ``release_pos``."""
        new_messages = incoming.filter("seq >= awaited")
        backlog = self._backlog(
            batch,
            new_messages.filter("seq = awaited")
            .select(self._sequence, "awaited")
            .distinct(),
        )
        candidates = new_messages.withColumn("is_new", F.lit(True)).unionByName(
            backlog, allowMissingColumns=True
        )
        ranked = materialize_partitioned(
            rank_messages(candidates, self._sequence, first=F.col("awaited")),
            "released",
        )
        released = ranked.filter("released")
        pending = ranked.filter("NOT released")

        inserts = pending.filter("is_new").select(*backlog.columns).drop("awaited")
        deletes = backlog.join(pending, "pos", "left_anti").select(
            *self._identity, F.lit(True).alias(DELETED)
        )
        batch.write(
            self._held.merge, inserts.unionByName(deletes, allowMissingColumns=True)
        )
        batch.write(
            self.awaited.merge,
            released.groupBy(self._sequence).agg(F.expr("max(seq) + 1 AS awaited")),
        )
        return released.select(*incoming.columns, "release_pos").drop("awaited")

    def _backlog(self, batch: MicroBatch, unblocked: DataFrame) -> DataFrame:
        """Return the buffered messages of the ``unblocked`` sequences, with their ``awaited`` column."""
        read_buffered = partial(
            self._held.read_matching, before=batch.number, carry=["awaited"]
        )
        if self._held.is_new(batch.number):
            return read_buffered(unblocked)
        # The lookup reads its keys several times, and each read would otherwise rescan the batch.
        return batch.keep(read_buffered(batch.settle(unblocked)))


class LiveFeeds:
    """Maintains the follower graph across batches and uses it to fan out messages."""

    def __init__(self, spark: SparkSession, state: str):
        self.pairs = KeyedTable(
            spark, f"{state}/follower_pairs", "followee long, follower long", PAIR_KEYS
        )

    def deliver(
        self,
        batch: MicroBatch,
        messages: DataFrame,
        order_by: Sequence[str] = ("pos",),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Apply a batch of messages sorted by ``order_by`` and return its deliveries."""
        senders = messages.filter(IS_UPDATE).selectExpr("src AS followee").distinct()
        followers = self.pairs.read_matching(senders, before=batch.number)
        changes = latest_follow_states(
            extract_follow_changes(messages, keep=order_by), order_by
        )
        batch.write(
            self.pairs.merge,
            changes.selectExpr(*PAIR_KEYS, f"NOT follows AS {DELETED}"),
        )
        return deliver(messages, order_by, carry, batch.settle(followers))
