"""Idempotent Parquet sinks that are safe under job reruns and micro-batch retries.

Every write is staged in a hidden directory and committed by renaming it to a numbered one.
Commits are atomic for readers, and an existing batch or version is never overwritten.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from millrace.operators.changelog import latest_per_key
from millrace.operators.skew import lookup, planned_bytes
from millrace.sources.files import FileSystem
from millrace.sources.scratch import write_partitioned

BATCH = "batch"
DELETED = "deleted"

COMPACT_AFTER_SETTING = "spark.millrace.compactAfterMerges"
DEFAULT_COMPACT_AFTER = 16

# Parquet skips pages using min/max statistics, so small pages of sorted rows allow efficient key lookups.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}
# A scan compares every row it reads with all of its keys, so larger key sets are split across scans.
KEYS_PER_SCAN = 256
# Above this many scans, or one scan per BYTES_PER_SCAN of table size, push down ranges instead of keys.
MAX_SCANS = 32
BYTES_PER_SCAN = 2 << 20
# Spark pushes down longer IN lists as a min/max range, so keys are split into lists of this size.
KEYS_PER_IN_FILTER = 10
# The numeric key range is split into this many buckets; only the min/max key range of each is read.
RANGE_CELLS = 64
# String keys are bucketed by their first differing character. Code points at or above this share a bucket.
LAST_STRING_CELL = 128
# Up to this table size, a full scan is cheaper than the job that collects the keys to push down.
SCANNED_WHOLE_BYTES = 512 << 10

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) WHERE false"
    )


@dataclass(frozen=True)
class StagedRows:
    """Rows that :func:`staged_branches` has already written to a staging directory."""

    folder: str


@contextmanager
def staged_branches(
    rows: DataFrame, condition: str, parent: str
) -> Iterator[tuple[StagedRows, StagedRows]]:
    """Stage the rows matching ``condition`` and the rest in one pass, for appending to two logs in ``parent``."""
    fs = FileSystem(rows.sparkSession, parent)
    with fs.pending_folder(parent) as staging_dir:
        write_partitioned(
            rows.withColumn("is_met", F.expr(f"({condition}) IS TRUE")),
            "is_met",
            staging_dir,
        )
        branches = StagedRows(f"{staging_dir}/is_met=true"), StagedRows(
            f"{staging_dir}/is_met=false"
        )
        for branch in branches:
            if not fs.exists(branch.folder):
                # Schema inference needs at least one file, even if it is empty.
                rows.limit(0).write.parquet(branch.folder)
        yield branches


class BatchLog:
    """An append-only log with one directory per batch. ``spark.read.parquet(location)`` reads the whole log."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._sorted_by = sorted_by
        self._location = location
        self._schema = schema
        self._files = FileSystem(spark, location)
        self._written: set[int] = set()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        dir_names = [
            name
            for name in self._files.names_in(self._location)
            if name.startswith(f"{BATCH}=")
        ]
        batch_ids = sorted(int(name.removeprefix(f"{BATCH}=")) for name in dir_names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def holds(self, batch_id: int) -> bool:
        return self._files.exists(self._folder(batch_id))

    def append(self, batch_id: int, rows: DataFrame | StagedRows) -> None:
        """Commit ``rows`` as ``batch_id`` unless that batch already exists. Staged rows are moved, not rewritten."""
        if self.holds(batch_id + 1):
            raise FileExistsError(
                f"{self._location} is past batch {batch_id}; was it written with another state?"
            )
        if self.holds(batch_id):
            return
        if isinstance(rows, StagedRows):
            self._files.make_folder(self._location)
            self._files.rename(rows.folder, self._folder(batch_id))
        else:
            writer = rows.write
            if self._sorted_by:
                writer = rows.sortWithinPartitions(*self._sorted_by).write.options(
                    **SMALL_PAGE_OPTIONS
                )
            with self._files.pending_folder(self._location) as staging_dir:
                writer.parquet(staging_dir)
                self._files.rename(staging_dir, self._folder(batch_id))
        self._written.add(batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in column ``batch``."""
        paths = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = f"{self._schema}, {BATCH} long"
        if not paths:
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._location)
            .parquet(*paths)
        )

    def expire(self, before: int) -> None:
        """Delete batches older than ``before`` that this instance wrote. Batches from earlier runs are retained."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            self._files.remove(self._folder(batch_id))
            self._written.remove(batch_id)

    def _folder(self, batch_id: int) -> str:
        return f"{self._location}/{BATCH}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key that supports batched upserts and deletes.

    A merge writes only the changed rows. After a configured number of merges, the changes are compacted
    into a snapshot, so a read never opens more than that many directories plus one. Batch ``n`` reads
    the table with ``before=n``, so a retry sees the same data as the first attempt. Files are sorted by
    key, so list the lookup key first.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self._changes = BatchLog(
            spark, f"{location}/changes", f"{schema}, {DELETED} boolean", keys
        )
        self._snapshots = BatchLog(
            spark, f"{location}/snapshots", f"{schema}, {DELETED} boolean", keys
        )
        self._compact_after = int(
            spark.conf.get(COMPACT_AFTER_SETTING, str(DEFAULT_COMPACT_AFTER))
        )

    def seed(self, rows: DataFrame) -> None:
        """Write the initial snapshot that precedes batch 0. Subsequent calls are no-ops."""
        if not self._snapshots.batches():
            self._snapshots.append(-1, rows.repartitionByRange(*self.keys))

    def merge(
        self, batch_id: int, changes: DataFrame, retain: Transform = _identity
    ) -> None:
        """Upsert ``changes`` (at most one per key); rows whose optional ``deleted`` column is true are deletes.

        When compaction is due, ``retain`` filters the rows written to the new snapshot.
        """
        self._changes.append(batch_id, changes)
        snapshot_ids, delta_ids = self._parts(before=batch_id)
        if len(delta_ids) >= self._compact_after:
            self._snapshots.append(
                delta_ids[-1],
                retain(self.read(before=batch_id)).repartitionByRange(*self.keys),
            )
            # Retain the previous generation for readers that are still using it.
            for previous_id in snapshot_ids:
                self._snapshots.expire(before=previous_id)
                self._changes.expire(before=previous_id + 1)

    def read(
        self, before: int | None = None, narrow: Transform = _identity
    ) -> DataFrame:
        """Read the current rows. ``narrow`` filters keys before the shuffle that selects their latest versions."""
        snapshot_ids, delta_ids = self._parts(before)
        versions = self._changes.read(delta_ids)
        if snapshot_ids:
            versions = versions.unionByName(self._snapshots.read(snapshot_ids))
        versions = narrow(versions)
        if len(snapshot_ids) + len(delta_ids) > 1:
            versions = latest_per_key(versions, self.keys, [BATCH])
        return versions.filter(f"{DELETED} IS NOT TRUE").drop(BATCH, DELETED)

    def read_matching(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        within: Column | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current rows that match ``lookup_df`` on the shared key columns, adding its ``carry`` columns.

        The scan skips pages that contain none of the requested values of the first key. Scanned rows are
        shuffled only if there are too many keys to broadcast. ``within`` is an extra predicate to push down.
        """
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        spread_by = next((key for key in self.keys if key not in join_keys), None)

        def filter_matching(rows: DataFrame) -> DataFrame:
            candidates = rows if within is None else rows.filter(within)
            if (stored_bytes := planned_bytes(rows)[0]) > SCANNED_WHOLE_BYTES:
                predicates = _build_pushdown_filters(
                    lookup_df,
                    join_keys[0],
                    most_scans=min(1 + stored_bytes // BYTES_PER_SCAN, MAX_SCANS),
                )
                candidates = reduce(DataFrame.union, map(candidates.where, predicates))
            how = "inner" if carry else "left_semi"
            return lookup(
                candidates,
                lookup_df.select(*join_keys, *carry),
                join_keys,
                spread_by,
                how,
            )

        return self.read(before, narrow=filter_matching)

    def is_new(self, before: int | None = None) -> bool:
        """Return True if nothing has been written yet. Does not trigger a Spark job."""
        return not any(self._parts(before))

    def last_changes(self) -> DataFrame:
        """Return the rows of the latest merge, with its batch ID in column ``batch``."""
        return self._changes.read(self._changes.batches()[-1:])

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest merge."""
        return max(self._changes.batches(), default=-1) + 1

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the merges after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > last_compacted_id
        ]


def _build_pushdown_filters(rows: DataFrame, key: str, most_scans: int) -> list[Column]:
    """Build Parquet pushdown predicates such that each value of a numeric or string column matches exactly one."""
    keys = rows.select(key).dropna()
    max_keys = most_scans * KEYS_PER_SCAN
    values = sorted(row[0] for row in keys.distinct().take(max_keys + 1))
    if len(values) > max_keys:
        return [
            reduce(
                or_,
                [
                    F.col(key).between(*bounds)
                    for bounds in _compute_key_ranges(keys, key)
                ],
            )
        ]
    per_scan = [
        map(F.col(key).isin, _chunks(chunk, KEYS_PER_IN_FILTER))
        for chunk in _chunks(values, KEYS_PER_SCAN)
    ]
    return [reduce(or_, in_filters) for in_filters in per_scan] or [F.lit(False)]


def _compute_key_ranges(keys: DataFrame, key: str) -> list[tuple]:
    """Return min/max ranges covering all keys. Outliers get their own range so they do not widen the others."""
    bounds = [F.min(key), F.max(key)]
    min_key, max_key = keys.agg(*bounds).first()
    match keys.schema[key].dataType:
        case NumericType():
            bucket = F.floor(
                (F.col(key) - float(min_key)) / ((max_key - min_key) / RANGE_CELLS)
            )
        case StringType():
            first_diff_char = F.substring(
                key, len(commonprefix([min_key, max_key])) + 1, 1
            )
            bucket = F.least(F.ascii(first_diff_char), F.lit(LAST_STRING_CELL))
        case _:
            return [(min_key, max_key)]
    return [row[1:] for row in keys.groupBy(bucket).agg(*bounds).collect()]


def _chunks(values: list, size: int) -> list[list]:
    return [values[start : start + size] for start in range(0, len(values), size)]


class HighWaterMark:
    """A value that never decreases across batches, such as event time. It is persisted as a directory name."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._files = FileSystem(spark, location)
        self._made: list[str] = []

    def before(self, batch_id: int) -> int | None:
        """Return the high-water mark recorded by batches before ``batch_id``, if any."""
        marks = [
            map(int, name.split("_")) for name in self._files.names_in(self._location)
        ]
        return max(
            (mark for mark_batch_id, mark in marks if mark_batch_id < batch_id),
            default=None,
        )

    def advance(self, batch_id: int, mark: int | None) -> int | None:
        """Advance the high-water mark to at least ``mark`` as of ``batch_id`` and return the resulting value."""
        previous = self.before(batch_id)
        if mark is None or previous is not None and mark <= previous:
            return previous
        marker_dir = f"{self._location}/{batch_id}_{mark}"
        if not self._files.exists(marker_dir):
            self._files.make_folder(marker_dir)
            self._made.append(marker_dir)
        # Retain the previous mark in case this batch is retried.
        while len(self._made) > 2:
            self._files.remove(self._made.pop(0))
        return mark

    def advance_to_latest(self, batch_id: int, rows: DataFrame) -> int | None:
        """Advance the high-water mark to the maximum ``ts`` in ``rows``, in epoch microseconds."""
        return self.advance(batch_id, rows.agg(F.unix_micros(F.max("ts"))).first()[0])


def publish(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new version of the table at ``location`` and read it back.

    Each run adds a complete version ``v<number>``, and the latest one is current. A rerun never
    duplicates rows, and a failed run leaves the last successful version in place.
    """
    spark = rows.sparkSession
    fs = FileSystem(spark, location)
    with fs.pending_folder(location) as staging_dir:
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
        version_dir = f"{location}/v{_get_latest_version(fs, location) + 1}"
        fs.rename(staging_dir, version_dir)
    return spark.read.schema(rows.schema).parquet(version_dir).select(*rows.columns)


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version written to ``location`` by :func:`publish`."""
    return spark.read.parquet(
        f"{location}/v{_get_latest_version(FileSystem(spark, location), location)}"
    )


def _get_latest_version(fs: FileSystem, location: str) -> int:
    suffixes = [name[1:] for name in fs.names_in(location) if name.startswith("v")]
    return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=0)
