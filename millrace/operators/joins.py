"""Temporal joins. Null keys never match, and no join computes a full Cartesian product per key."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import period_number
from millrace.operators.changelog import union_all
from millrace.operators.scans import Span, nearest, row_count, scan, total
from millrace.operators.skew import explode_range, find_hot_keys, fits_broadcast, lookup
from millrace.session import get_parallelism
from millrace.sources.scratch import materialize

# Wider time buckets replicate fewer rows into a second bucket, but compare more non-matching rows for hot keys.
TOLERANCES_PER_PERIOD = 12
STREAM_TOLERANCES_PER_PERIOD = 2
# Keys with more rows than this in one time bucket are joined by rank instead of by pairwise comparison.
CROWDED_ROWS = 256
# Ranked rows are joined in blocks of this size, so the output pairs are never shuffled.
BLOCK = 128
# Number of salts per hot key in a streaming join. Each salt adds a copy of the right side's state.
STREAM_SALTS = 4


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time: str = "ts",
    how: str = "inner",
) -> DataFrame:
    """Join each event to the ``value_cols`` of its key's latest version at or before the event's ``time``.

    Timestamp ties go to the highest ``pos``, and a version with a null time precedes all others. A
    version whose values are all null is a tombstone that hides earlier versions. Events without an
    active version are dropped with ``how="inner"`` and get nulls with ``how="left"``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    version_structs = versions.select(
        *dict.fromkeys([key, time, "pos"]), F.struct(*value_cols).alias("_version")
    )
    timeline, order = interleave(events, version_structs, key, time)
    joined = (
        scan(timeline, [key], order, _in_force=nearest("_version"))
        .filter("_is_event")
        .select(*events.columns, "_in_force.*")
    )
    is_active = " OR ".join(f"{column} IS NOT NULL" for column in value_cols)
    return joined.filter(is_active) if how == "inner" else joined


def with_adjacent_times(
    events: DataFrame, other_events: DataFrame, key: str
) -> DataFrame:
    """Add the key's nearest times in ``other_events``: ``previous_ts`` at or before each event, ``next_ts`` after."""
    timeline, order = interleave(
        events, other_events.selectExpr(key, "ts", "pos", "ts AS _other_ts"), key, "ts"
    )
    aggregates = {
        "previous_ts": nearest("_other_ts"),
        "next_ts": nearest("_other_ts", Span.AFTER),
    }
    return (
        scan(timeline, [key], order, **aggregates)
        .filter("_is_event")
        .select(*events.columns, *aggregates)
    )


def with_match_flag(
    events: DataFrame,
    other_events: DataFrame,
    key: str,
    tolerance: timedelta,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, true if ``other_events`` has a row with the same key and a ``ts`` within ``tolerance``.

    Only the latest row up to the end of the event's window needs checking, so no pairs are generated.
    """
    tolerance_lit = F.lit(tolerance)
    joined = asof_join(
        events.withColumn("_until", F.col("ts") + tolerance_lit),
        other_events.selectExpr(key, "pos", "ts AS _until", "ts AS _last_ts"),
        key,
        ["_last_ts"],
        time="_until",
        how="left",
    )
    has_match = F.coalesce(
        F.col("_last_ts") >= F.col("ts") - tolerance_lit, F.lit(False)
    )
    return joined.select(*events.columns, has_match.alias(flag_col))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Join rows with the same key whose timestamps are at most ``tolerance`` apart in either direction.

    ``right`` is replicated, so pass the narrower table there. In batch mode, each left row is compared with a
    bounded number of non-matching rows, so cost is linear in input plus output size. Watermarked streams have no
    such bound: a burst is compared with all rows of its key within three tolerances, across several tasks.

    Salting a stream keeps eight copies of each right row in state. Pass a DataFrame of distinct ``hot_keys`` to
    salt only those keys. The choice of keys does not affect the result, but the table must last as long as the state.
    """
    if left.isStreaming:
        return _stream_interval_join(
            left, right, key, left_time, right_time, tolerance, hot_keys
        )

    time_bucket, skewed_keys = _make_time_bucketer(
        TOLERANCES_PER_PERIOD * tolerance
    ), find_hot_keys_by_period(right, key, right_time, tolerance)
    if skewed_keys.isEmpty():
        return _bucketed_interval_join(
            left, right, [key], left_time, right_time, tolerance, time_bucket
        )
    skewed_keys, left = materialize(skewed_keys.distinct()), materialize(left)
    regular_inputs, skewed_inputs = (
        [
            lookup(df, skewed_keys, [key], time, how)
            for df, time in ((left, left_time), (right, right_time))
        ]
        for how in ("left_anti", "left_semi")
    )
    skewed_pairs = _ranked_interval_join(
        *skewed_inputs, key, left_time, right_time, tolerance
    )
    return _bucketed_interval_join(
        *regular_inputs, [key], left_time, right_time, tolerance, time_bucket
    ).unionByName(skewed_pairs)


def find_hot_keys_by_period(
    df: DataFrame, key: str, time: str, tolerance: timedelta
) -> DataFrame:
    """Return each ``key`` once per time bucket in which it has too many rows to compare in a single task."""
    by_bucket = df.filter(F.isnotnull(key)).groupBy(
        key, _make_time_bucketer(TOLERANCES_PER_PERIOD * tolerance)(F.col(time))
    )
    return by_bucket.count().filter(f"count > {CROWDED_ROWS}").select(key)


def _make_time_bucketer(length: timedelta) -> Callable[[Column], Column]:
    return partial(period_number, length=max(length, timedelta(seconds=1)))


def _stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Join two streams, using salting and short time buckets for hot keys. Other rows are stored about once."""
    salt, is_hot = F.pmod(F.hash(*left.columns), F.lit(STREAM_SALTS)), F.lit(True)
    if hot_keys is not None:
        hot_flags = hot_keys.select(key, F.lit(True).alias("_busy"))
        hot_flags = F.broadcast(hot_flags) if fits_broadcast(hot_flags) else hot_flags
        left, right, is_hot = (
            left.join(hot_flags, key, "left"),
            right.join(hot_flags, key, "left"),
            F.isnotnull("_busy"),
        )
    short_bucket, long_bucket = (
        _make_time_bucketer(n * tolerance)
        for n in (STREAM_TOLERANCES_PER_PERIOD, TOLERANCES_PER_PERIOD)
    )

    def time_bucket(time: Column) -> Column:
        return F.when(is_hot, short_bucket(time)).otherwise(long_bucket(time))

    salted = left.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = right.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, STREAM_SALTS - 1).otherwise(0))),
    )
    return _bucketed_interval_join(
        salted,
        replicated,
        [key, "_salt"],
        left_time,
        right_time,
        tolerance,
        time_bucket,
    ).drop("_salt", "_busy")


def _bucketed_interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    time_bucket: Callable[[Column], Column],
) -> DataFrame:
    """Replicate each right row to the one or two time buckets its window overlaps, then join within buckets."""
    left_ts = F.col(left_time)
    right_ts = F.col(right_time)
    tolerance_lit = F.lit(tolerance)
    overlapping_buckets = F.sequence(
        time_bucket(right_ts - tolerance_lit), time_bucket(right_ts + tolerance_lit)
    )
    return (
        left.withColumn("_period", time_bucket(left_ts))
        .join(
            right.withColumn("_period", F.explode(overlapping_buckets)),
            [*keys, "_period"],
        )
        .filter(right_ts.between(left_ts - tolerance_lit, left_ts + tolerance_lit))
        .drop("_period")
    )


def _ranked_interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Rank each key's right rows by time, then join each left row to a contiguous range of ranks."""
    left, right = (
        materialize(
            df.filter(F.isnotnull(time)).withColumn(
                "_row", F.monotonically_increasing_id()
            )
        )
        for df, time in ((left, left_time), (right, right_time))
    )
    payload_cols = [column for column in right.columns if column not in (key, "_row")]
    blocks = (
        scan(right, [key], [right_time, "_row"], _rank=row_count(Span.BEFORE))
        .groupBy(key, F.expr(f"_rank DIV {BLOCK}").alias("_block"))
        .agg(F.collect_list(F.struct("_rank", *payload_cols)).alias("_partners"))
    )

    # Timestamp ties sort as window start, right rows, window end, so both bounds are inclusive.
    left_ts = F.col(left_time)
    tolerance_lit = F.lit(tolerance)
    timeline_inputs = [
        (left, left_ts - tolerance_lit),
        (right, F.col(right_time)),
        (left, left_ts + tolerance_lit),
    ]
    timeline = union_all(
        df.select(key, time.alias("_time"), F.lit(tiebreaker).alias("_turn"), "_row")
        for tiebreaker, (df, time) in enumerate(timeline_inputs)
    )
    rank_ranges = (
        scan(
            timeline,
            [key],
            ["_time", "_turn", "_row"],
            _passed=total(F.expr("int(_turn = 1)")),
        )
        .filter("_turn != 1")
        .groupBy("_row")
        .agg(F.expr("min(_passed) AS _lowest"), F.expr("max(_passed) - 1 AS _highest"))
        .filter("_lowest <= _highest")
    )
    matched = materialize(
        left.join(rank_ranges, "_row").repartition(get_parallelism(left.sparkSession))
    )
    first_block = F.expr(f"_lowest DIV {BLOCK}")
    last_block = F.expr(f"_highest DIV {BLOCK}")
    exploded = explode_range(
        matched, "_block", first_block, last_block, may_be_long=True
    )
    hot_keys = find_hot_keys(exploded, [key, "_block"], ["_row"])
    # The join's output is much larger than its input, so stop Spark from coalescing partitions by input size.
    partitioned = (
        hot_keys.salted(exploded, "_row")
        .repartition(get_parallelism(left.sparkSession), *hot_keys.salted_keys)
        .hint("merge")
    )
    return (
        hot_keys.join_salted(partitioned, blocks)
        .selectExpr(*matched.columns, "inline(_partners)")
        .filter("_rank BETWEEN _lowest AND _highest")
        .drop("_row", "_rank", "_lowest", "_highest")
    )


def interleave(
    events: DataFrame, markers: DataFrame, key: str, time: str
) -> tuple[DataFrame, list[str]]:
    """Return the union of both inputs, flagged by ``_is_event``, and sort columns that put markers first on ties."""
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        markers.filter(F.isnotnull(key)).withColumn("_is_event", F.lit(False)),
        allowMissingColumns=True,
    )
    return timeline, list(dict.fromkeys([time, "_is_event", "pos"]))
