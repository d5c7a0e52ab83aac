"""A log that supports event-time lookups without a full directory listing or scan."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import to_micros, period_number
from millrace.sources.stores import BATCH, BatchLog, KeyedTable

PERIOD = timedelta(minutes=10)
# A lookup for more periods than this scans the whole range from the first to the last.
MAX_PUSHED_PERIODS = 512


class TimeIndexedLog:
    """A :class:`BatchLog` of rows with a ``ts`` column, plus a small index mapping time periods to batch IDs."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, index_location: str
    ):
        self._log = BatchLog(spark, location, schema, sorted_by=["ts"])
        self._index = KeyedTable(
            spark, index_location, "period long, number long", ["period", "number"]
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        self._log.append(batch_id, rows)
        index_entries = (
            self._log.read([batch_id])
            .select(period_number("ts", PERIOD), BATCH)
            .toDF("period", "number")
        )
        self._index.merge(batch_id, index_entries.distinct())

    def near(
        self, rows: DataFrame, before: int, margin: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read records from earlier batches for the periods within ``margin`` of any timestamp in ``rows``."""
        if self._index.is_new(before):
            return self._log.read([]).drop(BATCH)
        first, last = (
            period_number(F.col("ts") + F.lit(offset), PERIOD)
            for offset in (-margin, margin)
        )
        periods_df = rows.select(
            F.explode(F.sequence(first, last)).alias("period")
        ).distinct()
        periods = sorted(row.period for row in periods_df.take(MAX_PUSHED_PERIODS + 1))
        if len(periods) > MAX_PUSHED_PERIODS:
            ranges = [periods_df.agg(F.min("period"), F.max("period")).first()]
        else:
            ranges = _merge_consecutive_periods(periods)
        matching_batches = (
            self._index.read_matching(periods_df, before)
            .select("number")
            .distinct()
            .collect()
        )
        return (
            self._log.read(row.number for row in matching_batches)
            .filter(_build_period_filter(ranges))
            .drop(BATCH)
        )


def _merge_consecutive_periods(periods: Sequence[int]) -> list[tuple[int, int]]:
    """Merge consecutive periods into inclusive ``(first, last)`` ranges. The input must be in ascending order."""
    period_set = set(periods)
    range_starts = [period for period in periods if period - 1 not in period_set]
    return list(
        zip(
            range_starts, [period for period in periods if period + 1 not in period_set]
        )
    )


def _build_period_filter(ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for ``ts`` in any of the period ranges. Splitting in half keeps the expression tree shallow."""
    if len(ranges) > 1:
        return _build_period_filter(ranges[: len(ranges) // 2]) | _build_period_filter(
            ranges[len(ranges) // 2 :]
        )
    if not ranges:
        return F.lit(False)
    ((first, last),) = ranges
    start, end = (
        F.timestamp_micros(F.lit(period * to_micros(PERIOD)))
        for period in (first, last + 1)
    )
    return (F.col("ts") >= start) & (F.col("ts") < end)
