"""Skew-tolerant running aggregates over ordered rows.

A window function needs all rows of a key in one task. To avoid that, hot keys are range-partitioned
into slices by their sort order. Each slice is scanned independently and then combined with its carry,
the aggregate of the other slices in range. The carry table has one row per slice, bounded by ``MAX_SLICES``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.changelog import earliest_per_key
from millrace.operators.skew import SLICE, HotKeys, find_hot_keys


class Span(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    UP_TO = "earlier rows and this one"
    BEFORE = "earlier rows"
    FROM = "this row and later ones"
    AFTER = "later rows"
    ALL = "all rows"

    @property
    def looks_ahead(self) -> bool:
        return self in (Span.FROM, Span.AFTER)

    @property
    def across_slices(self) -> "Span":
        """The frame over per-slice totals used to compute a slice's carry."""
        return {Span.UP_TO: Span.BEFORE, Span.FROM: Span.AFTER}.get(self, self)

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        # Spark evaluates only growing frames in linear time, so reverse the sort for forward-looking frames.
        direction = F.desc if self.looks_ahead else F.asc
        frame_end = {
            Span.BEFORE: -1,
            Span.AFTER: -1,
            Span.ALL: Window.unboundedFollowing,
        }.get(self, Window.currentRow)
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window_spec.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over a window frame.

    ``over`` evaluates it over a window, ``of_slice`` aggregates a whole slice given the sort columns,
    and ``combine`` merges a row's slice-local result with the carry from other slices.
    """

    value: Column | str
    span: Span
    over: Callable[[Column | str, WindowSpec], Column]
    of_slice: Callable[[Sequence[str]], Column]
    combine: Callable[[Column, Column], Column]

    def with_carry(self, local: Column, carry: Column) -> Column:
        # For Span.ALL, the carry already includes the current slice.
        return (
            F.coalesce(carry, local)
            if self.span is Span.ALL
            else self.combine(local, carry)
        )


def total(value: Column | str, span: Span = Span.UP_TO) -> RunningAggregate:
    """Build a running sum of ``value``, which is 0 for an empty frame."""
    return RunningAggregate(
        value,
        span,
        over=lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0)),
        of_slice=lambda order: F.sum(value),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def row_count(span: Span = Span.UP_TO) -> RunningAggregate:
    """Build a running row count, as a 64-bit integer."""
    return total(F.lit(1), span)


def highest(value: Column | str, span: Span = Span.UP_TO) -> RunningAggregate:
    """Build a running maximum of ``value``, which is null if the frame has no values."""
    return RunningAggregate(
        value,
        span,
        over=lambda column, window: F.max(column).over(window),
        of_slice=lambda order: F.max(value),
        combine=F.greatest,
    )


def lowest(value: Column | str, span: Span = Span.UP_TO) -> RunningAggregate:
    """Build a running minimum of ``value``, which is null if the frame has no values."""
    return RunningAggregate(
        value,
        span,
        over=lambda column, window: F.min(column).over(window),
        of_slice=lambda order: F.min(value),
        combine=F.least,
    )


def nearest(value: Column | str, span: Span = Span.UP_TO) -> RunningAggregate:
    """Select the non-null ``value`` closest to the current row. Wrap it in a struct to include nulls."""
    boundary_agg = F.min_by if span.looks_ahead else F.max_by
    return RunningAggregate(
        value,
        span,
        over=lambda column, window: F.last(column, ignorenulls=True).over(window),
        of_slice=lambda order: boundary_agg(
            value, F.when(F.isnotnull(value), F.struct(*order))
        ),
        combine=F.coalesce,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotKeys | None = None,
    first_by: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. ``order`` must uniquely order the rows of a key that affect each other.

    Pass ``hot`` if the hot keys are already known or cheaper to find upstream; it must use the same
    keys, and its order must be a prefix of ``order``. With ``first_by``, rows that tie on ``order`` are
    first deduplicated in the same shuffle, keeping the row with the smallest value in that column.
    """
    if hot is None:
        hot = find_hot_keys(df, keys, order)
    if list(hot.keys) != list(keys) or list(hot.order) != list(order[: len(hot.order)]):
        raise ValueError(
            f"cuts of {hot.keys} by {hot.order} do not fit a scan of {keys} by {order}"
        )
    if not hot.overloads_a_task:
        return _scan_groups(df, keys, order, first_by, aggregates)
    if first_by and hot.has_large_ties:
        # Tied rows cannot be split across slices, so deduplicate them with a map-side aggregation.
        df = earliest_per_key(df, [*keys, *order], [first_by])
        first_by = None

    carries = _compute_slice_carries(df, hot, order, first_by, aggregates)
    combined = {
        name: agg.with_carry(F.col(name), F.col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        _scan_groups(hot.sliced(df), [*keys, SLICE], order, first_by, aggregates)
        .join(F.broadcast(carries), SLICE, "left")
        .withColumns(combined)
        .drop(*carries.columns)
    )


def _scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first_by: str | None,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the aggregates with plain window functions. Each group must fit in a single task."""
    if first_by:
        window = Window.partitionBy(*keys).orderBy(*dict.fromkeys([*order, first_by]))
        sort_key = F.struct(*order)
        df = (
            df.withColumn("_tied", F.lag(sort_key).over(window).eqNullSafe(sort_key))
            .filter("NOT _tied")
            .drop("_tied")
        )
    return df.withColumns(
        {
            name: agg.over(agg.value, agg.span.window(keys, order))
            for name, agg in aggregates.items()
        }
    )


def _compute_slice_carries(
    df: DataFrame,
    hot: HotKeys,
    order: Sequence[str],
    first_by: str | None,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each slice's carries by aggregating the same key's slices within each aggregate's frame."""
    keys, sliced = hot.keys, hot.sliced(df, how="inner")
    if not first_by:
        # Nulls don't affect any aggregate, and filtering them lets Spark prune union inputs known to be all null.
        sliced = sliced.filter(
            reduce(or_, [F.isnotnull(agg.value) for agg in aggregates.values()])
        )
    else:
        # Aggregate each column separately so Spark can prune those the totals don't use.
        dedup_keys = [*keys, SLICE, *order]
        first_values = [
            F.min_by(column, first_by).alias(column)
            for column in sliced.columns
            if column not in dedup_keys
        ]
        sliced = (
            sliced.groupBy(*dedup_keys).agg(*first_values)
            if first_values
            else sliced.distinct()
        )
    totals = sliced.groupBy(*keys, SLICE).agg(
        *[agg.of_slice(order).alias(name) for name, agg in aggregates.items()]
    )
    carries = [
        agg.over(name, agg.span.across_slices.window(keys, [SLICE])).alias(
            f"_carried_{name}"
        )
        for name, agg in aggregates.items()
    ]
    return (
        hot.every_slice()
        .join(totals.drop(*keys), SLICE, "left")
        .select(SLICE, *carries)
    )
