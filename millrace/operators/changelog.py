"""Union change logs and compact them to one row per key.

Rows are aggregated map-side, so a hot key shuffles only one row per task.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(logs: Iterable[DataFrame]) -> DataFrame:
    """Union logs by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), logs
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("pos",)
) -> DataFrame:
    """Return the latest row for each key, according to ``order``."""
    return _select_row_per_key(df, keys, order, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("pos",)
) -> DataFrame:
    """Return the earliest row for each key, according to ``order``."""
    return _select_row_per_key(df, keys, order, F.min_by)


def build_snapshot(changes: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Build a snapshot from the latest change for each non-null key, treating a null value as a delete."""
    return latest_per_key(changes.filter(F.isnotnull(key_col)), [key_col]).filter(
        F.isnotnull(value_col)
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*value_cols), sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )
