"""Top-k rankings that stay distributed across tasks under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.scans import row_count, scan
from millrace.operators.skew import RANGE_CHUNK_SIZE, explode_range, lookup
from millrace.sources.scratch import materialize


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``.

    Spark pushes the row number limit down to each map task, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def top_items_per_reader(
    scored_items: DataFrame,
    readers: DataFrame,
    group_col: str,
    item_col: str,
    reader_col: str,
) -> DataFrame:
    """Return the top ``depth`` items in each reader's group, ranked by descending ``score``, then by item.

    Each group is ranked once regardless of its reader count, and each reader joins to at most ``depth`` items.
    """
    max_depth = readers.agg(F.max("depth")).first()[0] or 0
    sortable = materialize(scored_items.withColumn("_badness", -F.col("score")))
    ranked = scan(
        sortable, [group_col], ["_badness", item_col], _rank=row_count()
    ).filter(f"_rank <= {max_depth}")
    requested_ranks = explode_range(
        readers,
        "_rank",
        F.lit(1),
        F.col("depth"),
        may_be_long=max_depth > RANGE_CHUNK_SIZE,
    )
    top_items = lookup(
        requested_ranks,
        materialize(ranked.drop("_badness")),
        [group_col, "_rank"],
        spread_by=reader_col,
    )
    return top_items.drop("_rank", "depth")
