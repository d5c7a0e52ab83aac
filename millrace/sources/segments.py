"""Split a stored log into contiguous segments of roughly equal size."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate quantiles are sufficient: results do not depend on the split points.
QUANTILE_ACCURACY = 100


def segment_filters(
    log: DataFrame, order_column: str, num_segments: int
) -> list[Column]:
    """Return predicates that split all possible values of ``order_column`` into ascending ranges.

    Equal values always fall in the same segment.
    """
    is_timestamp = dict(log.dtypes)[order_column] == "timestamp"
    quantiles = [index / num_segments for index in range(1, num_segments)]
    if not quantiles:
        return [F.lit(True)]
    # Collect timestamps as epoch microseconds to avoid Python's local time zone conversion.
    split_points = log.agg(
        F.percentile_approx(
            F.unix_micros(order_column) if is_timestamp else order_column,
            quantiles,
            QUANTILE_ACCURACY,
        )
    ).first()[0]
    bounds = [
        F.timestamp_micros(F.lit(point)) if is_timestamp else F.lit(point)
        for point in split_points or [0] * len(quantiles)
    ]
    column = F.col(order_column)
    return [
        column <= bounds[0],
        *[(column > start) & (column <= end) for start, end in pairwise(bounds)],
        column > bounds[-1],
    ]
