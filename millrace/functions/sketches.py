"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of 0.8% in at most 16 KB, and far less for small sets.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a non-null column, for ``hll_union_agg`` and ``hll_sketch_estimate``.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)
