"""Exact item co-occurrence counts for baskets of any size.

A basket of n items has about n * n / 2 pairs, and most pairs in a large basket occur nowhere else.
Baskets are therefore deduplicated, and only small or repeated ones are fully exploded into pairs.
Other large baskets explode only the items that also appear in an even larger basket. Their remaining
pairs matter only if another basket generates them, and are then counted with one lookup each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup
from millrace.session import get_parallelism
from millrace.sources.scratch import materialize

# Maximum length of an item array that is exploded into pairs from a single row.
TILE_SIZE = 512


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return each distinct non-empty set of ``items``, sorted, with its minimum ``basket`` id and ``copies`` count."""
    items = F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items")
    grouped = baskets.groupBy(items).agg(
        F.min("basket").alias("basket"), F.count("*").alias("copies")
    )
    return grouped.filter("size(items) > 0")


def find_frequent_pairs(baskets: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return the item pairs ``a < b`` that occur in ``n >= 2`` baskets.

    ``baskets`` must be the materialized output of :func:`deduplicate_baskets`.
    """
    small_basket_pairs = _explode_pairs(
        baskets.filter(f"size(items) <= {tile_size}"), "items", "items"
    )
    large_baskets = baskets.filter(f"size(items) > {tile_size}")
    if large_baskets.isEmpty():
        return _sum_pair_counts(small_basket_pairs).filter("n >= 2")

    # Every pair in a repeated basket is frequent, so fully exploding those baskets wastes no work.
    basket_items = large_baskets.filter("copies = 1").selectExpr(
        "basket", "size(items) AS size", "explode(items) AS item"
    )
    largest_by_item = materialize(
        basket_items.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("largest")
        )
    )
    overlaps = (
        lookup(basket_items, largest_by_item, ["item"], spread_by="basket")
        .filter("basket != largest.basket")
        .groupBy("basket")
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.lit(1).alias("copies"),
        )
    )
    tiles = _split_into_tiles(
        overlaps.unionByName(large_baskets.filter("copies > 1")), tile_size
    )
    candidates = materialize(
        _sum_pair_counts(
            small_basket_pairs.union(_explode_pairs(tiles, "lower", "upper"))
        )
    )
    return _add_largest_basket_count(candidates, basket_items, largest_by_item).filter(
        "n >= 2"
    )


def _add_largest_basket_count(
    candidates: DataFrame, basket_items: DataFrame, largest_by_item: DataFrame
) -> DataFrame:
    """Increment a pair's count if a basket contains the pair but did not generate it.

    Only one basket can qualify: the smaller of the two items' largest baskets.
    """
    for item_col, other_col in (("a", "b"), ("b", "a")):
        largest_baskets = largest_by_item.selectExpr(
            f"item AS {item_col}", f"largest AS largest_{item_col}"
        )
        candidates = lookup(
            candidates, largest_baskets, [item_col], spread_by=other_col, how="left"
        )
    probes = candidates.selectExpr(
        "a",
        "b",
        "n",
        "CASE WHEN largest_a <= largest_b THEN largest_a WHEN largest_b < largest_a THEN largest_b END AS home",
        "IF(largest_a <= largest_b, b, a) AS item",
    ).withColumn("basket", F.col("home.basket"))
    memberships = basket_items.selectExpr("basket", "item", "1 AS unlisted")
    joined = probes.filter("basket IS NOT NULL").join(
        memberships, ["basket", "item"], "left"
    )
    fully_counted = probes.filter("basket IS NULL").select("a", "b", "n")
    return joined.selectExpr("a", "b", "n + coalesce(unlisted, 0) AS n").union(
        fully_counted
    )


def _split_into_tiles(baskets: DataFrame, tile_size: int) -> DataFrame:
    """Split the upper triangle of each basket's pair matrix into bounded tiles and repartition by tile."""
    return (
        baskets.selectExpr(
            "*", f"explode(sequence(1, size(items), {tile_size})) AS low"
        )
        .selectExpr("*", f"explode(sequence(low, size(items), {tile_size})) AS high")
        .selectExpr(
            "*",
            f"slice(items, low, {tile_size}) AS lower",
            f"slice(items, high, {tile_size}) AS upper",
        )
        .drop("items")
        .repartition(get_parallelism(baskets.sparkSession), "basket", "low", "high")
    )


def _explode_pairs(df: DataFrame, lower_col: str, upper_col: str) -> DataFrame:
    exploded = df.selectExpr(f"explode({lower_col}) AS a", upper_col, "copies")
    return exploded.selectExpr("a", f"explode({upper_col}) AS b", "copies").filter(
        "a < b"
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("copies").alias("n"))
