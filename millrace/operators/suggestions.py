"""Exact ranking of two-hop neighbours without enumerating paths through hubs.

A *hub* is an account with many followers and many followees, which would produce followers * followees
two-hop paths. These paths are never enumerated. Instead, users who follow the same hubs share one ranking
of those hubs' followees. Each user only needs the top of that ranking, because a lower-ranked candidate
reachable only through hubs cannot appear in their results. Hub sets are scored against candidates in a
tiled cross join, and each tile emits only the top candidates per set.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.rankings import top_items_per_reader, top_per_key
from millrace.operators.skew import find_hot_keys, lookup
from millrace.session import get_parallelism
from millrace.sources.scratch import materialize

# A vertex is a hub if both its two-hop join row count and its followee count exceed these thresholds.
# With fewer followees, salting its followers is enough.
HUB_PATHS = 100_000
HUB_FOLLOWEES = 64
# Hub sets are stored as bitmasks. Only the largest hubs are included; paths through the rest are enumerated as usual.
MAX_HUBS = 1024
# Target number of hub sets and candidates per tile.
TILE_SETS = 512
TILE_CANDIDATES = 16_384


def suggest_follows(edges: DataFrame, count: int) -> DataFrame:
    """Return each user's top candidates by ``n_via``, the number of their followees who follow the candidate."""
    hubs = _find_hubs(edges)
    first_hops = edges.filter(~F.col("dst").isin(hubs)).selectExpr(
        "src AS user_id", "dst AS via"
    )
    second_hops = edges.filter(~F.col("src").isin(hubs)).selectExpr(
        "src AS via", "dst AS candidate"
    )
    paths = (
        find_hot_keys(first_hops, ["via"], ["user_id"])
        .join(first_hops, second_hops, spread_by="user_id")
        .selectExpr("user_id", "candidate", "1 AS paths")
    )
    scored = (
        _score_with_hubs(paths, edges, hubs, count)
        if hubs
        else _sum_eligible_paths(paths, edges)
    )
    return top_per_key(scored, ["user_id"], [F.desc("n_via"), "candidate"], count)


def _find_hubs(edges: DataFrame) -> list[int]:
    ranked_hubs = (
        edges.selectExpr("stack(2, src, 1, dst, 0) AS (vertex, leaving)")
        .groupBy("vertex")
        .agg(
            F.expr("double(sum(leaving)) * (1 + sum(1 - leaving)) AS paths"),
            F.expr("sum(leaving) AS followees"),
        )
        .filter(f"paths > {HUB_PATHS} AND followees > {HUB_FOLLOWEES}")
        .orderBy(F.desc("paths"), "vertex")
    )
    return [row.vertex for row in ranked_hubs.take(MAX_HUBS)]


def _sum_eligible_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum path counts per user and candidate, excluding the user and accounts they already follow."""
    followed = edges.selectExpr("src AS user_id", "dst AS candidate")
    totals = (
        paths.filter("user_id != candidate")
        .groupBy("user_id", "candidate")
        .agg(F.expr("sum(paths) AS n_via"))
    )
    return totals.join(followed, ["user_id", "candidate"], "left_anti")


def _score_with_hubs(
    paths: DataFrame, edges: DataFrame, hubs: list[int], count: int
) -> DataFrame:
    word_indices = range(math.ceil(len(hubs) / 64))
    hub_index = F.broadcast(
        edges.sparkSession.range(1).select(
            F.posexplode(F.lit(hubs)).alias("hub_no", "hub")
        )
    )
    mask = F.array(
        *[
            F.expr(f"bit_or(IF(hub_no DIV 64 = {i}, shiftleft(1L, hub_no), 0L))")
            for i in word_indices
        ]
    )
    users = materialize(
        edges.join(hub_index, F.expr("dst = hub"), "left")
        .groupBy(F.col("src").alias("user_id"))
        .agg(mask.alias("followed_hubs"), F.count("*").alias("n_followed"))
        .filter("exists(followed_hubs, word -> word != 0)")
    )
    hub_edges = edges.join(hub_index, F.expr("src = hub"))
    candidate_masks = materialize(
        hub_edges.groupBy(F.col("dst").alias("candidate")).agg(
            mask.alias("following_hubs")
        )
    )

    def count_shared_hubs(mask_col: str) -> str:
        return " + ".join(
            f"bit_count(followed_hubs[{i}] & {mask_col}[{i}])" for i in word_indices
        )

    # Fetch extra candidates, since the user and everyone they follow may be filtered out.
    user_limits = users.selectExpr(
        "user_id", "followed_hubs", f"n_followed + 1 + {count} AS depth"
    )
    hub_scores = _top_candidates_per_tile(
        user_limits, candidate_masks, count_shared_hubs("each.following_hubs")
    )
    top_candidates = top_items_per_reader(
        hub_scores, user_limits, "followed_hubs", "candidate", "user_id"
    )
    candidates = materialize(
        _sum_eligible_paths(
            paths.union(top_candidates.selectExpr("user_id", "candidate", "0")), edges
        )
    )
    candidates = lookup(
        candidates,
        users.drop("n_followed"),
        ["user_id"],
        spread_by="candidate",
        how="left",
    )
    return lookup(
        candidates, candidate_masks, ["candidate"], spread_by="user_id", how="left"
    ).selectExpr(
        "user_id",
        "candidate",
        f"n_via + coalesce({count_shared_hubs('following_hubs')}, 0) AS n_via",
    )


def _top_candidates_per_tile(
    user_limits: DataFrame, candidate_masks: DataFrame, score_expr: str
) -> DataFrame:
    """Return the top ``candidate`` rows by ``score`` for each distinct hub set and candidate tile."""
    hub_sets = materialize(
        user_limits.groupBy("followed_hubs").agg(F.max("depth").alias("depth"))
    )
    set_tiles, n_rows = _split_into_tiles(hub_sets, TILE_SETS, "tile_row", "sets")
    candidate_tiles, n_columns = _split_into_tiles(
        candidate_masks, TILE_CANDIDATES, "tile_column", "candidates"
    )
    tile_keys = ["tile_row", "tile_column"]
    n_partitions = get_parallelism(user_limits.sparkSession)
    replicated_sets = set_tiles.withColumn(
        "tile_column", F.expr(f"explode(sequence(0, {n_columns - 1}))")
    )
    replicated_candidates = candidate_tiles.withColumn(
        "tile_row", F.expr(f"explode(sequence(0, {n_rows - 1}))")
    )
    ranking_expr = f"sort_array(transform(candidates, each -> struct(-({score_expr}) AS badness, each.candidate)))"
    return (
        replicated_sets.repartition(n_partitions, *tile_keys)
        .join(
            replicated_candidates.repartition(n_partitions, *tile_keys).hint("merge"),
            tile_keys,
        )
        .selectExpr("candidates", "inline(sets)")
        .selectExpr(
            "followed_hubs",
            f"inline(slice({ranking_expr}, 1, least(depth, size(candidates))))",
        )
        .toDF("followed_hubs", "badness", "candidate")
        .filter("badness < 0")
        .selectExpr("followed_hubs", "candidate", "-badness AS score")
    )


def _split_into_tiles(
    df: DataFrame, size: int, tile_id_col: str, contents: str
) -> tuple[DataFrame, int]:
    """Hash-bucket distinct rows into arrays of about ``size`` elements. Return the tiles and the tile count."""
    n_tiles = max(1, math.ceil(df.count() / size))
    tile_id = F.pmod(F.hash(*df.columns), F.lit(n_tiles)).alias(tile_id_col)
    return (
        df.groupBy(tile_id).agg(F.collect_list(F.struct(*df.columns)).alias(contents)),
        n_tiles,
    )
