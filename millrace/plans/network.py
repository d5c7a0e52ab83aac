"""Analytics on the current follower graph, as of the last message. Self-follows are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators import graph
from millrace.operators.communities import find_communities
from millrace.operators.follows import current_follow_pairs
from millrace.operators.skew import lookup
from millrace.operators.suggestions import suggest_follows
from millrace.sources.logs import FEED_MESSAGES
from millrace.sources.scratch import materialize


def read_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current follow edges from follower ``src`` to followee ``dst``, excluding self-loops."""
    pairs = current_follow_pairs(FEED_MESSAGES.read(spark, data_dir))
    return pairs.selectExpr("follower AS src", "followee AS dst").filter("src != dst")


def top_followees(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the most followed users (highest fan-out) with their follower, following and mutual counts."""
    undirected_edges = (
        read_follow_edges(spark, data_dir)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(F.expr("any(src < dst) AS upward"), F.expr("any(src > dst) AS downward"))
    )
    sort_order = [F.desc("n_followers"), F.asc("user_id")]
    top_users = (
        undirected_edges.selectExpr(
            "stack(2, low, downward, upward, high, upward, downward) AS (user_id, followed, follows)"
        )
        .groupBy("user_id")
        .agg(
            F.expr("count_if(followed) AS n_followers"),
            F.expr("count_if(follows) AS n_following"),
            F.expr("count_if(followed AND follows) AS n_mutual"),
        )
        .filter("n_followers > 0")
        .orderBy(*sort_order)
        .limit(count)
    )
    return top_users.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def follow_suggestions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each user's top friend-of-friend suggestions, excluding users they already follow.

    Candidates are ranked by ``n_via``, the number of the user's followees who follow them, then by ascending id.
    """
    suggestions = suggest_follows(
        materialize(read_follow_edges(spark, data_dir)), count
    )
    return suggestions.select("user_id", "place", "candidate", "n_via")


def follower_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence using twenty iterations of PageRank."""
    return graph.page_rank(
        materialize(read_follow_edges(spark, data_dir))
    ).withColumnRenamed("vertex", "user_id")


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, labeled by minimum user id. Their feeds can be processed independently."""
    return _with_group_id_and_size(
        graph.connected_components(materialize(read_follow_edges(spark, data_dir))),
        "component",
    )


def follower_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly follow each other, labeled by minimum user id.

    Sharding feeds by community keeps most deliveries within one shard.
    """
    return _with_group_id_and_size(
        find_communities(materialize(read_follow_edges(spark, data_dir))), "community"
    )


def follower_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient to measure neighborhood density.

    Two users are contacts if either follows the other. ``clustering`` is the fraction of pairs of a user's
    contacts that are directly connected, or 0 for a user with one contact.
    """
    return graph.triangle_counts(read_follow_edges(spark, data_dir)).selectExpr(
        "vertex AS user_id",
        "degree AS n_contacts",
        "triangles AS n_triangles",
        "IF(degree > 1, 2D * triangles / (double(degree) * (degree - 1)), 0D) AS clustering",
    )


def relay_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path hop counts from the most followed user along followee-to-follower edges."""
    reversed_edges = materialize(
        read_follow_edges(spark, data_dir).selectExpr("dst AS src", "src AS dst")
    )
    most_followed = (
        reversed_edges.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1)
    )
    source_vertex = materialize(most_followed.selectExpr("src AS vertex"))
    return graph.hop_counts(reversed_edges, source_vertex).select(
        F.col("vertex").alias("user_id"), source_vertex.scalar().alias("origin"), "hops"
    )


def _with_group_id_and_size(labels: DataFrame, group_col: str) -> DataFrame:
    groups = labels.groupBy("label").agg(
        F.min("vertex").alias(group_col), F.count("*").alias("n_users")
    )
    return lookup(labels, groups, ["label"], spread_by="vertex").selectExpr(
        "vertex AS user_id", group_col, "n_users"
    )
