"""Product sales rankings, buyer counts and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sketches import distinct_sketch
from millrace.functions.times import utc_day
from millrace.operators import shop
from millrace.operators.baskets import deduplicate_baskets, find_frequent_pairs
from millrace.operators.changelog import latest_per_key
from millrace.operators.rankings import top_per_key
from millrace.operators.skew import lookup
from millrace.plans.pricing import read_orders_with_profile
from millrace.sources.logs import USER_ORDERS
from millrace.sources.scratch import materialize, resolve_output_dir
from millrace.sources.stores import publish


def top_products_by_profile(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most purchased products for each discount profile."""
    sales = (
        shop.explode_purchases(read_orders_with_profile(spark, data_dir))
        .groupBy("profile", "product")
        .agg(F.count("*").alias("n"))
    )
    return top_per_key(sales, ["profile"], [F.desc("n"), "product"], count).select(
        "profile", "place", "product", "n"
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their ``lift`` (observed / expected count).

    An order's basket is the set of products in its latest version.
    """
    orders = (
        USER_ORDERS.read(spark, data_dir)
        .filter("order_id IS NOT NULL")
        .select("order_id", "pos", "products")
    )
    latest_orders = latest_per_key(orders, ["order_id"]).selectExpr(
        "pos AS basket", "products AS items"
    )
    baskets = materialize(deduplicate_baskets(latest_orders))
    n_baskets = baskets.agg(F.sum("copies")).first()[0] or 0
    product_counts = materialize(
        baskets.selectExpr("explode(items) AS item", "copies")
        .groupBy("item")
        .agg(F.sum("copies").alias("n"))
    )
    pairs = materialize(find_frequent_pairs(baskets))
    for join_key, other_col in (("a", "b"), ("b", "a")):
        pairs = lookup(
            pairs,
            product_counts.toDF(join_key, f"n_{join_key}"),
            [join_key],
            spread_by=other_col,
        )
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "n AS n_baskets",
        f"double(n) * {n_baskets} / (double(n_a) * n_b) AS lift",
    )


def daily_buyer_summaries(orders: DataFrame) -> DataFrame:
    """Compute the exact purchase count and an HLL sketch of distinct buyers per product and UTC day."""
    return (
        shop.explode_purchases(orders.filter("user_id IS NOT NULL"))
        .groupBy("product", utc_day("ts").alias("utc_day"))
        .agg(F.count("*").alias("n_bought"), distinct_sketch("user_id").alias("buyers"))
    )


def combine_buyer_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up daily ``summaries`` into totals per product, counting each buyer once across days."""
    return summaries.groupBy("product").agg(
        F.sum("n_bought").alias("n_bought"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )


def approx_product_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ``daily_buyers`` table and roll it up into sales and estimated distinct buyers per product."""
    summaries = daily_buyer_summaries(USER_ORDERS.read(spark, data_dir))
    table_path = f"{resolve_output_dir(spark, output)}/daily_buyers"
    return combine_buyer_summaries(
        publish(summaries, table_path, partition_by=["utc_day"])
    )
