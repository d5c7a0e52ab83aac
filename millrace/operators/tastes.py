"""Product recommendations based on clustering users by their purchases.

Users are modelled as a mixture of clusters, each with its own distribution over products, fitted by
expectation-maximisation. Each iteration runs two joins and two map-side aggregations over the purchases,
so the cost is linear: neither product pairs nor the user-product cross join are ever generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.rankings import top_items_per_reader, top_per_key
from millrace.operators.skew import find_hot_keys
from millrace.sources.scratch import Workspace, materialize

# Pseudo-count added to each cluster, distributed in proportion to overall sales, to smooth rare products.
PRIOR_PURCHASES = 100.0
# Cap each user's total weight at this many products, so that heavy buyers do not dominate.
FULL_WEIGHT_PRODUCTS = 50.0
# Membership log-odds per standard deviation of a user's mean log-likelihood. Raw likelihoods would
# immediately lock heavy buyers into their random initial cluster.
SOFTMAX_SHARPNESS = 2.0


def recommend(
    purchases: DataFrame, count: int, n_clusters: int = 24, iterations: int = 6
) -> DataFrame:
    """Return each user's top unpurchased products, given a materialized table of distinct ``user_id, product``.

    ``score`` is the product's probability in the user's cluster. Every product is a candidate for every user.
    """
    hot_users = find_hot_keys(purchases, ["user_id"], ["product"])
    hot_products = find_hot_keys(purchases, ["product"], ["user_id"])
    cluster_ids = range(n_clusters)
    with Workspace(purchases.sparkSession) as workspace:
        users = purchases.groupBy("user_id").agg(F.count("*").alias("n_owned"))
        users = users.selectExpr(
            "*",
            *[
                f"double(pmod(xxhash64(user_id), {n_clusters}) = {k}) AS g{k}"
                for k in cluster_ids
            ],
        )
        sales = None
        for _ in range(iterations):
            sales = workspace.save(
                _sales_by_group(
                    hot_users.join(purchases, users, "product"), cluster_ids
                ),
                replacing=sales,
            )
            log_probs = _compute_product_log_probs(sales, cluster_ids)
            users = _compute_memberships(
                hot_products.join(purchases, log_probs, "user_id"), cluster_ids
            )

        cluster_cols = ", ".join(f"g{k}" for k in cluster_ids)
        best_cluster = f"int(array_position(array({cluster_cols}), array_max(array({cluster_cols}))) - 1) AS taste"
        user_limits = materialize(
            users.selectExpr("user_id", best_cluster, f"n_owned + {count} AS depth")
        )
        scored = log_probs.selectExpr(
            "product", f"posexplode(array({cluster_cols})) AS (taste, log_score)"
        )
        # Round so that floating-point summation order does not break ties between products.
        scored = scored.selectExpr(
            "taste", "product", "exp(rint(1e6 * log_score) / 1e6) AS score"
        )
        top_products = top_items_per_reader(
            scored, user_limits, "taste", "product", "user_id"
        )
    unpurchased = top_products.join(purchases, ["user_id", "product"], "left_anti")
    return top_per_key(
        unpurchased, ["user_id"], [F.desc("score"), "product"], count
    ).drop("taste")


def _sales_by_group(purchases: DataFrame, cluster_ids: range) -> DataFrame:
    """Sum purchases per product and cluster, weighted by each buyer's cluster memberships."""
    weight = f"least(1D, {FULL_WEIGHT_PRODUCTS}D / n_owned)"
    return purchases.groupBy("product").agg(
        F.expr(f"sum({weight}) AS overall"),
        *[F.expr(f"sum({weight} * g{k}) AS g{k}") for k in cluster_ids],
    )


def _compute_product_log_probs(sales: DataFrame, cluster_ids: range) -> DataFrame:
    """Compute the log-probability of each product in each cluster."""
    totals = sales.selectExpr(
        *[f"coalesce(sum({name}), 1) AS {name}" for name in sales.columns[1:]]
    ).first()
    prior = f"overall * {PRIOR_PURCHASES / totals.overall!r}D"
    return sales.selectExpr(
        "product",
        *[
            f"ln((g{k} + {prior}) / {totals[f'g{k}'] + PRIOR_PURCHASES!r}D) AS g{k}"
            for k in cluster_ids
        ],
    )


def _compute_memberships(purchases: DataFrame, cluster_ids: range) -> DataFrame:
    """Compute each user's cluster memberships as a softmax over their standardised mean log-likelihoods."""
    log_likelihoods = purchases.groupBy("user_id").agg(
        F.count("*").alias("n_owned"),
        *[F.expr(f"avg(g{k}) AS g{k}") for k in cluster_ids],
    )
    sum_expr = " + ".join(f"g{k}" for k in cluster_ids)
    sum_squares_expr = " + ".join(f"pow(g{k} - mean, 2)" for k in cluster_ids)
    return (
        log_likelihoods.selectExpr("*", f"({sum_expr}) / {len(cluster_ids)} AS mean")
        .selectExpr(
            "*", f"sqrt(({sum_squares_expr}) / {len(cluster_ids)}) + 1e-9 AS spread"
        )
        .selectExpr(
            "user_id",
            "n_owned",
            *[
                f"exp({SOFTMAX_SHARPNESS}D * (g{k} - mean) / spread) AS g{k}"
                for k in cluster_ids
            ],
        )
        .selectExpr("*", f"{sum_expr} AS odds")
        .selectExpr(
            "user_id", "n_owned", *[f"g{k} / odds AS g{k}" for k in cluster_ids]
        )
    )
