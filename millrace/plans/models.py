"""Models trained on historical orders. The last three UTC days of the log are held out for evaluation."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import period_number, utc_hour
from millrace.operators import shop
from millrace.operators.changelog import earliest_per_key
from millrace.operators.joins import with_match_flag
from millrace.operators.skew import lookup
from millrace.operators.tastes import recommend
from millrace.sources.logs import PAYMENTS, USER_ORDERS
from millrace.sources.scratch import materialize

HOLDOUT_DAYS = 3
# Pseudo-count of orders used to smooth each user's payment rate toward the overall rate.
PRIOR_ORDERS = 15
# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-4


def is_held_out(orders: DataFrame) -> Column:
    """Return a predicate for whether ``ts`` falls in the holdout period at the end of the order log."""
    day = period_number("ts", timedelta(days=1))
    return day > (orders.agg(F.max(day)).first()[0] or 0) - HOLDOUT_DAYS


def product_recommendations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend the products that each user is most likely to buy for the first time.

    Users are clustered by their purchases before the holdout period, and each gets the
    top-scoring products in their cluster that they have not bought yet.
    """
    orders = USER_ORDERS.read(spark, data_dir)
    train_df = orders.filter("user_id IS NOT NULL").filter(~is_held_out(orders))
    purchases = materialize(
        shop.explode_purchases(train_df).select("user_id", "product").distinct()
    )
    return recommend(purchases, count).select("user_id", "place", "product", "score")


def payment_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out order's predicted probability of payment within five minutes, with the actual label.

    The model is a logistic regression on the amount, the hour of day and the user's historical payment rate.
    """
    examples = materialize(_build_payment_examples(spark, data_dir))
    n_training, n_paid = (
        examples.filter("NOT held_out").selectExpr("count(*)", "count_if(paid)").first()
    )
    overall_rate = (n_paid + 1) / (n_training + 2)
    features_df = _with_user_rate(examples, overall_rate).withColumn(
        "features", _payment_features()
    )
    if 0 < n_paid < n_training:
        probability = _fit_logistic(features_df.filter("NOT held_out"))
    else:
        probability = F.lit(overall_rate)
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return features_df.filter("held_out").select(
        "order_id", "paid", clipped.alias("probability")
    )


def _build_payment_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each order ID, with a ``paid`` label and a ``held_out`` flag."""
    orders = USER_ORDERS.read(spark, data_dir).drop("products")
    payments = shop.filter_successful_payments(PAYMENTS.read(spark, data_dir))
    labelled = with_match_flag(
        orders.filter("order_id IS NOT NULL"),
        payments,
        "order_id",
        shop.PAYMENT_WINDOW,
        "paid",
    )
    return earliest_per_key(labelled, ["order_id"]).withColumns(
        {"held_out": is_held_out(orders), "hour": utc_hour("ts")}
    )


def _with_user_rate(examples: DataFrame, overall_rate: float) -> DataFrame:
    """Add ``user_rate``: the user's smoothed payment rate in the training set minus the overall rate.

    Training examples use a leave-one-out rate to avoid target leakage.
    """
    history = (
        examples.filter("NOT held_out")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_seen"), F.expr("count_if(paid) AS n_paid"))
    )
    n_other_orders = "(n_seen - int(NOT held_out))"
    n_other_paid = "(n_paid - int(paid AND NOT held_out))"
    rate_expr = f"coalesce(({n_other_paid} - {overall_rate!r}D * {n_other_orders}) / ({n_other_orders} + {PRIOR_ORDERS}), 0)"
    return lookup(examples, materialize(history), ["user_id"], how="left").withColumn(
        "user_rate", F.expr(rate_expr)
    )


def _payment_features() -> Column:
    """Build the feature array, rounding values to bound the number of distinct feature vectors."""
    log_amount = "(rint(10 * ln(IF(amount BETWEEN 1 AND 1e12, amount, 1))) / 10)"
    base_features = [
        "rint(100 * user_rate) / 100",
        log_amount,
        f"pow({log_amount}, 2)",
        "double(amount IS NULL OR isnan(amount))",
    ]
    hour_features = [
        f"double(hour BETWEEN {start} AND {start + 2})" for start in range(0, 24, 3)
    ]
    return F.expr(f"array({', '.join(base_features + hour_features)})")


def _fit_logistic(train_df: DataFrame) -> Column:
    """Fit a logistic regression of ``paid`` on the ``features`` array and return the prediction as an expression.

    Identical examples are aggregated into weighted rows first, so the cost per iteration does not grow with the log.
    """
    weighted_df = materialize(
        train_df.groupBy("features", "paid").agg(F.expr("double(count(*)) AS weight"))
    )
    model = LogisticRegression(
        weightCol="weight", maxIter=25, regParam=0.005, tol=1e-5
    ).fit(
        weighted_df.select(
            F.expr("double(paid) AS label"),
            array_to_vector("features").alias("features"),
            "weight",
        )
    )
    terms = [
        f"{float(coef)!r}D * features[{index}]"
        for index, coef in enumerate(model.coefficients.toArray())
    ]
    return F.expr(
        f"1 / (1 + exp(-({float(model.intercept)!r}D + {' + '.join(terms)})))"
    )
