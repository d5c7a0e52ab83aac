"""Compare sketch estimates with exact counts, and evaluate models on holdout days."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from millrace.plans import (
    deliveries,
    deliveries_sql,
    models,
    payments,
    payments_sql,
    products,
    words,
    words_sql,
)
from millrace.sources.logs import PAYMENTS, TEXT_LINES, USER_ORDERS
from tests.support import append_to_log, at, run_duckdb_query, collect_sorted_rows

HOLDOUT_CONDITION = (
    "CAST(ts AS DATE) >= (SELECT CAST(max(ts) AS DATE) - 2 FROM user_orders)"
)
PURCHASES_SQL = f"""
FROM (SELECT user_id, unnest(products) AS product, {HOLDOUT_CONDITION} AS held_out FROM user_orders)
WHERE user_id IS NOT NULL AND product IS NOT NULL
"""
LABELED_EXAMPLES_SQL = f"""
SELECT order_id, EXISTS (FROM payments p WHERE {payments_sql.PAYMENT_JOIN_CONDITION}) AS paid, {HOLDOUT_CONDITION} AS held_out
FROM user_orders o WHERE order_id IS NOT NULL QUALIFY pos = min(pos) OVER (PARTITION BY order_id)
"""


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that (key, count, distinct count) rows match, allowing 3% error in the distinct count."""
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact, strict=True):
        assert abs(estimate - exact_count) <= 0.03 * exact_count


def assert_frequent_words(spark, data_dir: str) -> None:
    exact = {
        word: n
        for word, n, _ in collect_sorted_rows(
            run_duckdb_query(data_dir, words_sql.WORD_COUNT_INCREMENTS)
        )
        if word
    }
    n_total = sum(exact.values())
    estimated = collect_sorted_rows(words.approx_frequent_words(spark, data_dir))
    assert {word for word, n in exact.items() if n >= n_total / 1000} <= {
        word for word, _, _ in estimated
    }
    for word, estimate, reported_total in estimated:
        assert reported_total == n_total
        assert abs(estimate - exact[word]) <= n_total / 2000 <= exact[word]


def test_frequent_words(spark, data):
    assert_frequent_words(spark, data)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, tmp_path):
    def make_line(pos: int) -> str:
        rare_words = [f"rare{pos}_{index}" for index in range(20)]
        return " ".join(rare_words + [f"w{n}" for n in range(1, 150) if pos % n == 0])

    for start in (0, 5000):
        append_to_log(
            tmp_path,
            TEXT_LINES,
            [(pos, make_line(pos), at(0)) for pos in range(start, start + 5000)],
        )
    assert_frequent_words(spark, str(tmp_path))


def test_product_buyers(spark, data):
    exact = run_duckdb_query(
        data,
        f"SELECT product, count(*), count(DISTINCT user_id) FROM ({PURCHASES_SQL}) GROUP BY ALL",
    )
    assert_close_counts(
        collect_sorted_rows(products.approx_product_buyers(spark, data)),
        collect_sorted_rows(exact),
    )


def test_sender_reach(spark, data):
    updates_sql = f"({deliveries_sql.FEED_DELIVERIES}) WHERE kind = 'Update'"
    exact = run_duckdb_query(
        data,
        f"SELECT src, count(*), count(DISTINCT recipient) FROM {updates_sql} GROUP BY ALL",
    )
    assert_close_counts(
        collect_sorted_rows(deliveries.approx_sender_reach(spark, data)),
        collect_sorted_rows(exact),
    )


def test_payment_delays(spark, data):
    sql = """
        SELECT CAST(ordered AS DATE), list_sort(list((epoch_us(paid) - epoch_us(ordered)) / 1e6))
        FROM (SELECT min(o.ts) AS ordered, min(p.ts) AS paid
              FROM user_orders o JOIN payments p USING (order_id) WHERE status = 'PAID' GROUP BY order_id)
        GROUP BY ALL"""
    estimated = collect_sorted_rows(payments.approx_payment_delays(spark, data))
    for (day, n_orders, *quantiles), (exact_day, delays) in zip(
        estimated, collect_sorted_rows(run_duckdb_query(data, sql)), strict=True
    ):
        assert (day, n_orders) == (exact_day, len(delays))
        for quantile_level, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - quantile_level * n_orders) <= n_orders / 200 + 1
                for rank in ranks
            )


def test_payment_likelihood_outperforms_base_rate(spark, medium_data):
    examples = collect_sorted_rows(run_duckdb_query(medium_data, LABELED_EXAMPLES_SQL))
    predictions = collect_sorted_rows(models.payment_likelihood(spark, medium_data))
    assert [row[:2] for row in predictions] == [
        (order_id, paid) for order_id, paid, held_out in examples if held_out
    ]

    unpaid_probs = sorted(prob for _, paid, prob in predictions if not paid)
    auc_terms = [
        bisect_left(unpaid_probs, prob) + bisect_right(unpaid_probs, prob)
        for _, paid, prob in predictions
        if paid
    ]
    assert sum(auc_terms) / (2 * len(auc_terms) * len(unpaid_probs)) >= 0.6

    train_labels = [paid for _, paid, held_out in examples if not held_out]
    base_rate = sum(train_labels) / len(train_labels)
    likelihood_ratios = [
        prob / base_rate if paid else (1 - prob) / (1 - base_rate)
        for _, paid, prob in predictions
    ]
    assert sum(map(math.log, likelihood_ratios)) > 0


def test_payment_likelihood_ignores_holdout_payments(spark, small_data, tmp_path):
    predictions = {
        order_id: prob
        for order_id, _, prob in collect_sorted_rows(
            models.payment_likelihood(spark, small_data)
        )
    }
    append_to_log(
        tmp_path, USER_ORDERS, collect_sorted_rows(USER_ORDERS.read(spark, small_data))
    )
    all_payments = collect_sorted_rows(PAYMENTS.read(spark, small_data))
    append_to_log(
        tmp_path, PAYMENTS, [row for row in all_payments if row[1] not in predictions]
    )
    masked_predictions = {
        order_id: prob
        for order_id, _, prob in collect_sorted_rows(
            models.payment_likelihood(spark, str(tmp_path))
        )
    }
    assert masked_predictions == pytest.approx(predictions, abs=1e-6)


def test_payment_likelihood_scores_edge_case_orders(spark, awkward_data):
    holdout_examples = [
        row[:2]
        for row in collect_sorted_rows(
            run_duckdb_query(awkward_data, LABELED_EXAMPLES_SQL)
        )
        if row[2]
    ]
    predictions = collect_sorted_rows(models.payment_likelihood(spark, awkward_data))
    assert [row[:2] for row in predictions] == holdout_examples
    assert all(0 < prob < 1 for _, _, prob in predictions)


def test_recommendations_exclude_purchased_products_and_outperform_popularity_baseline(
    spark, data
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user, product, held_out in collect_sorted_rows(
        run_duckdb_query(data, PURCHASES_SQL)
    ):
        (holdout_purchases if held_out else train_purchases)[user].add(product)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted_rows(
        models.product_recommendations(spark, data)
    ):
        recommendations[user].append(entry)
    assert recommendations.keys() <= train_purchases.keys()

    hits = baseline_hits = 0
    for user, purchased in train_purchases.items():
        eligible = sorted(
            buyer_counts.keys() - purchased,
            key=lambda product: (-buyer_counts[product], product),
        )
        recommended = {product for _, product, _ in recommendations[user]}
        scores = [score for _, _, score in recommendations[user]]
        assert [rank for rank, _, _ in recommendations[user]] == list(
            range(1, len(eligible[:10]) + 1)
        )
        assert len(recommended) == len(scores) and recommended <= set(eligible)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += not holdout_purchases[user].isdisjoint(recommended)
        baseline_hits += not holdout_purchases[user].isdisjoint(eligible[:10])
    assert len(train_purchases) < 200 or hits > 1.25 * baseline_hits
