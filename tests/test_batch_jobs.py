"""Compare each batch job that has an exact result with its reference SQL query."""

import pytest

from millrace.plans import (
    deliveries,
    deliveries_sql,
    followers,
    followers_sql,
    network,
    network_sql,
    orders,
    orders_sql,
    payments,
    payments_sql,
    pricing,
    pricing_sql,
    products,
    products_sql,
    sequences,
    sequences_sql,
    topics,
    topics_sql,
    words,
    words_sql,
)
from tests.support import assert_same_result, run_duckdb_query

SQL_BY_JOB = {
    deliveries.feed_deliveries: deliveries_sql.FEED_DELIVERIES,
    deliveries.route_messages: deliveries_sql.ROUTE_MESSAGES,
    deliveries.update_audience: deliveries_sql.UPDATE_AUDIENCE,
    deliveries.inbox_latest: deliveries_sql.INBOX_LATEST,
    followers.follower_sets: followers_sql.FOLLOWER_SETS,
    followers.follower_changelog: followers_sql.FOLLOWER_CHANGELOG,
    followers.follow_intervals: followers_sql.FOLLOW_INTERVALS,
    followers.follower_growth_daily: followers_sql.FOLLOWER_GROWTH_DAILY,
    network.top_followees: network_sql.TOP_FOLLOWEES,
    network.follow_suggestions: network_sql.FOLLOW_SUGGESTIONS,
    orders.expensive_orders: orders_sql.EXPENSIVE_ORDERS,
    orders.product_lists: orders_sql.PRODUCT_LISTS,
    orders.purchased_products: orders_sql.PURCHASED_PRODUCTS,
    orders.products_by_user: orders_sql.PRODUCTS_BY_USER,
    orders.products_by_initial: orders_sql.PRODUCTS_BY_INITIAL,
    orders.products_by_user_window: orders_sql.PRODUCTS_BY_USER_WINDOW,
    orders.late_window_count: orders_sql.LATE_WINDOW_COUNT,
    payments.paid_orders: payments_sql.PAID_ORDERS,
    payments.merge_order_timeline: payments_sql.MERGE_ORDER_TIMELINE,
    payments.order_outcomes: payments_sql.ORDER_OUTCOMES,
    payments.unmatched_payments: payments_sql.UNMATCHED_PAYMENTS,
    payments.repeat_paid_orders: payments_sql.REPEAT_PAID_ORDERS,
    payments.paid_revenue_daily: payments_sql.PAID_REVENUE_DAILY,
    pricing.orders_with_profile: pricing_sql.ORDERS_WITH_PROFILE,
    pricing.discounted_orders: pricing_sql.DISCOUNTED_ORDERS,
    pricing.latest_profiles: pricing_sql.LATEST_PROFILES,
    pricing.user_discounts: pricing_sql.USER_DISCOUNTS,
    pricing.profile_history: pricing_sql.PROFILE_HISTORY,
    pricing.discount_drift: pricing_sql.DISCOUNT_DRIFT,
    pricing.latest_discounts: pricing_sql.LATEST_DISCOUNTS,
    products.top_products_by_profile: products_sql.TOP_PRODUCTS_BY_PROFILE,
    products.product_pairs: products_sql.PRODUCT_PAIRS,
    sequences.resequence: sequences_sql.RESEQUENCE,
    sequences.sequence_check: sequences_sql.SEQUENCE_CHECK,
    sequences.pending_messages: sequences_sql.PENDING_MESSAGES,
    sequences.sequence_gaps: sequences_sql.SEQUENCE_GAPS,
    sequences.sequence_backlog: sequences_sql.SEQUENCE_BACKLOG,
    sequences.reorder_impact: sequences_sql.REORDER_IMPACT,
    sequences.reused_numbers: sequences_sql.REUSED_NUMBERS,
    topics.decode_messages: topics_sql.DECODE_MESSAGES,
    topics.decode_orders: topics_sql.DECODE_ORDERS,
    topics.rejected_records: topics_sql.REJECTED_RECORDS,
    topics.key_mismatches: topics_sql.KEY_MISMATCHES,
    topics.encode_messages: topics_sql.ENCODE_MESSAGES,
    topics.compact_table_topics: topics_sql.COMPACT_TABLE_TOPICS,
    topics.log_lateness: topics_sql.LOG_LATENESS,
    deliveries.unread_on_connect: deliveries_sql.UNREAD_ON_CONNECT,
    network.follower_triangles: network_sql.FOLLOWER_TRIANGLES,
    words.word_count: words_sql.WORD_COUNT,
    words.word_count_changelog: words_sql.WORD_COUNT_CHANGELOG,
    words.word_count_increments: words_sql.WORD_COUNT_INCREMENTS,
    words.top_words_daily: words_sql.TOP_WORDS_DAILY,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_logs(spark, small_data, job):
    assert_same_result(
        job(spark, small_data), run_duckdb_query(small_data, SQL_BY_JOB[job])
    )


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_data, at_scale, job
):
    expected = run_duckdb_query(awkward_data, SQL_BY_JOB[job])
    assert expected.num_rows > 0
    assert_same_result(job(spark, awkward_data), expected)
