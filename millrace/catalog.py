"""Registry of jobs by name, used by the CLI and by schedulers."""

from millrace.plans import (
    deliveries,
    followers,
    models,
    network,
    orders,
    payments,
    pricing,
    products,
    sequences,
    topics,
    words,
)
from millrace.streaming import archive as live_archive
from millrace.streaming import buyer_totals as live_buyer_totals
from millrace.streaming import feed as live_feed
from millrace.streaming import followers as live_followers
from millrace.streaming import forward as live_forward
from millrace.streaming import order_views as live_order_views
from millrace.streaming import orders as live_orders
from millrace.streaming import paid_orders as live_paid_orders
from millrace.streaming import payments as live_payments
from millrace.streaming import pricing as live_pricing
from millrace.streaming import rekey as live_rekey
from millrace.streaming import sequences as live_sequences
from millrace.streaming import sessions as live_sessions
from millrace.streaming import words as live_words

# Called as ``job(spark, data_dir)``; each returns a DataFrame.
JOBS = {
    job.__name__: job
    for job in (
        deliveries.feed_deliveries,
        deliveries.route_messages,
        deliveries.update_audience,
        deliveries.inbox_latest,
        deliveries.unread_on_connect,
        deliveries.approx_sender_reach,
        followers.follower_sets,
        followers.follower_changelog,
        followers.follow_intervals,
        followers.follower_growth_daily,
        models.payment_likelihood,
        models.product_recommendations,
        network.top_followees,
        network.follow_suggestions,
        network.follower_rank,
        network.follower_components,
        network.relay_hops,
        network.follower_triangles,
        network.follower_communities,
        orders.expensive_orders,
        orders.product_lists,
        orders.purchased_products,
        orders.products_by_user,
        orders.products_by_initial,
        orders.products_by_user_window,
        orders.late_window_count,
        payments.paid_orders,
        payments.merge_order_timeline,
        payments.order_outcomes,
        payments.unmatched_payments,
        payments.repeat_paid_orders,
        payments.paid_revenue_daily,
        payments.approx_payment_delays,
        payments.payment_states,
        pricing.orders_with_profile,
        pricing.discounted_orders,
        pricing.latest_profiles,
        pricing.user_discounts,
        pricing.profile_history,
        pricing.discount_drift,
        pricing.latest_discounts,
        products.top_products_by_profile,
        products.product_pairs,
        products.approx_product_buyers,
        sequences.resequence,
        sequences.sequence_check,
        sequences.pending_messages,
        sequences.sequence_gaps,
        sequences.sequence_backlog,
        sequences.reorder_impact,
        sequences.reused_numbers,
        topics.decode_messages,
        topics.decode_orders,
        topics.rejected_records,
        topics.key_mismatches,
        topics.encode_messages,
        topics.encode_orders,
        topics.compact_table_topics,
        topics.log_lateness,
        words.word_count,
        words.word_count_changelog,
        words.word_count_increments,
        words.top_words_daily,
        words.approx_frequent_words,
        live_archive.stream_archive_log,
        live_feed.feed_delivery_app,
        live_feed.ordered_feed_app,
        live_feed.stream_feed_warm_start,
        live_followers.followers_app,
        live_followers.stream_follow_edge_upsert,
        live_order_views.order_views_app,
        live_orders.stream_window_count,
        live_orders.stream_drop_resent_orders,
        live_paid_orders.paid_orders_app,
        live_payments.stream_order_payment_pairs,
        live_payments.stream_unpaid_orders,
        live_pricing.stream_profile_upsert,
        live_pricing.stream_orders_with_profile,
        live_pricing.stream_live_discounts,
        live_sequences.resequence_app,
        live_sequences.stream_sequence_branches,
        live_buyer_totals.buyer_totals_app,
        live_rekey.rekey_orders_app,
        live_sessions.stream_order_sessions,
        live_words.word_count_app,
    )
}

# Called as ``start_fn(spark, *inputs, output, state, trigger_config)``; each returns a streaming query.
LIVE_JOBS = {
    start_fn.__name__.removeprefix("start_"): start_fn
    for start_fn in (
        live_archive.start_archive,
        live_feed.start_feed_delivery,
        live_feed.start_ordered_feed,
        live_feed.start_warm_feed,
        live_followers.start_followers,
        live_followers.start_follow_edge_upsert,
        live_forward.start_forward,
        live_order_views.start_order_views,
        live_orders.start_window_count,
        live_orders.start_drop_resent_orders,
        live_paid_orders.start_paid_orders,
        live_payments.start_order_payment_pairs,
        live_payments.start_unpaid_orders,
        live_pricing.start_profile_upsert,
        live_pricing.start_orders_with_profile,
        live_pricing.start_live_discounts,
        live_sequences.start_resequence,
        live_sequences.start_sequence_branches,
        live_buyer_totals.start_buyer_totals,
        live_rekey.start_rekey_orders,
        live_sessions.start_order_sessions,
        live_words.start_word_count,
    )
}
