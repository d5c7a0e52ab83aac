"""Compare each deterministic streaming job's output with its reference SQL query."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans import pricing_sql
from millrace.session import overriding
from millrace.sources import stores
from millrace.sources.files import FileSystem
from millrace.sources.scratch import CHECKPOINT_SETTING
from millrace.streaming import (
    archive,
    buyer_totals,
    feed,
    followers,
    order_views,
    orders,
    paid_orders,
    payments,
    pricing,
    rekey,
    replay,
    results_sql,
    sequences,
    sessions,
    words,
)
from tests.support import assert_same_result, run_duckdb_query

SQL_BY_JOB = {
    archive.stream_archive_log: results_sql.ARCHIVE_TOTALS,
    feed.feed_delivery_app: results_sql.PUBLISHED_DELIVERIES,
    feed.ordered_feed_app: results_sql.ORDERED_DELIVERIES,
    feed.stream_feed_warm_start: results_sql.WARM_START_DELIVERIES,
    followers.followers_app: results_sql.PUBLISHED_FOLLOWER_SETS,
    followers.stream_follow_edge_upsert: results_sql.FOLLOW_EDGES,
    order_views.order_views_app: results_sql.ORDER_VIEW_TOTALS,
    orders.stream_drop_resent_orders: results_sql.CLEAN_ORDERS,
    paid_orders.paid_orders_app: results_sql.PUBLISHED_PAID_ORDERS,
    payments.stream_unpaid_orders: results_sql.UNPAID_ORDERS,
    pricing.stream_profile_upsert: pricing_sql.LATEST_PROFILES,
    pricing.stream_orders_with_profile: results_sql.ORDERS_WITH_KNOWN_PROFILE,
    pricing.stream_live_discounts: results_sql.ORDERS_WITH_KNOWN_DISCOUNT,
    sequences.resequence_app: results_sql.ORDERED_RECORDS,
    sequences.stream_sequence_branches: results_sql.BRANCH_TOTALS,
    buyer_totals.buyer_totals_app: results_sql.BUYER_TOTALS,
    rekey.rekey_orders_app: results_sql.REKEYED_ORDERS,
    sessions.stream_order_sessions: results_sql.ORDER_SESSIONS,
    words.word_count_app: results_sql.PUBLISHED_WORD_COUNTS,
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
def test_matches_sql_on_edge_cases_after_crash_recovery(
    spark, awkward_data, crashes, job
):
    expected = run_duckdb_query(awkward_data, SQL_BY_JOB[job])
    assert expected.num_rows > 0
    with overriding(spark, {replay.SEGMENTS_SETTING: "3"}):
        assert_same_result(job(spark, awkward_data), expected)
    assert len(crashes) == 1


@parametrize_jobs
def test_matches_sql_with_split_hot_keys_and_cleans_up_intermediate_tables(
    spark, awkward_data, at_scale, job
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    assert_same_result(
        job(spark, awkward_data), run_duckdb_query(awkward_data, SQL_BY_JOB[job])
    )
    assert {
        path.name.split("-")[0]
        for path in set(checkpoint_dir.glob("*/*")) - existing_paths
    } == {"output", "state"}


@pytest.mark.parametrize(
    "job",
    [feed.ordered_feed_app, paid_orders.paid_orders_app],
    ids=lambda job: job.__name__,
)
def test_matches_sql_with_state_compaction(
    spark, awkward_data, frequent_snapshots, job
):
    with overriding(spark, {replay.SEGMENTS_SETTING: "6"}):
        assert_same_result(
            job(spark, awkward_data), run_duckdb_query(awkward_data, SQL_BY_JOB[job])
        )


@pytest.mark.parametrize(
    "job",
    [feed.ordered_feed_app, buyer_totals.buyer_totals_app],
    ids=lambda job: job.__name__,
)
def test_matches_sql_with_chunked_or_range_state_scans(
    spark, awkward_data, monkeypatch, job
):
    for name, value in {
        "SCANNED_WHOLE_BYTES": 0,
        "BYTES_PER_SCAN": 1,
        "KEYS_PER_SCAN": 2,
        "MAX_SCANS": 3,
    }.items():
        monkeypatch.setattr(stores, name, value)
    assert_same_result(
        job(spark, awkward_data), run_duckdb_query(awkward_data, SQL_BY_JOB[job])
    )


@pytest.fixture
def crashes(monkeypatch) -> list[Exception]:
    """Inject a failure after the first write of a replayed job's second batch, then restart the job."""
    errors, attempted_paths = [], []
    original_rename = FileSystem.rename
    original_catch_up = replay.catch_up

    def failing_rename(fs, source, target):
        if errors or Path(target).name != "batch=1":
            return original_rename(fs, source, target)
        attempted_paths.append(target)
        if attempted_paths[0] == target:
            original_rename(fs, source, target)
        raise OSError("the test cut the power")

    def catch_up_with_retry(*args):
        try:
            original_catch_up(*args)
        except StreamingQueryException as error:
            assert "the test cut the power" in str(error)
            errors.append(error)
            original_catch_up(*args)

    monkeypatch.setattr(FileSystem, "rename", failing_rename)
    monkeypatch.setattr(replay, "catch_up", catch_up_with_retry)
    return errors
