"""Catalog-wide tests for empty input handling, query plans and the CLI."""

import contextlib
import io
import re

import pytest

from millrace import cli
from millrace.catalog import JOBS, LIVE_JOBS
from millrace.plans import deliveries, orders, pricing, sequences
from millrace.sources import logs
from millrace.sources.stores import read_published
from millrace.streaming.words import read_word_counts
from tests.support import append_to_log, collect_sorted_rows


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for log in vars(logs).values():
        if isinstance(log, logs.Log):
            append_to_log(data_dir, log, [])
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_logs_produce_no_rows(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        sequences.resequence,
        sequences.pending_messages,
        pricing.orders_with_profile,
        pricing.profile_history,
    ],
    ids=lambda job: job.__name__,
)
def test_ordered_jobs_shuffle_once_without_hot_keys(spark, small_data, job):
    assert count_shuffles(get_query_plan(job(spark, small_data))) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    assert "GreaterThanOrEqual(amount,1000.0)" in get_query_plan(
        orders.expensive_orders(spark, small_data)
    )
    assert "struct<user_id:string,products:array<string>>" in get_query_plan(
        orders.products_by_user(spark, small_data)
    )


def test_fan_out_stays_in_jvm_and_ranks_before_shuffle(spark, small_data, at_scale):
    plan = get_query_plan(deliveries.inbox_latest(spark, small_data))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert re.search(r"row_number\(\), 20, Partial", plan)


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * (len(JOBS) + len(LIVE_JOBS))


def test_cli_publishes_job_result(spark, small_data, tmp_path):
    cli.main(
        ["run", "products_by_user", "--data", small_data, "--output", str(tmp_path)]
    )
    published_df = read_published(spark, f"{tmp_path}/products_by_user")
    assert collect_sorted_rows(published_df) == collect_sorted_rows(
        orders.products_by_user(spark, small_data)
    )


def test_cli_starts_streaming_job(spark, small_data, tmp_path):
    dir_args = ["--output", f"{tmp_path}/output", "--state", f"{tmp_path}/state"]
    cli.main(
        [
            "start",
            "word_count",
            "--input",
            logs.TOPIC_RECORDS.location(small_data),
            *dir_args,
        ]
    )
    assert read_word_counts(spark, f"{tmp_path}/output").count() > 0
    with pytest.raises(SystemExit):
        cli.main(["start", "live_discounts", "--input", "only-one", *dir_args])
