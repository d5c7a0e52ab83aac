import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.skew import BROADCAST_BYTES_SETTING, MIN_SLICE_ROWS_SETTING
from millrace.session import build_spark_session, overriding
from millrace.sources.stores import COMPACT_AFTER_SETTING
from tests.awkward_logs import write_edge_case_logs
from tests.support import to_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_spark_session("millrace tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir: Path = tmp_path_factory.mktemp("awkward")
    write_edge_case_logs(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic logs and the generated edge-case logs."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small inputs: slice and salt keys, and disable broadcast joins."""
    settings = {
        MIN_SLICE_ROWS_SETTING: "3",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture
def frequent_snapshots(spark: SparkSession) -> Iterator[None]:
    with overriding(spark, {COMPACT_AFTER_SETTING: "2"}):
        yield


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    return lambda schema, rows: spark.createDataFrame(to_arrow_table(schema, rows))


@pytest.fixture
def rows_read(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Callable[[], object]], int]:
    """Return a helper that runs an action and counts the rows read by its tasks, using a dedicated event log."""

    def count_input_rows(action: Callable[[], object]) -> int:
        jvm = spark._jvm
        sc = spark._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for path in log_dir.rglob("events_*")
            for line in path.read_bytes().splitlines()
        ]
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        assert task_metrics
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    return count_input_rows
