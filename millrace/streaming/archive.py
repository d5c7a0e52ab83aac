"""Archive all raw topics, partitioned by topic and day, for later replay."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import utc_day
from millrace.operators.skew import lookup
from millrace.sources.files import FileSystem
from millrace.sources.logs import TOPIC_RECORDS
from millrace.sources.stores import BATCH, empty_table
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)

TOPIC_PARTITION_COLUMN = "of_topic"


class Archive:
    """Raw records partitioned as ``of_topic=<name>/utc_day=<day>/batch=<number>`` and deduplicated by ``pos``.

    New records are deduplicated against the archive itself. This detects arbitrarily late duplicates, lets a
    retried batch write only the missing rows, and needs no state store. Each batch lists only the day partitions
    it touches. The topic is also stored in the data files, since an empty string cannot be a partition value.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._location = f"{output}/archive"
        self._files = FileSystem(spark, self._location)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read all records, or only those for ``days``, formatted as in the partition directory names."""
        schema = f"{TOPIC_RECORDS.schema}, {TOPIC_PARTITION_COLUMN} string, utc_day date, {BATCH} long"
        paths = [
            f"{self._location}/{topic_dir}"
            for topic_dir in self._topics_in(self._location)
        ]
        if days is not None:
            paths = list(
                filter(
                    self._files.exists,
                    (f"{path}/utc_day={day}" for day in days for path in paths),
                )
            )
        if not paths:
            return empty_table(self._spark, schema).drop(TOPIC_PARTITION_COLUMN)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._location)
            .parquet(*paths)
            .drop(TOPIC_PARTITION_COLUMN)
        )

    def add(self, batch: MicroBatch) -> None:
        days = [
            row[0]
            for row in batch.rows.selectExpr("string(utc_day)").distinct().collect()
        ]
        archived_positions = (
            self.read(days).filter(batch.spans_position()).select("pos")
        )
        new_records = lookup(batch.rows, archived_positions, ["pos"], how="left_anti")
        # One range shuffle co-locates duplicates, spreads a skewed day across tasks and limits the file count.
        sort_cols = [TOPIC_PARTITION_COLUMN, "utc_day", "pos"]
        partitioned = new_records.withColumn(
            TOPIC_PARTITION_COLUMN, F.col("topic")
        ).repartitionByRange(*sort_cols)
        self._commit(
            batch.number, partitioned.distinct().sortWithinPartitions(*sort_cols)
        )

    def _topics_in(self, path: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(path)
            if name.startswith(f"{TOPIC_PARTITION_COLUMN}=")
        ]

    def _commit(self, batch_id: int, records: DataFrame) -> None:
        with self._files.pending_folder(self._location) as staging_dir:
            records.write.partitionBy(TOPIC_PARTITION_COLUMN, "utc_day").parquet(
                staging_dir
            )
            for topic_dir in self._topics_in(staging_dir):
                for day_dir in self._files.names_in(f"{staging_dir}/{topic_dir}"):
                    partition_dir = f"{self._location}/{topic_dir}/{day_dir}"
                    self._files.make_folder(partition_dir)
                    self._files.rename(
                        f"{staging_dir}/{topic_dir}/{day_dir}",
                        f"{partition_dir}/{BATCH}={batch_id}",
                    )


def start_archive(
    spark: SparkSession,
    records: str,
    output: str,
    state: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every record, valid or not, to the :class:`Archive` at ``output``."""
    stream = TOPIC_RECORDS.stream(spark, records, pace.max_files).withColumn(
        "utc_day", utc_day("ts")
    )
    return start_foreach_batch(stream, Archive(spark, output).add, state, pace)


def stream_archive_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored raw log into the archive and return statistics per topic and UTC day."""
    run = replay(start_archive, [TOPIC_RECORDS.read(spark, data_dir)])
    return (
        Archive(spark, run.output)
        .read()
        .groupBy("topic", "utc_day")
        .agg(
            F.count("*").alias("n_records"),
            F.expr("count_if(record_value IS NULL) AS n_null_values"),
            F.expr("coalesce(sum(octet_length(record_value)), 0) AS value_bytes"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )
