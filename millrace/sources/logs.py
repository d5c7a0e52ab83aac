"""Input logs and their schemas.

Every log has ``pos``, the arrival position in a sequence shared by all logs, and ``ts``, the event
time set by the producer. Storage order is arbitrary, so jobs order rows by these columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Log:
    """A Parquet log, stored as ``<name>.parquet`` (a file or a directory) in a data directory."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full log from ``data_dir``."""
        return self.read_at(spark, self.location(data_dir))

    def read_at(self, spark: SparkSession, location: str) -> DataFrame:
        """Read all records currently stored at ``location``."""
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(location)
        )

    def stream(
        self, spark: SparkSession, location: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream records from ``location`` as files arrive, oldest file first."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(location)


DOCUMENTS = Log("documents", "doc_id long, text string")
TEXT_LINES = Log("text_lines", "pos long, text string, ts timestamp")
FEED_MESSAGES = Log(
    "feed_messages",
    "pos long, stream_id long, seq long, kind string, src long, dst long, ts timestamp",
)
USER_ORDERS = Log(
    "user_orders",
    "pos long, order_id string, user_id string, products array<string>, amount double, ts timestamp",
)
PROFILE_LOG = Log(
    "profile_log", "pos long, user_id string, profile string, ts timestamp"
)
DISCOUNT_LOG = Log(
    "discount_log", "pos long, profile string, factor double, ts timestamp"
)
PAYMENTS = Log("payments", "pos long, order_id string, status string, ts timestamp")
TOPIC_RECORDS = Log(
    "topic_records",
    "pos long, topic string, partition_no int, record_key binary, record_value binary, ts timestamp",
)
