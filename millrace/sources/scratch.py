"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and, unlike an RDD checkpoint,
supports column pruning.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.session import overriding
from millrace.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task that writes to fewer partitions than this keeps a file open for each and avoids sorting by partition.
MAX_OPEN_FILES = 8
# Sized so that all open files combined buffer no more than one default Parquet row group.
ROW_GROUP_BYTES = (128 << 20) // MAX_OPEN_FILES

_RUN_FOLDER = f"millrace-{uuid.uuid4().hex}"
_active_workspace: ContextVar["Workspace | None"] = ContextVar(
    "capturing", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="millrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's scratch directory, inside the shared directory."""
    return f"{get_shared_dir(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new scratch path."""
    return output or new_folder(spark, "output")


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames backed by it can no longer be read."""
    run_dir = f"{get_shared_dir(spark)}/{_RUN_FOLDER}"
    FileSystem(spark, run_dir).remove(run_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that reusing it avoids recomputation.

    The table is kept until :func:`clear_scratch` is called or the active workspace, if any, is closed.
    """
    workspace = _active_workspace.get()
    return (
        workspace.save(df)
        if workspace
        else _write_and_read(df, new_folder(df.sparkSession, "table"))
    )


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``partition_column`` to enable partition pruning.

    The column should have low cardinality. Empty strings in it are read back as null.
    """
    spark = df.sparkSession
    workspace = _active_workspace.get()
    location = workspace.new_folder() if workspace else new_folder(spark, "table")
    write_partitioned(df, partition_column, location)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def write_partitioned(df: DataFrame, partition_column: str, location: str) -> None:
    """Write ``df`` as Parquet partitioned by a low-cardinality column, preserving row order."""
    with overriding(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            partition_column
        ).parquet(location)


class Workspace:
    """Context manager that holds the intermediate tables of an iterative job or micro-batch and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._root = new_folder(spark, "work")
        self._files = FileSystem(spark, self._root)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._files.remove(self._root)

    @contextmanager
    def capturing(self) -> Iterator[None]:
        """Make this the active workspace within a block, so that :func:`materialize` writes its tables here."""
        token = _active_workspace.set(self)
        try:
            yield
        finally:
            _active_workspace.reset(token)

    def new_folder(self) -> str:
        """Return a unique path that is deleted with the workspace."""
        return f"{self._root}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df``, then delete the ``replacing`` table if it belongs to this workspace."""
        location = f"{self._root}/{uuid.uuid4().hex}"
        table = _write_and_read(df, location)
        self._folders[table] = location
        if replacing in self._folders:
            self._files.remove(self._folders.pop(replacing))
        return table


def _write_and_read(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
