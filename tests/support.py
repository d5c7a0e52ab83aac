"""Test helpers for building small logs and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from millrace.sources.logs import Log

START = datetime(2025, 1, 1, tzinfo=UTC)

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp that is the given number of seconds after START."""
    return START + timedelta(seconds=seconds)


def long_key(number: int) -> bytes:
    return number.to_bytes(8, "big", signed=True)


def to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def append_to_log(data_dir: Path, log: Log, rows: Iterable[tuple]) -> str:
    """Append one Parquet file to a log under data_dir and return the log's path."""
    log_dir = Path(log.location(str(data_dir)))
    log_dir.mkdir(parents=True, exist_ok=True)
    temp_file = log_dir / ".writing"
    pq.write_table(to_arrow_table(log.schema, rows), temp_file)
    # The streaming file source orders files by modification time, so no two may share a millisecond.
    next_mtime = max(path.stat().st_mtime for path in log_dir.iterdir()) + 0.002
    os.utime(temp_file, (next_mtime, next_mtime))
    temp_file.rename(log_dir / f"part-{len(list(log_dir.iterdir())):04}.parquet")
    return str(log_dir)


def run_duckdb_query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in data_dir registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows output by its Parquet scans. Requires a non-adaptive plan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(index)
        for index in range(leaves.size())
        if "parquet" in leaves.apply(index).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance because summation order varies."""
    actual_table = actual.toArrow()
    assert _columns(actual_table) == _columns(expected)
    actual_rows = collect_sorted_rows(actual_table)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that orders nulls first and NaN last."""
    return [
        (0, 0) if value is None else (1, value) if value == value else (2, 0)
        for value in row
    ]
