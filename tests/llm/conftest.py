from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for any schema. Each name in ``clashing`` adds a string column holding that name."""

    def create_df(schema: str, rows, clashing: str = "") -> DataFrame:
        extra_columns = clashing.split()
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(
                ", ".join([schema, *(f"`{name}` string" for name in extra_columns)])
            )
        )
        records = [
            dict(zip(arrow_schema.names, [*row, *extra_columns], strict=True))
            for row in rows
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df
