"""Run a corpus job over the tables of a data folder, and publish its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.llm.queries import JOBS
from millrace.session import build_spark_session
from millrace.sources.scratch import Workspace
from millrace.sources.stores import publish


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m millrace.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder in which to publish the result"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_spark_session(
        f"millrace {options.job}"
    )
    with Workspace(spark) as workspace, workspace.capturing():
        publish(
            JOBS[options.job](spark, options.data), f"{options.output}/{options.job}"
        ).show(truncate=60)


if __name__ == "__main__":
    main()
