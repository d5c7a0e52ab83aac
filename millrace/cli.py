"""The command line: list the jobs, run one over stored logs, or start a live one."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from millrace.catalog import JOBS, LIVE_JOBS
from millrace.session import build_spark_session
from millrace.sources.scratch import clear_scratch
from millrace.sources.stores import publish
from millrace.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_jobs()
        return
    if options.command == "start" and len(options.input) != len(
        input_names := _get_input_names(LIVE_JOBS[options.job])
    ):
        parser.error(f"{options.job} takes these inputs: {' '.join(input_names)}")
    try:
        options.parameters = _parse_job_params(
            (JOBS if options.command == "run" else LIVE_JOBS)[options.job], options.set
        )
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.getActiveSession() or build_spark_session(
        f"millrace {options.job}"
    )
    try:
        options.action(spark, options)
    finally:
        clear_scratch(spark)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    writes_tables = "output" in inspect.signature(job).parameters
    result = job(
        spark,
        options.data,
        **options.parameters,
        **({"output": options.output} if writes_tables else {}),
    )
    if options.output and not writes_tables:
        result = publish(result, f"{options.output}/{options.job}")
    result.show(truncate=60)


def _start(spark: SparkSession, options: argparse.Namespace) -> None:
    trigger_config = TriggerConfig(
        timedelta(seconds=options.every) if options.every else None,
        options.max_files,
        options.max_records,
    )
    start_fn = LIVE_JOBS[options.job]
    start_fn(
        spark,
        *options.input,
        options.output,
        options.state,
        trigger_config,
        **options.parameters,
    ).awaitTermination()


def _get_param_parsers(job: Callable) -> dict[str, Callable[[str], object]]:
    """Map a job's optional parameters to the functions that parse their values."""
    parsers = {
        str: str,
        int: int,
        float: float,
        timedelta: lambda text: timedelta(seconds=float(text)),
    }
    return {
        name: parsers[param_type]
        for name, parameter in inspect.signature(job).parameters.items()
        for param_type in typing.get_args(parameter.annotation)
        or [parameter.annotation]
        if param_type in parsers
        and parameter.default is not parameter.empty
        and name != "output"
    }


def _parse_job_params(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    parsers = _get_param_parsers(job)
    raw_params = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := raw_params.keys() - parsers.keys():
        raise ValueError(
            f"cannot set {', '.join(sorted(unknown))}; this job takes: {' '.join(parsers) or 'nothing'}"
        )
    return {name: parsers[name](value) for name, value in raw_params.items()}


def _print_jobs() -> None:
    for name, job in JOBS.items():
        print(f"run {name}\n    {_format_job_summary(job)}")
    for name, start_fn in LIVE_JOBS.items():
        print(
            f"start {name} --input {' '.join(_get_input_names(start_fn))}\n    {_format_job_summary(start_fn)}"
        )


def _format_job_summary(job: Callable) -> str:
    summary = inspect.getdoc(job).splitlines()[0]
    parsers = _get_param_parsers(job)
    return f"{summary} [--set {', '.join(parsers)}]" if parsers else summary


def _get_input_names(start_fn: Callable) -> list[str]:
    names = list(inspect.signature(start_fn).parameters)
    return [name.upper() for name in names[1 : names.index("output")]]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser(
        "run", help="run a job over stored logs and show its first rows"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the logs"
    )
    run_parser.add_argument(
        "--output", help="the folder in which to publish the job's tables"
    )
    run_parser.set_defaults(action=_run_job)

    start_parser = subparsers.add_parser(
        "start", help="start or resume a streaming job"
    )
    start_parser.add_argument("job", choices=LIVE_JOBS, metavar="JOB")
    start_parser.add_argument(
        "--input", required=True, nargs="+", help="the location of each input log"
    )
    start_parser.add_argument(
        "--output", required=True, help="the folder for the job's logs and tables"
    )
    start_parser.add_argument(
        "--state", required=True, help="the folder for the job's checkpoint and state"
    )
    start_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; without it, catch up and stop",
    )
    start_parser.add_argument(
        "--max-files", type=int, help="the most files per batch and input"
    )
    start_parser.add_argument(
        "--max-records", type=int, help="the most records per batch from Kafka"
    )
    start_parser.set_defaults(action=_start)
    for subparser in (run_parser, start_parser):
        help_text = "give one of the job's parameters, such as a topic's name; durations are in seconds"
        subparser.add_argument(
            "--set", action="append", default=[], metavar="NAME=VALUE", help=help_text
        )
    return parser
