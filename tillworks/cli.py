"""Command-line interface: one subcommand per job, with its keyword-only parameters exposed as options."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks import storage
from tillworks.errors import JobError, ValidationError
from tillworks.jobs import (
    batch_flow,
    consumer_groups,
    customers,
    datasets,
    event_log,
    partitioning,
    predictions,
    quality,
    reconciliation,
    revenue,
    services,
    streams,
)
from tillworks.session import build_session
from tillworks.sinks.files import Outputs

Job = Callable[..., DataFrame]

_MODULES = (
    quality,
    datasets,
    revenue,
    batch_flow,
    customers,
    partitioning,
    event_log,
    streams,
    consumer_groups,
    services,
    reconciliation,
    predictions,
)
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

# The command fails if any result row matches the job's condition, so a scheduler can halt the pipeline.
FAILURE_CONDITIONS = {
    quality.database_count_check: "result = 'FAIL'",
    datasets.export_source_files: "NOT identical",
    consumer_groups.replay_full_history: "NOT replays_identical",
    consumer_groups.audit_crash_recovery: "final_lag != 0",
    reconciliation.validate_rollup: "result = 'FAIL'",
    reconciliation.reconcile_batch_stream: "result = 'FAIL'",
    reconciliation.reconcile_three_way: "result = 'FAIL'",
    reconciliation.event_flow_end_to_end: "NOT held",
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    parser.add_argument(
        flag,
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help=None if parameter.default is None else f"default: {parameter.default}",
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillworks", description="Sales and event analytics for an online shop."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "source", help="input folder, several separated by commas, or a JDBC URL"
        )
        subparser.add_argument(
            "output",
            nargs="?",
            help="output folder; without one the result is only shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run(
    spark: SparkSession, job: Job, source: str, output: str | None, **options
) -> None:
    """Run a job and show its first rows. If the job takes no `output` but one is given, write `<job>.parquet`."""
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output, **options)
    else:
        result = job(spark, source, **options)
        if output:
            result = Outputs(spark, output).parquet(job.__name__, result)
    result.show()
    if (
        job in FAILURE_CONDITIONS
        and not result.where(FAILURE_CONDITIONS[job]).isEmpty()
    ):
        raise ValidationError(
            f"{job.__name__} found rows where {FAILURE_CONDITIONS[job]}."
        )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the CLI and return the exit code: 1 on a job error or failed validation, otherwise 0."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    spark = build_session(f"tillworks {job_name}")
    try:
        run(spark, jobs[job_name], **options)
    except JobError as error:
        print(f"tillworks: {error}", file=sys.stderr)
        return 1
    finally:
        storage.release_scratch(spark)
    return 0
