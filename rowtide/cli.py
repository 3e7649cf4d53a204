"""Command-line interface that runs a job by name and exposes its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.errors import RowtideError
from rowtide.jobs import (
    access,
    customer_reports,
    event_reports,
    evolution,
    feeds,
    imports,
    migration,
    production_reports,
    profiles,
    reads,
    setup,
    statements,
    streams,
    upkeep,
)
from rowtide.plans.checkpoints import checkpoint_scope
from rowtide.session import build_session

Job = Callable[..., DataFrame]

JOB_MODULES = (
    setup,
    reads,
    statements,
    feeds,
    evolution,
    migration,
    imports,
    access,
    upkeep,
    profiles,
    customer_reports,
    production_reports,
    event_reports,
    streams,
)


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowtide", description="Jobs on system-versioned tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="folder that holds the inputs")
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in _get_job_parameters(job):
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if isinstance(default, bool):
                option_kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                option_kwargs = {"type": str if default is None else type(default)}
            job_parser.add_argument(
                option, default=default, help="default: %(default)s", **option_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the requested job and return the exit code: 0 on success, or 1 if it raises `RowtideError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("rowtide")
    logger.setLevel(logging.INFO)

    job = jobs()[args.job]
    spark = spark or build_session(args.master)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    try:
        with checkpoint_scope(spark):
            result_df = job(spark, args.data_dir, **job_kwargs)
            if args.result:
                result_df.write.parquet(args.result)
            else:
                result_df.show(truncate=40)
    except RowtideError as error:
        logger.error("%s was refused: %s", args.job, error)
        return 1
    return 0


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
