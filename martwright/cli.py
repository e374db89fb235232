"""Command-line interface: ``python -m martwright JOB ...``, with one subcommand per job.

Required job parameters become positional arguments, and parameters with defaults become options.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from martwright import streaming
from martwright.errors import LoadError
from martwright.plans import (
    epidemic,
    maintenance,
    patients,
    quality,
    sales,
    warehouse,
    workforce,
)
from martwright.session import build_session

JOB_PACKAGES = (
    warehouse,
    quality,
    sales,
    epidemic,
    patients,
    workforce,
    maintenance,
    streaming,
)
_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by ``packages``, keyed by name."""
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="martwright", description="Run a load or a report."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(packages).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> int:
    """Run one job. Return exit code 1 if a load is rejected or a stored table is missing."""
    arguments = vars(build_parser(packages).parse_args(argv))
    job, rows_to_show, output_path = (
        arguments.pop(name) for name in ("job", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = job(spark, **arguments)
    except (LoadError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows_to_show, truncate=False)
    return 0


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type = (*get_args(parameter.annotation), parameter.annotation)[0]
    options = {"type": _ARGUMENT_PARSERS.get(value_type, value_type)}
    if get_origin(parameter.annotation) is Literal:
        options = {"choices": get_args(parameter.annotation)}
    if get_origin(parameter.annotation) is tuple:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = "default: %(default)s" if parameter.default else None
        parser.add_argument(flag, default=parameter.default, help=help_text, **options)
