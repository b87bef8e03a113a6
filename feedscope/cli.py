"""Command-line interface: `python -m feedscope JOB DATA_DIR [options]`. A job's keyword-only parameters become options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from feedscope.functions.dates import Period
from feedscope.plans import (
    audience,
    campaigns,
    dashboards,
    etl,
    experiments,
    extracts,
    forecasts,
    ingest,
    reports,
    split_checks,
    streams,
)
from feedscope.session import build_session

JOB_MODULES = (
    etl,
    ingest,
    extracts,
    dashboards,
    audience,
    reports,
    experiments,
    split_checks,
    campaigns,
    forecasts,
    streams,
)

_PARSERS = {date: date.fromisoformat, Period: Period.parse}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="feedscope", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds the input tables, or catalog:NAMESPACE",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--master", help="such as 'local[8]'; by default that of spark-submit"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, data_dir, save_path, num_rows = (
        options.pop(key) for key in ("job", "data_dir", "save", "show")
    )
    spark = build_session(f"feedscope {job_name}", options.pop("master"))
    result_df = discover_jobs(modules)[job_name](spark, data_dir, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows, truncate=60)


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    # A scheduled run must never fall back to the sample dates, or write its tables where later runs cannot find them.
    selects_dates = (
        isinstance(parameter.default, date | Period) and parameter.name != "anomaly"
    )
    is_required = selects_dates or parameter.name == "output_dir"
    options = (
        {"required": True}
        if is_required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if param_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Mapping:
        return {**options, "action": _StorePairs, "nargs": "*", "metavar": "NAME=VALUE"}
    if get_origin(param_type) is Sequence:
        return {**options, "type": get_args(param_type)[0], "nargs": "*"}
    return {**options, "type": _PARSERS.get(param_type, param_type)}
