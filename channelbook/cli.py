"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from channelbook.errors import InputError
from channelbook.plans import (
    attribution,
    audits,
    channels,
    customers,
    forecasts,
    loading,
    planning,
    profit,
    reports,
    streams,
    vouchers,
)
from channelbook.session import start_session
from channelbook.settings.periods import Period
from channelbook.sources.feeds import Feed
from channelbook.sources.sinks import write_csv, write_table

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    forecasts,
    planning,
    profit,
    loading,
    attribution,
    audits,
    channels,
    vouchers,
    customers,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*JOB_MODULES)

_WRITERS = {"parquet": write_table, "csv": write_csv}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.name not in ("spark", "input_dir", "output")
    ]


def _writes_own_output(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    date_kwargs = {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: %(default)s",
    }
    if option.annotation is Period:
        parser.add_argument(
            "--from", dest="first_day", default=option.default.start, **date_kwargs
        )
        parser.add_argument(
            "--to", dest="last_day", default=option.default.end, **date_kwargs
        )
    elif option.annotation is Feed:
        parser.add_argument(
            "--arrivals", help="folder that receives files, if not the input"
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )
        parser.add_argument(
            "--vacuum", action="store_true", help="drop this run's old versions"
        )
    elif option.annotation in (date, date | None):
        parser.add_argument(flag, default=option.default, **date_kwargs)
    elif option.annotation == Sequence[date]:
        parser.add_argument(
            flag, nargs="+", default=option.default, **date_kwargs | {"help": None}
        )
    elif option.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = str if option.default is None else type(option.default)
        parser.add_argument(
            flag, type=arg_type, default=option.default, help="default: %(default)s"
        )


def _get_option_value(args: argparse.Namespace, option: inspect.Parameter) -> object:
    if option.annotation is Period:
        return Period(args.first_day, args.last_day)
    if option.annotation is Feed:
        trigger_options = (args.files_per_batch, args.every)
        return Feed(args.arrivals, *trigger_options, args.vacuum)
    return getattr(args, option.name)


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "channelbook"
) -> argparse.ArgumentParser:
    """Build the argument parser for the ``program`` package, with one subcommand per job."""
    summary = inspect.getdoc(sys.modules[program]).splitlines()[0]
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", help="folder for the results; without it they are shown"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=120, metavar="ROWS", help="rows to show"
        )
        if not _writes_own_output(job):
            subparser.add_argument("--format", choices=_WRITERS, default="parquet")
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "channelbook",
) -> int:
    """Run one job and return the exit code: 0 on success, 2 for invalid input or settings."""
    args = build_parser(jobs, program).parse_args(argv)
    try:
        _run_job(jobs[args.job], args)
    except InputError as error:
        message = str(error)
    except SparkRuntimeException as error:
        # Evaluation is lazy, so a value of the wrong type only fails when a task reads it.
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        message = error.getMessageParameters()["errorMessage"]
    else:
        return 0
    print(f"{program}: {message}", file=sys.stderr)
    return 2


def _run_job(job: Job, args: argparse.Namespace) -> None:
    options = {
        option.name: _get_option_value(args, option) for option in _get_job_options(job)
    }
    if _writes_own_output(job):
        options["output"] = args.output
    result_df = job(start_session(args.master), args.input, **options)
    if not args.output:
        result_df.show(args.show, truncate=40)
    elif not _writes_own_output(job):
        _WRITERS[args.format](result_df, f"{args.output}/{args.job}.{args.format}")
