"""Run a predefined query on input tables, or use `tables` to run a job on live tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from scorekeep import operations
from scorekeep.plans import discover_queries, get_public_functions
from scorekeep.session import build_session

ARGUMENT_PARSERS = {int: int, datetime: datetime.fromisoformat}
INPUTS_HELP = "folder that holds the input tables, or catalog:<schema>"
ARGUMENT_HELP = {
    "sf_dir": INPUTS_HELP,
    "inputs": INPUTS_HELP,
    "schema": "catalog schema that holds the tables",
    "feed": "folder in which Parquet files arrive",
    "progress": "durable folder for the streams' checkpoints",
}


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters of `function`, excluding the leading Spark session."""
    return list(inspect.signature(function).parameters.values())[1:]


def add_command(subparsers, name: str, function: Callable) -> None:
    """Register `function` as a subcommand.

    Required parameters become positional arguments; those with defaults become options.
    """
    parser = subparsers.add_parser(
        name, help=function.__doc__, description=function.__doc__
    )
    parser.set_defaults(function=function)
    for param in _get_command_parameters(function):
        arg_type = ARGUMENT_PARSERS.get(param.annotation, str)
        help_text = ARGUMENT_HELP.get(param.name)
        if param.default is param.empty:
            metavar = "inputs" if param.name == "sf_dir" else param.name
            parser.add_argument(
                param.name, type=arg_type, metavar=metavar, help=help_text
            )
        else:
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
                help=help_text or "default: %(default)s",
            )
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    parser.add_argument(
        "--vertical", action="store_true", help="print one line per column"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorekeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    tables_parser = subparsers.add_parser(
        "tables", help="Run a job on the live tables of a schema."
    )
    job_subparsers = tables_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_public_functions(operations).items():
        add_command(job_subparsers, name, job)
    for name, query in discover_queries().items():
        add_command(subparsers, name, query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected query or job."""
    run_command(_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run a command registered by `add_command`, and print or save its result if it has one."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scorekeep").setLevel(logging.INFO)

    values = [
        getattr(args, param.name) for param in _get_command_parameters(args.function)
    ]
    result = args.function(build_session(args.master), *values)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False, vertical=args.vertical)
