"""Build the CLI from the functions in ``commands``, ``streams`` and the query modules.

Each function takes the SparkSession first. Its remaining parameters become positional arguments
unless they are keyword-only or have a default, in which case they become options.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin, get_type_hints

from tierwise.cli import commands, streams
from tierwise.errors import DataError, RuleError, TableError
from tierwise.jobs import queries as jobs
from tierwise.measures import queries as measures
from tierwise.models import queries as models
from tierwise.plans import queries as plans
from tierwise.reports import queries as reports
from tierwise.session import build_session
from tierwise.streaming import queries as streaming

QUERY_MODULES = (jobs, plans, measures, reports, models, streaming)

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_ERROR_EXIT_CODE = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 2 if its arguments, data, rules or tables are invalid."""
    options = vars(build_parser().parse_args(argv))
    function, is_query, output = (
        options.pop(k, None) for k in ("function", "query", "output")
    )
    try:
        result = function(build_session(f"tierwise {function.__name__}"), **options)
    except (DataError, RuleError, TableError) as exc:
        print(f"tierwise: {exc}", file=sys.stderr)
        return _ERROR_EXIT_CODE
    if output:
        result.write.parquet(output)
    elif is_query:
        result.show(truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "tierwise", description="Rank players into support tiers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in iter_public_functions(commands, streams):
        _add_command(subparsers, function)

    query_parser = subparsers.add_parser(
        "query", help="Run a report or model on a warehouse folder."
    )
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="query", metavar="NAME"
    )
    for function in iter_public_functions(*QUERY_MODULES):
        command_parser = _add_command(query_subparsers, function)
        command_parser.add_argument(
            "--output", help="a new folder for the result; else it is previewed"
        )
    return parser


def iter_public_functions(*modules: ModuleType) -> Iterator[Callable]:
    """Yield each module's public functions in definition order, excluding imported ones."""
    for module in modules:
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                if not name.startswith("_"):
                    yield member


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    command_parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.split("\n")[0],
        description=description,
        epilog=inspect.getdoc(inspect.getmodule(function))
        .partition("\n\n")[2]
        .replace("``", ""),
    )
    command_parser.set_defaults(function=function)
    type_hints = get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        settings = _argument_settings(type_hints[name])
        if parameter.default is not parameter.empty:
            help_text = (
                None if parameter.default in (None, False) else "default: %(default)s"
            )
            command_parser.add_argument(
                flag, default=parameter.default, help=help_text, **settings
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            command_parser.add_argument(flag, required=True, **settings)
        else:
            command_parser.add_argument(name, **settings)
    return command_parser


def _argument_settings(type_hint: type) -> dict[str, object]:
    if get_origin(type_hint) is UnionType:
        return _argument_settings(get_args(type_hint)[0])
    if get_origin(type_hint) is Sequence:
        return {"nargs": "+", **_argument_settings(get_args(type_hint)[0])}
    return (
        {"action": "store_true"}
        if type_hint is bool
        else {"type": _ARGUMENT_PARSERS.get(type_hint, type_hint)}
    )
