"""CLI with one subcommand per workflow and job, exposing function parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from feedpulse.catalog import JOBS, WORKFLOWS
from feedpulse.session import build_session

COMMANDS = {**WORKFLOWS, **JOBS}
EXPORT_FORMATS = ("parquet", "orc", "json", "csv")


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] = COMMANDS
) -> None:
    parser = build_parser(offered)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("feedpulse").setLevel(logging.INFO)

    function = offered[options.command]
    param_names = [parameter.name for parameter in _get_command_parameters(function)]
    kwargs = {name: getattr(options, name) for name in param_names}
    try:
        result = function(build_session(options.master, dict(options.conf)), **kwargs)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog} {options.command}: {error}\n")

    if result is None:
        return
    if options.export:
        result.write.format(options.format).option("header", True).save(options.export)
    else:
        result.show(options.rows, truncate=False)


def build_parser(offered: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedpulse", description="Engagement analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in offered.items():
        text = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        for parameter in _get_command_parameters(function):
            _add_option(subparser, parameter)
        if inspect.signature(function).return_annotation is DataFrame:
            group = subparser.add_argument_group("result")
            group.add_argument(
                "--rows", type=int, default=20, help="how many rows to print"
            )
            group.add_argument(
                "--export", metavar="FOLDER", help="write all rows to a new folder"
            )
            group.add_argument("--format", choices=EXPORT_FORMATS, default="parquet")
    return parser


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_args = get_args(parameter.annotation)
    if get_origin(parameter.annotation) is Literal:
        kwargs = {"choices": type_args}
    else:
        kwargs = {"type": type_args[0] if type_args else parameter.annotation}
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
