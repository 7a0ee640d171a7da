"""Command line: ``python -m cashloom PLAN SOURCE``, with the plan's arguments as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from cashloom.catalog import PLANS
from cashloom.errors import LedgerError
from cashloom.session import build_session
from cashloom.sources.tables import Folders

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: partial(json.loads, parse_float=Decimal),
    Sequence: json.loads,
}
_HELP = {
    "actor": "who is logged as making the change",
    "assignments": "new values by column, as a JSON object",
    "end": "last day of the range, yyyy-MM-dd",
    "entry_type": "income, expense or each",
    "interval": "keep following the table's folder this often, such as '5 minutes'",
    "now": "time of the change; give the same one to repeat a run safely",
    "on_error": "quarantine bad rows, or raise to refuse the whole batch",
    "output": "folder to write to, instead of a new one in the shared work folder",
    "renames": "a JSON list of [name, type, new name, new type]",
    "start": "first day of the range, yyyy-MM-dd",
    "text_format": "json or csv",
    "user_id": "one user, instead of all",
    "where": "SQL condition on a transaction's columns",
}
# The plan defaults for these options are examples and must never modify a real ledger implicitly.
_REQUIRED_OPTIONS = ("where", "assignments", "renames")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a plan, show or save its result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    plan = PLANS[options.pop("plan")]
    master = options.pop("master")
    save_path = options.pop("save")
    file_format = options.pop("format")
    num_rows = options.pop("show")
    source = options.pop("source")
    inputs = options.pop("inputs")
    logging.basicConfig()
    logging.getLogger("cashloom").setLevel(logging.INFO)
    try:
        result = plan(
            build_session(master), Folders(source, inputs or source), **options
        )
    except (LedgerError, AnalysisException) as error:
        print("error:", str(error).strip().splitlines()[0], file=sys.stderr)
        return 1
    if save_path:
        result.write.format(file_format).option("header", True).save(save_path)
    else:
        result.show(num_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cashloom", description="Run a report or job on a ledger."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        description = inspect.getdoc(plan).replace("``", "")
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("source", help="folder with the ledger's tables")
        command.add_argument(
            "--inputs", help="folder with the input tables, if not the source"
        )
        _, _, *parameters = inspect.signature(plan).parameters.values()
        for parameter in parameters:
            _add_option(command, parameter)
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        command.add_argument(
            "--format", default="parquet", help="file format for --save"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    required = parameter.name in _REQUIRED_OPTIONS and bool(parameter.default)
    default = (
        datetime.now().replace(microsecond=0) if name == "now" else parameter.default
    )
    default_help = "" if required or default is None else " (default: %(default)s)"
    command.add_argument(
        f"--{name.replace('_', '-')}",
        type=_get_value_parser(parameter.annotation),
        required=required,
        default=default,
        help=(_HELP.get(name, "") + default_help).strip(),
    )


def _get_value_parser(annotation: object) -> Callable[[str], object]:
    """Return the function that parses a string into the annotated type."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    value_type = get_origin(annotation) or annotation
    return _PARSERS.get(value_type, value_type)
