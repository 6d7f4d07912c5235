"""Command-line interface with one subcommand per job in ``cardmart.plans``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from cardmart.plans import (
    analysis,
    cleaning,
    dashboards,
    databases,
    exploration,
    extraction,
    loads,
    maintenance,
    models,
    reports,
    streams,
    upkeep,
)
from cardmart.schema import DIMENSIONS, Dimension
from cardmart.session import get_session
from cardmart.sources.database import Database

_JOB_MODULES = (
    extraction,
    cleaning,
    loads,
    databases,
    upkeep,
    exploration,
    reports,
    dashboards,
    analysis,
    models,
    streams,
    maintenance,
)


class _AddSlicerValue(argparse.Action):
    def __call__(self, parser, namespace, text, option_string=None):
        attribute, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes ATTRIBUTE=VALUE")
        vars(namespace).setdefault(self.dest, {}).setdefault(attribute, []).append(
            value
        )


def _database(url: str) -> Database:
    """Build a ``Database`` from a JDBC URL.

    Credentials come from environment variables because command lines are visible to other users.
    """
    env_vars = {"user": "CARDMART_DB_USER", "password": "CARDMART_DB_PASSWORD"}
    credentials = {
        name: os.environ[key] for name, key in env_vars.items() if key in os.environ
    }
    return Database(url, credentials)


def _dimension(table: str) -> Dimension:
    for dimension in DIMENSIONS:
        if dimension.table == table:
            return dimension
    raise argparse.ArgumentTypeError(f"{table} is not a dimension")


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


# Maps each job parameter after the session and input folder to its CLI flag and argparse settings.
_OPTIONS = {
    "target": ("--target", {"help": "folder in which the job stores its tables"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on an unreadable file"},
    ),
    "database": ("--jdbc-url", {"type": _database, "help": "address of the database"}),
    "archive": ("--archive", {"help": "folder of the archive"}),
    "cutoff": (
        "--cutoff",
        {"type": date.fromisoformat, "help": "first due date that stays"},
    ),
    "every": (
        "--every",
        {"help": "keep running, with a batch per interval such as '5 minutes'"},
    ),
    "by": (
        "--by",
        {"nargs": "*", "metavar": "ATTRIBUTE", "help": "attributes to group by"},
    ),
    "slicers": (
        "--where",
        {
            "action": _AddSlicerValue,
            "metavar": "ATTRIBUTE=VALUE",
            "help": "slicer; may be repeated",
        },
    ),
    "dimensions": (
        "--dimensions",
        {"nargs": "*", "type": _dimension, "help": "tables to attach"},
    ),
    "n": ("--top", {"type": int, "help": "length of the ranking"}),
    "month": (
        "--month",
        {"type": _month, "metavar": "YYYY-MM", "help": "month to forecast"},
    ),
    "lags": (
        "--lags",
        {"type": int, "help": "earlier months that a forecast is made from"},
    ),
    "alert_share": (
        "--alert-share",
        {"type": float, "help": "share of purchases to flag"},
    ),
    "min_score": (
        "--min-score",
        {"type": float, "help": "least score of a flagged purchase"},
    ),
    "query": ("--query", {"help": "Spark SQL over the five warehouse tables"}),
    "table": ("--table", {"help": "name of a table in the target"}),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardmart", description="Run one Spark job.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, source, *parameters = inspect.signature(job).parameters.values()
        nargs = None if source.default is source.empty else "?"
        subparser.add_argument(source.name, nargs=nargs, help="folder to read")
        for parameter in parameters:
            flag, kwargs = _OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=argparse.SUPPRESS,
                **kwargs,
            )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--output", help="new folder to write the whole result to instead"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = vars(_build_parser(modules).parse_args(argv))
    job, num_rows, output_path, file_format = map(
        args.pop, ("job", "show", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardmart").setLevel(logging.INFO)

    result = job(get_session(), **args)
    if output_path:
        result.write.save(output_path, file_format, header=True)
    else:
        result.show(num_rows, truncate=False)
