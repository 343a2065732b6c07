"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from tieout.catalog import JOB_MODULES, all_jobs
from tieout.scope import DEFAULT_SCOPE, Period, Scope
from tieout.session import build_session
from tieout.sources.database import Database
from tieout.streaming.feeds import Inbox

_DESCRIPTION = "Reconcile a general ledger with a downstream system."


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _load_database_config(settings_file: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    return Database(**json.loads(Path(settings_file).read_text()))


# Maps a parameter's type annotation to its argparse type converter and metavar.
_OPTION_TYPES = {
    "str": (str, "TEXT"),
    "str | None": (str, "TEXT"),
    "int": (int, "N"),
    "float": (float, "NUMBER"),
    "date": (date.fromisoformat, "YYYY-MM-DD"),
    "timedelta": (_parse_seconds, "SECONDS"),
    "Inbox": (Inbox, "FOLDER"),
    "Database": (_load_database_config, "JSON_FILE"),
}


def _add_scope_options(subparser: argparse.ArgumentParser) -> None:
    period = DEFAULT_SCOPE.required_period()
    group = subparser.add_argument_group("scope")
    group.add_argument(
        "--period",
        nargs=2,
        metavar=("START", "END"),
        default=[str(period.start), str(period.end)],
        help="%(default)s",
    )
    group.add_argument("--account", default=DEFAULT_SCOPE.account, help="%(default)s")
    group.add_argument(
        "--products",
        nargs="+",
        default=list(DEFAULT_SCOPE.products),
        help="%(default)s",
    )
    group.add_argument(
        "--exclude-end",
        action="store_true",
        help="leave out requests at the period's end instant",
    )


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.annotation == "Scope":
            _add_scope_options(subparser)
            continue
        option = "--" + parameter.name.replace("_", "-")
        if parameter.annotation.startswith("Period"):
            subparser.add_argument(
                option,
                nargs=2,
                metavar=("START", "END"),
                required=parameter.default is not None,
            )
            continue
        if parameter.annotation == "bool":
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
            continue
        converter, metavar = _OPTION_TYPES[parameter.annotation]
        if parameter.default is parameter.empty:
            subparser.add_argument(
                option, type=converter, metavar=metavar, required=True
            )
        else:
            subparser.add_argument(
                option,
                type=converter,
                metavar=metavar,
                default=parameter.default,
                help="%(default)s",
            )
    subparser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the result to this new Parquet folder",
    )


def build_parser(
    modules: Sequence[str] = JOB_MODULES, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for every job in ``modules``."""
    parser = argparse.ArgumentParser(prog="tieout", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job, then save its result or print the first rows."""
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    if options.get("period"):
        try:
            options["period"] = Period.parse(*options["period"])
        except ValueError as error:
            parser.error(str(error))
    if "account" in options:
        period, account, products, exclude_end = map(
            options.pop, ("period", "account", "products", "exclude_end")
        )
        options["scope"] = Scope(period, account, tuple(products), not exclude_end)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=60)
