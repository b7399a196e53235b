"""Command-line interface: `python -m intakeboard NAME ...` runs any query, job, stream or model by name."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from intakeboard.functions.families import Family
from intakeboard.jobs import changes, daily, ingest, outbox, quality, summaries
from intakeboard.models import outcomes, recommendations, segments
from intakeboard.plans import (
    audiences,
    cancellations,
    catalogue,
    estimates,
    figures,
    forms,
    people,
    report,
    seats,
    stages,
    steps,
    trends,
)
from intakeboard.session import get_or_create_session
from intakeboard.settings import Bands, Settings
from intakeboard.sources.admissions import Admissions
from intakeboard.sources.database import Database
from intakeboard.streaming import activity, alerts, counts

_MODULES = [
    *(daily, outbox, ingest, quality, changes, summaries),
    *(counts, alerts, activity),
    *(
        report,
        catalogue,
        steps,
        trends,
        people,
        audiences,
        seats,
        cancellations,
        forms,
        estimates,
        figures,
        stages,
    ),
    *(outcomes, segments, recommendations),
]
_DATE_ARG_HELP = {
    "first_day": "first date to fill",
    "last_day": "last date to fill",
    "report_date": "date of the snapshot",
}
# Parameters the CLI can supply. A public function that requires no others is exposed as a command.
_SUPPORTED_PARAMS = {
    "spark",
    "source",
    "data",
    "database",
    "settings",
    "destination",
    "feeds",
    "dump_folder",
    "redo",
    *_DATE_ARG_HELP,
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        if _required_params(func) <= _SUPPORTED_PARAMS
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    func = discover_commands()[args.command]
    params = inspect.signature(func).parameters
    param_values = {**vars(args), "settings": read_settings(args.settings, args.as_of)}
    if "database" in params or param_values.get("from_database"):
        param_values["database"] = param_values["source"] = Database.from_environment()
    param_values["spark"] = get_or_create_session()
    if "data" in params:
        param_values["data"] = Admissions(
            param_values["spark"], param_values["source"], param_values["settings"]
        )

    result_df = func(
        **{name: param_values[name] for name in params if name in _SUPPORTED_PARAMS}
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def read_settings(path: Path | None, as_of: datetime | None) -> Settings:
    """Load `Settings` from an optional TOML file. The run time is `as_of`, falling back to the file's value, then now."""
    config = tomllib.loads(path.read_text("utf-8")) if path else {}
    config["as_of"] = as_of or config.get("as_of") or datetime.now(UTC)
    config["bands"] = Bands(**config.get("bands", {}))
    config["families"] = [Family(**family) for family in config.get("families", [])]
    return Settings(**config)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="intakeboard", description="Admissions reporting and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, func in discover_commands().items():
        description = inspect.getdoc(func)
        params = inspect.signature(func).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        add_arg = subparser.add_argument
        if "source" in params or "data" in params:
            add_source_arg = subparser.add_mutually_exclusive_group(
                required=True
            ).add_argument
            add_source_arg("--source", help="folder of the admissions tables")
            add_source_arg(
                "--from-database",
                action="store_true",
                help="read the database that INTAKEBOARD_DB_URL names",
            )
        if "destination" in params:
            add_arg("--destination", required=True, help="folder of the stored tables")
        if "feeds" in params:
            add_arg(
                "--feeds",
                required=True,
                help="folder with a subfolder of arriving Parquet files per table",
            )
        if "dump_folder" in params:
            add_arg("--dump-folder", required=True, help="folder of text dumps")
        for date_param in _DATE_ARG_HELP.keys() & params.keys():
            add_arg(
                f"--{date_param.replace('_', '-')}",
                type=date.fromisoformat,
                help=_DATE_ARG_HELP[date_param],
            )
        if "redo" in params:
            add_arg(
                "--redo",
                action="store_true",
                help="also run the dates that are stored already",
            )
        add_arg(
            "--as-of",
            type=datetime.fromisoformat,
            help="time of the run, UTC unless it has an offset (default: now)",
        )
        add_arg("--settings", type=Path, help="TOML file of settings")
        add_arg(
            "--output",
            help="new folder to write the result to as Parquet, instead of printing it",
        )
        add_arg(
            "--rows", type=int, default=20, help="number of rows to print (default: 20)"
        )
    return parser


def _required_params(func: Callable[..., object]) -> set[str]:
    params = inspect.signature(func).parameters.values()
    return {param.name for param in params if param.default is param.empty}
