"""Shared CLI options and helpers that build objects from the parsed arguments."""

import json
from argparse import Action, ArgumentError, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from wakeledger.plans.boiler import BoilerFilter, Thresholds
from wakeledger.plans.extract import ExtractRules
from wakeledger.plans.vessels import CODE_LISTS
from wakeledger.schemas import FULL_HOURS_HISTORY
from wakeledger.session import get_session
from wakeledger.sources.database import Database
from wakeledger.sources.inputs import Deliveries, ReportDatabase
from wakeledger.sources.warehouse import Warehouse

DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def add_command(
    subparsers: Action,
    handler: Callable[[Namespace], None],
    *options: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register ``handler`` as a subcommand of the same name, using its docstring as help text."""
    name = handler.__name__.replace("_", "-")
    summary = handler.__doc__.splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=handler.__doc__)
    parser.set_defaults(command=handler, parser=parser)
    for add_option in options:
        add_option(parser)
    return parser


def warehouse_option(parser: ArgumentParser) -> None:
    """Add the ``--warehouse`` option used by `get_warehouse`."""
    parser.add_argument(
        "--warehouse", required=True, help="path or URI of the stored outputs"
    )


def tables_option(parser: ArgumentParser, required: bool = True) -> None:
    """Add the ``--tables`` option for the input table directory."""
    parser.add_argument(
        "--tables", required=required, help="folder that holds <table>.parquet"
    )


def csv_option(parser: ArgumentParser) -> None:
    """Add the ``--csv`` option used by `deliveries_of` as an alternative to ``--tables``."""
    parser.add_argument(
        "--csv",
        metavar="FOLDER",
        help="read the deliveries from FOLDER/<run date>/<table>.csv instead of from --tables",
    )


def run_options(parser: ArgumentParser, required: bool = False) -> None:
    """Add the date range options used by `get_requested_runs`."""
    parser.add_argument("--run-date", **DATE, required=required, help="date of the run")
    parser.add_argument(
        "--until", **DATE, help="do every run from --run-date to this date"
    )


def extract_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_extract_rules` and `get_database`, except ``--tables``."""
    defaults = ExtractRules()
    parser.add_argument(
        "--lookback-days",
        type=int,
        default=defaults.lookback_days,
        help="how far before its date a run reaches (default: %(default)s)",
    )
    parser.add_argument(
        "--event-types",
        nargs="+",
        default=defaults.event_types,
        metavar="CODE",
        help="kinds of report to take (default: %(default)s)",
    )
    parser.add_argument(
        "--snapshot-hour",
        type=int,
        metavar="HOUR",
        help="leave out the reports entered from this hour of the run's date on",
    )
    parser.add_argument(
        "--code-list",
        **_rename_option_kwargs([code_list for _, code_list, _ in CODE_LISTS]),
        help="the database's own name for a code list, such as OWNERSHIP=FLEET_KIND",
    )
    parser.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="read the reports over JDBC instead of from --tables; a JSON file with the keys "
        "url and, optionally, options, table_names, column_names and readers",
    )


def boiler_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_boiler_filter`."""
    defaults = BoilerFilter()
    parser.add_argument(
        "--span",
        default=defaults.span_name,
        help="activity to keep (default: %(default)s)",
    )
    parser.add_argument(
        "--machine",
        type=int,
        default=defaults.machine_id,
        help="its code (default: %(default)s)",
    )
    parser.add_argument(
        "--above",
        type=float,
        nargs=3,
        metavar=("CELSIUS", "LOAD", "RATE"),
        help="keep only lines above this sea temperature, engine output and oil rate",
    )


def header_option(parser: ArgumentParser) -> None:
    """Add the ``--header`` option, which maps hours history columns to custom CSV headers."""
    parser.add_argument(
        "--header",
        **_rename_option_kwargs([*FULL_HOURS_HISTORY.names, "remarks"]),
        help="the site's own header for a column of the hours file, such as ownership=Fleet; "
        "remarks=Remarks adds that column to the export",
    )


def get_boiler_filter(arguments: Namespace) -> BoilerFilter:
    """Build the filter that selects rows for the boiler history."""
    thresholds = Thresholds(*arguments.above) if arguments.above else None
    return BoilerFilter(arguments.span, arguments.machine, thresholds)


def get_warehouse(arguments: Namespace) -> Warehouse:
    """Return the warehouse specified by ``--warehouse``."""
    return Warehouse(get_session(), arguments.warehouse)


def get_requested_runs(arguments: Namespace) -> list[date]:
    """Return the requested run dates, or an empty list if none were given."""
    start_date = arguments.run_date
    end_date = arguments.until or arguments.run_date
    if end_date is None:
        return []
    if start_date is None or end_date < start_date:
        raise ArgumentError(None, "--until needs a --run-date that is not later")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def filter_delivered_runs(requested: list[date], delivered: list[date]) -> list[date]:
    """Return the requested runs that have input data; raise `FileNotFoundError` if none do."""
    runs = [run for run in requested if run in delivered]
    if not runs:
        raise FileNotFoundError(
            f"nothing has been delivered from {requested[0]} to {requested[-1]}"
        )
    return runs


def deliveries_of(arguments: Namespace, runs: Collection[date]) -> Deliveries:
    """Read the daily inputs for ``runs``. The result may also include other runs."""
    if arguments.csv:
        return Deliveries.from_csv(get_session(), arguments.csv, runs)
    return Deliveries.from_folder(get_session(), arguments.tables, runs)


def get_extract_rules(arguments: Namespace) -> ExtractRules:
    """Build the rules that select which reports to extract."""
    return ExtractRules(
        arguments.lookback_days,
        arguments.event_types,
        arguments.snapshot_hour,
        dict(arguments.code_list),
    )


def get_database(arguments: Namespace) -> Database | Callable[[], ReportDatabase]:
    """Return the extract's data source. Credentials are read from a file, never from CLI args."""
    if arguments.database:
        return Database(**json.loads(arguments.database.read_text(encoding="utf-8")))
    if not arguments.tables:
        raise ArgumentError(None, "either --tables or --database is required")
    return partial(ReportDatabase.from_folder, get_session(), arguments.tables)


def _rename_option_kwargs(valid_names: Collection[str]) -> dict:
    """Return argparse kwargs for a repeatable option that maps one of ``valid_names`` to an alias."""

    def parse_mapping(text: str) -> tuple[str, str]:
        name, _, alias = text.partition("=")
        if name not in valid_names or not alias:
            raise ArgumentTypeError(
                f"expected NAME=OTHER with one of {', '.join(valid_names)}"
            )
        return name, alias

    return {
        "type": parse_mapping,
        "action": "append",
        "default": [],
        "metavar": "NAME=OTHER",
    }
