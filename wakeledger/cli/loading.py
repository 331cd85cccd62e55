"""Commands for loading and merging input data, and for table maintenance."""

from argparse import Action, ArgumentError, Namespace

from wakeledger.cli import options
from wakeledger.cli.options import get_requested_runs, get_warehouse
from wakeledger.functions.times import is_in_dates
from wakeledger.jobs import loads, merges
from wakeledger.jobs.adoption import adopt_histories
from wakeledger.jobs.compaction import TARGET_FILE_BYTES, compact_stores
from wakeledger.plans.history import import_increments
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.tables import read_validated

_MERGES = {
    "consumption": merges.merge_consumption,
    "report_increments": merges.merge_increments,
    "roster": merges.merge_rosters,
}


def add_commands(subparsers: Action) -> None:
    """Register this module's subcommands."""
    parser = options.add_command(subparsers, open_history, options.warehouse_option)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--from-table", metavar="TABLES", help="folder of hours_history.parquet"
    )
    source_group.add_argument(
        "--from-reports", metavar="TABLES", help="folder of noon_reports.parquet"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable time"
    )

    parser = options.add_command(
        subparsers, adopt, options.warehouse_option, options.header_option
    )
    for flag in ("--ledger", "--boiler-history", "--hours-history"):
        parser.add_argument(
            flag, metavar="CSV", help="the file, or a folder of its pieces"
        )
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="quarantine skipped records and list unreadable values instead of failing",
    )

    parser = options.add_command(subparsers, ingest_files, options.warehouse_option)
    parser.add_argument(
        "folder", help="folder of CSV files, each with a header of its own"
    )

    parser = options.add_command(
        subparsers, clean, options.warehouse_option, options.tables_option
    )
    options.run_options(parser)
    parser.add_argument(
        "--strict", action="store_true", help="fail if any row is invalid"
    )

    parser = options.add_command(
        subparsers, merge, options.warehouse_option, options.tables_option
    )
    parser.add_argument("table", choices=_MERGES)

    parser = options.add_command(subparsers, compact, options.warehouse_option)
    parser.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="wanted size (default: %(default)s)",
    )
    parser.add_argument(
        "--keep",
        type=int,
        default=1,
        help="hours versions to keep (default: %(default)s)",
    )

    options.add_command(subparsers, superseded, options.warehouse_option)


def open_history(arguments: Namespace) -> None:
    """Load the initial hours history that later increments are merged into."""
    warehouse = get_warehouse(arguments)
    if arguments.from_reports:
        reports_df = read_validated(
            warehouse.spark, arguments.from_reports, "noon_reports"
        )
        stored_df = loads.rebuild_opening_history(warehouse, reports_df)
    else:
        raw_df = read_validated(warehouse.spark, arguments.from_table, "hours_history")
        stored_df, parse_error_counts = loads.load_opening_history(
            warehouse, raw_df, arguments.strict
        )
        print(
            "Unreadable: {times} times and {durations} durations.".format(
                **parse_error_counts
            )
        )
    print(f"Stored {stored_df.count()} rows.")


def adopt(arguments: Namespace) -> None:
    """Import histories from cumulative CSV files, or apply corrections to an earlier import."""
    paths = arguments.ledger, arguments.boiler_history, arguments.hours_history
    if not any(paths):
        raise ArgumentError(None, "name at least one history to adopt")
    adopt_histories(
        get_warehouse(arguments), *paths, dict(arguments.header), not arguments.lenient
    )


def ingest_files(arguments: Namespace) -> None:
    """Ingest vessel consumption files, matching columns by header and quarantining bad records."""
    stored_df = loads.ingest_consumption_files(
        get_warehouse(arguments), arguments.folder
    )
    print(f"Stored {stored_df.count()} rows.")


def clean(arguments: Namespace) -> None:
    """Cast and store valid consumption rows for all machines, and quarantine invalid rows.

    If no run date is given, clean all batches.
    """
    runs = get_requested_runs(arguments)
    warehouse = get_warehouse(arguments)
    consumption_df = read_validated(warehouse.spark, arguments.tables, "consumption")
    if runs:
        consumption_df = consumption_df.filter(is_in_dates(runs))
    loads.load_consumption(warehouse, consumption_df, arguments.strict)


def merge(arguments: Namespace) -> None:
    """Merge the new batches of a table into its current state."""
    warehouse = get_warehouse(arguments)
    source_df = read_validated(warehouse.spark, arguments.tables, arguments.table)
    if arguments.table == "report_increments":
        source_df = import_increments(source_df)
    stored_df = _MERGES[arguments.table](warehouse, source_df, distinct_days(source_df))
    print(f"Stored {stored_df.count()} rows.")


def compact(arguments: Namespace) -> None:
    """Compact small daily files by month and expire old versions of the hours history."""
    superseded_dirs = compact_stores(
        get_warehouse(arguments), arguments.file_mb << 20, arguments.keep
    )
    print(f"Freed {len(superseded_dirs)} folders. The command superseded lists them.")


def superseded(arguments: Namespace) -> None:
    """List directories no longer referenced by any table or export, for retention cleanup."""
    for path in get_warehouse(arguments).superseded():
        print(path)
