"""Commands for the streaming jobs."""

from argparse import Action, ArgumentError, ArgumentParser, Namespace
from datetime import datetime
from functools import partial

from wakeledger.cli import options
from wakeledger.cli.options import (
    get_boiler_filter,
    get_database,
    deliveries_of,
    get_extract_rules,
    get_requested_runs,
    get_warehouse,
)
from wakeledger.jobs.cylinder_oil import full_history_job, published_increments
from wakeledger.jobs.generator_boiler import GeneratorBoilerJob
from wakeledger.jobs.hours import HoursJob
from wakeledger.schemas import TABLES
from wakeledger.sources.markers import CONTROL_FEED
from wakeledger.sources.warehouse import Warehouse
from wakeledger.streaming.consumption import BoilerAlerts, BoilerWindows, MachinesPerDay
from wakeledger.streaming.enrichment import EnrichedReports
from wakeledger.streaming.reports import PropellingTotals, ReportingGaps
from wakeledger.streaming.runner import read_file_stream
from wakeledger.streaming.triggers import (
    RETRY_SECONDS,
    SNAPSHOT_HOUR,
    ControlTrigger,
    IncrementTrigger,
)

# Maps each live table to its streaming job class and source tables.
_LIVE_TABLES = {
    "propelling-totals": (PropellingTotals, ["noon_reports"]),
    "reporting-gaps": (ReportingGaps, ["noon_reports"]),
    "enriched-reports": (EnrichedReports, ["noon_reports", "engine_info", "feed_rate"]),
    "machines-per-day": (MachinesPerDay, ["consumption"]),
    "boiler-alerts": (BoilerAlerts, ["consumption"]),
    "boiler-windows": (BoilerWindows, ["consumption"]),
}


def add_commands(subparsers: Action) -> None:
    """Register this module's subcommands."""
    stream_options = options.warehouse_option, _add_interval_option
    options.add_command(
        subparsers,
        announce,
        options.warehouse_option,
        partial(options.run_options, required=True),
    )
    input_options = partial(options.tables_option, required=False), options.csv_option
    parser = options.add_command(
        subparsers, watch_deliveries, *stream_options, *input_options
    )
    options.extract_options(parser)
    options.boiler_options(parser)
    _watcher_options(parser)
    parser.add_argument(
        "--with-hours", action="store_true", help="run the hours job as well"
    )
    parser.set_defaults(snapshot_hour=SNAPSHOT_HOUR)

    options.add_command(subparsers, watch_increments, *stream_options, _watcher_options)

    parser = options.add_command(
        subparsers, live, *stream_options, options.tables_option
    )
    parser.add_argument("table", choices=_LIVE_TABLES)
    parser.add_argument(
        "--horizon",
        type=datetime.fromisoformat,
        help="the time up to which gaps are measured",
    )


def announce(arguments: Namespace) -> None:
    """Write a marker signaling that a run's daily inputs are complete."""
    get_warehouse(arguments).markers.announce(
        CONTROL_FEED, get_requested_runs(arguments)
    )


def watch_deliveries(arguments: Namespace) -> None:
    """Run the generator-boiler job and the extract for each input batch marked complete."""
    if not (arguments.tables or (arguments.csv and arguments.database)):
        raise ArgumentError(
            None, "without --tables, both --csv and --database are required"
        )
    warehouse = get_warehouse(arguments)
    trigger = ControlTrigger(
        GeneratorBoilerJob(warehouse, get_boiler_filter(arguments)),
        partial(deliveries_of, arguments),
        get_database(arguments),
        get_extract_rules(arguments),
        _build_hours_job(warehouse, arguments) if arguments.with_hours else None,
    )
    trigger.follow(warehouse.markers.stream(), arguments.every, arguments.retry_seconds)


def watch_increments(arguments: Namespace) -> None:
    """Merge each increment published by the extract into the hours history and export the result."""
    warehouse = get_warehouse(arguments)
    job = _build_hours_job(warehouse, arguments)
    trigger = IncrementTrigger(job, lambda: published_increments(warehouse))
    trigger.follow(warehouse.markers.stream(), arguments.every, arguments.retry_seconds)


def live(arguments: Namespace) -> None:
    """Update a live table as new files arrive in its source table directories."""
    job_factory, source_tables = _LIVE_TABLES[arguments.table]
    if job_factory is ReportingGaps:
        if not arguments.horizon:
            raise ArgumentError(None, "reporting-gaps needs a --horizon")
        job_factory = partial(job_factory, horizon=arguments.horizon)
    warehouse = get_warehouse(arguments)
    job = job_factory(warehouse.spark, warehouse.path(f"live/{arguments.table}"))
    streams = (
        read_file_stream(
            warehouse.spark, f"{arguments.tables}/{table}.parquet", TABLES[table]
        )
        for table in source_tables
    )
    job.start(*streams, every=arguments.every).awaitTermination()


def _build_hours_job(warehouse: Warehouse, arguments: Namespace) -> HoursJob:
    return full_history_job(
        warehouse, None, arguments.carry_over, dict(arguments.header)
    )


def _watcher_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--carry-over", action="store_true", help="as for the command hours"
    )
    options.header_option(parser)
    parser.add_argument(
        "--retry-seconds",
        type=int,
        default=RETRY_SECONDS,
        help="with --every, try the open runs again this often, and those that keep failing "
        "ever more rarely (default: %(default)s)",
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for new files this often, such as '10 minutes'; "
        "by default, take what has arrived and stop",
    )
