"""Commands for the daily batch jobs."""

from argparse import Action, ArgumentError, Namespace
from datetime import date
from functools import partial

from wakeledger.cli import options
from wakeledger.cli.options import (
    get_boiler_filter,
    get_database,
    filter_delivered_runs,
    deliveries_of,
    get_extract_rules,
    get_requested_runs,
    get_warehouse,
)
from wakeledger.jobs.audit import DAILY_JOBS, GENERATOR_BOILER_JOB
from wakeledger.jobs.cylinder_oil import full_history_job, published_increments
from wakeledger.jobs.dashboards import (
    export_generator_boiler,
    export_hours_history,
    export_hours_months,
)
from wakeledger.jobs.extract import run_extract
from wakeledger.jobs.generator_boiler import GeneratorBoilerJob
from wakeledger.jobs.hours import HoursJob
from wakeledger.jobs.snapshots import snapshot_missing_reports
from wakeledger.plans.history import BookingRules
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.inputs import Deliveries, list_csv_runs
from wakeledger.sources.tables import read_validated
from wakeledger.sources.warehouse import Warehouse


def add_commands(subparsers: Action) -> None:
    """Register this module's subcommands."""
    date_required = options.warehouse_option, partial(
        options.run_options, required=True
    )
    date_optional = options.warehouse_option, options.run_options
    source_options = (
        partial(options.tables_option, required=False),
        options.extract_options,
    )

    options.add_command(subparsers, extract, *date_required, *source_options)
    for parser in (
        options.add_command(subparsers, hours, *date_optional, options.tables_option),
        options.add_command(subparsers, cylinder_oil, *date_required, *source_options),
    ):
        parser.add_argument(
            "--carry-over",
            action="store_true",
            help="let a vessel's first report in an increment follow its last one in the history",
        )
        parser.add_argument(
            "--export", action="store_true", help="also export the history as CSV"
        )
        options.header_option(parser)

    parser = options.add_command(
        subparsers, generator_boiler, *date_optional, options.boiler_options
    )
    input_group = parser.add_mutually_exclusive_group(required=True)
    options.tables_option(input_group, required=False)
    options.csv_option(input_group)
    input_group.add_argument(
        "--files",
        nargs=3,
        metavar=("CONSUMPTION", "ROSTER", "VOYAGES"),
        help="the three CSV files, or folders of pieces, of the one run given by --run-date",
    )
    parser.add_argument("--no-export", action="store_true", help="skip the CSV exports")
    parser.add_argument(
        "--force",
        action="store_true",
        help="store even the runs that the audit objects to",
    )

    options.add_command(
        subparsers, restate_boiler, *date_optional, options.boiler_options
    )
    options.add_command(subparsers, snapshot, *date_required)

    parser = options.add_command(
        subparsers, export, options.warehouse_option, options.header_option
    )
    parser.add_argument(
        "--sorted",
        action="store_true",
        help="also export the whole hours history in one order",
    )

    parser = options.add_command(subparsers, open_runs, options.warehouse_option)
    parser.add_argument(
        "--dismiss", **options.DATE, help="stop retrying the runs of this date"
    )


def extract(arguments: Namespace) -> None:
    """Enrich recent noon reports and publish them as a CSV increment with a completion marker."""
    runs = get_requested_runs(arguments)
    run_extract(
        get_warehouse(arguments),
        get_database(arguments),
        runs,
        get_extract_rules(arguments),
    )
    _print_finished_runs(runs)


def hours(arguments: Namespace) -> None:
    """Merge the report_increments table into the hours history.

    If no run date is given, apply all pending increments.
    """
    runs = get_requested_runs(arguments)
    warehouse = get_warehouse(arguments)
    rules = BookingRules(carry_over=arguments.carry_over)
    job = HoursJob(warehouse, rules=rules, export_headers=_export_headers(arguments))
    increments_df = read_validated(
        warehouse.spark, arguments.tables, "report_increments"
    )
    if runs:
        runs = filter_delivered_runs(runs, distinct_days(increments_df))
        job.run(increments_df, runs)
    else:
        runs = job.catch_up(increments_df)
    _print_finished_runs(runs)


def cylinder_oil(arguments: Namespace) -> None:
    """Run the extract and merge its increment into the hours history."""
    runs = get_requested_runs(arguments)
    warehouse = get_warehouse(arguments)
    run_extract(warehouse, get_database(arguments), runs, get_extract_rules(arguments))
    job = full_history_job(
        warehouse, None, arguments.carry_over, _export_headers(arguments)
    )
    job.run(published_increments(warehouse), runs)
    _print_finished_runs(runs)


def generator_boiler(arguments: Namespace) -> None:
    """Update and export the compliance ledger and boiler history, and archive the inputs.

    If no run date is given, process all unfinished runs that have input data.
    """
    requested_runs = get_requested_runs(arguments)
    warehouse = get_warehouse(arguments)
    boiler_filter = get_boiler_filter(arguments)
    job = GeneratorBoilerJob(
        warehouse, boiler_filter, not arguments.no_export, arguments.force
    )
    if arguments.files:
        if len(requested_runs) != 1:
            raise ArgumentError(None, "--files needs exactly one --run-date")
        job.run_files(requested_runs[0], arguments.files)
        _print_runs_unless_held(warehouse, requested_runs)
        return
    if arguments.csv:
        delivered_runs = list_csv_runs(warehouse.spark, arguments.csv)
    else:
        delivered_runs = Deliveries.from_folder(
            warehouse.spark, arguments.tables, requested_runs or None
        ).runs()
    if requested_runs:
        runs = filter_delivered_runs(requested_runs, delivered_runs)
    else:
        runs = warehouse.log.unfinished(GENERATOR_BOILER_JOB, delivered_runs)
    job.run(partial(deliveries_of, arguments), runs)
    _print_runs_unless_held(warehouse, runs)


def restate_boiler(arguments: Namespace) -> None:
    """Rebuild the boiler history from the archived inputs after a filter change.

    If no run date is given, reprocess all archived runs.
    """
    requested_runs = get_requested_runs(arguments)
    job = GeneratorBoilerJob(get_warehouse(arguments), get_boiler_filter(arguments))
    _print_finished_runs(
        job.restate(requested_runs[0], requested_runs[-1])
        if requested_runs
        else job.restate()
    )


def export(arguments: Namespace) -> None:
    """Refresh all CSV exports from the stored tables, e.g. after runs that skipped exporting."""
    warehouse = get_warehouse(arguments)
    runs = {None, *warehouse.ledger.days(), *warehouse.boiler_history.days()}
    export_generator_boiler(warehouse, runs)
    if warehouse.hours_history.labels():
        export_hours_months(warehouse, dict(arguments.header))
        if arguments.sorted:
            export_hours_history(
                warehouse, warehouse.hours_history.read(), dict(arguments.header)
            )


def open_runs(arguments: Namespace) -> None:
    """List the runs that have not succeeded yet. Watchers retry them unless they are parked."""
    run_log = get_warehouse(arguments).log
    for job in DAILY_JOBS:
        if arguments.dismiss:
            run_log.queue(job).settle({arguments.dismiss: None})
        for run, state in run_log.queue(job).waiting().items():
            parked_message = f"parked after {state.interruptions} interrupted attempts"
            status = (
                "under way"
                if state.busy
                else parked_message if state.parked else state.error or ""
            )
            print(f"{run}  {job}  failures: {state.failures}  {status}".rstrip())


def snapshot(arguments: Namespace) -> None:
    """Snapshot the ledger's missing reports as they were before each requested run."""
    runs = get_requested_runs(arguments)
    warehouse = get_warehouse(arguments)
    snapshot_missing_reports(warehouse, warehouse.ledger.read(), runs)
    _print_finished_runs(runs)


def _export_headers(arguments: Namespace) -> dict[str, str] | None:
    return dict(arguments.header) if arguments.export else None


def _print_runs_unless_held(warehouse: Warehouse, runs: list[date]) -> None:
    pending = warehouse.log.queue(GENERATOR_BOILER_JOB).waiting()
    if errors := [
        f"{run} stays open. {pending[run].error}" for run in runs if run in pending
    ]:
        raise SystemExit("\n".join(errors))
    _print_finished_runs(runs)


def _print_finished_runs(runs: list[date]) -> None:
    if len(runs) > 1:
        print(f"Finished {len(runs)} runs, from {runs[0]} to {runs[-1]}.")
    else:
        print(f"Finished the run of {runs[0]}." if runs else "No run was left to do.")
