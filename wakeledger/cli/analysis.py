"""Commands for running queries, training and scoring models, and viewing the run log."""

import inspect
from argparse import Action, ArgumentError, ArgumentParser, Namespace

from pyspark.sql import DataFrame

from wakeledger.cli import options
from wakeledger.cli.options import get_requested_runs, get_warehouse
from wakeledger.functions.times import is_in_dates
from wakeledger.jobs import training
from wakeledger.queries.catalog import discover_queries
from wakeledger.session import get_session
from wakeledger.sources.tables import read_tables

_MODELS = ("boiler-rate", "missing-reports")


def add_commands(subparsers: Action) -> None:
    """Register this module's subcommands."""
    options.add_command(subparsers, queries)
    parser = options.add_command(
        subparsers, query, options.tables_option, _output_option
    )
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see: queries"
    )
    parser.add_argument(
        "--date",
        **options.DATE,
        help="the run date, split or horizon of a query that has one",
    )

    model_options = options.warehouse_option, options.tables_option, _output_option
    parser = options.add_command(subparsers, train, *model_options)
    parser.add_argument("model", choices=_MODELS)
    parser.add_argument(
        "--split",
        **options.DATE,
        required=True,
        help="first run to test on instead of learn from",
    )
    parser = options.add_command(subparsers, score, *model_options)
    parser.add_argument("model", choices=_MODELS)
    parser.add_argument(
        "--run-date", **options.DATE, required=True, help="the run to score"
    )

    log_options = options.warehouse_option, options.run_options, _output_option
    options.add_command(subparsers, log, *log_options)


def queries(_arguments: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(arguments: Namespace) -> None:
    """Run a named query."""
    query_fn = discover_queries()[arguments.name]
    date_args = [arguments.date] if arguments.date else []
    if date_args and len(inspect.signature(query_fn).parameters) < 3:
        raise ArgumentError(None, f"{arguments.name} takes no date")
    _write_or_show(query_fn(get_session(), arguments.tables, *date_args), arguments)


def train(arguments: Namespace) -> None:
    """Train and save a model, then score the held-out runs."""
    warehouse = get_warehouse(arguments)
    roster_df, consumption_df = read_tables(
        warehouse.spark, arguments.tables, "roster", "consumption"
    )
    if arguments.model == "boiler-rate":
        scored_df = training.train_boiler_rate(
            warehouse, consumption_df, arguments.split
        )
    else:
        scored_df = training.train_missing_reports(
            warehouse, roster_df, consumption_df, arguments.split
        )
    _write_or_show(scored_df, arguments)


def score(arguments: Namespace) -> None:
    """Score one run with a saved model."""
    warehouse = get_warehouse(arguments)
    run_date = arguments.run_date
    roster_df, consumption_df = read_tables(
        warehouse.spark, arguments.tables, "roster", "consumption"
    )
    if arguments.model == "boiler-rate":
        scored_df = training.score_boiler_rate(
            warehouse, consumption_df.filter(is_in_dates([run_date]))
        )
    else:
        scored_df = training.forecast_missing_reports(
            warehouse, roster_df, consumption_df, run_date
        )
    _write_or_show(scored_df, arguments)


def log(arguments: Namespace) -> None:
    """Show the logged job steps, most recent first."""
    log_df = get_warehouse(arguments).log.read(get_requested_runs(arguments) or None)
    _write_or_show(
        log_df.drop("attempt").orderBy("logged_at", ascending=False), arguments
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write all rows to this new Parquet folder, not the screen",
    )


def _write_or_show(rows: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(truncate=60)
