"""Command-line interface. Failed commands exit with a non-zero status."""

import argparse
from collections.abc import Sequence

import wakeledger
from wakeledger.cli import analysis, daily, loading, watching
from wakeledger.sources.run_queue import RunInProgress


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = argparse.ArgumentParser(prog="wakeledger", description=wakeledger.__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (daily, loading, watching, analysis):
        module.add_commands(subparsers)
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except argparse.ArgumentError as error:
        arguments.parser.error(str(error))
    except RunInProgress as error:
        raise SystemExit(f"{parser.prog}: {error}") from error
