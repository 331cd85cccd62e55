"""End-to-end tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from tests.builders import day, values
from tests.compare import assert_matches_sql, read_export
from wakeledger.cli import main
from wakeledger.queries.catalog import discover_queries
from wakeledger.queries.definitions import load_sql_definition


@pytest.fixture
def run(warehouse, tiny_tables, capsys):
    """Run a CLI command and return its stdout. W and T expand to the warehouse and tables paths."""

    def run_command(command: str) -> str:
        placeholders = {"W": warehouse.root, "T": tiny_tables}
        main([placeholders.get(arg, arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_marker_triggers_all_three_jobs_once(run, warehouse):
    assert "Stored" in run("open-history --warehouse W --from-table T")
    for _ in range(2):
        run("announce --warehouse W --run-date 2024-01-04 --until 2024-01-05")
        run("watch-deliveries --warehouse W --tables T")
        run("watch-increments --warehouse W --header ownership=Fleet")
    assert warehouse.ledger.days() == warehouse.increments.days() == [day(4), day(5)]
    assert warehouse.hours_history.labels() == ["2024-01-05"]
    assert len(read_export(warehouse, "hours_history")[0]) == 20
    assert (
        warehouse.log.read().filter("step = 'finish' AND outcome = 'ok'").count() == 6
    )
    assert "propelling_hours" in run("log --warehouse W --run-date 2024-01-05")
    assert read_export(warehouse, "hours_history")[0][4] == "Fleet"

    assert "2 runs" in run("restate-boiler --warehouse W --machine 1 --above 0 0 0")
    assert "Freed 4 folders" in run("compact --warehouse W")
    run("export --warehouse W --sorted")
    assert set(values(warehouse.boiler_history.read(), "machine_id")) == {(1,)}
    sorted_export = read_export(warehouse, "hours_history_sorted")
    assert sorted(sorted_export) == sorted(read_export(warehouse, "hours_history"))


def test_marker_without_data_is_listed_as_open_until_dismissed(run):
    run("announce --warehouse W --run-date 2023-06-01")
    run("watch-deliveries --warehouse W --tables T")
    expected = (
        "2023-06-01  generator_boiler  failures: 1  read: nothing has been delivered\n"
    )
    assert run("open-runs --warehouse W") == expected
    assert run("open-runs --warehouse W --dismiss 2023-06-01") == ""


def test_hours_job_catches_up_and_exports(run, warehouse):
    run("open-history --warehouse W --from-reports T")
    assert "run of 2024-01-04" in run(
        "hours --warehouse W --tables T --run-date 2024-01-04"
    )
    assert "runs, from 2024-01-05" in run("hours --warehouse W --tables T --export")
    assert list(
        Path(warehouse.export_path("hours_history")).glob("2024-01_*/part-*.csv")
    )


def test_run_without_input_is_rejected(run, warehouse):
    with pytest.raises(FileNotFoundError, match="nothing has been delivered"):
        run("generator-boiler --warehouse W --tables T --run-date 2023-06-01")
    assert warehouse.log.read().isEmpty()


def test_trained_model_scores_later_run(run):
    run("train boiler-rate --warehouse W --tables T --split 2024-03-01")
    assert "2024-03-05" in run(
        "score boiler-rate --warehouse W --tables T --run-date 2024-03-05"
    )


def test_queries_are_listed_and_never_overwrite_output(
    spark, run, tiny_tables, tmp_path
):
    assert len(run("queries").splitlines()) == len(discover_queries())
    command = f"query distinct_voyages --tables T --output {tmp_path}/voyages"
    run(command)
    output_df = spark.read.parquet(f"{tmp_path}/voyages")
    assert_matches_sql(output_df, load_sql_definition("distinct_voyages"), tiny_tables)
    with pytest.raises(Exception, match="already exists"):
        run(command)


@pytest.mark.parametrize(
    "command",
    [
        "query no_such_query --tables T",
        "query distinct_voyages --tables T --date 2024-01-05",
        "extract --warehouse W --run-date 2024-01-05",
        "extract --warehouse W --tables T --run-date 05-01-2024",
        "hours --warehouse W --tables T --until 2024-01-05",
        "generator-boiler --warehouse W",
        "generator-boiler --warehouse W --files a.csv b.csv c.csv",
        "adopt --warehouse W",
        "extract --warehouse W --tables T --run-date 2024-01-05 --code-list COLOUR=RED",
        "watch-deliveries --warehouse W --csv inbox",
        "live reporting-gaps --warehouse W --tables T",
    ],
)
def test_invalid_usage_exits_with_code_2(run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2
