"""Tests that marker-driven jobs continue after a bad delivery. The corrupt files are synthetic."""

import time

import pytest

from tests.builders import at, csv_file_row, day, fail, table, values
from wakeledger.plans.history import import_history
from wakeledger.sources.inputs import Deliveries
from wakeledger.sources.layouts import DAILY_INPUT_LAYOUTS
from wakeledger.sources.run_queue import PendingRun
from wakeledger.sources.warehouse import Warehouse


@pytest.fixture
def opening(spark):
    return import_history(table(spark, "hours_history"))


def increment(spark, run_day: int):
    """Build two reports dated the day before the run, the second of which adds six hours."""
    report = {
        "imono": 1,
        "spantype": 3,
        "spantime": "06:00:00",
        "batch_date": day(run_day),
    }
    timestamps = (
        str(at(run_day - 1, time_of_day)) for time_of_day in ("06:00", "12:00")
    )
    return table(
        spark, "report_increments", *(report | {"reporttime": ts} for ts in timestamps)
    )


def run_trigger(trigger, *run_days: int) -> None:
    markers = trigger.job.warehouse.markers
    if run_days:
        markers.announce(trigger.FEED, list(map(day, run_days)))
    trigger.start(markers.stream()).awaitTermination()


def open_runs(warehouse: Warehouse, job_name: str) -> list[int]:
    return [run_date.day for run_date in warehouse.log.queue(job_name).waiting()]


def test_unreadable_file_fails_only_its_own_run(spark, tmp_path):
    for run_day in (2, 3):
        (tmp_path / "csv" / str(day(run_day))).mkdir(parents=True)
        for name, layout in list(DAILY_INPUT_LAYOUTS.items())[:run_day]:
            text = csv_file_row(layout, {"imono": run_day})["csv_text"]
            (tmp_path / "csv" / str(day(run_day)) / f"{name}.csv").write_text(text)
    for name in DAILY_INPUT_LAYOUTS:
        df = table(spark, name, *({"imono": n, "batch_date": day(n)} for n in (2, 3)))
        df.write.partitionBy("batch_date").parquet(f"{tmp_path}/{name}.parquet")
    (tmp_path / f"consumption.parquet/batch_date={day(2)}/cut").write_text(
        "not Parquet"
    )

    run_dates = [day(2), day(3), day(4)]
    for inputs in (
        Deliveries.from_csv(spark, f"{tmp_path}/csv", run_dates).of_runs(run_dates),
        Deliveries.from_folder(spark, str(tmp_path), run_dates).of_runs(run_dates),
    ):
        assert (inputs.arrived, list(inputs.faults)) == ({day(2), day(3)}, [day(2)])
        assert values(inputs.roster, "imono") == [(3,)]


@pytest.mark.parametrize(
    "failures, pause", [(0, 1), (1, 1), (2, 2), (4, 8), (6, 32), (5000, 32)]
)
def test_retries_use_capped_exponential_backoff(failures, pause):
    assert list(filter(PendingRun(failures).is_due, range(100))) == list(
        range(0, 100, pause)
    )
