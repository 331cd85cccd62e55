"""Tests for incrementally updating the missing-report matrix without rescanning the ledger."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from tests.builders import day, values
from wakeledger.jobs.merges import merge_ledger
from wakeledger.schemas import LEDGER
from wakeledger.sources.tables import create_literal_df
from wakeledger.sources.warehouse import Warehouse


def ledger_rows(
    spark: SparkSession, run_day: int, *reports: tuple[int, int | None, str]
) -> DataFrame:
    """Build the ledger rows for one run from (IMO number, report day, status) tuples."""
    rows = (
        {
            "batch_date": day(run_day),
            "division": "Bulk",
            "imono": imono,
            "vessel_name": "ALBA",
            "event_date": report_day and day(report_day),
            "report_status": status,
        }
        for imono, report_day, status in reports
    )
    return create_literal_df(
        spark, ([row.get(name) for name in LEDGER.names] for row in rows), LEDGER
    )


def write_run(
    warehouse: Warehouse, run_day: int, *reports: tuple[int, int | None, str]
) -> None:
    warehouse.ledger.write(
        ledger_rows(warehouse.spark, run_day, *reports), [day(run_day)]
    )


def collect_merged_cells(warehouse: Warehouse) -> list[tuple]:
    cells_df = merge_ledger(warehouse).select("imono", inline("cells"))
    return values(cells_df, "imono", "event_date", "ledger_rows", "ok")


def test_incremental_merge_does_not_read_earlier_runs(warehouse):
    write_run(
        warehouse,
        2,
        (1, 1, "ok"),
        (2, 1, "missing"),
        (3, 1, "ok"),
        (5, None, "missing"),
    )
    merge_ledger(warehouse)
    # Corrupt the already merged files so that the merge fails if it reads any of them.
    for file in Path(warehouse.ledger.path).rglob("part-*"):
        file.write_text("not Parquet")

    write_run(warehouse, 3, (1, 1, "ok"), (1, 2, "ok"), (2, 1, "ok"))
    write_run(warehouse, 4, (1, 2, "missing"), (4, 3, "ok"))
    assert collect_merged_cells(warehouse) == [
        (1, day(1), 2, True),
        (1, day(2), 2, False),
        (2, day(1), 2, False),
        (3, day(1), 1, True),
        (4, day(3), 1, True),
    ]
    merge_ledger(warehouse)
    assert len(warehouse.matrix_cells.labels()) == 2
    assert len(warehouse.superseded()) == 1


def test_changing_merged_history_rebuilds_cells(spark, warehouse):
    assert collect_merged_cells(warehouse) == []
    write_run(warehouse, 4, (1, 3, "missing"))
    assert collect_merged_cells(warehouse) == [(1, day(3), 1, False)]

    write_run(warehouse, 4, (1, 3, "ok"))
    assert collect_merged_cells(warehouse) == [(1, day(3), 1, True)]
    write_run(warehouse, 3, (1, 2, "ok"))
    assert collect_merged_cells(warehouse) == [
        (1, day(2), 1, True),
        (1, day(3), 1, True),
    ]
    write_run(warehouse, 4)
    assert collect_merged_cells(warehouse) == [(1, day(2), 1, True)]
    null_date = lit(None).cast("date")
    undated_df = ledger_rows(spark, 2, (1, 2, "missing")).withColumn(
        "batch_date", null_date
    )
    warehouse.ledger.write(undated_df, [None])
    assert collect_merged_cells(warehouse) == [(1, day(2), 2, False)]
