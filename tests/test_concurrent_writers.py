"""A watcher and a CLI command writing to one warehouse must not overwrite each other's commits."""

from collections.abc import Callable

import pytest
from pyspark.sql.functions import lit

from tests.builders import day, values
from wakeledger.jobs.compaction import compact_stores
from wakeledger.schemas import DATE, INT, build_schema
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.tables import create_literal_df
from wakeledger.sources.warehouse import Warehouse


def make_run(spark, day_number: int, n: int = 1, **extra_columns: str):
    """Return a single-row DataFrame for a run and a list containing its run date."""
    df = create_literal_df(
        spark, [(day(day_number), n)], build_schema(batch_date=DATE, n=INT)
    )
    return df.withColumns(
        {name: lit(value) for name, value in extra_columns.items()}
    ), [day(day_number)]


@pytest.fixture
def overtake(spark, warehouse, monkeypatch) -> Callable:
    """Simulate another writer committing a ledger run just before the next journal write."""

    def inject_race(df, run_dates) -> None:
        def patched_write_text(folder: Folder, name: str, text: str) -> None:
            monkeypatch.undo()
            Warehouse(spark, warehouse.root).ledger.write(df, run_dates)
            folder.write_text(name, text)

        monkeypatch.setattr(Folder, "write_text", patched_write_text)

    return inject_race


def test_concurrent_runs_with_same_schema_are_both_committed(
    spark, warehouse, overtake
):
    overtake(*make_run(spark, 3, office="b"))
    warehouse.ledger.write(*make_run(spark, 2, office="a"))
    assert values(warehouse.ledger.read(), "batch_date", "office") == [
        (day(2), "a"),
        (day(3), "b"),
    ]


def test_rerun_committed_during_compaction_is_preserved(spark, warehouse, overtake):
    for day_number in (2, 3):
        warehouse.ledger.write(*make_run(spark, day_number))
    overtake(*make_run(spark, 3, n=7))
    for expected_folder_count in (2, 1):
        compact_stores(warehouse)
        assert values(warehouse.ledger.read(), "batch_date", "n") == [
            (day(2), 1),
            (day(3), 7),
        ]
        assert len(set(warehouse.ledger.folders().values())) == expected_folder_count
