"""Optimistic concurrency: two writers starting from the same version must not lose updates."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.builders import day, table, values
from tests.compare import read_data_files
from wakeledger.jobs.merges import merge_consumption, merge_rosters
from wakeledger.sources.commits import (
    MAX_COMMIT_ATTEMPTS,
    CommitConflict,
    redone_if_overtaken,
)
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.monthly_export import MonthlyExport
from wakeledger.sources.versioned_table import VersionedTable
from wakeledger.sources.warehouse import Warehouse


@pytest.fixture
def other(spark, warehouse) -> Warehouse:
    """Return a second handle on the same warehouse, simulating another process."""
    return Warehouse(spark, warehouse.root)


@pytest.fixture
def overtake(monkeypatch) -> Callable:
    """Simulate a race by running a callback once, just before the named journal's next write."""

    def inject_race(journal_name: str, callback: Callable[[], object]) -> None:
        def patched_write_text(folder: Folder, name: str, text: str) -> None:
            if pending and folder.path.endswith(journal_name):
                pending.pop()()
            original_write_text(folder, name, text)

        pending = [callback]
        original_write_text = Folder.write_text
        monkeypatch.setattr(Folder, "write_text", patched_write_text)

    return inject_race


def test_snapshot_is_isolated_and_cannot_overwrite_concurrent_commits(spark, tmp_path):
    live_table = VersionedTable(spark, str(tmp_path))
    snapshot = live_table.snapshot()
    snapshot.replace(spark.range(1))
    snapshot.replace(spark.range(2))
    live_table.replace(spark.range(3))
    assert (snapshot.read().count(), live_table.read().count()) == (2, 3)

    with pytest.raises(CommitConflict):
        snapshot.replace(spark.range(4))
    assert live_table.read().count() == len(Folder(spark, live_table.path).names()) == 3


def test_commit_conflict_is_raised_after_max_attempts():
    @redone_if_overtaken
    def raise_conflict() -> None:
        attempts.append(None)
        raise CommitConflict

    attempts = []
    with pytest.raises(CommitConflict):
        raise_conflict()
    assert len(attempts) == MAX_COMMIT_ATTEMPTS


def test_failed_export_preserves_months_of_concurrent_writer(spark, tmp_path, overtake):
    def export(value_expr: str) -> None:
        df = spark.range(1).selectExpr("'2024-01-01' AS time", f"{value_expr} AS n")
        MonthlyExport(spark, f"{tmp_path}/out").replace_from(
            date.min, df, "time", {}, ["n"]
        )

    def run_failing_export() -> None:
        with pytest.raises(Exception, match="made to fail"):
            export("int(raise_error('made to fail'))")

    overtake("_manifest", run_failing_export)
    export("7")
    (content,) = read_data_files(
        MonthlyExport(spark, f"{tmp_path}/out").months()["2024-01"]
    ).values()
    assert content.split() == [b"time,n", b"2024-01-01,7"]


def test_concurrent_archive_schema_changes_keep_both_columns(
    spark, warehouse, other, overtake
):
    def archive_roster(target: Warehouse, day_number: int, header: str) -> None:
        roster = table(spark, "roster", {"batch_date": day(day_number)})
        target.archive.store(
            "roster", roster.withColumn(header, lit(header)), [day(day_number)]
        )

    overtake("roster/_schema", lambda: archive_roster(other, 2, "Office"))
    archive_roster(warehouse, 3, "office")
    assert values(
        warehouse.archive.read("roster"), "batch_date", "Office", "extra_office"
    ) == [
        (day(2), "Office", None),
        (day(3), None, "office"),
    ]


def test_concurrent_delivery_merges_are_both_applied(spark, warehouse, other, overtake):
    consumption = table(
        spark, "consumption", {}, {"batch_date": day(3)}, {"event_id": "e2"}
    )
    overtake(
        "current_consumption/_versions",
        lambda: merge_consumption(other, consumption, [day(2)]),
    )
    merged_df = merge_consumption(warehouse, consumption, [day(3)])
    assert values(merged_df, "event_id", "deliveries") == [("e1", 2), ("e2", 1)]


def test_concurrent_merges_of_same_roster_commit_once(
    spark, warehouse, other, overtake
):
    roster = table(spark, "roster", {"imono": 1})
    overtake("roster_periods/_versions", lambda: merge_rosters(other, roster, [day(2)]))
    assert merge_rosters(warehouse, roster, [day(2)]).count() == 1
    assert len(warehouse.roster_periods.all_notes()) == 1
