"""Tests for idempotency and failure safety of stored tables, exports, the archive and the log."""

import math
import threading
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, lit, rand

from tests.builders import day, table, values
from tests.compare import assert_same_rows
from wakeledger.concurrency import run_concurrently
from wakeledger.functions.times import is_in_dates
from wakeledger.schemas import DATE, DOUBLE, LOCAL_TIME, TEXT, SchemaError, build_schema
from wakeledger.sources import scratch
from wakeledger.sources.csv_files import CSV_OPTIONS
from wakeledger.sources.daily_table import DailyTable
from wakeledger.sources.exports import (
    export_csv,
    export_lines,
    export_parquet,
    export_runs,
    read_numbered_csv_export,
)
from wakeledger.sources.filesystem import Journal
from wakeledger.sources.scratch import materialize, scratch_folder, scratch_scope
from wakeledger.sources.tables import read_table, create_literal_df
from wakeledger.sources.versioned_table import NewVersion, VersionedTable
from wakeledger.sources.warehouse import Warehouse


def make_numbers_df(spark, *rows: tuple):
    return spark.createDataFrame(
        [(n, day(run_day)) for n, run_day in rows], "n int, batch_date date"
    )


def with_write_failure(df):
    """Return a DataFrame with the same schema whose job fails after the write has started."""
    return df.repartition(2).filter(assert_true(rand() < 0, "made to fail").isNull())


@pytest.mark.parametrize("mirrors_input", [False, True])
def test_rerun_overwrites_only_its_own_partitions(spark, tmp_path, mirrors_input):
    daily_table = DailyTable(spark, str(tmp_path), mirrors_input=mirrors_input)
    daily_table.write(
        make_numbers_df(spark, (1, 1), (1, 1), (2, 2), (3, 3)), [day(1), day(2), day(3)]
    )
    daily_table.write(make_numbers_df(spark, (10, 1), (20, 2)), [day(2), day(3)])
    assert values(daily_table.read(), "n", "batch_date") == [
        (1, day(1)),
        (1, day(1)),
        (20, day(2)),
    ]
    assert values(daily_table.read([day(2), day(9)]), "n") == [(20,)]


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    daily_table = DailyTable(spark, str(tmp_path))
    daily_table.write(make_numbers_df(spark, (1, 1)), [day(1)])
    with pytest.raises(Exception, match="made to fail"):
        daily_table.write(with_write_failure(make_numbers_df(spark, (2, 2))), [day(2)])
    assert values(daily_table.read(), "n") == [(1,)]


def test_partition_schemas_are_merged_by_column_name(spark, tmp_path):
    daily_table = DailyTable(spark, str(tmp_path))
    daily_table.write(make_numbers_df(spark, (1, 1)), [day(1)])
    daily_table.write(
        make_numbers_df(spark, (2, 2)).select(lit("x").alias("No. of"), "*"), [day(2)]
    )
    assert values(daily_table.read(), "n", "`No. of`") == [(1, None), (2, "x")]
    with pytest.raises(SchemaError, match="type of n"):
        daily_table.write(
            make_numbers_df(spark, (3, 3)).withColumn("n", lit("three")), [day(3)]
        )


def test_csv_increments_round_trip_losslessly(spark, tmp_path):
    texts = ['a,"b"', " padded ", "Ōita 🚢", "back\\", '\\"', "two\nlines", "a\r\nb"]
    texts += ["#1", "null", None]
    doubles = [0.1 + 0.2, math.nan, math.inf, -math.inf, 1e-300, None]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(text, number, timestamp, day(1)) for text in texts for number in doubles]
    schema = build_schema(text=TEXT, number=DOUBLE, time=LOCAL_TIME, batch_date=DATE)
    daily_table = DailyTable(spark, str(tmp_path), file_format="csv")
    daily_table.write(create_literal_df(spark, rows, schema), [day(1)])
    assert_same_rows(daily_table.read(), rows)


def test_version_can_be_derived_from_the_one_it_replaces(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.publish(spark.range(3), "a")
    versioned_table.publish(versioned_table.read().filter("id > 0"), "a")
    assert values(versioned_table.read(), "id") == [(1,), (2,)]


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1), "a")
    with pytest.raises(Exception, match="made to fail"):
        VersionedTable(spark, str(tmp_path)).publish(
            with_write_failure(spark.range(5)), "b"
        )
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert reopened_table.labels() == ["a"]
    assert values(reopened_table.read(), "id") == [(0,)]
    with pytest.raises(FileNotFoundError):
        reopened_table.read("b")


def test_version_retains_inherited_rows_when_base_is_superseded(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.publish(spark.range(3), "a")
    versions = {
        "b": NewVersion({}, keeps="id < 1"),
        "c": NewVersion({}, keeps="id < 2"),
    }
    versioned_table.publish_each(
        spark.range(7, 8).withColumn("v", lit("b")), "v", versions, extends="a"
    )
    versioned_table.publish(spark.range(0), "a")
    assert values(versioned_table.read("b"), "id") == [(0,), (7,)]
    assert values(versioned_table.read("c"), "id") == [(0,), (1,)]


def test_sorted_export_spans_files_and_overwrites_previous_export(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(CSV_OPTIONS, "maxRecordsPerFile", "7")
    export_csv(spark.range(500), str(tmp_path))
    df = spark.range(30).selectExpr("nullif(29 - id, 0) AS n", "'x' AS text")
    export_csv(df, str(tmp_path), {"n": "Number"}, order=["n"])

    files = [path.read_text().splitlines() for path in sorted(tmp_path.glob("part-*"))]
    assert len(files) > 1 and all(lines[0] == "Number,text" for lines in files)
    records = [line for lines in files for line in lines[1:]]
    assert records == [*(f"{n},x" for n in range(1, 30)), ",x"]
    numbered_df = read_numbered_csv_export(spark, str(tmp_path), df.schema)
    assert values(numbered_df, "line_no", "n") == [
        *((n, n) for n in range(1, 30)),
        (30, None),
    ]


def test_export_lines_writes_header_in_every_file(spark, tmp_path, monkeypatch):
    def read_files() -> list[list[str]]:
        return [
            path.read_text().splitlines()
            for path in sorted(tmp_path.glob("out/part-*"))
        ]

    monkeypatch.setitem(CSV_OPTIONS, "maxRecordsPerFile", "7")
    df = spark.range(30).selectExpr("-id AS place", "string(id) AS line")
    export_lines(df, f"{tmp_path}/out", lit("head"), ["place"])
    assert len(read_files()) > 1 and all(lines[0] == "head" for lines in read_files())
    assert [int(line) for lines in read_files() for line in lines[1:]] == list(
        range(29, -1, -1)
    )
    export_lines(df.limit(0), f"{tmp_path}/out", lit("head"), ["place"])
    assert read_files() == [["head"]]


@pytest.mark.parametrize(
    "export",
    [export_csv, export_parquet, partial(export_runs, headers={}, runs=[day(1)])],
)
def test_failed_export_preserves_previous_export(spark, tmp_path, export):
    def snapshot_files() -> dict:
        return {path: path.read_bytes() for path in tmp_path.rglob("part-*")}

    export(make_numbers_df(spark, (1, 1)), f"{tmp_path}/out")
    before = snapshot_files()
    with pytest.raises(Exception, match="made to fail"):
        export(with_write_failure(make_numbers_df(spark, (2, 1))), f"{tmp_path}/out")
    assert before and before.items() <= snapshot_files().items()


def test_only_replaced_folders_are_listed_as_superseded(spark, warehouse):
    for size in (1, 2):
        warehouse.roster_periods.replace(spark.range(size))
        export_parquet(spark.range(size), warehouse.export_path("sizes"))
    assert [spark.read.parquet(path).count() for path in warehouse.superseded()] == [
        1,
        1,
    ]


def test_export_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_archive_partitions_rows_by_day_before_run(spark, warehouse, tiny_tables):
    roster_df = read_table(spark, tiny_tables, "roster")
    for input_df in (roster_df, roster_df, roster_df.limit(0)):
        warehouse.archive.store("roster", input_df, [day(2)])
    archived_df = warehouse.archive.read("roster")
    assert_same_rows(
        archived_df.select(roster_df.columns), roster_df.filter(is_in_dates([day(2)]))
    )
    assert set(values(archived_df, "source_file")) == {("roster.parquet",)}
    assert Path(warehouse.path("archive/roster/archive_date=2024-01-01")).is_dir()
    assert warehouse.archive.consumed("roster") == {day(2)}


def test_input_is_not_marked_consumed_if_archiving_fails(spark, warehouse):
    with pytest.raises(Exception, match="made to fail"):
        warehouse.archive.store(
            "roster", with_write_failure(table(spark, "roster", {"imono": 1})), [day(2)]
        )
    assert warehouse.archive.consumed("roster") == set()


def test_failed_attempt_is_logged_and_stays_unfinished(warehouse):
    with warehouse.log.attempt("job", [day(1)]):
        pass
    with pytest.raises(OSError), warehouse.log.attempt("job", [day(2)]) as attempt:
        attempt.note(day(2), "read", 7)
        raise OSError("disk full")
    log_df = warehouse.log.read().filter(is_in_dates([day(2)], "run_date"))
    assert values(log_df, "step", "row_count", "outcome", "message") == [
        ("finish", None, "failed", "OSError: disk full"),
        ("read", 7, "ok", None),
    ]
    assert warehouse.log.unfinished("job", [day(1), day(2)]) == [day(2)]


def test_failed_rerun_marks_finished_run_as_unfinished(warehouse):
    with warehouse.log.attempt("job", [day(1)]):
        pass
    with pytest.raises(OSError), warehouse.log.attempt("job", [day(1)]):
        raise OSError("disk full")
    assert warehouse.log.unfinished("job", [day(1)]) == [day(1)]


def test_failed_run_does_not_block_other_runs(warehouse):
    def process_runs(attempt) -> None:
        if day(2) in attempt.runs:
            raise OSError("bad record")

    run_dates = [day(n) for n in range(1, 8)]
    with pytest.raises(OSError, match="bad record"):
        warehouse.log.carry_out("job", run_dates, process_runs)
    assert warehouse.log.unfinished("job", run_dates) == [day(2)]
    assert values(warehouse.log.read().filter("outcome = 'failed'"), "run_date") == [
        (day(2),)
    ]
    assert list(warehouse.log.queue("job").waiting()) == [day(2)]


def test_run_is_persisted_as_pending_from_start_until_success(spark, warehouse):
    def reload_pending_runs() -> dict:
        return Warehouse(spark, warehouse.root).log.queue("job").waiting()

    for failures in (0, 1):
        with pytest.raises(OSError), warehouse.log.attempt("job", [day(1)]):
            pending_run = reload_pending_runs()[day(1)]
            assert (pending_run.failures, pending_run.interruptions) == (failures, 1)
            raise OSError("disk full")
    assert reload_pending_runs() == {day(1): (2, "OSError: disk full", 0, 0)}
    with warehouse.log.attempt("job", [day(1)]):
        pass
    assert reload_pending_runs() == {}


def test_journal_reads_records_appended_by_another_instance(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    reader = Journal(spark, str(tmp_path))
    assert reader.last() is None
    for length in (1, 2, 7, 8, 23):
        for record in range(len(reader.records()), length):
            writer.append(record)
        assert reader.records() == list(range(length)) and reader.last() == length - 1


def test_jobs_finishing_concurrently_are_all_logged(spark, warehouse):
    barrier = threading.Barrier(6)

    def run_job(job_name: str) -> None:
        with warehouse.log.attempt(job_name, [day(1), day(2)]):
            barrier.wait(timeout=60)

    run_concurrently(
        spark, *(partial(run_job, f"job{i}") for i in range(barrier.parties))
    )
    assert warehouse.log.read().count() == 12


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    folder_before = scratch_folder(spark, "before")
    with scratch_scope(spark):
        scoped_folders = run_concurrently(
            spark, partial(scratch_folder, spark, "thread")
        )
        scoped_folders.append(scratch_folder(spark, "inside"))
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    folder_after = scratch_folder(spark, "after")
    assert not any(Path(folder).exists() for folder in scoped_folders)
    assert (
        Path(folder_before).is_dir()
        and Path(folder_after).parent == Path(folder_before).parent
    )


def test_cluster_requires_shared_scratch_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER", "spark.wakeledger.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch_folder(spark, "test")
