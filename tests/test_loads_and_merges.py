"""Tests for strict loads and upserts into current-state tables. Invalid values are synthetic."""

import pytest
from pyspark.sql.functions import raise_error

from tests.builders import at, day, table, values
from tests.compare import assert_same_rows
from wakeledger.jobs.merges import merge_consumption, merge_increments, merge_rosters
from wakeledger.plans.history import import_increments
from wakeledger.plans.roster import merge_periods
from wakeledger.sources.scratch import materialize


def test_consumption_merge_is_order_independent_and_idempotent(spark, warehouse):
    consumption = table(
        spark,
        "consumption",
        {"oil_consumption_rate": 9.0, "batch_date": day(2)},
        {"oil_consumption_rate": 1.0, "batch_date": day(3)},
        {"oil_consumption_rate": 2.0, "batch_date": day(3)},
        {"event_id": None, "batch_date": day(3)},
    )
    for run_date in (day(3), day(2), day(3)):
        merged_df = merge_consumption(warehouse, consumption, [run_date])
    actual = values(
        merged_df, "oil_consumption_rate", "first_batch", "last_batch", "deliveries"
    )
    assert actual == [(2.0, day(2), day(3), 2)]
    assert warehouse.keyless_consumption.read().count() == 1


def test_merge_writes_only_changed_rows(spark, warehouse):
    def read_latest_delta(target):
        return spark.read.parquet(
            f"{target.versions.path}/{target.versions.labels()[-1]}-*"
        )

    consumption_rows = [{"event_id": f"e{n}"} for n in range(9)] + [
        {"machine_id": 1},
        {"batch_date": day(3)},
    ]
    report_specs = [(1, 1, 4), (2, 2, 4), (3, 3, 4), (2, 2, 5)]
    report_rows = (
        {
            "eventid": event_id,
            "imono": 1,
            "reporttime": str(at(report_time)),
            "batch_date": day(run_day),
        }
        for event_id, report_time, run_day in report_specs
    )
    increments = import_increments(table(spark, "report_increments", *report_rows))
    for run_day in (2, 3):
        merge_consumption(
            warehouse, table(spark, "consumption", *consumption_rows), [day(run_day)]
        )
        merge_increments(warehouse, increments, [day(run_day + 2)])
    changed_rows = values(
        read_latest_delta(warehouse.current_consumption), "event_id", "machine_id"
    )
    assert changed_rows == [("e1", 6)]
    changed_rows = values(
        read_latest_delta(warehouse.current_reports), "eventid", "withdrawn"
    )
    assert changed_rows == [(2, False), (3, True)]
    assert warehouse.current_consumption.read().count() == 10


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    consumption = materialize(table(spark, "consumption", {}, {"batch_date": day(3)}))
    merge_consumption(warehouse, consumption, [day(2)])
    failing_df = consumption.withColumn(
        "imono", raise_error("made to fail").cast("bigint")
    )
    with pytest.raises(Exception, match="made to fail"):
        merge_consumption(warehouse, failing_df, [day(3)])
    assert values(warehouse.current_consumption.read(), "last_batch") == [(day(2),)]
    assert values(
        merge_consumption(warehouse, consumption, [day(3)]), "deliveries"
    ) == [(2,)]


def test_report_is_marked_withdrawn_only_while_absent(spark, warehouse):
    report_specs = [(1, 2, 3), (2, 1, 4), (2, 4, 5), (1, 2, 6)]
    rows = (
        {
            "eventid": event_id,
            "imono": 1,
            "reporttime": str(at(report_time)),
            "batch_date": day(run_day),
        }
        for event_id, report_time, run_day in report_specs
    )
    increments = import_increments(table(spark, "report_increments", *rows))
    snapshots = (
        merge_increments(warehouse, increments, [day(run_day)])
        for run_day in range(3, 7)
    )
    withdrawn = [
        snapshot.filter("eventid = 1").first().withdrawn for snapshot in snapshots
    ]
    assert withdrawn == [False, True, True, False]


def test_incremental_roster_merge_matches_full_rebuild(spark, warehouse):
    roster_specs = [
        (1, "A", 2),
        (2, "B", 2),
        (1, "A", 3),
        (1, None, 5),
        (2, "B", 5),
        (1, None, 6),
    ]
    rows = (
        {"imono": n, "vessel_name": name, "batch_date": day(run_day)}
        for n, name, run_day in roster_specs
    )
    roster = table(spark, "roster", *rows)
    for run_day in (2, 3, 5, 6, 6):
        periods_df = merge_rosters(warehouse, roster, [day(run_day)])
    assert_same_rows(periods_df, merge_periods(None, roster))
    assert values(periods_df, "imono", "version_no", "valid_from", "valid_to") == [
        (1, 1, day(2), day(5)),
        (1, 2, day(5), None),
        (2, 1, day(2), day(3)),
        (2, 2, day(5), day(6)),
    ]
    with pytest.raises(ValueError, match="cannot merge"):
        merge_rosters(warehouse, roster, [day(4)])
