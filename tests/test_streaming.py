"""Tests for streaming table contents after new data arrives and after micro-batch replays."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, day, table, values
from tests.compare import assert_same_rows
from tests.conftest import LARGE_DATA_CONF
from wakeledger.plans.boiler import RATE
from wakeledger.queries.definitions import load_sql_definition
from wakeledger.schemas import TABLES
from wakeledger.sources.keyed_table import KeyedTable
from wakeledger.sources.tables import read_table
from wakeledger.streaming.consumption import BoilerAlerts, BoilerWindows, MachinesPerDay
from wakeledger.streaming.enrichment import EnrichedReports, IncrementalJoin
from wakeledger.streaming.reports import PropellingTotals, ReportingGaps
from wakeledger.streaming.runner import read_file_stream
from wakeledger.streaming.sinks import AppendSink

AVOIDABLE = {"seawater_temperature": 28.0, "ave_output": 60.0}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a source directory and runs a job until caught up."""

    def deliver_rows(job, table_name: str, *rows: dict) -> None:
        source_dir = str(tmp_path / table_name)
        if rows:
            table(spark, table_name, *rows).coalesce(1).write.mode("append").parquet(
                source_dir
            )
        job.start(
            read_file_stream(spark, source_dir, TABLES[table_name])
        ).awaitTermination()

    return deliver_rows


def report(report_day: int, span_type: int = 3, time_of_day: str = "12:00") -> dict:
    report_time = at(report_day, time_of_day)
    ten_hour_span = {"spantime": at(1, "10:00"), "spantype": span_type}
    return {
        "eventid": report_day * 100 + report_time.hour,
        "reporttime": report_time,
    } | ten_hour_span


def fail_once_after(monkeypatch, sink_class: type, method_name: str) -> None:
    """Fail one micro-batch after the sink writes its rows but before Spark commits the batch."""
    original_method = getattr(sink_class, method_name)

    def write_then_fail(*args):
        monkeypatch.undo()
        original_method(*args)
        raise OSError("made to fail")

    monkeypatch.setattr(sink_class, method_name, write_then_fail)


def test_late_report_corrects_total(spark, deliver, tmp_path, monkeypatch):
    totals = PropellingTotals(spark, str(tmp_path / "totals"))
    deliver(totals, "noon_reports", report(1), report(3), report(4))
    assert values(totals.read(), "reports", "total_hours") == [(3, 20)]

    fail_once_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException):
        deliver(totals, "noon_reports", report(2, span_type=1), report(3, 1, "06:00"))
    deliver(totals, "noon_reports")
    assert values(totals.read(), "reports", "total_hours", "last_reporttime") == [
        (5, 20, at(4))
    ]
    deliver(totals, "noon_reports", report(2, 3, "18:00"))
    assert values(totals.read(), "reports", "total_hours") == [(6, 30)]


def test_late_report_reads_only_its_day_and_month_partitions(spark, deliver, tmp_path):
    totals = PropellingTotals(spark, str(tmp_path / "totals"))
    march_report = report(9) | {"reporttime": at(9) + timedelta(days=60)}
    deliver(totals, "noon_reports", report(1), report(3, span_type=1), march_report)
    pruned_partitions = "reports/*/part=2024-01-01", "part=2024-03-*"
    pruned_files = [
        file
        for pattern in pruned_partitions
        for file in tmp_path.rglob(f"{pattern}/*.parquet")
    ]
    for file in pruned_files:
        file.write_text("spoilt on purpose")
    deliver(totals, "noon_reports", report(3, 3, "18:00"))
    assert len(pruned_files) == 3 and values(
        totals.read(), "reports", "total_hours"
    ) == [(4, 20)]


def test_join_emits_each_match_exactly_once_despite_failure(
    spark, tmp_path, monkeypatch
):
    enriched = EnrichedReports(spark, f"{tmp_path}/out")
    table_names = "noon_reports", "engine_info", "feed_rate"

    def ingest(**rows_by_table: list[dict]) -> None:
        for name in table_names:
            df = table(spark, name, *rows_by_table.get(name, []))
            df.write.mode("append").parquet(f"{tmp_path}/{name}")
        streams = (
            read_file_stream(spark, f"{tmp_path}/{name}", TABLES[name])
            for name in table_names
        )
        enriched.start(*streams).awaitTermination()

    feed_rate_key = {"imono": 1, "reporttime": at(1)}
    ingest(
        engine_info=[{"eventid": 112, "aveoutput": 50.0}],
        feed_rate=[feed_rate_key | {"qa": 1.0}],
    )
    fail_once_after(monkeypatch, IncrementalJoin, "add")
    with pytest.raises(StreamingQueryException):
        ingest(noon_reports=[report(1)], feed_rate=[feed_rate_key | {"qa": 2.0}])
    assert enriched.read().isEmpty()
    ingest(engine_info=[{"eventid": 112, "aveoutput": 60.0}])
    assert values(enriched.read(), "aveoutput", "feed_rate") == [
        (50, 1),
        (50, 2),
        (60, 1),
        (60, 2),
    ]


@pytest.mark.parametrize("hot_side", [0, 1])
def test_hot_join_key_is_split_across_tasks(spark, tmp_path, hot_side):
    session = spark.newSession()
    for key, value in (
        LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ).items():
        session.conf.set(key, value)
    input_dfs = [
        session.range(1000 if side == hot_side else 1).selectExpr(
            "7L AS key", f"id AS id{side}"
        )
        for side in (0, 1)
    ]
    joined_df = IncrementalJoin(session, str(tmp_path), ["key"]).add(
        *input_dfs, batch_id=0
    )
    rows_per_task = [
        count for _, count in joined_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) < 500


def test_append_sink_compacts_files_and_is_idempotent(spark, tmp_path):
    sink = AppendSink(spark, str(tmp_path), by="day", fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3):
        rows = [(batch_id, day(1)), (batch_id, day(2 + batch_id))]
        sink.append(spark.createDataFrame(rows, "n int, day date"), batch_id)
    assert values(sink.read([day(1)]), "n") == [(0,), (1,), (2,), (3,)]
    assert len(sink.read([day(1)]).inputFiles()) == 1 and sink.read().count() == 8
    assert values(sink.read([day(1), day(9)], before=3), "n") == [(0,), (1,), (2,)]


def test_late_reports_split_then_remove_gap(spark, deliver, tmp_path):
    gaps = ReportingGaps(spark, str(tmp_path / "gaps"), horizon=at(10))
    deliver(gaps, "noon_reports", report(1), report(7))
    assert values(gaps.read(), "gap_start", "gap_end") == [
        (at(1), at(7)),
        (at(7), None),
    ]
    deliver(gaps, "noon_reports", report(3), report(11))
    assert values(gaps.read(), "gap_start", "gap_hours") == [(at(3), 96), (at(7), 72)]
    deliver(gaps, "noon_reports", report(5), report(9))
    assert gaps.read().isEmpty()


def test_alert_is_emitted_once_and_never_updated(spark, deliver, tmp_path, monkeypatch):
    alerts = BoilerAlerts(spark, str(tmp_path / "alerts"))
    fail_once_after(monkeypatch, AppendSink, "append")
    with pytest.raises(StreamingQueryException):
        deliver(
            alerts, "consumption", *(AVOIDABLE | {RATE: rate} for rate in (0.6, 0.8))
        )
    resent_row = AVOIDABLE | {RATE: 5.0, "batch_date": day(9)}
    deliver(alerts, "consumption", resent_row, resent_row | {"event_id": "e2"})
    assert values(alerts.read(), "event_id", "batch_date", RATE) == [
        ("e1", day(2), 0.8),
        ("e2", day(9), 5.0),
    ]


def test_late_report_updates_status_from_missing_to_ok(spark, deliver, tmp_path):
    daily_counts = MachinesPerDay(spark, str(tmp_path / "days"))
    deliver(daily_counts, "consumption", {"machine_id": None})
    assert values(daily_counts.read(), "machine_count", "report_status") == [
        (0, "missing")
    ]
    deliver(
        daily_counts, "consumption", {"batch_date": day(31)}, {"batch_date": day(31)}
    )
    assert values(
        daily_counts.read(),
        "machine_count",
        "report_status",
        "first_batch",
        "last_batch",
    ) == [(1, "ok", day(2), day(31))]


def test_replayed_micro_batch_is_counted_once_per_window(
    spark, deliver, tmp_path, monkeypatch
):
    windows = BoilerWindows(spark, str(tmp_path / "windows"))
    row = {"event_datetime": "2024-01-10 03:00:00 +09:00", RATE: 1.0}
    fail_once_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException):
        deliver(windows, "consumption", row)
    deliver(windows, "consumption", row | {RATE: 0.0})
    expected = [(day(start_day), 2, 0.5) for start_day in range(3, 10)]
    assert values(windows.read(), "window_start", "readings", "mean_rate") == expected


def test_upserts_survive_replays_and_compaction(spark, tmp_path):
    sink = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        changes = {batch_id: "first", batch_id // 2: None, None: str(batch_id)}
        sink.upsert(
            spark.createDataFrame(list(changes.items()), "key int, x string"), batch_id
        )
        expected |= changes
        assert_same_rows(sink.read(), expected.items())


def test_starting_stream_leaves_session_conf_unchanged(spark, deliver, tmp_path):
    original_conf = spark.conf.getAll
    deliver(BoilerAlerts(spark, str(tmp_path / "alerts")), "consumption", {})
    assert spark.conf.getAll == original_conf
