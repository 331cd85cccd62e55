"""Change detection, upserts and reconciliation for reports across increments."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    struct,
    unix_date,
)

from wakeledger.functions.durations import span_seconds, to_hours
from wakeledger.functions.values import nulls_last_key
from wakeledger.plans.history import get_added_rows, get_cutoffs, summarise_increments
from wakeledger.plans.reports import filter_with_vessel_and_time
from wakeledger.schemas import DATE, LOCAL_TIME, build_schema
from wakeledger.sources.tables import create_literal_df

# Columns that can change between versions of a report, in tiebreak order.
REVISED_COLUMNS = ("reporttime", "imono", "spantype", "span_hours")
_OUTPUT_COLUMNS = ("imono", "reporttime", "spantype", "span_hours")


def add_span_hours(increments: DataFrame) -> DataFrame:
    """Add ``span_hours``, each report's stated span duration in hours."""
    return increments.withColumn("span_hours", to_hours(span_seconds(col("spantime"))))


def detect_revisions(increments: DataFrame) -> DataFrame:
    """Find reports that are new, late, corrected or deleted relative to the previous increment."""
    cutoffs = get_cutoffs(summarise_increments(increments))
    padded_dates = [None, *cutoffs, None]
    run_calendar = create_literal_df(
        increments.sparkSession,
        (
            (*dates, cutoffs.get(dates[-1]))
            for dates in zip(padded_dates, padded_dates[1:], padded_dates[2:])
        ),
        build_schema(
            previous_run=DATE, batch_date=DATE, next_run=DATE, next_cutoff=LOCAL_TIME
        ),
    )
    # A report has at most one version per run, so the number of runs bounds each window partition.
    report_window = Window.partitionBy("eventid").orderBy("batch_date")
    change_type_expr = """CASE
        WHEN was_there THEN if(changed, 'corrected', NULL)
        WHEN date(shown.reporttime) < previous_run THEN 'late'
        WHEN previous_run IS NOT NULL THEN 'new'
    END"""
    deletion_expr = (
        "if(stays IS NOT TRUE AND shown.reporttime >= next_cutoff, 'deleted', NULL)"
    )
    return (
        add_span_hours(filter_with_vessel_and_time(increments))
        .groupBy("batch_date", "eventid")
        .agg(F.min(nulls_last_key(*REVISED_COLUMNS)).alias("shown"))
        .join(broadcast(run_calendar), "batch_date")
        .withColumns(
            {
                "was_there": lag("batch_date").over(report_window)
                == col("previous_run"),
                "changed": lag("shown").over(report_window) != col("shown"),
                "stays": lead("batch_date").over(report_window) == col("next_run"),
            }
        )
        .selectExpr(
            f"stack(2, batch_date, eventid, {change_type_expr}, next_run, eventid, {deletion_expr})"
            " AS (batch_date, eventid, change_type)",
            *(f"shown.{name}" for name in _OUTPUT_COLUMNS),
        )
        .filter("change_type IS NOT NULL")
    )


def merge_reports(stored: DataFrame | None, increments: DataFrame) -> DataFrame:
    """Upsert increments by report id into ``stored``, a previous result of this function.

    Deletes are soft: a report is flagged ``withdrawn`` while it is absent from a later increment
    that covers its report time. No increment may be older than the latest one in ``stored``.
    """
    cutoffs = get_cutoffs(summarise_increments(increments))
    candidates = add_span_hours(filter_with_vessel_and_time(increments)).selectExpr(
        "eventid",
        *_OUTPUT_COLUMNS,
        "batch_date AS first_batch",
        "batch_date AS last_batch",
        "false AS withdrawn",
        "batch_date AS arrival",
    )
    if stored is not None:
        min_date = lit(str(date.min)).cast("date")
        candidates = candidates.unionByName(stored.withColumn("arrival", min_date))
    later_cutoffs = create_literal_df(
        increments.sparkSession,
        (
            (
                arrival,
                min((cutoffs[run] for run in cutoffs if run > arrival), default=None),
            )
            for arrival in [date.min, *cutoffs]
        ),
        build_schema(arrival=DATE, later_cutoff=LOCAL_TIME),
    )
    return (
        candidates.withColumn("age", -unix_date("last_batch"))
        .groupBy("eventid")
        .agg(
            F.min(nulls_last_key("age", *REVISED_COLUMNS, "withdrawn")).alias("winner"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
            F.max("arrival").alias("arrival"),
        )
        .join(broadcast(later_cutoffs), "arrival")
        .selectExpr(
            "eventid",
            *(f"winner.{name}" for name in _OUTPUT_COLUMNS),
            "first_batch",
            "last_batch",
            "winner.withdrawn OR (later_cutoff <= winner.reporttime) IS TRUE AS withdrawn",
        )
    )


def detect_history_drift(increments: DataFrame, reports: DataFrame) -> DataFrame:
    """Find reports that differ between the incrementally built history and the report database.

    Only the period fully covered by the increments is compared: from their earliest cutoff to
    the start of the latest batch date.
    """
    summaries = summarise_increments(increments)
    cutoffs = get_cutoffs(summaries)
    start = min(cutoffs.values(), default=datetime.max)
    end = datetime.combine(max(summaries, default=date.min), time())
    in_period = (
        f"reporttime >= TIMESTAMP_NTZ '{start}' AND reporttime < TIMESTAMP_NTZ '{end}'"
    )
    payload = struct("imono", "reporttime", "spantype")
    history = (
        get_added_rows(increments, cutoffs)
        .filter(in_period)
        .groupBy("eventid")
        .agg(
            F.min(payload).alias("low"),
            F.max(payload).alias("high"),
            count("*").alias("rows"),
        )
    )
    source = (
        filter_with_vessel_and_time(reports)
        .filter(in_period)
        .select("eventid", payload.alias("source"))
    )
    return (
        source.join(history, "eventid", "full")
        .selectExpr(
            "eventid",
            "coalesce(source.imono, low.imono) AS imono",
            """CASE
                WHEN rows IS NULL THEN 'missing_in_history'
                WHEN source IS NULL THEN 'missing_in_source'
                WHEN low <> source OR high <> source THEN 'differs'
                WHEN rows > 1 THEN 'repeated'
            END AS issue""",
            "zeroifnull(rows) AS history_rows",
        )
        .filter("issue IS NOT NULL")
    )
