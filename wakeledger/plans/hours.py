"""Propelling hours computed directly from the noon reports.

A report records the duration of the span it ends and the activity of the span it starts. Its
duration therefore counts as propelling if the vessel's *previous* report has the propelling type.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    day,
    equal_null,
    expr,
    last_day,
    lit,
    struct,
    when,
)

from wakeledger.functions.durations import (
    SECONDS_PER_HOUR,
    seconds_between,
    span_seconds,
    span_text,
    to_hours,
)
from wakeledger.functions.numbers import weighted_mean
from wakeledger.functions.times import month_start
from wakeledger.operators.skew import lookup_join
from wakeledger.operators.timeline import Timeline
from wakeledger.operators.trip_counter import find_counter_trips
from wakeledger.plans.reports import (
    REPORT_ORDER,
    get_max_engine_outputs,
    filter_with_vessel_and_time,
)
from wakeledger.sources.scratch import materialize

# The span type of a vessel under propulsion.
PROPELLING_TYPE = 3

MICROSECONDS_PER_SECOND = 1_000_000


def is_propelling(span_type: Column | str) -> Column:
    """Return whether a span type means propelling; false if the span type is null."""
    return equal_null(span_type, lit(PROPELLING_TYPE))


def compute_booked_seconds(last_span_type: Column | str, span: Column) -> Column:
    """Return a report's ``span`` in seconds if the previous report was propelling, otherwise 0."""
    return coalesce(when(is_propelling(last_span_type), span), lit(0))


def format_booked_span(last_span_type: Column | str) -> Column:
    """Format the booked ``spantime`` as a string, or return null if nothing is booked."""
    return when(is_propelling(last_span_type), span_text(col("spantime")))


def book_reports(reports: DataFrame, **lag_columns: str) -> Timeline:
    """Build a per-vessel timeline of reports with ``last_span_type`` and booked ``seconds``.

    ``lag_columns`` maps additional output names to columns to take from the previous report.
    """
    vessel_reports_df = reports.filter("imono IS NOT NULL").select(
        "eventid", "imono", "reporttime", "spantime", "spantype"
    )
    return (
        Timeline.of(vessel_reports_df, ["imono"], REPORT_ORDER)
        .previous(last_span_type="spantype", **lag_columns)
        .with_columns(
            seconds=compute_booked_seconds(
                "last_span_type", span_seconds(col("spantime"))
            )
        )
    )


def compute_cumulative_seconds(reports: DataFrame) -> DataFrame:
    """Return `book_reports` with ``total_seconds``, each vessel's exact, inclusive running total."""
    return book_reports(reports).running_sum(total_seconds=col("seconds")).rows()


def propelling_hours(reports: DataFrame) -> DataFrame:
    """Compute the hours and per-vessel running total for every report with a non-null vessel."""
    return compute_cumulative_seconds(reports).select(
        "eventid",
        "imono",
        "reporttime",
        "spantype",
        "last_span_type",
        format_booked_span("last_span_type").alias("prop_hours"),
        to_hours(col("seconds")).alias("hours"),
        to_hours(col("total_seconds")).alias("cumulative_hours"),
    )


def aggregate_monthly_hours(reports: DataFrame) -> DataFrame:
    """Aggregate each vessel's hours, utilisation and closing total by calendar month."""
    monthly_df = (
        book_reports(filter_with_vessel_and_time(reports))
        .rows()
        .groupBy("imono", month_start("reporttime"))
        .agg(
            count("*").alias("reports"),
            expr("count_if(seconds > 0) AS propelling_reports"),
            F.sum("seconds").alias("seconds"),
        )
    )
    hours = to_hours(col("seconds"))
    cumulative_window = Window.partitionBy("imono").orderBy("month_start")
    return monthly_df.withColumns(
        {
            "hours": hours,
            "utilisation": hours / (24 * day(last_day("month_start"))),
            "closing_hours": to_hours(F.sum("seconds").over(cumulative_window)),
        }
    ).drop("seconds")


def find_propelling_legs(reports: DataFrame, engine_info: DataFrame) -> DataFrame:
    """Sessionize each vessel's consecutive propelling spans into legs, with hours and mean output."""
    was_propelling = is_propelling("last_span_type")
    is_leg_start = is_propelling("spantype") & ~was_propelling
    return (
        book_reports(filter_with_vessel_and_time(reports), last_time="reporttime")
        .running_sum(leg_no=is_leg_start.cast("int"))
        .rows()
        .filter(was_propelling)
        .join(get_max_engine_outputs(engine_info), "eventid", "left")
        .groupBy("imono", "leg_no")
        .agg(
            F.min("last_time").alias("start_time"),
            F.max("reporttime").alias("end_time"),
            count("*").alias("reports"),
            to_hours(F.sum("seconds")).alias("hours"),
            weighted_mean("output", to_hours(col("seconds"))).alias("mean_output"),
            # Within a leg, only the last report can have a non-propelling span type.
            bool_and(is_propelling("spantype")).alias("ongoing"),
        )
    )


def find_due_inspections(reports: DataFrame, interval_hours: int = 250) -> DataFrame:
    """Find the reports at which an inspection is due. Each inspection resets the hour counter."""
    trips_df = find_counter_trips(
        book_reports(filter_with_vessel_and_time(reports)),
        amount=(col("seconds") * MICROSECONDS_PER_SECOND).cast("bigint"),
        limit=interval_hours * SECONDS_PER_HOUR * MICROSECONDS_PER_SECOND,
    )
    return trips_df.select(
        "imono",
        col("trip_no").alias("service_no"),
        "eventid",
        "reporttime",
        to_hours(col("trip_amount") / MICROSECONDS_PER_SECOND).alias(
            "hours_since_last"
        ),
        col("trip_rows").alias("reports_since_last"),
    )


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Find reports that duplicate another's vessel and timestamp, and the hours they double-count.

    A ``copy`` also matches the event type, span and span type of the earlier report in
    ``previous_eventid``: it is the same report under another ID. A ``conflict`` differs from all
    earlier reports at that timestamp, is paired with the preceding one and needs manual review.
    """
    valid_df = filter_with_vessel_and_time(reports)
    span = span_seconds(col("spantime"))
    dedup_key = struct("imono", "reporttime", "eventtype", span, "spantype")
    keyed_df = valid_df.select("eventid", dedup_key.alias("content"))
    key_counts_df = keyed_df.groupBy("content").agg(
        F.min("eventid").alias("original"), count("*").alias("n")
    )
    duplicates_df = lookup_join(
        keyed_df, materialize(key_counts_df.filter("n > 1")), ["content"], "inner"
    )
    return (
        book_reports(valid_df, previous_eventid="eventid", last_time="reporttime")
        .rows()
        .filter("reporttime = last_time")
        .join(
            duplicates_df.filter("eventid > original").select("eventid", "original"),
            "eventid",
            "left",
        )
        .select(
            "eventid",
            "imono",
            "reporttime",
            coalesce("original", "previous_eventid").alias("previous_eventid"),
            expr("if(original IS NULL, 'conflict', 'copy') AS kind"),
            to_hours(col("seconds")).alias("surplus_hours"),
        )
    )


def find_inconsistent_spans(reports: DataFrame, tolerance_hours: int = 1) -> DataFrame:
    """Find reports whose stated span differs from the time elapsed since the previous report.

    The tolerance allows for on-board clock changes.
    """
    stated_seconds = col("stated")
    elapsed_seconds = col("elapsed")
    return (
        book_reports(
            filter_with_vessel_and_time(reports),
            previous_eventid="eventid",
            last_time="reporttime",
        )
        .with_columns(
            stated=span_seconds(col("spantime")),
            elapsed=seconds_between(col("last_time"), col("reporttime")),
        )
        .rows()
        .filter(
            F.abs(stated_seconds - elapsed_seconds) > tolerance_hours * SECONDS_PER_HOUR
        )
        .select(
            "eventid",
            "imono",
            "previous_eventid",
            to_hours(stated_seconds).alias("stated_hours"),
            to_hours(elapsed_seconds).alias("elapsed_hours"),
            when(elapsed_seconds > stated_seconds, "gap")
            .otherwise("overlap")
            .alias("issue"),
            is_propelling("last_span_type").alias("propelling"),
        )
    )
