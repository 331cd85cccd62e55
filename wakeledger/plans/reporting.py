"""Vessel reporting quality: gaps, punctuality, completeness and cross-feed reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode_outer,
    expr,
    size,
    weekday,
)

from wakeledger.functions.times import day_before
from wakeledger.plans.consumption import get_dated_rows
from wakeledger.plans.reports import filter_with_vessel_and_time

VESSEL_DAY_KEY = ["imono", "event_date"]


def get_first_deliveries(consumption: DataFrame) -> DataFrame:
    """Return the earliest batch date for each vessel-day with at least one reported machine."""
    rows = get_dated_rows(consumption.filter("machine_id IS NOT NULL"))
    return rows.groupBy(VESSEL_DAY_KEY).agg(F.min("batch_date").alias("delivered_on"))


def get_expected_reports(roster: DataFrame) -> DataFrame:
    """Return the roster with ``event_date``, the day each vessel is expected to report on."""
    return roster.filter("imono IS NOT NULL").withColumn(
        "event_date", day_before("batch_date")
    )


def find_missing_streaks(roster: DataFrame, consumption: DataFrame) -> DataFrame:
    """Find each vessel's streaks of consecutive days on which an expected report is missing."""
    expected = get_expected_reports(roster).select(VESSEL_DAY_KEY).distinct()
    missing = expected.join(
        get_first_deliveries(consumption), VESSEL_DAY_KEY, "left_anti"
    )
    # Gaps and islands: with at most one row per vessel-day, date minus row number is constant
    # across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("imono").orderBy("event_date"))
    latest_day = roster.agg(day_before(F.max("batch_date"))).scalar()
    return (
        missing.withColumn("streak", date_sub("event_date", row_number))
        .groupBy("imono", "streak")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            count("*").cast("int").alias("days"),
        )
        .withColumn("ongoing", col("last_day") == latest_day)
        .drop("streak")
    )


def compute_weekly_punctuality(roster: DataFrame, consumption: DataFrame) -> DataFrame:
    """Count expected, on-time, late and missing reports per division and week."""
    week_start = date_sub("event_date", weekday("event_date"))
    return (
        get_expected_reports(roster)
        .select("division", "batch_date", *VESSEL_DAY_KEY)
        .distinct()
        .join(get_first_deliveries(consumption), VESSEL_DAY_KEY, "left")
        .withColumn("days_late", datediff("delivered_on", "batch_date"))
        .groupBy("division", week_start.alias("week_start"))
        .agg(
            expr("count(*) AS expected"),
            expr("count_if(days_late <= 0) AS on_time"),
            expr("count_if(days_late > 0) AS late"),
            expr("count_if(days_late IS NULL) AS missing"),
            expr("count_if(days_late <= 0) / count(*) AS on_time_share"),
            expr("avg(days_late) FILTER (WHERE days_late > 0) AS mean_days_late"),
        )
    )


def find_missing_machines(
    consumption: DataFrame, min_coverage_percent: int = 90
) -> DataFrame:
    """Find reporting days that lack a machine the vessel reports on nearly all of its days."""
    machine_dates = (
        get_dated_rows(consumption.filter("machine_id IS NOT NULL"))
        .groupBy("imono", "machine_id")
        .agg(collect_set("event_date").alias("seen_on"))
    )
    vessel_dates = (
        machine_dates.select("imono", explode_outer("seen_on").alias("day"))
        .groupBy("imono")
        .agg(collect_set("day").alias("reported_on"))
    )
    return (
        machine_dates.join(vessel_dates, "imono")
        .filter(100 * size("seen_on") >= min_coverage_percent * size("reported_on"))
        .selectExpr(
            "imono",
            "explode(array_except(reported_on, seen_on)) AS event_date",
            "machine_id",
            "bigint(size(seen_on)) AS machine_days",
            "bigint(size(reported_on)) AS vessel_days",
        )
    )


def find_unmatched_days(reports: DataFrame, consumption: DataFrame) -> DataFrame:
    """Find vessel-days present in the report database or the consumption files, but not both."""
    database_counts = (
        filter_with_vessel_and_time(reports)
        .groupBy("imono", col("reporttime").cast("date").alias("event_date"))
        .agg(count("eventid").alias("in_database"))
    )
    file_counts = (
        get_dated_rows(consumption)
        .groupBy(VESSEL_DAY_KEY)
        .agg(count_distinct("event_id").alias("in_files"))
    )
    return (
        database_counts.join(file_counts, VESSEL_DAY_KEY, "full")
        .filter("in_database IS NULL OR in_files IS NULL")
        .selectExpr(
            "imono",
            "event_date AS report_date",
            "if(in_files IS NULL, 'database', 'files') AS found_in",
            "coalesce(in_database, in_files) AS events",
        )
    )
