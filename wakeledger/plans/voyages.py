"""Voyage-level checks and aggregates derived from the consumption feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, struct, when

from wakeledger.functions.durations import parse_minutes
from wakeledger.functions.numbers import is_finite
from wakeledger.functions.text import first_word
from wakeledger.functions.times import day_before
from wakeledger.operators.skew import lookup_join
from wakeledger.plans.consumption import tonnes, is_propelling_span


def distinct_voyages(consumption: DataFrame) -> DataFrame:
    """Return the distinct reported combinations of voyage and vessel."""
    return consumption.select(
        "voyage_id", "voyage_no", "vessel_id", "vessel_name"
    ).distinct()


def find_voyages_without_reports(
    active_voyages: DataFrame, consumption: DataFrame
) -> DataFrame:
    """Find each run's active voyages that have no consumption rows in that run."""
    join_key = ["batch_date", "voyage_id"]
    unreported = lookup_join(
        active_voyages, consumption.select(join_key).distinct(), join_key, "left_anti"
    )
    return unreported.select(
        "voyage_id",
        "voyage_no",
        "voyage_status",
        "vessel_name",
        day_before("batch_date").alias("missing_date"),
    )


def find_stale_voyages(
    active_voyages: DataFrame, consumption: DataFrame, days: int = 3
) -> DataFrame:
    """Find voyages active in the latest run with no consumption for more than ``days`` days."""
    latest_run = active_voyages.agg(F.max("batch_date")).scalar()
    last_reported = consumption.groupBy("voyage_id").agg(
        F.max("batch_date").alias("last_heard")
    )
    inactive_days = datediff("last_listed", coalesce("last_heard", "first_listed"))
    return (
        active_voyages.filter("voyage_id IS NOT NULL")
        .groupBy("voyage_id")
        .agg(
            F.min("batch_date").alias("first_listed"),
            F.max("batch_date").alias("last_listed"),
        )
        .filter(col("last_listed") == latest_run)
        .join(last_reported, "voyage_id", "left")
        .select(
            "voyage_id",
            "first_listed",
            "last_heard",
            inactive_days.alias("silent_days"),
        )
        .filter(col("silent_days") > days)
    )


def summarise_fuel(consumption: DataFrame) -> DataFrame:
    """Aggregate oil consumption by voyage, machine and oil, deduplicating resent rows."""
    group_key = ["voyage_id", "machine_id", "oil_name"]
    rate = col("oil_consumption_rate")
    minutes = col("minutes")
    latest = F.max(
        struct("batch_date", rate, minutes, is_propelling_span().alias("propelling"))
    )
    oil_tonnes = tonnes(rate, minutes)
    return (
        consumption.filter(is_finite(rate) & (rate >= 0))
        .withColumn("minutes", parse_minutes(first_word("span_time2")))
        .dropna(subset=["voyage_id", "event_id", "machine_id", "minutes"])
        .groupBy(*group_key, "event_id")
        .agg(latest.alias("line"))
        .select(*group_key, "line.*")
        .groupBy(group_key)
        .agg(
            count("*").alias("events"),
            (F.sum(minutes) / 60).alias("hours"),
            F.sum(oil_tonnes).alias("tonnes"),
            F.sum(when(col("propelling"), oil_tonnes).otherwise(0)).alias(
                "propelling_tonnes"
            ),
        )
    )
