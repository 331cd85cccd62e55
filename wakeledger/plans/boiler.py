"""Auxiliary boiler oil consumption under way, when engine exhaust heat should usually suffice."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    struct,
    try_divide,
    when,
)

from wakeledger.functions.durations import parse_minutes
from wakeledger.functions.numbers import band, exceeds, is_finite
from wakeledger.functions.times import format_day_first, instant_text, month_start
from wakeledger.operators.clipping import clip_outliers
from wakeledger.operators.ranking import get_top_n_per_group
from wakeledger.plans.consumption import (
    PROPELLING_SPAN,
    count_generators_in_use,
    tonnes,
    get_valid_rows,
)
from wakeledger.plans.hours import aggregate_monthly_hours

# The fleet-wide machine code of the auxiliary boiler.
BOILER_MACHINE_ID = 6

RATE = "oil_consumption_rate"
MEASURES = ("seawater_temperature", "ave_output", RATE)


@dataclass(frozen=True)
class Thresholds:
    """Boiler use is avoidable if it exceeds all three thresholds (°C, per cent, tonnes per day)."""

    seawater_temperature: float = 25
    engine_output: float = 40
    firing_rate: float = 0.5

    def all_exceeded(self) -> Column:
        """Return a predicate for rows strictly above every threshold; null and NaN never match."""
        return (
            exceeds("seawater_temperature", self.seawater_temperature)
            & exceeds("ave_output", self.engine_output)
            & exceeds(RATE, self.firing_rate)
        )


def is_boiler_line(
    span_name: str = PROPELLING_SPAN, machine_id: int = BOILER_MACHINE_ID
) -> Column:
    """Match consumption rows by span and machine, by default the boiler while propelling."""
    return (col("span_name") == span_name) & (col("machine_id") == machine_id)


@dataclass(frozen=True)
class BoilerFilter:
    """Row filter for the boiler history: one machine, one span and optional ``thresholds``."""

    span_name: str = PROPELLING_SPAN
    machine_id: int = BOILER_MACHINE_ID
    thresholds: Thresholds | None = None

    def keeps(self) -> Column:
        """Return the filter predicate for consumption rows."""
        is_boiler = is_boiler_line(self.span_name, self.machine_id)
        return (
            is_boiler & self.thresholds.all_exceeded() if self.thresholds else is_boiler
        )


def boiler_history(
    consumption: DataFrame, row_filter: BoilerFilter = BoilerFilter()
) -> DataFrame:
    """Return the valid, typed boiler rows. The filter runs first to allow predicate pushdown."""
    return get_valid_rows(consumption.filter(row_filter.keeps()))


def boiler_report(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the 15 report columns, with formatted times and a generator count, then ``extra_cols``."""
    return history.select(
        "voyage_no",
        "division",
        "imono",
        "vessel_name",
        instant_text(col("event_datetime")).alias("event_datetime"),
        format_day_first("event_date").alias("event_date"),
        "event_name",
        "span_name",
        col("span_time2").alias("span_time"),
        "seawater_temperature",
        "machine_name",
        count_generators_in_use().alias("dg_using"),
        "ave_output",
        "oil_name",
        RATE,
        *extra_cols,
    )


def filter_avoidable_use(
    consumption: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the boiler history rows that exceed all ``thresholds``."""
    return boiler_history(consumption, BoilerFilter(thresholds=thresholds)).select(
        "batch_date",
        "event_id",
        "imono",
        "vessel_name",
        "event_datetime",
        "event_date",
        "seawater_temperature",
        "ave_output",
        count_generators_in_use().alias("dg_using"),
        "oil_name",
        RATE,
    )


def aggregate_use_by_conditions(
    history: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Aggregate boiler rates by sea temperature band, engine output band and generators in use."""
    return (
        history.filter(is_finite(RATE))
        .groupBy(
            band("seawater_temperature", 5).alias("temperature_band"),
            band("ave_output", 10).alias("output_band"),
            count_generators_in_use().alias("dg_using"),
        )
        .agg(
            count("*").alias("readings"),
            count_distinct("imono").alias("vessels"),
            avg(RATE).alias("mean_rate"),
            F.max(RATE).alias("max_rate"),
            avg((col(RATE) > thresholds.firing_rate).cast("int")).alias("firing_share"),
        )
    )


def rank_top_consumers(history: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` vessels by mean boiler rate in each division and month."""
    group_keys = ["division", "month_start"]
    vessel_totals = (
        history.filter(is_finite(RATE))
        .dropna(subset=["division", "imono", "event_date"])
        .groupBy("division", month_start("event_date"), "imono")
        .agg(count("*").alias("readings"), F.sum(RATE).alias("total"))
    )
    division_means = vessel_totals.groupBy(group_keys).agg(
        expr("sum(total) / sum(readings) AS division_mean")
    )
    vessel_means = vessel_totals.withColumn("mean_rate", expr("total / readings"))
    return (
        get_top_n_per_group(
            vessel_means, group_keys, [F.round("mean_rate", 9).desc(), "imono"], n
        )
        .join(division_means, group_keys)
        .select(
            *group_keys, "rank_no", "imono", "readings", "mean_rate", "division_mean"
        )
    )


def aggregate_monthly_oil(
    history: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Aggregate total and avoidable tonnes of boiler oil by vessel and month.

    Resent rows are deduplicated, keeping the latest version.
    """
    is_avoidable = thresholds.all_exceeded().eqNullSafe(True).alias("avoidable")
    latest_record = F.max(
        struct("batch_date", RATE, "minutes", "event_date", is_avoidable)
    )
    oil_tonnes = tonnes(col(RATE), col("minutes"))
    return (
        history.filter(is_finite(RATE) & (col(RATE) >= 0))
        .withColumn("minutes", parse_minutes(col("span_time3")))
        .dropna(subset=["event_id", "imono", "event_date", "minutes"])
        .groupBy("imono", "event_id", "oil_name")
        .agg(latest_record.alias("line"))
        .select("imono", "line.*")
        .groupBy("imono", month_start("event_date"))
        .agg(
            F.sum(oil_tonnes).alias("boiler_tonnes"),
            F.sum(when(col("avoidable"), oil_tonnes).otherwise(0)).alias(
                "avoidable_tonnes"
            ),
        )
        .withColumn("avoidable_share", try_divide("avoidable_tonnes", "boiler_tonnes"))
    )


def compute_oil_per_propelling_hour(
    history: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute boiler tonnes per propelling hour by vessel and month, deduplicating resent rows."""
    monthly_oil = aggregate_monthly_oil(history).select(
        "imono", "month_start", "boiler_tonnes"
    )
    monthly_hours = aggregate_monthly_hours(reports).select(
        "imono", "month_start", "hours"
    )
    return monthly_oil.join(monthly_hours, ["imono", "month_start"], "full").withColumn(
        "tonnes_per_hour", try_divide("boiler_tonnes", "hours")
    )


def compute_clipped_baselines(
    consumption: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each vessel's baseline boiler rate and upper alert limit, excluding outliers."""
    readings = consumption.filter(
        is_boiler_line() & col("imono").isNotNull() & is_finite(RATE)
    )
    return clip_outliers(readings, "imono", RATE, num_stddevs).select(
        "imono",
        "readings",
        "kept",
        col("passes").alias("rounds"),
        col("mean").alias("baseline_rate"),
        (col("mean") + num_stddevs * col("deviation")).alias("upper_limit"),
    )
