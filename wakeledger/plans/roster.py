"""The roster of vessels expected to report: SCD Type 2 history and mismatches with reports."""

from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from wakeledger.functions.text import ascii_lower
from wakeledger.functions.values import nulls_last_key
from wakeledger.operators.skew import lookup_join
from wakeledger.plans.compliance import RUN_VESSEL_KEY
from wakeledger.schemas import DATE, build_schema
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.tables import create_literal_df


def merge_periods(stored: DataFrame | None, roster: DataFrame) -> DataFrame:
    """Merge roster snapshots from later runs into the SCD Type 2 validity periods in ``stored``.

    Each roster entry is valid until the next run. Adjacent periods with identical attributes are
    then merged. A vessel has at most one period per run, so window partitions stay small.
    """
    run_dates = distinct_days(roster)
    run_intervals = create_literal_df(
        roster.sparkSession,
        zip_longest(run_dates, run_dates[1:]),
        build_schema(valid_from=DATE, valid_to=DATE),
    )
    periods = (
        roster.filter("imono IS NOT NULL")
        .groupBy("imono", col("batch_date").alias("valid_from"))
        .agg(F.min(nulls_last_key("vessel_name", "division")).alias("state"))
        .join(broadcast(run_intervals), "valid_from")
        .select(
            "imono", "state.vessel_name", "state.division", "valid_from", "valid_to"
        )
    )
    if stored is not None:
        valid_to = coalesce("valid_to", lit(min(run_dates, default=None)))
        periods = periods.union(
            stored.withColumn("valid_to", valid_to).select(periods.columns)
        )

    vessel_window = Window.partitionBy("imono").orderBy("valid_from")
    extends_previous = lag(struct("vessel_name", "division", "valid_to")).over(
        vessel_window
    ) == struct("vessel_name", "division", col("valid_from").alias("valid_to"))
    return (
        periods.withColumn("opens", when(extends_previous, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens").over(vessel_window).cast("int"))
        .groupBy("imono", "version_no", "vessel_name", "division")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def find_roster_exceptions(consumption: DataFrame, roster: DataFrame) -> DataFrame:
    """Find vessels that report while not on the roster, or under a name that does not match it.

    The roster repeats the whole fleet for every run, so its files can fall below Spark's broadcast
    threshold despite holding far too many rows. The name joins therefore use a sort-merge hint.
    """
    name_key = [*RUN_VESSEL_KEY, "vessel_name"]
    normalised_key = [*RUN_VESSEL_KEY, "loose_name"]
    normalised_name = ascii_lower(trim("vessel_name"))
    reported = consumption.filter("imono IS NOT NULL").select(name_key)
    roster_names = (
        roster.withColumn("loose_name", normalised_name)
        .select(normalised_key)
        .distinct()
    )
    variants = roster_names.withColumn("variant", lit("name_variant"))
    unmatched_names = (
        reported.distinct()
        .join(roster.select(name_key).distinct().hint("merge"), name_key, "left_anti")
        .withColumn("loose_name", normalised_name)
        .join(variants.hint("merge"), normalised_key, "left")
    )
    roster_vessels = (
        roster.select(RUN_VESSEL_KEY)
        .distinct()
        .withColumn("listed", lit("name_unknown"))
    )
    return (
        lookup_join(
            unmatched_names, roster_vessels, RUN_VESSEL_KEY, skewed_like=reported
        )
        .groupBy(
            "imono",
            col("vessel_name").alias("reported_name"),
            coalesce("variant", "listed", lit("off_roster")).alias("issue"),
        )
        .agg(
            count("*").alias("batches"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
    )
