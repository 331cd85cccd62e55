"""Diesel generator usage. Lines, including redelivered ones, are deduplicated to one per event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from wakeledger.functions.durations import parse_minutes
from wakeledger.operators.timeline import Timeline
from wakeledger.plans.consumption import count_generators_in_use, is_propelling_span
from wakeledger.schemas import GENERATOR_FLAGS
from wakeledger.sources.scratch import materialize

EVENT_KEY = ["imono", "event_id"]


def running_hours(valid_df: DataFrame) -> DataFrame:
    """Compute each generator's event count, hours and share of its vessel's generator hours.

    Returns six rows per vessel, one for each generator.
    """
    events_df = (
        valid_df.withColumn("minutes", parse_minutes(col("span_time3")))
        .dropna(subset=[*EVENT_KEY, "minutes"])
        .groupBy(EVENT_KEY)
        .agg(
            F.max("minutes").alias("minutes"),
            bool_or(is_propelling_span()).alias("propelling"),
            *(expr(f"int(max({flag}) > 0) AS {flag}") for flag in GENERATOR_FLAGS),
        )
    )
    generator_stats = [
        struct(
            lit(generator_no).alias("generator_no"),
            expr(f"sum({flag}) AS events"),
            expr(f"sum({flag} * minutes) / 60 AS running_hours"),
            expr(f"sum(if(propelling, {flag} * minutes, 0)) / 60 AS propelling_hours"),
        )
        for generator_no, flag in enumerate(GENERATOR_FLAGS, start=1)
    ]
    total_hours = F.sum(count_generators_in_use() * col("minutes")) / 60
    return (
        events_df.groupBy("imono")
        .agg(
            array(*generator_stats).alias("generators"), total_hours.alias("all_hours")
        )
        .select("imono", inline("generators"), "all_hours")
        .withColumn("share", try_divide("running_hours", "all_hours"))
        .drop("all_hours")
    )


def find_parallel_episodes(valid_df: DataFrame, min_generators: int = 2) -> DataFrame:
    """Sessionize each vessel's consecutive propelling events with ``min_generators`` or more running."""
    events_df = materialize(
        valid_df.dropna(subset=[*EVENT_KEY, "event_datetime"])
        .groupBy(EVENT_KEY)
        .agg(
            F.min("event_datetime").alias("time"),
            F.max(count_generators_in_use()).alias("generators"),
            bool_or(is_propelling_span()).alias("propelling"),
        )
    )
    return (
        Timeline.of(events_df, ["imono"], ["time", "event_id"])
        .with_columns(
            parallel=col("propelling") & (col("generators") >= min_generators)
        )
        .previous(was_parallel="parallel")
        .running_sum(episode_no=expr("int(parallel AND was_parallel IS NOT TRUE)"))
        .rows()
        .filter("parallel")
        .groupBy("imono", "episode_no")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("events"),
            F.max("generators").alias("max_generators"),
        )
    )
