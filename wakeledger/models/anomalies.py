"""Anomaly scores for consumption events, relative to the same vessel and activity.

The score is the sum of three components, each roughly a negative log-likelihood:

* ``rate_score``: how far the most deviant oil rate is from the median of its machine;
* ``mix_score``: how rare the event's set of machines and oils is;
* ``generator_score``: how rare its number of running generators is.

A vessel's most common mix and generator count score 0, and so does a rate at the median.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from wakeledger.functions.numbers import finite_or_null
from wakeledger.operators.skew import lookup_join
from wakeledger.plans.boiler import RATE
from wakeledger.plans.consumption import count_generators_in_use
from wakeledger.sources.scratch import materialize

CONTEXT_KEY = ["imono", "activity"]
EVENT_KEY = [*CONTEXT_KEY, "event_id"]
PATTERN_KEY = [*CONTEXT_KEY, "mix", "generators"]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bounds on the spread, as a fraction of the median and in tonnes per day, so that small
# deviations do not get extreme scores on machines with a near-constant rate.
_MIN_RELATIVE_SPREAD = 0.05
_MIN_SPREAD = 0.1


def compute_anomaly_scores(valid_df: DataFrame) -> DataFrame:
    """Return the anomaly scores and their main reason for each vessel, activity and event."""
    events_df = materialize(
        _add_robust_z_score(materialize(_get_latest_lines(valid_df)))
        .groupBy(EVENT_KEY)
        .agg(
            F.max("event_date").alias("event_date"),
            F.max("generators").alias("generators"),
            bit_xor(xxhash64("machine_id", "oil_name")).alias("mix"),
            F.max(struct("deviation", "machine_id")).alias("worst"),
        )
    )
    main_reason = """CASE greatest(rate_score, mix_score, generator_score)
        WHEN 0 THEN 'none'
        WHEN rate_score THEN 'rate'
        WHEN mix_score THEN 'mix'
        ELSE 'generators'
    END"""
    return (
        lookup_join(events_df, _compute_pattern_rarity(events_df), PATTERN_KEY)
        .selectExpr(
            "imono",
            "event_id",
            "activity",
            "event_date",
            "generators",
            "if(worst.deviation > 0, worst.machine_id, NULL) AS most_deviant_machine",
            "2 * log1p(pow(worst.deviation, 2) / 3) AS rate_score",
            "mix_rarity AS mix_score",
            "generators_rarity AS generator_score",
        )
        .withColumn("anomaly_score", expr("rate_score + mix_score + generator_score"))
        .withColumn("main_reason", expr(main_reason))
    )


def _get_latest_lines(valid_df: DataFrame) -> DataFrame:
    """Deduplicate lines by event, machine and oil, keeping the one from the latest batch."""
    rate = finite_or_null(RATE).alias("rate")
    generators = count_generators_in_use().alias("generators")
    line_key = [*EVENT_KEY, "machine_id", "oil_name"]
    return (
        valid_df.dropna(subset=["imono", "event_id"])
        .withColumn("activity", coalesce("span_name", lit("unknown")))
        .groupBy(line_key)
        .agg(
            F.max(struct("batch_date", rate, generators, "event_date")).alias("latest")
        )
        .select(*line_key, "latest.rate", "latest.generators", "latest.event_date")
    )


def _add_robust_z_score(lines_df: DataFrame) -> DataFrame:
    """Add each rate's distance from its machine's median, in robust standard deviations."""
    key = [*CONTEXT_KEY, "machine_id"]
    quartiles = percentile_approx("rate", [0.25, 0.5, 0.75], 1000)
    q1, median, q3 = (quartiles[index] for index in range(3))
    spread = greatest(
        (q3 - q1) / _NORMAL_IQR, F.abs(median) * _MIN_RELATIVE_SPREAD, lit(_MIN_SPREAD)
    )
    stats_df = materialize(
        lines_df.groupBy(key).agg(median.alias("median"), spread.alias("spread"))
    )
    deviation = expr("zeroifnull(abs(rate - median) / spread)")
    return lookup_join(lines_df, stats_df, key).withColumn("deviation", deviation)


def _compute_pattern_rarity(events_df: DataFrame) -> DataFrame:
    """Score each pattern's mix and generator count as ``ln(highest frequency / its frequency)``."""
    patterns_df = rarities_df = materialize(events_df.groupBy(PATTERN_KEY).count())
    for column in ("mix", "generators"):
        key = [*CONTEXT_KEY, column]
        counts_df = patterns_df.groupBy(key).agg(F.sum("count").alias("events"))
        max_counts_df = counts_df.groupBy(CONTEXT_KEY).agg(
            F.max("events").alias("most")
        )
        rarity = expr(f"ln(most / events) AS {column}_rarity")
        rarities_df = rarities_df.join(
            counts_df.join(max_counts_df, CONTEXT_KEY).select(*key, rarity), key
        )
    return materialize(rarities_df.drop("count"))
