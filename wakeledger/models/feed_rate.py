"""Imputation of the cylinder-oil feed rate for reports that have no reading.

The log rate is modelled as a fleet-wide linear function of engine load, plus an engine type effect
and a vessel effect. Effects with few readings are shrunk toward their parent group, so an unknown
vessel falls back to its engine type's rate and an unknown type to the fleet's.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    log,
    regr_slope,
    when,
    zeroifnull,
)

from wakeledger.functions.numbers import clamp
from wakeledger.operators.skew import lookup_join
from wakeledger.plans.plausibility import MAX_ENGINE_LOAD
from wakeledger.plans.reports import (
    FEED_KEY,
    get_max_engine_outputs,
    compute_mean_feed_rates,
    filter_with_vessel_and_time,
)
from wakeledger.plans.vessels import engine_types
from wakeledger.sources.scratch import materialize

# Readings this many times above or below the fleet prediction are treated as data entry errors
# and excluded from the vessel effect.
OUTLIER_FACTOR = 4

# Within these bounds the exponential is finite and positive.
_LOG_RANGE = (-700, 700)


@dataclass(frozen=True)
class FeedRateModel:
    """A fleet-wide regression of log rate on load, plus an offset (``level``) per ``imono``."""

    mean_load: float
    mean_log_rate: float
    slope: float
    levels: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``estimated_rate`` to a DataFrame with ``imono`` and ``output`` columns."""
        log_rate = _predict_fleet_log_rate(
            self.mean_load, self.mean_log_rate, self.slope
        ) + zeroifnull("level")
        return (
            lookup_join(df, self.levels, ["imono"])
            .withColumn("estimated_rate", exp(clamp(log_rate, *_LOG_RANGE)))
            .drop("level")
        )


def examples(
    reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame
) -> DataFrame:
    """Return reports with a running engine, with ``output`` and a nullable ``measured_rate``."""
    return (
        lookup_join(
            filter_with_vessel_and_time(reports),
            compute_mean_feed_rates(feed_rate.filter("qa > 0")),
            FEED_KEY,
        )
        .join(get_max_engine_outputs(engine_info).filter("output > 0"), "eventid")
        .selectExpr("eventid", *FEED_KEY, "output", "rate AS measured_rate")
    )


def train(df: DataFrame, vessel_info: DataFrame) -> FeedRateModel | None:
    """Fit the model to the `examples` with a measured rate, or return None if there are none."""
    measured_df = df.filter("measured_rate IS NOT NULL")
    log_rate = log("measured_rate")
    fleet_params = measured_df.agg(
        zeroifnull(avg(_get_valid_load())),
        avg(log_rate),
        zeroifnull(regr_slope(log_rate, _get_valid_load())),
    ).first()
    if None in fleet_params:
        return None
    residual = log_rate - _predict_fleet_log_rate(*fleet_params)
    vessel_stats_df = materialize(
        measured_df.filter(F.abs(residual) < math.log(OUTLIER_FACTOR))
        .groupBy("imono")
        .agg(count("*").alias("readings"), avg(residual).alias("offset"))
        .join(engine_types(vessel_info), "imono", "full")
    )
    type_priors_df = vessel_stats_df.groupBy("me_type").agg(
        expr("sum(offset) / (count(offset) + 1) AS prior")
    )
    level_sql = "(zeroifnull(readings * offset) + zeroifnull(prior)) / (zeroifnull(readings) + 1)"
    levels_df = lookup_join(vessel_stats_df, type_priors_df, ["me_type"]).selectExpr(
        "imono", f"{level_sql} AS level"
    )
    return FeedRateModel(*fleet_params, materialize(levels_df))


def _get_valid_load() -> Column:
    return when(col("output") <= MAX_ENGINE_LOAD, col("output"))


def _predict_fleet_log_rate(
    mean_load: float, mean_log_rate: float, slope: float
) -> Column:
    return mean_log_rate + slope * zeroifnull(_get_valid_load() - mean_load)
