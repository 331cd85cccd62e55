"""Regression model of the boiler oil rate under way, from sea temperature and engine output."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, stddev_pop, when

from wakeledger.functions.numbers import clamp, is_finite
from wakeledger.models.linear import LinearModel
from wakeledger.plans.boiler import MEASURES, RATE, is_boiler_line
from wakeledger.plans.plausibility import MAX_ENGINE_LOAD, MAX_SEA_TEMPERATURE

FEATURES = ["warmth", "load", "warmth_squared", "load_squared", "warmth_by_load"]


def examples(consumption: DataFrame) -> DataFrame:
    """Return the boiler lines under way whose three measures are all finite."""
    lines_df = consumption.filter(is_boiler_line())
    for measure in MEASURES:
        lines_df = lines_df.filter(is_finite(measure))
    return lines_df.select("batch_date", "event_id", "imono", "oil_name", *MEASURES)


def train(df: DataFrame) -> LinearModel | None:
    """Fit a quadratic regression to the output of `examples`, or return None if it is empty.

    Rates are first clamped between 0 and three standard deviations above the mean, so that
    misplaced decimal points do not skew the least-squares fit.
    """
    (upper_bound,) = df.agg(avg(RATE) + 3 * stddev_pop(RATE)).first()
    if upper_bound is None:
        return None
    labelled_df = _add_features(df).withColumn(
        "label", clamp(col(RATE), 0, max(upper_bound, 0))
    )
    return LinearModel.fit(
        LinearRegression(solver="normal", regParam=1e-3), labelled_df, FEATURES
    )


def score(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add the non-negative prediction ``expected_rate`` and the residual ``excess_rate``."""
    return (
        _add_features(df)
        .withColumn("expected_rate", greatest(model.score(), lit(0.0)))
        .withColumn("excess_rate", col(RATE) - col("expected_rate"))
        .drop(*FEATURES)
    )


def _add_features(df: DataFrame) -> DataFrame:
    """Add temperature and load features, clamped to physical limits and scaled to about [-1, 1]."""
    raw_temperature = col("seawater_temperature")
    celsius = when(
        raw_temperature > MAX_SEA_TEMPERATURE, (raw_temperature - 32) / 1.8
    ).otherwise(raw_temperature)
    temperature = clamp(celsius, -2, MAX_SEA_TEMPERATURE) / 20 - 1
    load = clamp(col("ave_output"), 0, MAX_ENGINE_LOAD) / 50 - 1
    terms = (
        temperature,
        load,
        temperature * temperature,
        load * load,
        temperature * load,
    )
    return df.withColumns(dict(zip(FEATURES, terms)))
