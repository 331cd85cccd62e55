"""Jobs that train models on historical data, score later data and log evaluation metrics.

Models and their metrics are stored under ``models/<name>`` in the warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from wakeledger.models import boiler_rate, feed_rate, missing_reports, operating_modes
from wakeledger.models.linear import LinearModel
from wakeledger.models.quality import (
    compute_classification_metrics,
    compute_regression_metrics,
    log_metrics,
)
from wakeledger.plans.boiler import RATE
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.sources.exports import export_parquet
from wakeledger.sources.inputs import ReportDatabase
from wakeledger.sources.scratch import materialize
from wakeledger.sources.warehouse import Warehouse


def train_boiler_rate(
    warehouse: Warehouse, consumption_df: DataFrame, split_date: date
) -> DataFrame:
    """Train on batches before ``split_date`` and score the rest; empty without training data."""
    path = warehouse.path("models/boiler_rate")
    examples_df = boiler_rate.examples(consumption_df)
    is_train = col("batch_date") < split_date
    model = boiler_rate.train(examples_df.filter(is_train))
    if model is None:
        return boiler_rate.score(examples_df.filter(lit(False)), LinearModel(0.0, {}))
    model.save(warehouse.spark, f"{path}/model")
    scored_df = score_boiler_rate(warehouse, consumption_df.filter(~is_train))
    (baseline,) = examples_df.filter(is_train).agg(avg(RATE)).first()
    metrics = compute_regression_metrics(scored_df, RATE, "expected_rate", baseline)
    log_metrics(warehouse.spark, f"{path}/quality", metrics)
    return scored_df


def score_boiler_rate(warehouse: Warehouse, consumption_df: DataFrame) -> DataFrame:
    """Score boiler consumption rows with the saved model."""
    model = LinearModel.load(
        warehouse.spark, warehouse.path("models/boiler_rate/model")
    )
    return boiler_rate.score(boiler_rate.examples(consumption_df), model)


def train_missing_reports(
    warehouse: Warehouse,
    roster_df: DataFrame,
    consumption_df: DataFrame,
    split_date: date,
) -> DataFrame:
    """Train on runs before ``split_date`` and forecast each remaining run from its prior runs."""
    path = warehouse.path("models/missing_reports")
    examples_df = materialize(missing_reports.examples(roster_df, consumption_df))
    model = missing_reports.train(examples_df.filter(col("batch_date") < split_date))
    model.save(warehouse.spark, f"{path}/model")
    scored_df = missing_reports.score(
        examples_df.filter(col("batch_date") >= split_date), model
    )
    metrics = compute_classification_metrics(scored_df, "missed", "miss_probability")
    log_metrics(warehouse.spark, f"{path}/quality", metrics)
    return scored_df


def forecast_missing_reports(
    warehouse: Warehouse,
    roster_df: DataFrame,
    consumption_df: DataFrame,
    run_date: date,
) -> DataFrame:
    """Predict each rostered vessel's miss probability for ``run_date`` with the saved model."""
    model = LinearModel.load(
        warehouse.spark, warehouse.path("models/missing_reports/model")
    )
    examples_df = missing_reports.examples(roster_df, consumption_df).filter(
        col("batch_date") == run_date
    )
    return missing_reports.score(examples_df, model).drop("missed")


def impute_feed_rates(
    warehouse: Warehouse, database: ReportDatabase, split_date: date
) -> DataFrame:
    """Train on measurements before ``split_date`` and impute the rate for reports without one."""
    reports_df = filter_by_event_type(database.noon_reports)
    examples_df = materialize(
        feed_rate.examples(reports_df, database.engine_info, database.feed_rate)
    )
    is_train = col("reporttime") < lit(split_date).cast("timestamp_ntz")
    model = feed_rate.train(examples_df.filter(is_train), database.vessel_info)
    if model is None:
        scored_df = examples_df.withColumn("estimated_rate", lit(None).cast("double"))
    else:
        scored_df = model.score(examples_df)
    (baseline,) = examples_df.filter(is_train).agg(avg("measured_rate")).first()
    holdout_df = scored_df.filter(~is_train)
    metrics = compute_regression_metrics(
        holdout_df, "measured_rate", "estimated_rate", baseline
    )
    log_metrics(warehouse.spark, warehouse.path("models/feed_rate/quality"), metrics)
    return scored_df.selectExpr(
        "eventid",
        "imono",
        "reporttime",
        "measured_rate",
        "estimated_rate",
        "coalesce(measured_rate, estimated_rate) AS filled_rate",
    )


def learn_operating_modes(
    warehouse: Warehouse, consumption_df: DataFrame, num_modes: int = 4
) -> DataFrame:
    """Cluster boiler events into ``num_modes`` operating modes and save a summary of each mode."""
    events_df = materialize(operating_modes.events(consumption_df))
    clustered_df = events_df.withColumn(
        "mode_no", operating_modes.train(events_df, num_modes).nearest()
    )
    export_parquet(
        operating_modes.summarise_modes(clustered_df),
        warehouse.path("models/operating_modes"),
    )
    return clustered_df
