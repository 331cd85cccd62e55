"""Queries backed by statistical models. Data from ``split`` onward is held out from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeledger.jobs import training
from wakeledger.models.anomalies import compute_anomaly_scores
from wakeledger.plans.consumption import get_valid_rows
from wakeledger.sources.inputs import ReportDatabase
from wakeledger.sources.tables import read_table, read_tables
from wakeledger.sources.warehouse import Warehouse

SPLIT_DATE = date(2024, 3, 1)


def boiler_rate_model(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Compare held-out boiler rates with predictions from sea temperature and engine output."""
    consumption = read_table(spark, folder, "consumption")
    return training.train_boiler_rate(Warehouse.temporary(spark), consumption, split)


def feed_rate_imputation(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return each report's feed rate, imputing missing values from engine output and vessel."""
    database = ReportDatabase.from_folder(spark, folder)
    return training.impute_feed_rates(Warehouse.temporary(spark), database, split)


def missing_report_forecast(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Predict each roster vessel's probability of missing a delivery, based on earlier ones."""
    roster, consumption = read_tables(spark, folder, "roster", "consumption")
    return training.train_missing_reports(
        Warehouse.temporary(spark), roster, consumption, split
    )


def operating_mode_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster boiler events into four modes by sea temperature, engine output and boiler rate."""
    consumption = read_table(spark, folder, "consumption")
    return training.learn_operating_modes(Warehouse.temporary(spark), consumption)


def consumption_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each event's machines, oils, rates and generators are for its vessel."""
    return compute_anomaly_scores(
        get_valid_rows(read_table(spark, folder, "consumption"))
    )
