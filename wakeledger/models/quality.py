"""Evaluation metrics for model predictions on held-out data."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from wakeledger.sources.filesystem import Journal

logger = logging.getLogger(__name__)


def compute_regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, baseline: float | None
) -> dict:
    """Return the mean absolute error of the predictions and of a constant ``baseline``."""
    metrics_df = df.agg(
        count(label_col).alias("examples"),
        avg(F.abs(col(label_col) - col(prediction_col))).alias("model_error"),
        avg(F.abs(col(label_col) - lit(baseline))).alias("baseline_error"),
    )
    return metrics_df.first().asDict()


def compute_classification_metrics(
    df: DataFrame, label_col: str, probability_col: str
) -> dict:
    """Return the Brier score and, if both classes are present, the area under the ROC curve."""
    scored_df = df.select(col(label_col).cast("double").alias("label"), probability_col)
    metrics_df = scored_df.agg(
        count("*").alias("examples"),
        expr("count_if(label = 1) AS positives"),
        avg((col("label") - col(probability_col)) ** 2).alias("brier_score"),
    )
    metrics = metrics_df.first().asDict()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    has_both_classes = 0 < metrics["positives"] < metrics["examples"]
    return metrics | {
        "area_under_roc": evaluator.evaluate(scored_df) if has_both_classes else None
    }


def log_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Log the metrics and append them to the history at ``path`` for drift monitoring."""
    logger.info("%s: %s", path, metrics)
    Journal(spark, path).append(metrics)
