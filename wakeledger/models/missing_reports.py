"""Model of the probability that a roster vessel is missing from the next delivery."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lag, lit, zeroifnull

from wakeledger.models.linear import LinearModel
from wakeledger.plans.compliance import RUN_VESSEL_KEY
from wakeledger.sources.tables import create_literal_df

FEATURES = [
    "missed_last",
    "missed_last_two",
    "share_of_week",
    "share_overall",
    "newly_listed",
]


def examples(roster: DataFrame, consumption: DataFrame) -> DataFrame:
    """Return the ``missed`` label and `FEATURES` from earlier runs, per roster vessel and run."""
    expected_df = roster.filter("imono IS NOT NULL").select(RUN_VESSEL_KEY).distinct()
    delivered_df = (
        consumption.select(RUN_VESSEL_KEY).distinct().withColumn("delivered", lit(True))
    )
    missed = col("missed").cast("double")
    # A vessel has one row per run, so each window partition is bounded by the number of run dates.
    vessel_window = Window.partitionBy("imono").orderBy("batch_date")
    history_window = vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    features = (
        lag(missed).over(vessel_window),
        lag(missed).over(vessel_window) * lag(missed, 2).over(vessel_window),
        F.sum(missed).over(vessel_window.rowsBetween(-7, -1)) / 7,
        F.round(
            F.sum(missed).over(history_window)
            / (count(missed).over(history_window) + 5),
            2,
        ),
        (count(missed).over(history_window) == 0).cast("double"),
    )
    return (
        expected_df.join(delivered_df, RUN_VESSEL_KEY, "left")
        .selectExpr("imono", "batch_date", "delivered IS NULL AS missed")
        .withColumns(
            {name: zeroifnull(value) for name, value in zip(FEATURES, features)}
        )
    )


def train(df: DataFrame) -> LinearModel:
    """Fit a logistic regression to the output of `examples`.

    There are only a few thousand distinct feature combinations, so the optimiser runs on those,
    weighted by count, instead of on every row. A pseudo-count of 0.5 is added for each class,
    which keeps the fit finite when either or both classes are absent.
    """
    counts_df = df.groupBy(*FEATURES, col("missed").cast("double").alias("label")).agg(
        count("*").cast("double").alias("weight")
    )
    zero_features = [0.0] * len(FEATURES)
    prior_df = create_literal_df(
        df.sparkSession,
        [(*zero_features, 0.0, 0.5), (*zero_features, 1.0, 0.5)],
        counts_df.schema,
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    )
    return LinearModel.fit(
        estimator, counts_df.union(prior_df).hint("rebalance"), FEATURES
    )


def score(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``miss_probability`` to the output of `examples` and drop the feature columns."""
    return df.withColumn("miss_probability", 1 / (1 + exp(-model.score()))).drop(
        *FEATURES
    )
