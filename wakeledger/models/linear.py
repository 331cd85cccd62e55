"""Linear models: fitted with MLlib, saved as JSON and scored as plain column expressions."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wakeledger.sources.filesystem import Journal


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, feature_cols: list[str]
    ) -> LinearModel:
        """Fit an MLlib linear estimator on the given feature columns."""
        model = estimator.fit(
            VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
        )
        return cls(
            model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load the latest model saved at ``path``."""
        versions = Journal(spark, path).records()
        if not versions:
            raise FileNotFoundError(f"no model has been saved at {path}")
        return cls(**versions[-1])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version at ``path``, retaining earlier versions."""
        Journal(spark, path).append(asdict(self))

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
