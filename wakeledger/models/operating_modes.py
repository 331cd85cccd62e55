"""Clustering of events into operating modes by sea temperature, engine output and boiler rate."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    isnotnull,
    rint,
    stddev_pop,
)

from wakeledger.concurrency import run_concurrently
from wakeledger.functions.numbers import is_finite
from wakeledger.plans.boiler import BOILER_MACHINE_ID, RATE
from wakeledger.sources.scratch import materialize

MEASURES = {
    "temperature": "seawater_temperature",
    "engine_output": "ave_output",
    "boiler_rate": RATE,
}

# Resolution of the training grid, in cells per standard deviation.
CELLS_PER_DEVIATION = 10


@dataclass(frozen=True)
class OperatingModeModel:
    """Factors that scale each measure to unit variance, and the centroids in that scaled space."""

    scales: dict[str, float]
    centres: list[list[float]]

    def nearest(self) -> Column:
        """Return the index of the centroid nearest to each event."""
        point = [col(name) * scale for name, scale in self.scales.items()]
        distances = array(
            *(
                sum((x - c) * (x - c) for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def events(consumption: DataFrame) -> DataFrame:
    """Average the `MEASURES` over each event's boiler lines, regardless of activity."""
    lines_df = consumption.filter(
        (col("machine_id") == BOILER_MACHINE_ID) & isnotnull("event_id")
    )
    for column in MEASURES.values():
        lines_df = lines_df.filter(is_finite(column))
    means = (avg(column).alias(name) for name, column in MEASURES.items())
    return lines_df.groupBy("event_id").agg(*means)


def train(df: DataFrame, num_modes: int = 4, num_inits: int = 3) -> OperatingModeModel:
    """Find ``num_modes`` clusters with k-means, keeping the best of ``num_inits`` initialisations.

    Events are first binned on a fine grid, with a mean and weight per non-empty cell, so the cost
    of an iteration does not depend on the number of events. If there are fewer non-empty cells
    than modes, the distinct points are used instead. Fewer modes are returned only when there are
    too few distinct points.
    """
    stddevs = (
        df.agg(*(stddev_pop(name).alias(name) for name in MEASURES)).first().asDict()
    )
    scales = {name: 1 / value if value else 0.0 for name, value in stddevs.items()}
    if not any(scales.values()):
        return OperatingModeModel(scales, [[0.0] * len(scales)])
    scaled_cols = {name: col(name) * scale for name, scale in scales.items()}

    def aggregate_points(group_cols: list[Column]) -> DataFrame:
        means = (avg(value).alias(name) for name, value in scaled_cols.items())
        cells_df = df.groupBy(*group_cols).agg(count("*").alias("weight"), *means)
        assembled_df = VectorAssembler(
            inputCols=list(scaled_cols), outputCol="features"
        ).transform(cells_df)
        return materialize(assembled_df.select("features", "weight"))

    points_df = aggregate_points(
        [rint(value * CELLS_PER_DEVIATION) for value in scaled_cols.values()]
    )
    if points_df.count() < num_modes:
        points_df = aggregate_points(list(scaled_cols.values()))
    first_points = points_df.take(num_modes + 1)
    if len(first_points) <= num_modes:
        return OperatingModeModel(
            scales, sorted(point.features.toArray().tolist() for point in first_points)
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        # An extreme outlier can use up a whole initialisation step, so run one step per centroid.
        return KMeans(
            k=num_modes, weightCol="weight", initSteps=num_modes, tol=1e-2, seed=seed
        ).fit(points_df)

    models = run_concurrently(
        df.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_inits))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return OperatingModeModel(
        scales, sorted(centre.tolist() for centre in best_model.clusterCenters())
    )


def summarise_modes(assigned_df: DataFrame) -> DataFrame:
    """Return the centroid, in the original units, and the event count of each ``mode_no``."""
    means = (avg(name).alias(name) for name in MEASURES)
    return assigned_df.groupBy("mode_no").agg(*means, count("*").alias("events"))
