"""Sigma clipping: iteratively remove each group's outliers until none remain."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    stddev_pop,
)
from pyspark.sql.types import StructType

from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.skew import find_hot_keys
from wakeledger.schemas import BIGINT, DOUBLE, INT, build_schema
from wakeledger.sources.scratch import materialize
from wakeledger.sources.tables import create_literal_df

CLIPPED_STATS_SCHEMA = build_schema(
    readings=BIGINT, kept=BIGINT, passes=INT, mean=DOUBLE, deviation=DOUBLE
)

# Prevents floating-point error from dropping a value that lies exactly on the threshold.
TOLERANCE = 1e-9


def clip_outliers(
    df: DataFrame, key_col: str, value_col: str, deviations: float = 3.0
) -> DataFrame:
    """Return sigma-clipped statistics (`CLIPPED_STATS_SCHEMA`) of finite values per non-null key.

    Each pass removes all values more than ``deviations`` population standard deviations from the
    mean; ``passes`` counts the passes that removed something. Non-skewed keys are small enough to
    process in a single task. Hot keys stay distributed and need one aggregation per pass.
    """
    values = df.select(key_col, col(value_col).alias("_value"))
    hot_keys = find_hot_keys(values, [key_col])

    @pandas_udf(CLIPPED_STATS_SCHEMA)
    def clip(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(group, deviations) for group in groups],
            columns=CLIPPED_STATS_SCHEMA.names,
        )

    clipped_df = (
        (values.where(~hot_keys.holds_row()) if hot_keys else values)
        .groupBy(key_col)
        .agg(sort_array(collect_list("_value")).alias("_values"))
        .select(key_col, clip("_values").alias("_clipped"))
        .select(key_col, "_clipped.*")
    )
    if not hot_keys:
        return clipped_df
    hot_values_df = materialize(values.where(hot_keys.holds_row()))
    return clipped_df.unionByName(
        _sigma_clip_distributed(hot_values_df, key_col, deviations)
    )


@runs_in_task
def _sigma_clip(values: np.ndarray, deviations: float) -> tuple:
    inliers, passes = values, 0
    while True:
        mean, stddev = inliers.mean(), inliers.std()
        is_outlier = np.abs(inliers - mean) > deviations * stddev + TOLERANCE
        if not is_outlier.any():
            return len(values), len(inliers), passes, mean, stddev
        inliers, passes = inliers[~is_outlier], passes + 1


def _sigma_clip_distributed(
    values: DataFrame, key_col: str, deviations: float
) -> DataFrame:
    """Sigma-clip hot keys with one distributed aggregation per pass.

    A key's inliers form an interval, so only two bounds per key are broadcast between passes.
    """
    spark = values.sparkSession
    key_field = values.schema[key_col]
    bounds_schema = StructType([key_field, *build_schema(low=DOUBLE, high=DOUBLE)])
    agg_exprs = [
        agg_func("_value") for agg_func in (count, avg, stddev_pop, F.min, F.max)
    ]
    counts_by_key = dict(values.groupBy(key_col).count().collect())
    bounds = [(key, -math.inf, math.inf) for key in counts_by_key]
    converged_rows, passes = [], 0
    while bounds:
        remaining_df = values.join(
            broadcast(create_literal_df(spark, bounds, bounds_schema)), key_col
        )
        stats_df = (
            remaining_df.where("_value BETWEEN low AND high")
            .groupBy(key_col)
            .agg(*agg_exprs)
        )
        bounds = []
        for key, inlier_count, mean, stddev, min_value, max_value in stats_df.collect():
            threshold = deviations * stddev + TOLERANCE
            if min_value < mean - threshold or max_value > mean + threshold:
                bounds.append(
                    (
                        key,
                        max(min_value, mean - threshold),
                        min(max_value, mean + threshold),
                    )
                )
            else:
                converged_rows.append(
                    (key, counts_by_key[key], inlier_count, passes, mean, stddev)
                )
        passes += 1
    return create_literal_df(
        spark, converged_rows, StructType([key_field, *CLIPPED_STATS_SCHEMA])
    )
