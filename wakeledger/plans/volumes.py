"""Feed volume metrics by division and IMO number."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

COUNTED_COLUMNS = {"vessels": "imono", "voyages": "voyage_id", "events": "event_id"}

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_activity(consumption: DataFrame) -> DataFrame:
    """Aggregate each division and run into a row count and three bounded-size HLL sketches."""
    sketches = (
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS).alias(
            name
        )
        for name, column in COUNTED_COLUMNS.items()
    )
    return consumption.groupBy("division", "batch_date").agg(
        count("*").alias("row_count"), *sketches
    )


def count_activity_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and ``all`` distinct counts per division from `daily_activity` sketches."""
    periods = array(date_format("batch_date", "yyyy-MM"), lit("all"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in COUNTED_COLUMNS
    )
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("division", "period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_heavy_hitters(sources: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Find the IMO numbers that account for more than ``share`` of a source's rows.

    The counts are exact. Map-side partial aggregation means a hot key shuffles only one row per
    partition.
    """
    heavy_hitters = []
    for name, df in sources.items():
        with_imo = df.filter("imono IS NOT NULL")
        counts = with_imo.groupBy("imono").agg(count("*").alias("estimated_rows"))
        total = counts.agg(F.sum("estimated_rows")).scalar()
        heavy_hitters.append(
            counts.select(
                lit(name).alias("source_name"), "*", total.alias("total_rows")
            ).filter(col("estimated_rows") > share * col("total_rows"))
        )
    return reduce(DataFrame.union, heavy_hitters)
