"""Order statistics within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit, row_number

from wakeledger.operators.skew import lookup_join
from wakeledger.operators.timeline import Timeline


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_no``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key, ignoring null keys and null values.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` holds all
    of a group's values in one task, so this ranks them instead. ``id_col`` breaks ties, which
    lets a long run of equal values be split across tasks as well.
    """
    non_null_df = df.select(*keys, value_col, id_col).dropna(subset=[*keys, value_col])
    ranked_df = (
        Timeline.of(non_null_df, keys, [value_col, id_col])
        .running_sum(_rank=lit(1))
        .rows()
    )
    group_sizes = non_null_df.groupBy(*keys).agg(count("*").alias("_size"))
    return (
        lookup_join(ranked_df, group_sizes, keys, "inner", skewed_like=non_null_df)
        .filter("2 * _rank BETWEEN _size AND _size + 2")
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
