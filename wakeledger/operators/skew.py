"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wakeledger.functions.values import array_literal
from wakeledger.operators.sizes import (
    fits_broadcast,
    is_within_broadcast_threshold,
    get_shuffle_partitions,
)
from wakeledger.sources.scratch import materialize

HOT_KEY_MIN_ROWS_CONF = "spark.wakeledger.hotKeyMinRows"
DEFAULT_HOT_KEY_MIN_ROWS = 20_000
SPLITS_PER_PARTITION = 4
# Spark sizes tasks by compressed bytes, which is a poor predictor of the memory a sort needs.
ROWS_PER_WINDOW_TASK = 250_000

# This many sampled rows estimate the size of the smallest hot key to within about 5%.
_SAMPLES_PER_HOT_KEY = 400


@dataclass(frozen=True)
class HotKeys:
    """The keys that have more rows than an average shuffle partition.

    There are fewer hot keys than shuffle partitions, regardless of data volume. They only affect
    how rows are partitioned, never the result, so a hash and an estimated row count are enough.
    """

    keys: Sequence[str]
    rows_by_hash: dict[int, int]
    piece_rows: int
    all_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def holds_row(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.rows_by_hash))

    def pieces(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot."""
        split_counts = (
            math.ceil(size / self.piece_rows) for size in self.rows_by_hash.values()
        )
        splits_by_hash = map_from_arrays(
            array_literal(self.rows_by_hash, "bigint"),
            array_literal(split_counts, "bigint"),
        )
        return when(self.holds_row(), splits_by_hash[xxhash64(*self.keys)]).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys and estimate their row counts by sampling the key columns in one pass."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_MIN_ROWS_CONF, str(DEFAULT_HOT_KEY_MIN_ROWS)))
    sample_interval = max(1, min_rows // _SAMPLES_PER_HOT_KEY)
    top_sizes = dict(
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(1 / sample_interval, seed=0)
        .rollup("key_hash")
        .agg((count("*") * sample_interval).alias("size"))
        .filter(col("size") > min_rows)
        .orderBy(desc("size"))
        .take(num_partitions + 1)
    )
    total_rows = top_sizes.pop(None, 0)
    hot_threshold = max(min_rows, total_rows // num_partitions)
    hot_sizes = {
        key_hash: size for key_hash, size in top_sizes.items() if size > hot_threshold
    }
    rows_per_split = min(
        math.ceil(hot_threshold / SPLITS_PER_PARTITION), ROWS_PER_WINDOW_TASK
    )
    return HotKeys(keys, hot_sizes, rows_per_split, total_rows)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``fact_df`` to ``lookup_df``.

    The lookup table is broadcast if it is small enough. Otherwise the fact rows of each hot key
    are salted across several tasks, and only that key's lookup rows are replicated to each.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``fact_df`` is expensive to
    compute, pass a cheaper DataFrame as ``skewed_like`` to detect the hot keys from.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched lookup rows of a hot key"
        )
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), keys, how)
    if is_within_broadcast_threshold(lookup_df):
        # Force a sort-merge join, or Spark would auto-broadcast based on its size estimate.
        lookup_df = lookup_df.hint("merge")
    hot_keys = find_hot_keys(fact_df if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return fact_df.join(lookup_df, keys, how)
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition
    # ID spreads out duplicate rows.
    salt = pmod(xxhash64("*", spark_partition_id()), hot_keys.pieces())
    replicated_df = _align_key_types(lookup_df, fact_df, keys).withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.pieces() - 1))
    )
    return (
        fact_df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def fan_out_join(
    fact_df: DataFrame, *joins: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Left-join each table to ``fact_df`` on its own join keys, handling skew on either side.

    Spark cannot split skewed partitions on the right side of a left join. Keys that are hot on
    the right are guaranteed to match, so they use an inner join with the sides swapped. The
    resulting fan-out creates new hot keys for subsequent joins.
    """
    result = skewed_like = fact_df
    for table, keys in joins:
        right_df = _align_key_types(table, fact_df, keys)
        if fits_broadcast(right_df):
            result = result.join(broadcast(right_df), [*keys], "left")
            continue
        if not (hot_keys := find_hot_keys(right_df, keys)):
            result = lookup_join(result, right_df, keys, skewed_like=skewed_like)
            continue
        hot_df = right_df.filter(hot_keys.holds_row())
        cold_df = right_df.filter(~hot_keys.holds_row())
        cold_left = result.join(
            broadcast(hot_df.select(*keys).distinct()), [*keys], "left_anti"
        )
        cold_joined = lookup_join(cold_left, cold_df, keys, skewed_like=skewed_like)
        hot_joined = lookup_join(
            hot_df, result.filter(hot_keys.holds_row()), keys, "inner"
        )
        result = skewed_like = materialize(cold_joined.unionByName(hot_joined))
    return result


def _align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast join keys to the types in ``reference_df``, since hashes depend on numeric width."""
    return df.withColumns(
        {key: col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )
