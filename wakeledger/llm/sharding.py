"""Split a corpus into shards of nearly equal byte size, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from wakeledger.functions.values import array_literal
from wakeledger.llm.documents import nest_document, text_or_empty, unnest_document
from wakeledger.llm.minimax import BoundaryIndex, minimax_cuts
from wakeledger.llm.staging import stage
from wakeledger.operators.sizes import get_shuffle_partitions

PAGE_BYTES = 2**20

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def plan_shards(
    docs_df: DataFrame, num_shards: int, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Replace each row's text with its ``size``, ``shard`` and ``slot`` (consecutive from 0).

    A row's size is its text's UTF-8 byte length plus one. Identical texts form a group that stays
    in one shard; null counts as empty. Groups are ordered by the SHA-256 of their text, giving a
    reproducible pseudorandom order, and rows within a group by ``doc_id``, nulls first. Duplicate
    rows each get their own slot. A shard is a contiguous range of groups, with boundaries chosen
    to minimize the largest shard. With too few groups, or one much larger than the rest, the last
    shards may be empty.

    Texts are read once and never shuffled. A large group is sorted and numbered by multiple tasks.
    """
    metadata_df = _add_digest_and_size(docs_df).withColumn(
        "document", col("document").dropFields("text")
    )
    return _assign_shard_slots(stage(metadata_df), num_shards, page_bytes)


def assign_shards(
    docs_df: DataFrame, num_shards: int, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Return the rows of `plan_shards` with their texts, shuffled once into shard order."""
    return _assign_shard_slots(_add_digest_and_size(docs_df), num_shards, page_bytes)


def write_shards(docs_df: DataFrame, path: str, num_shards: int) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by ``shard``."""
    sharded_df = assign_shards(docs_df, num_shards).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def _add_digest_and_size(docs_df: DataFrame) -> DataFrame:
    text = text_or_empty()
    size = octet_length(text).cast("bigint") + 1
    return nest_document(docs_df, digest=unhex(sha2(text, 256)), size=size)


def _assign_shard_slots(df: DataFrame, num_shards: int, page_bytes: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sorted_df = stage(_sort_into_slices(df))
    offsets_df = stage(_compute_slice_offsets(sorted_df))
    boundaries = minimax_cuts(
        BoundaryIndex(stage(_groups(sorted_df, offsets_df)), page_bytes), num_shards
    )

    shard_starts = array_literal((boundary.rows for boundary in boundaries), "bigint")
    global_index = col("rows_before") + col("index")
    sharded_df = (
        sorted_df.join(broadcast(offsets_df), "slice")
        .withColumn(
            "shard", _bisect_last_at_most(shard_starts, num_shards, global_index)
        )
        .withColumn("slot", global_index - shard_starts[col("shard")])
    )
    return unnest_document(sharded_df, "size", "shard", "slot")


def _sort_into_slices(df: DataFrame) -> DataFrame:
    """Sort all rows, adding the range partition id as ``slice`` and the ``index`` within it."""
    sort_keys = "digest", "document.doc_id"
    return (
        df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("slice", spark_partition_id())
        .withColumn("index", monotonically_increasing_id() % 2**_ROW_BITS)
    )


def _compute_slice_offsets(sorted_df: DataFrame) -> DataFrame:
    """Return each slice's byte and row offsets, with at most one row per shuffle partition."""
    cumulative_window = Window.orderBy("slice")
    return (
        sorted_df.groupBy("slice")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .select(
            "slice",
            (F.sum("size").over(cumulative_window) - col("size")).alias("size_before"),
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("rows_before"),
        )
    )


def _groups(sorted_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return each group's byte and row range, sorted so that a lookup reads only a few pages."""
    cumulative_window = Window.partitionBy("slice").orderBy("index")
    return (
        sorted_df.select(
            "slice",
            "index",
            "digest",
            "size",
            F.sum("size").over(cumulative_window).alias("upto"),
        )
        .join(broadcast(offsets_df), "slice")
        .groupBy("digest")
        .agg(
            expr("min(size_before + upto - size) AS start"),
            expr("max(size_before + upto) AS end"),
            expr("min(rows_before + index) AS first_row"),
            expr("max(rows_before + index) + 1 AS end_row"),
        )
        .orderBy("start")
    )


def _bisect_last_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element at most ``value``."""
    strides = [2**power for power in reversed(range(length.bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda index, step: when(
            get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
    )
