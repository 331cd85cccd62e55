"""Exact deduplication by block naming, following Karp, Miller and Rosenberg (STOC 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
id (its ``name``). Adjacent ids are then repeatedly paired and assigned new ids until each text has
a single id. Equality never depends on a hash, so different texts cannot collide, and no sort key
is longer than a block.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
)

from wakeledger.llm.documents import (
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from wakeledger.llm.naming import assign_content_ids
from wakeledger.llm.staging import stage
from wakeledger.operators.skew import lookup_join

BLOCK_BYTES = 4096


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``key`` (see `document_key`), ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.
    Null and empty texts form one group, and null ids sort first. Rows with the same id and text
    produce one output row, but each counts towards ``group_size``.
    """
    text_ids = stage(assign_text_ids(docs, block_bytes))
    groups = text_ids.groupBy("level", "name").agg(
        F.max("key").alias("keeper"), F.sum("copies").alias("group_size")
    )
    duplicate_groups = stage(groups.filter("group_size > 1"))
    canonical_key = coalesce("keeper", "key")
    return lookup_join(text_ids, duplicate_groups, ["level", "name"]).select(
        "key",
        "key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("key")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return exactly one row per distinct text, as selected by `find_exact_duplicates`."""
    return filter_documents_by_key(
        docs, stage(find_exact_duplicates(docs, block_bytes).filter("kept"))
    )


def assign_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document's ``key``, row count (``copies``) and text id (``level``, ``name``).

    Two texts are identical if and only if they have the same final ``level`` and ``name``.
    """
    levels = [
        assign_content_ids(_split_into_blocks(docs, block_bytes)).select(
            "item.*", "name"
        )
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(assign_content_ids(_pairs(levels[-1])).select("item.*", "name"))
    final_ids = (
        block_ids.filter("width = 1").withColumn("level", lit(level))
        for level, block_ids in enumerate(levels)
    )
    return (
        reduce(DataFrame.unionByName, final_ids)
        .groupBy("key", "level", "name")
        .agg(F.sum("copies").alias("copies"))
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into its ``width`` blocks. An empty text produces one block."""
    return (
        docs.select(
            document_key().alias("key"), text_or_empty().cast("binary").alias("data")
        )
        .withColumn("width", greatest(ceil(length("data") / block_bytes), lit(1)))
        .withColumn("position", explode(expr("sequence(0L, width - 1)")))
        .selectExpr(
            "struct(key, position, width, 1L AS copies) AS item",
            f"substring(data, position * {block_bytes} + 1, {block_bytes}) AS content",
        )
    )


def _pairs(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids in each text that still has several. An odd trailing id stays unpaired."""
    return (
        block_ids.filter("width > 1")
        .groupBy(
            "key",
            expr("position div 2 AS position"),
            expr("(width + 1) div 2 AS width"),
        )
        .agg(
            expr("max(name) FILTER (WHERE position % 2 = 0) AS left"),
            expr("max(name) FILTER (WHERE position % 2 = 1) AS right"),
            expr("sum(copies) FILTER (WHERE position % 2 = 0) AS copies"),
        )
        .selectExpr(
            "struct(key, position, width, copies) AS item",
            "cast(concat_ws(' ', left, right) AS binary) AS content",
        )
    )
