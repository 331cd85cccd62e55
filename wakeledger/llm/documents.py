"""Shared helpers for operators on document tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    row_number,
    struct,
    to_json,
    xxhash64,
)

# Whitespace for use inside a regex character class; the same characters `bytes.split` splits on.
WHITE_SPACE = r"\x20\x09-\x0D"

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in a text."""
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def document_key() -> Column:
    """Return a non-null join key that sorts like ``doc_id``, nulls first.

    The key includes a text hash to distinguish different texts with duplicate or null ids.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def nest_document(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest each row in a ``document`` struct and add ``extra_cols``, avoiding name collisions."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(struct("*").alias("document"), *aliased_cols)


def unnest_document(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by `nest_document`, followed by ``result_cols``."""
    field_names = df.schema["document"].dataType.names
    doc_cols = (
        col("document")[name].alias(name)
        for name in field_names
        if name.lower() not in result_cols
    )
    return df.select(*doc_cols, *result_cols)


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each `document_key` in the ``key`` column of ``keys``.

    The texts are shuffled once, after map-side deduplication in each task.
    """
    non_text_cols = [col("document")[name] for name in docs.columns if name != "text"]
    dedup_window = Window.partitionBy("key").orderBy(to_json(struct(*non_text_cols)))
    # A stored key has nullable fields. Cast up front, as an implicit cast in the join would add
    # a shuffle.
    key = document_key().cast(KEY_TYPE)
    ranked = nest_document(docs, key=key).withColumn(
        "repeat", row_number().over(dedup_window)
    )
    return unnest_document(
        ranked.filter("repeat = 1").join(keys.select("key"), "key", "left_semi")
    )
