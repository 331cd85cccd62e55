"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input schema. Intermediate results are written as Parquet to
the shared directory, so losing an executor never recomputes an earlier stage, and each result is
deleted once the next has been written. Every stage supports empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from wakeledger.llm.bpe import round_trip
from wakeledger.llm.exact_dedup import drop_exact_duplicates
from wakeledger.llm.language_id import filter_by_language, train_language_model
from wakeledger.llm.mixing import mix_documents
from wakeledger.llm.queries import (
    is_held_out,
    read_documents,
    build_default_recipe,
    load_default_vocabulary,
)
from wakeledger.llm.simhash import drop_near_duplicates
from wakeledger.llm.staging import stage_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or whose top language has probability below 0.5.

    The model is trained on the labelled documents. Each row is classified on its full text alone,
    using the same rule for all lengths, so duplicate rows are kept or dropped together and nulls in
    other columns have no effect. Ties between languages are broken by code point order. Extra
    columns are preserved.
    """
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Texts are compared in full, regardless of length. A null text is treated as empty and null ids
    sort first. Duplicate rows collapse to one. Extra columns are preserved, regardless of name.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash, keeping the row with the smallest id in each cluster.

    Clusters link fingerprints within a Hamming distance of three. Texts are fingerprinted in full,
    regardless of length. Null, empty and blank texts all have fingerprint zero and collapse to one
    row, as do duplicate rows. Null ids sort first. Extra columns are preserved, regardless of name.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, each at most twice, and shuffle the result.

    A null source is treated as a regular source. Documents without words are never sampled. A
    document of any length that exceeds its source's quota is included if half of it fits. Duplicate
    rows and rows with a null id count as separate documents. Extra columns are preserved,
    regardless of name.
    """
    return mix_documents(docs, build_default_recipe(whole_documents=True))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with a SHA-256 digest of the decoded text for auditing.

    Each input row produces one output row, so a document sampled twice appears twice. Null or empty
    texts have no tokens, and long texts are never truncated. Extra columns are dropped, regardless
    of name.
    """
    return round_trip(docs, load_default_vocabulary()).select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder."""
    steps = (partial(apply_stage, spark, sf_dir=sf_dir) for _, apply_stage in STAGES)
    return stage_steps(read_documents(spark, sf_dir), steps)
