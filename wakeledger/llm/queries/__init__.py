"""Named queries that run each corpus operator over a full table and summarise its output.

Each takes a Spark session and a folder containing ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``. Queries that can be expressed in SQL have a
DuckDB definition in this directory.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_sum,
    when,
)

from wakeledger.llm.bpe import Vocabulary, round_trip
from wakeledger.llm.documents import WHITE_SPACE, document_key, text_or_empty
from wakeledger.llm.exact_dedup import find_exact_duplicates
from wakeledger.llm.language_id import identify_languages, train_language_model
from wakeledger.llm.lexical_search import rank_documents
from wakeledger.llm.main_text import extract_main_text, label_by_markup, train_extractor
from wakeledger.llm.mixing import MixConfig, cycling_weights, plan_mix
from wakeledger.llm.pii import detect_pii
from wakeledger.llm.sharding import plan_shards
from wakeledger.llm.simhash import find_near_duplicates
from wakeledger.llm.staging import stage
from wakeledger.llm.substring_dedup import remove_repeated_passages
from wakeledger.llm.top_k import quantize, find_top_k
from wakeledger.llm.url_filter import classify_urls
from wakeledger.llm.vector_codes import (
    MAX_SQUARED_ERROR,
    encode_vectors,
    train_codebooks,
)
from wakeledger.operators.skew import lookup_join

NUM_SHARDS = 16
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
URL_RULES = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/') AS rules (verdict, host, path)
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with all of its columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def build_default_recipe(whole_documents: bool = False) -> MixConfig:
    """Build the default mix: cycling weights 3, 1, 2, 1.5x the corpus, max 2 epochs per source."""
    weights = cycling_weights(3, 1, 2)
    return MixConfig(
        weights, total_share=1.5, max_epochs=2, whole_documents=whole_documents
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the uncased, end-of-word BPE vocabulary from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set for language ID training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_sql_definition(name: str) -> str:
    """Read the DuckDB statement from ``<name>.sql``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards under the default mix."""
    assigned_words = when(col("shard").isNotNull(), col("taken")).otherwise(0)
    shards = sort_array(collect_list("shard")).cast("array<string>")
    return (
        plan_mix(read_documents(spark, folder), build_default_recipe())
        .groupBy("row_key", "doc_id", "size", "source_size", "target")
        .agg(
            F.sum(assigned_words).alias("taken"),
            array_join(shards, ",").alias("shards"),
        )
        .drop("row_key")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, folder)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detect_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    docs = read_documents(spark, folder)
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return (
        docs.select(document_key().alias("key"), digest)
        .join(find_exact_duplicates(docs), "key")
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    classified = classify_urls(
        spark.read.parquet(f"{folder}/pages.parquet"), spark.sql(URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return round_trip(read_documents(spark, folder), load_default_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_documents(spark, folder)
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return find_top_k(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of sixteen shards balanced by byte size."""
    checksum = crc32(text_or_empty()).alias("text_crc32")
    docs = read_documents(spark, folder).select("doc_id", "text", checksum)
    return plan_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document repeats from earlier ones and hash the remaining text."""
    irregular_whitespace = f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]++|(?<! ))"
    normalized_text = trim(regexp_replace(text_or_empty(), irregular_whitespace, " "))
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product-quantize each embedding to four bytes, with per-row and per-label squared error."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", "label", quantize(col("embedding"), 1024).alias("vector")
    )
    vectors = stage(vectors)
    codebooks = train_codebooks(vectors, parts=4, entries=256, rounds=4)
    hex_code = array_join(
        transform("codes", lambda index: format_string("%02x", index)), ""
    )
    # Wrap the label in a struct to make the join key null-safe.
    encoded = encode_vectors(vectors, codebooks).select(
        "vec_id", hex_code.alias("code"), "error", struct("label").alias("class")
    )
    encoded = stage(encoded)
    label_error = coalesce(try_sum("error"), lit(MAX_SQUARED_ERROR)).alias(
        "label_error"
    )
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    joined = lookup_join(
        encoded, stage(encoded.groupBy("class").agg(label_error)), ["class"]
    )
    return joined.select("vec_id", "code", "error", "label_error", digest)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return rank_documents(items, read_documents(spark, folder), k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have semantic markup."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages, train_extractor(label_by_markup(pages))).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
