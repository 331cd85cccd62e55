"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from wakeledger.llm.documents import (
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from wakeledger.llm.hamming import find_hamming_edges
from wakeledger.llm.staging import limit_arrow_batch_size, stage
from wakeledger.operators.components import connected_components
from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's `xxhash64`, so that shingle hashes can be verified in SQL.
_SEED = 42


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents connected by fingerprints within a Hamming distance of ``max_distance``.

    Returns each row's ``key`` (see `document_key`), ``doc_id`` and ``fingerprint``, the smallest
    id in its group as ``component_id``, and ``kept``, which is true for the document with that id.
    Texts without words get fingerprint zero, which is matched like any other value. Null ids sort
    first, and duplicate rows get identical results.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints_df = stage(
        limit_arrow_batch_size(docs_df).select(document_key().alias("key"), fingerprint)
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    roots_df = connected_components(
        stage(find_hamming_edges(distinct_df, max_distance))
    )
    representatives_df = _get_group_representatives(
        distinct_df, roots_df.toDF("fingerprint", "root")
    )
    representative_key = coalesce("first", "key")
    return lookup_join(
        fingerprints_df, stage(representatives_df), ["fingerprint"]
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group: the one with the smallest id."""
    groups_df = find_near_duplicates(docs_df, shingle_words, max_distance)
    return filter_documents_by_key(docs_df, stage(groups_df.filter("kept")))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text column.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A
    shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count once per occurrence, and a text with fewer words is a single shingle.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


@runs_in_task
def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _get_group_representatives(
    distinct_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Map each fingerprint to its group's ``first`` document key, omitting single-row groups."""
    components_df = roots_df.union(roots_df.select("root", "root").distinct())
    members_df = stage(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("root IS NOT NULL OR rows > 1")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    groups_df = stage(members_df.groupBy("root").agg(F.min("first").alias("first")))
    return lookup_join(
        members_df.select("fingerprint", "root"), groups_df, ["root"]
    ).drop("root")
