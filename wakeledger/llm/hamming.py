"""Link 64-bit fingerprints within a small Hamming distance, using the pigeonhole principle.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (WWW 2007). If the bits
are split into ``distance + m`` blocks, two fingerprints within the distance agree on at least
``m`` whole blocks. Only fingerprints that match on some combination of ``m`` blocks are compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit

from wakeledger.llm.staging import stage
from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.skew import lookup_join

# At distance 3 this gives 20 bucket keys of about 32 bits, so chance collisions are rare even with
# billions of fingerprints. A single block would have 16 bits, making the cost quadratic in the
# corpus size.
SHARED_BLOCKS = 3
MAX_BUCKET_ROWS = 1024

_BUCKET_KEYS = ["mask", "bits"]


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``distance``.

    Nodes are distinct ``fingerprint`` values. A bucket holds the fingerprints with the same
    ``bits`` under one block ``mask``, and emits a spanning forest of its matching pairs rather
    than every pair. Buckets larger than ``max_bucket_rows`` are split recursively before
    comparison, by applying the same principle to the bits that vary within the bucket. No matches
    are lost.
    """
    if not 0 <= distance < max_bucket_rows.bit_length():
        raise ValueError("buckets can be split only down to 2 ** distance rows")
    members = _assign_buckets(fingerprints, lit(_initial_masks(distance)))
    forests = []
    while True:
        bucket_stats = members.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("rows"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        candidate_buckets = stage(bucket_stats.filter("rows > 1"))
        candidates = stage(
            lookup_join(members, candidate_buckets, _BUCKET_KEYS, "inner")
        )
        forests.append(
            _verify_candidates(
                candidates.filter(col("rows") <= max_bucket_rows), distance
            )
        )
        if candidate_buckets.filter(col("rows") > max_bucket_rows).isEmpty():
            return reduce(DataFrame.union, forests)
        rebucketed = _assign_buckets(
            candidates.filter(col("rows") > max_bucket_rows), _refine_masks(distance)
        )
        members = stage(rebucketed.distinct())


def _initial_masks(distance: int) -> np.ndarray:
    num_blocks = distance + SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, SHARED_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64)


def _refine_masks(distance: int) -> Column:
    """Return ``distance + 1`` masks, each adding one block of varying bits to the bucket's mask."""
    return expr(f"""
        transform(sequence(0, {distance}), block -> aggregate(
            filter(
                filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
                (bit, place) -> place % {distance + 1} = block),
            mask,
            (wider, bit) -> wider | shiftleft(1L, bit)))
    """)


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    return df.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "bits", expr("fingerprint & mask")
    )


def _verify_candidates(members: DataFrame, distance: int) -> DataFrame:
    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.select("members").mapInArrow(
        partial(_spanning_forests, distance=distance), "node bigint, root bigint"
    )


@runs_in_task
def _spanning_forests(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = [np.sort(bucket.values.to_numpy()) for bucket in batch["members"]]
        nodes = np.concatenate(buckets)
        roots = np.concatenate(
            [bucket[_find_component_roots(bucket, distance)] for bucket in buckets]
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_component_roots(members: np.ndarray, distance: int) -> np.ndarray:
    """Return the lowest index in each member's connected component."""
    unsigned = members.view(np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance
    roots = np.arange(len(members))
    while True:
        min_roots = np.where(adjacency, roots, len(members)).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
