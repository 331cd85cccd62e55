"""Exact top-k search by integer inner product."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    transform,
    when,
)

from wakeledger.llm.arrays import pack_arrays, to_padded_matrix, unpacked
from wakeledger.llm.staging import (
    iter_bounded_batches,
    limit_arrow_batch_size,
    stage_large_rows,
    stage_parts,
)
from wakeledger.llm.vertical_block import SCORE_LIMITS, VerticalBlock
from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.ranking import get_top_n_per_group
from wakeledger.operators.sizes import get_shuffle_partitions
from wakeledger.schemas import BIGINT, INT, build_schema
from wakeledger.sources.tables import create_literal_df

BLOCK_VALUES = 2**16
BATCH_VALUES = 2**20
DIMENSION_STEP = 16
NEIGHBOURS_SCHEMA = build_schema(query_id=BIGINT, rank=INT, vec_id=BIGINT, score=BIGINT)

# Maximum queries per tile and candidates per block, sized so the score matrix fits in CPU cache.
_TILE_QUERIES, _BLOCK_VECTORS = 64, 1024


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null for a null or non-finite vector."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_values: int = BLOCK_VALUES,
    dimension_step: int = DIMENSION_STEP,
    batch_values: int = BATCH_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. Ties go to the smaller
    id. With ``skip_own``, the candidate with the query's own id is excluded. Rows with a null id,
    vector or component are dropped, and ids are deduplicated by keeping the greatest vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range.

    Candidates are shuffled once and stored in vertical blocks of ``block_values`` components, in
    descending order of norm. A vector with far more components than the rest gets its own block.
    Queries are sent to the blocks in batches of ``batch_values`` components. Each task tracks each
    query's ``k``-th best score across blocks, which lets it prune whole blocks of low-norm
    vectors, and emits ``k`` rows per query. The number of tasks does not grow with the data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    sorted_df = _prepare_vectors(
        limit_arrow_batch_size(candidates), num_partitions
    ).sortWithinPartitions(squared_norm.desc())
    pack = partial(_pack_blocks, block_values=block_values)
    blocks_df = stage_large_rows(sorted_df.mapInArrow(pack, "block binary")).coalesce(
        num_partitions
    )

    def search_batch(batch: list[Row]) -> DataFrame:
        ids, vectors = zip(*batch)
        query_vectors = pa.array(vectors, pa.list_(pa.int64()))
        tiles = list(
            _iter_padded_matrices(
                np.array(ids), query_vectors, block_values, _TILE_QUERIES
            )
        )
        search = partial(
            _search_blocks, tiles=tiles, k=k, skip_own=skip_own, step=dimension_step
        )
        matches_df = blocks_df.mapInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )
        top_k_df = get_top_n_per_group(
            matches_df, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k_df.withColumnRenamed("rank_no", "rank")

    batches = iter_bounded_batches(_prepare_vectors(queries), "vector", batch_values)
    return stage_parts(
        create_literal_df(spark, [], NEIGHBOURS_SCHEMA), map(search_batch, batches)
    )


@runs_in_task
class _TopKAccumulator:
    """Running top-k for a tile of queries, stored as (query index, candidate id, score) columns."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, skip_own: bool):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._skip_own = skip_own
        self._best = np.empty((3, 0), np.int64)
        self._bars = np.full(len(ids), SCORE_LIMITS.min)
        self._last_ids = np.full(len(ids), SCORE_LIMITS.max)

    def meet(self, ids: np.ndarray, block: VerticalBlock) -> None:
        query_idx, vector_idx, scores = block.contenders(
            self._vectors, self._bars, self._k + self._skip_own
        )
        is_better = (scores > self._bars[query_idx]) | (
            ids[vector_idx] <= self._last_ids[query_idx]
        )
        if self._skip_own:
            is_better &= ids[vector_idx] != self._ids[query_idx]
        merged = np.hstack(
            [self._best, np.stack([query_idx, ids[vector_idx], scores])[:, is_better]]
        )
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        ranks = 1 + np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self._best = merged[:, ranks <= self._k]
        filled_query_idx, kth_ids, kth_scores = merged[:, ranks == self._k]
        self._last_ids[filled_query_idx], self._bars[filled_query_idx] = (
            kth_ids,
            kth_scores,
        )

    def rows(self) -> pa.RecordBatch:
        query_idx, ids, scores = map(np.ascontiguousarray, self._best)
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": ids, "score": scores}
        )


def _prepare_vectors(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Drop incomplete rows, cast to bigint and deduplicate by ``vec_id``.

    An explicit ``num_partitions`` stops Spark from coalescing small but compute-heavy partitions.
    """
    is_complete = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    typed_cols = col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    df = df.filter(is_complete).select(*typed_cols)
    partitioned_df = df.repartition(num_partitions, "vec_id") if num_partitions else df
    return partitioned_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _iter_padded_matrices(
    ids: np.ndarray, vectors: pa.Array, max_values: int, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and matrices, bucketed by vector width so that padding at most doubles the size."""
    widths = vectors.value_lengths().to_numpy()
    _, exponents = np.frexp(widths)
    for exponent in np.unique(exponents):
        bucket_idx = np.flatnonzero(exponents == exponent)
        width = widths[bucket_idx].max()
        chunk_size = np.clip(max_values // max(1, width), 1, max_rows)
        for chunk_idx in np.split(
            bucket_idx, range(chunk_size, len(bucket_idx), chunk_size)
        ):
            yield ids[chunk_idx], to_padded_matrix(vectors.take(chunk_idx), width)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_values: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = _iter_padded_matrices(
            batch["vec_id"].to_numpy(), batch["vector"], block_values, _BLOCK_VECTORS
        )
        blocks = [
            pack_arrays(ids, np.ascontiguousarray(vectors.T)) for ids, vectors in chunks
        ]
        yield pa.record_batch({"block": pa.array(blocks, pa.binary())})


def _search_blocks(
    batches: Iterator[pa.RecordBatch],
    tiles: list[tuple],
    k: int,
    skip_own: bool,
    step: int,
) -> Iterator[pa.RecordBatch]:
    accumulators = [_TopKAccumulator(*tile, k, skip_own) for tile in tiles]
    for batch in batches:
        for ids, columns in map(unpacked, batch["block"].to_pylist()):
            block = VerticalBlock(columns, step)
            for accumulator in accumulators:
                accumulator.meet(ids, block)
    yield from (accumulator.rows() for accumulator in accumulators)
