"""Product quantization for compressing integer vectors to a few bytes each.

A vector is split into equal subvectors, and each is replaced by the index of the nearest centroid
in its codebook (Jégou et al., "Product Quantization for Nearest Neighbor Search", TPAMI 2011).
All arithmetic is exact, so results do not depend on row order or partitioning.

The input has an integer ``vec_id`` and an integer array ``vector``. Rows whose vector is null or
contains a null are dropped. All other rows are used, including duplicates and rows with a null id.
Short vectors are zero-padded.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    flatten,
    forall,
    lit,
    size,
    transform,
)

from wakeledger.functions.values import array_literal
from wakeledger.llm.arrays import pack_arrays, to_padded_matrix, unpacked
from wakeledger.llm.cover_tree import CoverTree
from wakeledger.llm.documents import nest_document, unnest_document
from wakeledger.llm.staging import limit_arrow_batch_size, stage_large_rows
from wakeledger.operators.in_task import runs_in_task

BLOCK_VALUES = 2**20
MAX_SQUARED_ERROR = 2**63 - 1


@runs_in_task
@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` and indexed by subvector, centroid and component."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        """The number of components in a full vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def decoded(self, codes: Column) -> Column:
        """Reconstruct a vector from its array of codes."""
        entries = array_literal(self.entries.tolist(), "array<array<bigint>>")
        return flatten(transform(codes, lambda code, part: entries[part][code]))


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    block_values: int = BLOCK_VALUES,
) -> Codebooks:
    """Run Lloyd's algorithm over all rows, using those with the smallest ids as initial centroids.

    Null ids sort last, and equal ids are ordered by vector. With fewer rows than ``entries``, each
    codebook has one centroid per row. The width is the maximum vector width, rounded up to a
    multiple of ``parts``. Each iteration replaces a centroid with the floored mean of the
    subvectors nearest to it; ties go to the lower index, and empty clusters keep their centroid.

    Vectors are never shuffled. Each task builds cover trees over blocks of ``block_values``
    components, which are staged once and reused. Per iteration, a task emits one partial sum for
    each centroid it used.
    """
    if min(parts, entries) < 1:
        raise ValueError("there must be at least one part and one entry")
    valid_df = _filter_complete_vectors(vectors).select(
        "vec_id", _cast_vector().alias("vector")
    )
    part_width = -(-(valid_df.agg(F.max(size("vector"))).first()[0] or 0) // parts)
    initial_centroids = to_padded_matrix(
        _get_initial_centroids(valid_df, entries), parts * part_width
    )
    codebooks = Codebooks(np.stack(np.hsplit(initial_centroids, parts)))
    if not len(initial_centroids):
        return codebooks
    build_trees = partial(
        _build_tree_batches, codebooks=codebooks, block_values=block_values
    )
    trees_df = stage_large_rows(
        valid_df.select("vector").mapInArrow(build_trees, "part int, tree binary")
    )
    for _ in range(rounds):
        codebooks = _update_codebooks(codebooks, trees_df)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Add ``codes``, one centroid index per subvector, and the squared reconstruction ``error``.

    Components beyond the codebooks' width are not encoded and count fully as error. The error is
    clamped to the int64 range. Empty codebooks produce no rows.
    """

    @arrow_udf("codes array<int>, error bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _iter_blocks(batch, codebooks.width, block_values):
                yield _encode_block(block, codebooks)

    valid_df = _filter_complete_vectors(vectors).filter(
        lit(codebooks.entries.shape[1] > 0)
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    encoded_df = nest_document(
        valid_df, coded=encode.asNondeterministic()(_cast_vector())
    )
    return unnest_document(encoded_df.select("document", "coded.*"), "codes", "error")


def _cast_vector() -> Column:
    return col("vector").cast("array<bigint>")


def _filter_complete_vectors(vectors: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(vectors).filter(
        forall("vector", lambda x: x.isNotNull())
    )


def _get_initial_centroids(df: DataFrame, count: int) -> pa.Array:
    """Return the ``count`` vectors with the smallest ids.

    The ids are looked up first so that tasks do not transfer unneeded vectors.
    """
    id_order = asc_nulls_last("vec_id")
    ids = df.select("vec_id").orderBy(id_order).take(count)
    if ids and ids[-1].vec_id is not None:
        df = df.filter(col("vec_id") <= ids[-1].vec_id)
    return (
        df.orderBy(id_order, "vector").limit(count).toArrow()["vector"].combine_chunks()
    )


def _update_codebooks(codebooks: Codebooks, trees_df: DataFrame) -> Codebooks:
    """Run one Lloyd iteration, collecting only each centroid's sums and count to the driver."""
    compute_partial_totals = partial(_totals, entries=codebooks.entries)
    partial_totals_df = trees_df.mapInArrow(
        compute_partial_totals, "cell bigint, total decimal(38, 0)"
    )
    totals_table = (
        partial_totals_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = _init_totals(codebooks.entries)
    totals.flat[totals_table["cell"].to_numpy()] = [
        int(total) for total in totals_table["total"].to_pylist()
    ]
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return Codebooks(np.where(counts > 0, means, codebooks.entries))


def _init_totals(entries: np.ndarray) -> np.ndarray:
    return np.zeros(np.add(entries.shape, (0, 0, 1)), object)


def _iter_blocks(
    vectors: pa.Array, min_width: int, block_values: int
) -> Iterator[np.ndarray]:
    width = vectors.value_lengths().to_numpy().max(initial=min_width)
    rows_per_block = max(1, block_values // max(1, width))
    for start in range(0, len(vectors), rows_per_block):
        yield to_padded_matrix(vectors[start : start + rows_per_block], width)


def _build_cover_trees(block: np.ndarray, codebooks: Codebooks) -> Iterator[CoverTree]:
    return map(
        CoverTree.build, np.hsplit(block[:, : codebooks.width], len(codebooks.entries))
    )


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks, block_values: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _iter_blocks(batch["vector"], codebooks.width, block_values):
            trees = [
                pack_arrays(*tree) for tree in _build_cover_trees(block, codebooks)
            ]
            yield pa.record_batch(
                {"part": np.arange(len(trees), dtype=np.int32), "tree": trees}
            )


def _totals(
    batches: Iterator[pa.RecordBatch], entries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = _init_totals(entries)
    for batch in batches:
        for part, tree in zip(batch["part"].to_pylist(), batch["tree"].to_pylist()):
            totals[part] += (
                CoverTree(*unpacked(tree)).totals(entries[part]).astype(object)
            )
    nonzero_idx = np.flatnonzero(totals)
    values = pa.array(totals.ravel()[nonzero_idx].tolist(), pa.decimal128(38, 0))
    yield pa.record_batch({"cell": nonzero_idx, "total": values})


def _encode_block(block: np.ndarray, codebooks: Codebooks) -> pa.StructArray:
    codes = [
        tree.nearest(centroids)
        for tree, centroids in zip(
            _build_cover_trees(block, codebooks), codebooks.entries
        )
    ]
    decoded = np.hstack(
        [
            centroids[part_codes]
            for centroids, part_codes in zip(codebooks.entries, codes)
        ]
    )
    decoded = np.pad(decoded, [(0, 0), (0, block.shape[1] - codebooks.width)])
    fits_int64 = ((block.astype(float) - decoded) ** 2).sum(
        axis=1
    ).max() < MAX_SQUARED_ERROR / 2
    errors = ((block.astype(np.int64 if fits_int64 else object) - decoded) ** 2).sum(
        axis=1
    )
    code_lists = pa.FixedSizeListArray.from_arrays(
        np.column_stack(codes).ravel(), len(codes)
    )
    columns = code_lists.cast(pa.list_(pa.int32())), errors.clip(
        0, MAX_SQUARED_ERROR
    ).astype(np.int64)
    return pa.StructArray.from_arrays(columns, ["codes", "error"])
