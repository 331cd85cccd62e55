"""Tests for product quantization, checked against a brute-force version of Lloyd's algorithm."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpora import simulate_executor_loss, with_conflicting_columns
from wakeledger.llm.cover_tree import SHRINK_FACTOR, CoverTree
from wakeledger.llm.queries import vector_codes
from wakeledger.llm.vector_codes import encode_vectors, train_codebooks

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def squared_distances(points, centroids):
    return ((points.astype(object)[:, None] - centroids.astype(object)) ** 2).sum(
        axis=2
    )


def reference_lloyd(vectors, num_subspaces, entries, num_iterations):
    """Return the expected codebooks, codes and errors. `vectors` must be sorted by id."""
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(vectors, num_subspaces):
        codebook = points[:entries].copy()
        for _ in range(num_iterations):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for entry in set(nearest):
                cluster = points[nearest == entry].astype(object)
                codebook[entry] = cluster.sum(axis=0) // len(cluster)
        distances = squared_distances(points, codebook)
        codebooks = [*codebooks, codebook]
        codes = [*codes, distances.argmin(axis=1)]
        errors = errors + distances.min(1)
    return np.stack(codebooks), np.column_stack(codes).tolist(), errors.tolist()


@pytest.mark.parametrize("spread", [1, 300, 2**62])
@pytest.mark.parametrize("width", [1, 3, 16])
def test_cover_tree_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    spread, width
):
    points = np.random.default_rng(width).integers(-spread, spread + 1, (400, width))
    points[::3] = points[0]
    centroids = points[:20]
    tree = CoverTree.build(points, leaf_size=4)
    expected = squared_distances(points, centroids).argmin(axis=1)
    assert tree.nearest(centroids).tolist() == expected.tolist()
    clusters = (
        points[expected == cluster_id].astype(object) for cluster_id in range(20)
    )
    assert tree.totals(centroids).tolist() == [
        [*cluster.sum(axis=0), len(cluster)] for cluster in clusters
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.random.default_rng(0).integers(-99, 99, (500, 3)), leaf_size=2
    )
    for node, (start, size, radius) in enumerate(
        zip(tree.starts, tree.sizes, tree.radii)
    ):
        node_points = tree.points[start : start + size]
        children = slice(*tree.children[node : node + 2])
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(radius)
        if len(child_centres := tree.points[tree.starts[children]]):
            assert (
                tree.starts[children][0] == start and tree.sizes[children].sum() == size
            )
            distances = squared_distances(child_centres, child_centres)[
                np.triu_indices(len(child_centres), 1)
            ]
            assert (
                tree.radii[children].max()
                <= radius / SHRINK_FACTOR
                < math.sqrt(distances.min())
            )


def test_cover_tree_assigns_tight_clusters_in_bulk():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (10, 8))
    points = centroids.repeat(500, axis=0) + rng.integers(-5, 6, (5000, 8))
    starts, sizes, _ = CoverTree.build(points).assign(centroids)
    assert sizes.sum() == 5000 and len(starts) < 100


def test_matches_reference_across_blocks_and_partitions(spark):
    vectors = np.random.default_rng(1).integers(-9, 10, (300, 6))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).repartition(5)
    expected_codebooks, codes, errors = reference_lloyd(vectors, 2, 12, 3)
    codebooks = train_codebooks(df, 2, 12, 3, block_values=250)
    assert codebooks.entries.tolist() == expected_codebooks.tolist()
    encoded_df = encode_vectors(df, codebooks, block_values=250).orderBy("vec_id")
    actual = encoded_df.withColumn("decoded", codebooks.decoded(col("codes"))).collect()
    assert [(row.codes, row.error) for row in actual] == list(zip(codes, errors))
    assert ((vectors - [row.decoded for row in actual]) ** 2).sum(
        axis=1
    ).tolist() == errors


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [4, 4, 4]),
        (1, [4, 4, 4]),
        (2, []),
        (None, [-7]),
        (3, None),
        (4, [1, None]),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumn("error", lit("extra"))
    df = with_conflicting_columns(df)
    codebooks = train_codebooks(df, parts=2, entries=3, rounds=1)
    assert codebooks.entries.tolist() == [
        [[4, 4], [4, 4], [-4, 0]],
        [[4, 0], [4, 0], [0, 0]],
    ]
    assert_same_rows(
        encode_vectors(df, codebooks).select("vec_id", "codes", "error", "`a.b`"),
        [(1, [0, 0], 0, "extra")] * 2
        + [(2, [2, 2], 16, "extra"), (None, [2, 2], 9, "extra")],
    )
    outliers_df = spark.createDataFrame(
        [(5, [4, 4, 4] + [1] * 50_000), (6, [-(2**63)])], VECTOR_SCHEMA
    )
    errors_df = encode_vectors(outliers_df, codebooks).select("vec_id", "error")
    assert_same_rows(errors_df, [(5, 50_000), (6, 2**63 - 1)])
    assert encode_vectors(df, train_codebooks(df.limit(0))).isEmpty()


def test_empty_vectors_encode_to_first_codebook_entry(spark):
    df = spark.createDataFrame([(1, []), (2, [])], VECTOR_SCHEMA)
    encoded_df = encode_vectors(df, train_codebooks(df, parts=2, rounds=1))
    assert_same_rows(encoded_df.select("codes", "error"), [([0, 0], 0)] * 2)


def test_vector_codes_query_matches_reference(spark, tiny_tables, tmp_path):
    sample = pq.read_table(f"{tiny_tables}/embeddings.parquet").sort_by("vec_id")[:300]
    valid_rows = sample.to_pylist()
    for row in valid_rows[::7]:
        row["label"] = None
    invalid_vectors = [None, [math.inf] * 64, [math.nan] * 64, [None] * 64]
    invalid_rows = [
        {"vec_id": -n, "embedding": vector}
        for n, vector in enumerate(invalid_vectors, 1)
    ]
    input_table = pa.Table.from_pylist(invalid_rows + valid_rows[::-1], sample.schema)
    pq.write_table(input_table, tmp_path / "embeddings.parquet")

    vectors = np.floor(
        1024 * np.array([row["embedding"] for row in valid_rows])
    ).astype(np.int64)
    codebooks, codes, errors = reference_lloyd(vectors, 4, 256, 4)
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row["label"]] += error
    expected = [
        (row["vec_id"], bytes(code).hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    ]
    result_df = vector_codes(spark, str(tmp_path))
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
