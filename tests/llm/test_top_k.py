"""Tests for exact top-k search, checked against brute-force scoring of every candidate."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import values
from tests.llm.corpora import measure_shuffle_bytes, with_conflicting_columns
from wakeledger.llm.top_k import quantize, find_top_k
from wakeledger.llm.vertical_block import SCORE_LIMITS, VerticalBlock

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


@pytest.mark.parametrize("spread", [1, 200, 2**40])
@pytest.mark.parametrize("step", [1, 4, 50])
def test_pruning_retains_top_k_including_ties(spread, step):
    vectors = np.random.default_rng(step).integers(-spread, spread + 1, (300, 10))
    block = VerticalBlock(vectors.T, step)
    exact_scores = vectors[:20].astype(object) @ vectors.T
    clipped_scores = exact_scores.clip(SCORE_LIMITS.min, SCORE_LIMITS.max)
    for thresholds in (
        np.full(20, SCORE_LIMITS.min),
        np.sort(clipped_scores)[:, -5].astype(np.int64),
    ):
        candidates = set(
            zip(
                *(
                    array.tolist()
                    for array in block.contenders(vectors[:20], thresholds, 5)
                )
            )
        )
        top_k_pairs = np.argwhere(
            exact_scores >= np.sort(exact_scores)[:, [-5]]
        ).tolist()
        assert candidates >= {
            (query, i, clipped_scores[query, i]) for query, i in top_k_pairs
        }
        assert all(
            score == clipped_scores[query, i] >= thresholds[query]
            for query, i, score in candidates
        )


def test_candidates_left_after_early_pruning_are_fully_scored():
    block = VerticalBlock(np.stack([np.arange(100) * 10, np.arange(100) % 3 * -15]), 1)
    queries, candidates, scores = block.contenders(
        np.array([[1, 1], [0, 1]]), np.array([955, 1000]), 3
    )
    assert not queries.any() and dict(zip(candidates, scores)) == {
        99: 990,
        96: 960,
        97: 955,
    }


def test_ranking_is_exact_across_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).integers(-3, 4, (120, 6))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = find_top_k(
        df.filter("vec_id % 2 = 0"), df, 4, True, 30, 2, batch_values=100
    )
    scores = (vectors @ vectors.T).tolist()
    assert values(result_df, *RESULT_COLUMNS) == [
        (query, rank, neighbour, scores[query][neighbour])
        for query in range(0, 120, 2)
        for rank, neighbour in enumerate(
            sorted(set(range(120)) - {query}, key=lambda i: (-scores[query][i], i))[:4],
            1,
        )
    ]


def test_shuffle_size_grows_at_most_linearly_with_row_count(spark):
    def measure_search_shuffle(num_rows: int) -> int:
        vector_expr = (
            "transform(sequence(1, 32), place -> xxhash64(id, place) % 100) AS vector"
        )
        df = spark.range(num_rows, numPartitions=1).selectExpr(
            "id AS vec_id", vector_expr
        )
        return measure_shuffle_bytes(
            spark, lambda: find_top_k(df, df, 2, batch_values=32 * 500).count()
        )

    assert measure_search_shuffle(2000) < 4.2 * measure_search_shuffle(500)


def test_long_vector_among_short_vectors_is_not_truncated(spark):
    long_vector = [1] * 200_000
    rows = [(-1, long_vector), (-2, long_vector), *((n, [n, 1]) for n in range(3000))]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert values(
        find_top_k(df.filter("vec_id IN (-1, 1)"), df, 2), *RESULT_COLUMNS
    ) == [
        (-1, 1, -2, 200_000),
        (-1, 2, 2999, 3000),
        (1, 1, 2999, 3000),
        (1, 2, 2998, 2999),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (1, [0, 9]),
        (2, [5]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    rows += [(None, [9, 9]), (6, [2**62, 2**62])]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    queries = df.filter("vec_id IN (1, 4, 5)")
    assert values(find_top_k(queries, df, 5), *RESULT_COLUMNS) == [
        (1, 1, 6, 2**63 - 1),
        (1, 2, 2, 10),
        (1, 3, 3, 0),
    ]
    assert values(find_top_k(queries, queries, 5, skip_own=False), *RESULT_COLUMNS) == [
        (1, 1, 1, 13)
    ]
    assert (
        find_top_k(queries, df.limit(0), 5).isEmpty()
        and find_top_k(df.limit(0), df, 5).isEmpty()
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [None], None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = df.select(quantize(col("v"), 256)).collect()
    assert [vector for (vector,) in actual] == [[128, -1], None, None, None, None]
