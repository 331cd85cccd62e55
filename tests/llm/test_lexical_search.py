"""Tests for ranked lexical search, checked against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    simulate_executor_loss,
    random_text,
    with_conflicting_columns,
)
from wakeledger.llm.arrays import lengths_to_offsets
from wakeledger.llm.ball_tree import BallNode, TopKResults, SparseRows
from wakeledger.llm.lexical_search import Bm25, rank_documents
from wakeledger.llm.staging import iter_bounded_batches


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)), columns, matrix[rows, columns]
    )


def items(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_ranking(queries, docs, k, k1=8, b=90):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_terms = [(doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))]
    num_docs = len(doc_terms)
    total_length = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)

    def score(query_terms, tf):
        norm = 100 - b + b * tf.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
            for term in query_terms.keys() & tf.keys()
        )

    for item_id, text in queries:
        scores = sorted(
            (-score(count_terms(text), tf), doc)
            for doc, tf in doc_terms
            if doc is not None
        )
        top_k = enumerate(scores[:k], 1)
        yield from (
            (item_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in top_k
            if neg_score
        )


@pytest.mark.parametrize("largest", [1, 10**6, 2**40])
@pytest.mark.parametrize("leaf_size", [1, 5, 500])
def test_pruning_preserves_top_k_and_tie_order(largest, leaf_size):
    rng = np.random.default_rng(leaf_size)
    vectors = rng.integers(1, largest + 1, (200, 30)) * (rng.random((200, 30)) < 0.1)
    vectors[:, 0], ids = 1, rng.permutation(200) - 100
    vectors[::3] = vectors[0]
    queries = rng.integers(1, 9999, (20, 30)) * (rng.random((20, 30)) < 0.1)
    queries[:, 1] = 1
    top_k = TopKResults(to_sparse_rows(queries), 7)
    for indices in np.array_split(np.arange(200), 2):
        top_k.search(
            BallNode.around(ids[indices], to_sparse_rows(vectors[indices]), leaf_size)
        )
    for actual_ids, scores, exact_scores in zip(
        top_k.ids, top_k.scores, queries @ vectors.T
    ):
        expected = sorted(zip(-exact_scores[exact_scores > 0], ids[exact_scores > 0]))[
            :7
        ]
        assert list(zip(-scores[scores > 0], actual_ids[scores > 0])) == expected


def test_pruning_skips_most_off_topic_documents():
    topics = np.kron(np.eye(16, dtype=int), np.ones(10, int))
    vectors = np.tile(topics, (64, 1)) * np.random.default_rng(0).integers(
        50, 100, (1024, 160)
    )
    top_k = TopKResults(to_sparse_rows(topics), 3)
    top_k.search(BallNode.around(np.arange(1024), to_sparse_rows(vectors), leaf_size=4))
    assert top_k.scores[:, 0].tolist() == (topics @ vectors.T).max(axis=1).tolist()
    assert top_k.scored < 0.2 * 16 * 1024


def test_ranking_is_exact_across_batches_and_blocks_with_duplicate_texts(spark):
    docs = [
        (n, random_text(n if n % 3 else 0, 1 + n % 40 * (n % 3), 60))
        for n in range(150)
    ]
    queries = [(n, random_text(n, 6, 70)) for n in range(9)]
    docs_df = make_corpus(spark, docs).repartition(3)
    ranked_df = rank_documents(
        items(spark, queries), docs_df, 5, Bm25(12, 75), 20, block_bytes=2000
    )
    simulate_executor_loss(spark)
    assert_same_rows(ranked_df, reference_ranking(queries, docs, 5, 12, 75))


def test_edge_case_rows_match_reference_ranking(spark):
    long_text = random_text(1, 200_000, 10**5) + " Final_word"
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "É é ONE,one;two"]),
        (3, "one"),
        (None, "one two"),
    ]
    queries = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "FINAL", "É", "unknown"]),
        (None, "two"),
    ]
    queries_df = with_conflicting_columns(items(spark, queries * 2))
    ranked_df = rank_documents(
        queries_df, with_conflicting_columns(make_corpus(spark, docs)), 3
    )
    assert_same_rows(ranked_df, reference_ranking(queries, docs, 3))


def test_merges_rows_with_same_item_id_into_one_query(spark):
    docs = [(1, "a b"), (2, "a"), (3, "c")]
    ranked_df = rank_documents(
        items(spark, [(7, "a"), (7, "b")]), make_corpus(spark, docs)
    )
    assert_same_rows(ranked_df, reference_ranking([(7, "a b")], docs, 10))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "?")]])
def test_returns_no_results_without_terms(spark, docs):
    assert rank_documents(items(spark, [(1, "a")]), make_corpus(spark, docs)).isEmpty()
    assert rank_documents(items(spark, docs), make_corpus(spark, [(1, "a")])).isEmpty()


def test_batches_respect_size_limit_and_keep_all_rows(spark):
    df = spark.createDataFrame(
        [([0] * size,) for size in (2, 3, 9, 0, 4, 1)], "terms array<int>"
    )
    batches = iter_bounded_batches(df, "terms", 5)
    assert [[len(row.terms) for row in batch] for batch in batches] == [
        [2, 3],
        [9],
        [0, 4],
        [1],
    ]
