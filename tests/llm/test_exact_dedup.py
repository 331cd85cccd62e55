"""Tests for exact deduplication by block content ids, checked against grouping by full text."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from wakeledger.llm import naming
from wakeledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


@pytest.fixture
def many_partitions(spark):
    """Create a session without AQE partition coalescing, so that equal rows span partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_distinguishes_texts_that_share_most_blocks(many_partitions):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aé", [9, 1], k=rng.randrange(9))) for _ in range(400)]
    texts = [text or "" for text in texts + EDGE_CASE_TEXTS]
    max_ids = {text: i for i, text in enumerate(texts)}
    group_sizes = Counter(texts)
    result_df = find_exact_duplicates(
        make_corpus(many_partitions, enumerate(texts)), block_bytes=3
    )
    assert values(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (i, max_ids[text], group_sizes[text], i == max_ids[text])
        for i, text in enumerate(texts)
    ]


def test_content_ids_are_unaffected_by_partition_hash_collisions(
    many_partitions, monkeypatch
):
    monkeypatch.setattr(
        naming.F, "xxhash64", lambda content: length(content).cast("bigint")
    )
    df = many_partitions.range(300).selectExpr(
        "struct(id) AS item", "binary(string(id % 13)) AS content"
    )
    pairs = {
        (row.item.id % 13, row.name) for row in naming.assign_content_ids(df).collect()
    }
    assert len(pairs) == len({content_id for _, content_id in pairs}) == 13


def test_groups_edge_case_rows(spark, any_size):
    long_text = random_text(1, 2000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text + "."),
        (None, "x"),
    ]
    rows += [(n, "x") for n in range(5, 12)] + [(5, "other")]
    result_df = find_exact_duplicates(
        with_conflicting_columns(make_corpus(spark, rows))
    )
    subset_df = result_df.filter("doc_id < 6 OR doc_id IS NULL")
    assert values(subset_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 11, 8, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (5, 11, 8, False),
    ]


def test_keeps_exactly_one_row_per_text(spark):
    rows = [
        (1, "a", "x"),
        (2, "a", "z"),
        (2, "a", "y"),
        (None, "b"),
        (None, "b"),
        (3, None),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text", "source") == [
        (None, "b", None),
        (2, "a", "y"),
        (3, None, None),
    ]
