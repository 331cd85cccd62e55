"""Tests for minimax sharding, checked against an exhaustive search over split points."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    measure_shuffle_bytes,
    with_conflicting_columns,
)
from wakeledger.llm.queries import balanced_shards
from wakeledger.llm.sharding import assign_shards, plan_shards, write_shards


def reference_min_capacity(sizes: list[int], num_shards: int) -> int:
    @cache
    def min_capacity(start: int, remaining: int) -> int:
        if remaining == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining - 1)) for end in ends
        )

    return min_capacity(0, num_shards)


def assert_optimal(rows: list, texts: list, num_shards: int) -> Counter:
    """Assert that the assignment is valid and optimal, and return the size of each shard.

    Identical texts must share a shard, shards must follow digest order, slots must be
    contiguous, and the maximum shard size must be minimal.
    """
    group_shards = defaultdict(set)
    slots = defaultdict(list)
    shard_sizes = Counter()
    group_sizes = Counter()
    for row in rows:
        data = (row.text or "").encode()
        assert row.size == len(data) + 1 and 0 <= row.shard < num_shards
        group_shards[hashlib.sha256(data).digest()].add(row.shard)
        group_sizes[hashlib.sha256(data).digest()] += row.size
        slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    shard_order = [
        shard for digest in sorted(group_shards) for shard in group_shards[digest]
    ]
    assert Counter(row.text for row in rows) == Counter(texts)
    assert len(shard_order) == len(group_shards) and shard_order == sorted(shard_order)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert max(shard_sizes.values()) == reference_min_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], num_shards
    )
    return shard_sizes


@pytest.mark.parametrize("shards, page_bytes", [(1, 2**20), (16, 2**20), (7, 64)])
def test_minimizes_max_shard_size(spark, shards, page_bytes):
    rng = random.Random(shards)
    texts = ["é" * rng.randrange(40) + str(rng.randrange(3)) for _ in range(150)]
    assigned_rows = assign_shards(
        make_corpus(spark, enumerate(texts)), shards, page_bytes
    ).collect()
    shard_sizes = assert_optimal(assigned_rows, texts, shards)
    assert (
        len(shard_sizes) == shards
        and min(shard_sizes.values()) > max(shard_sizes.values()) / 2
    )


def test_handles_skewed_group_long_text_and_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, "copy " * 30) for n in range(10, 400)),
        (5, "z" * 40_000),
    ]
    rows += [(None, "no id"), (7, "again"), (7, "again")]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    assigned_df = assign_shards(docs, 16, page_bytes=1000)
    assert_optimal(assigned_df.collect(), [text for _, text in rows], 16)
    reassigned_df = assign_shards(docs.repartition(3), 16)
    assert values(reassigned_df, "shard", "slot", "doc_id") == values(
        assigned_df, "shard", "slot", "doc_id"
    )
    plan_df = plan_shards(docs, 16)
    assert Counter(plan_df.collect()) == Counter(assigned_df.drop("text").collect())


def test_query_reports_checksums_and_sizing_rule_without_shuffling_text(
    spark, tmp_path
):
    texts = EDGE_CASE_TEXTS + [random_text(n, 2000) for n in range(200)]
    make_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows.extend(balanced_shards(spark, tmp_path).collect())
    )
    encoded_texts = [(text or "").encode() for text in texts]
    assert shuffle_bytes < sum(map(len, encoded_texts)) / 20
    assert [
        (row.size, row.text_crc32, row.law, row.grown_shard) for row in sorted(rows)
    ] == [(len(data) + 1, zlib.crc32(data), "bytes", None) for data in encoded_texts]


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    texts = [f"text {n}" for n in range(10, 22)]
    path = tmp_path / "shards"
    write_shards(make_corpus(spark, enumerate(texts)), str(path), 3)
    assert {folder.name for folder in path.glob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert_optimal(spark.read.parquet(str(path)).collect(), texts, 3)
