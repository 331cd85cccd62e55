"""Tests for source mixing and the hypergeometric splitting tree that allocates blocks to shards."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from wakeledger.llm.hypergeometric import allocate_quotas, sample_hypergeometric
from wakeledger.llm.mixing import (
    MixConfig,
    cycling_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from wakeledger.llm.staging import stage


def test_hypergeometric_samples_match_pmf(spark):
    successes, failures, draws = (lit(count).cast("bigint") for count in (7, 5, 8))
    samples_df = spark.range(20_000).withColumn(
        "n", sample_hypergeometric(successes, failures, draws, col("id"))
    )
    frequencies = {
        count: num_rows / 20_000
        for count, num_rows in samples_df.groupBy("n").count().collect()
    }
    pmf = {
        n: math.comb(7, n) * math.comb(5, 8 - n) / math.comb(12, 8) for n in range(3, 8)
    }
    assert frequencies == pytest.approx(pmf, abs=0.01)


def collect_shard_quotas(
    spark, quotas: list[int], num_shards: int, fan_out: int
) -> list:
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "colour int, quota bigint"
    )
    return (
        allocate_quotas(quotas_df, num_shards, seed=1, fan_out=fan_out)
        .orderBy("shard")
        .collect()
    )


def reference_targets(
    sizes: dict, weights: dict, total_share: Fraction, epochs: int
) -> dict:
    """Compute targets by capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        scale = (total_share * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {
            source
            for source in uncapped
            if scale * weights[source] > epochs * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: float(scale * weights[source]) for source in uncapped
            }
        capped |= {source: epochs * sizes[source] for source in over_cap}
    return capped


@pytest.mark.parametrize(
    "small_colours, shards, fan_out",
    [(0, 1, 128), (0, 7, 128), (0, 300, 128), (40, 21, 4), (20_000, 64, 128)],
)
def test_allocation_assigns_each_item_once_and_balances_shards(
    spark, small_colours, shards, fan_out
):
    quotas = [1_000_000, 0, 3, 999] + [n % 4 for n in range(small_colours)]
    allocated, shard_totals = Counter(), Counter()
    for row in collect_shard_quotas(spark, quotas, shards, fan_out):
        assert row.first == allocated[row.colour]
        allocated[row.colour] += row["count"]
        shard_totals[row.shard] += row["count"]
    assert [allocated[colour] for colour in range(len(quotas))] == quotas
    assert (
        len(shard_totals) == shards
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_grouped_allocation_matches_uniform_shuffle_distribution(spark):
    num_colours, quota, num_shards = 500, 12, 12
    histogram = Counter(
        row["count"]
        for row in collect_shard_quotas(spark, [quota] * num_colours, num_shards, 8)
    )
    histogram[0] = num_colours * num_shards - histogram.total()
    num_items = num_colours * quota
    shard_size = num_colours * quota // num_shards
    for count in range(5):
        ways = math.comb(quota, count) * math.comb(
            num_items - quota, shard_size - count
        )
        assert histogram[count] / histogram.total() == pytest.approx(
            ways / math.comb(num_items, shard_size), abs=0.02
        )


@pytest.mark.parametrize(
    "sources, share", [(5, "1/3"), (40, "19/10"), (40, "3"), (700, "3/2")]
)
def test_targets_match_iterative_capping_reference(spark, sources, share):
    rng = random.Random(sources)
    names = [f"s{n:03}" for n in range(sources - 1)] + [None]
    doc_sources = names + rng.choices(
        names, [1 / (1 + n) for n in range(sources)], k=500
    )
    rows = [
        (n, random_text(n, rng.randrange(40)), name)
        for n, name in enumerate(doc_sources)
    ]
    sizes = dict.fromkeys(names, 0)
    for _, text, name in rows:
        sizes[name] += len(text.split())
    expected = reference_targets(
        sizes, dict(zip(names, cycle([3, 1, 2]))), Fraction(share), epochs=2
    )

    config = MixConfig(
        cycling_weights(3, 1, 2), float(Fraction(share)), max_epochs=2, block_words=50
    )
    targets, sampled_words = {}, Counter()
    for row in plan_mix(make_corpus(spark, rows), config).collect():
        targets[row.source] = row.target
        sampled_words[row.source] += row.taken if row.shard is not None else 0
    assert targets == pytest.approx(expected)
    assert dict(sampled_words) == pytest.approx(expected, abs=0.501)


def test_redistributes_excess_from_capped_sources(spark):
    # Of 1,500 words, source a is capped at 200. That raises c from 500 to 867, above its cap of 600.
    sources = ["a"] * 5 + ["b"] * 30 + ["c"] * 15
    docs = make_corpus(
        spark, ((n, random_text(n, 20), source) for n, source in enumerate(sources))
    )
    config = MixConfig(
        cycling_weights(3, 1, 2), 1.5, max_epochs=2, block_words=20, min_shards=5
    )
    plan = plan_mix(docs, config).collect()
    assert {(row.source, row.source_size, row.target) for row in plan} == {
        ("a", 100, 200.0),
        ("b", 600, 700.0),
        ("c", 300, 600.0),
    }
    copies = Counter((row.source, row.doc_id) for row in plan if row.taken)
    assert Counter((source, count) for (source, _), count in copies.items()) == {
        ("a", 2): 5,
        ("b", 1): 25,
        ("b", 2): 5,
        ("c", 2): 15,
    }
    assert Counter(row.shard for row in plan) == dict.fromkeys(range(5), 15)


def test_edge_case_rows_meet_word_quotas_regardless_of_partitioning(spark, any_size):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, random_text(1, 30), None)] * 2
    rows += [(None, random_text(2, 17), None), (51, random_text(3, 30_000), "z")]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    config = MixConfig(cycling_weights(3, 1, 2), 1.5, max_epochs=2, min_shards=3)
    columns = "source", "target", "doc_id", "size", "epoch", "taken", "shard"
    plan = values(plan_mix(docs, config), *columns)
    assert plan == values(plan_mix(docs.repartition(3), config), *columns)

    sampled_words = defaultdict(int)
    for source, target, _, size, _, num_words, shard in plan:
        assert num_words <= size and (shard is None) == (num_words == 0)
        sampled_words[source, target] += num_words
    assert all(
        abs(num_words - target) <= 0.5
        for (_, target), num_words in sampled_words.items()
    )
    assert sum(epoch == 0 for *_, epoch, _, _ in plan) == len(rows)


def test_truncates_document_at_quota_unless_whole_documents_is_set(spark):
    docs = make_corpus(spark, [(1, " a  b\nc d", "kept"), (2, "e f", "unnamed")])
    config = MixConfig(
        named_weights({"kept": 1, None: 1}), total_share=0.5, min_shards=1
    )
    truncated_df = mix_documents(docs, config, with_shard=True)
    assert values(truncated_df, "text", "shard") == [(" a  b\nc", 0)]
    whole_df = mix_documents(docs, replace(config, whole_documents=True))
    assert whole_df.collect() == docs.filter("doc_id = 1").collect()


def test_mix_matches_plan_for_duplicate_and_edge_case_rows(spark, any_size):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, random_text(1, 30), None, "en")] * 9 + [
        (50, random_text(2, 7), None),
        (None, random_text(3, 9)),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    config = MixConfig(
        cycling_weights(1), 1.3, max_epochs=2, block_words=10, min_shards=3
    )
    planned = values(
        plan_mix(docs, config).filter("taken > 0"), "doc_id", "taken", "shard"
    )
    mixed_rows = mix_documents(docs, config, with_shard=True).collect()
    actual = [
        (row.doc_id, len(row.text.encode().split()), row.shard) for row in mixed_rows
    ]
    assert Counter(actual) == Counter(planned)


def test_physical_plan_avoids_retokenizing_windows_sort_merge_join_and_broadcast(spark):
    docs = stage(
        make_corpus(spark, ((n, random_text(n, 20), "web") for n in range(32)))
    )
    plan = get_physical_plan(mix_documents(docs, MixConfig(cycling_weights(1))))
    assert not re.search("regexp_extract_all|Window|SortMergeJoin|Broadcast", plan)


def test_shards_are_evenly_distributed_across_partitions(spark):
    docs = make_corpus(spark, ((n, random_text(n, 20), "web") for n in range(32)))
    config = MixConfig(cycling_weights(1), block_words=20, min_shards=16)
    mixed_df = mix_documents(docs, config, with_shard=True)
    shard_partitions = set(mixed_df.select("shard", spark_partition_id()).collect())
    assert Counter(partition for _, partition in shard_partitions) == dict.fromkeys(
        range(8), 2
    )
