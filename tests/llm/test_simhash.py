"""Tests for SimHash fingerprints and near-duplicate groups, checked against all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    stored_documents,
    with_conflicting_columns,
)
from wakeledger.llm.hamming import find_hamming_edges
from wakeledger.llm.queries import simhash_groups
from wakeledger.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def close(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 3


def test_sample_document_groups_match_all_pairs_reference(spark, tiny_tables):
    rows = stored_documents(tiny_tables)
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_components(fingerprints, pairs)
    actual = values(
        simhash_groups(spark, tiny_tables), "doc_id", "fingerprint", "component_id"
    )
    assert pairs and actual == [
        (doc, f"{fingerprints[doc]:016x}", component_ids[doc])
        for doc in sorted(fingerprints)
    ]


@pytest.mark.parametrize("bucket_rows", [1024, 16])
def test_hamming_edges_preserve_components_of_dense_cluster_and_chain(
    spark, bucket_rows
):
    rng = random.Random(5)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(40):
        chain.append(flip_bits(chain[-1], 4 if step % 10 == 9 else 3))
    cluster = [flip_bits(centre, rng.randint(2, 4)) for _ in range(250)]
    fingerprints = sorted({value - (value >> 63 << 64) for value in cluster + chain})

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, 3, bucket_rows).collect()
    expected = reference_components(
        fingerprints, (p for p in combinations(fingerprints, 2) if close(*p))
    )
    assert reference_components(fingerprints, edges) == expected
    assert 5 < len(set(expected.values())) < len(fingerprints) - 50


def test_handles_edge_case_rows(spark, any_size):
    long_text = random_text(1, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE\ttwo"),
        (21, long_text),
        (22, long_text + " more"),
    ]
    rows += [(30, "a b c")] * 6 + [(None, "A B C"), (30, "x y z")]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    actual = find_near_duplicates(docs).collect()
    assert sorted(row.fingerprint % 2**64 for row in actual) == sorted(
        reference_fingerprint(text) for _, text in rows
    )
    dropped = {(row.doc_id, row.component_id) for row in actual if not row.kept}
    assert dropped == {(1, 0), (2, 0), (20, 4), (22, 21), (30, None)}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A b  c d"), (3, "e f g h")]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text", "key") == [
        (1, "a b c d", "extra"),
        (3, "e f g h", "extra"),
    ]
