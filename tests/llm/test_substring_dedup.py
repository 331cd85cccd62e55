"""Tests for substring deduplication, checked against brute-force enumeration of word windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import values
from tests.llm.corpora import make_corpus, random_text, with_conflicting_columns
from wakeledger.llm.segment_links import segment_links
from wakeledger.llm.substring_dedup import remove_repeated_passages
from wakeledger.llm.suffix_automaton import SuffixAutomaton

PASSAGES = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", max_size=12)), min_size=1
)


def reference_kept_words(
    rows: list[tuple[int, str]], window: int
) -> dict[int, list[str]]:
    first_seen, kept_words = {}, {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions = text.split(), set()
        for i in range(len(words) - window + 1):
            if first_seen.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                duplicate_positions.update(range(i, i + window))
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return kept_words


@settings(deadline=None, database=None)
@given(reference=PASSAGES, visitors=PASSAGES)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    reference, visitors
):
    def encode_as_words(letters: str) -> bytes:
        return " ".join(letters).encode()

    automaton = SuffixAutomaton.of(
        (doc_id, encode_as_words(text)) for doc_id, text in reference
    )
    actual = SuffixAutomaton.from_bytes(automaton.to_bytes()).matching_statistics(
        [encode_as_words(text) for _, text in visitors],
        np.array([doc_id for doc_id, _ in visitors]),
    )
    for (doc_id, text), lengths in zip(visitors, actual):
        earlier_text = "|".join(
            passage for source_id, passage in reference if source_id < doc_id
        )
        assert lengths[: len(text)].tolist() == [
            max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
            for end in range(1, len(text) + 1)
        ]


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_removes_only_repeated_windows_across_many_small_shards(
    spark, large, broadcast_bytes
):
    ids = random.Random(1).sample(range(-50, 500), 90)
    shared_passage = random_text(0, 11)
    rows = [
        (
            n,
            f"{random_text(n, 40, 9)}\n{shared_passage * (n % 3 == 0)} {random_text(-n, 5)}",
        )
        for n in ids
    ]
    actual = remove_repeated_passages(
        make_corpus(spark, rows), 4, 5, 6, broadcast_bytes
    ).collect()
    assert {row.doc_id: row.text.split() for row in actual} == reference_kept_words(
        rows, 4
    )
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in actual)
    assert 500 < sum(row.n_removed for row in actual) < 3500


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_finds_all_duplicates_despite_fingerprint_collisions(
    spark, monkeypatch, broadcast_bytes
):
    # Force collisions: with a multiplier of 1, a window's fingerprint ignores word order.
    monkeypatch.setattr("wakeledger.llm.segment_links._MULTIPLIER", np.uint64(1))
    rows = [(1, "a b c"), (2, "c b a"), (3, "x c b a"), (4, "b c a")]
    rows += [(n, random_text(n, 25, 8)) for n in range(5, 30)]
    actual = remove_repeated_passages(
        make_corpus(spark, rows), 3, 2, 1, broadcast_bytes
    ).collect()
    kept_words = {row.doc_id: row.text.split() for row in actual}
    assert kept_words == reference_kept_words(rows, 3) and kept_words[3] == ["x"]


def test_passage_shared_by_all_documents_yields_one_link_per_duplicate(spark):
    ids = spark.range(0, 600, numPartitions=3)
    texts = ids.selectExpr("id AS doc_id", "binary('a b c d') AS data")
    links = segment_links(texts, window=3, span=8).collect()
    assert sorted(link.doc_id for link in links) == list(range(1, 600))
    assert {link.source_id for link in links} == {0, 200, 400}


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 40_000)
    rows = [
        (None, "a b c"),
        (1, "a b c a b c"),
        (2, " x\ta b\nc  y A b c"),
        (2, " x\ta b\nc  y A b c"),
        (3, None),
        (4, ""),
        (5, "b c y"),
        (5, "a b"),
        (6, long_text),
        (7, long_text + " end"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_corpus(spark, rows)), window=3
    )
    assert values(result_df, "doc_id", "text", "n_words", "n_removed", "removed") == [
        (None, "a b c", 3, 0, []),
        (1, "a b c a b c", 6, 0, []),
        (2, " x\ty A b c", 8, 3, [(1, 4)]),
        (2, " x\ty A b c", 8, 3, [(1, 4)]),
        (3, None, 0, 0, []),
        (4, "", 0, 0, []),
        (5, "", 3, 3, [(0, 3)]),
        (5, "a b", 2, 0, []),
        (6, long_text, 40_000, 0, []),
        (7, "end", 40_001, 40_000, [(0, 40_000)]),
    ]
