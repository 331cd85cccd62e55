"""Tests for BPE encoding and decoding, using the tokenizers package as the reference."""

import hashlib
import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    stored_documents,
    with_conflicting_columns,
)
from wakeledger.llm import bpe
from wakeledger.llm.bpe import Vocabulary, decode_tokens, encode_texts
from wakeledger.llm.pair_index import MergeRules
from wakeledger.llm.queries import token_digests

WORD_ENDS = "word_bpe_49k.json"
LOSSLESS = "byte_bpe_50k.json"
FRAGMENTS = (
    *"a aa A the É é ß ÿ İ Σ 's 'LL , . ... ! 1 ² 中 😀 <|endoftext|> <|startoftext|> < </w>".split(),
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\u0338\x00",
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@cache
def both(file_name: str) -> tuple[Vocabulary, Tokenizer]:
    path = f"{os.environ['TOKENIZER_DIR']}/{file_name}"
    return Vocabulary(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("file_name", [WORD_ENDS, LOSSLESS])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer(file_name, texts):
    vocabulary, tokenizer = both(file_name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("file_name", [WORD_ENDS, LOSSLESS])
@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)))
def test_decode_matches_reference_tokenizer(file_name, ids):
    vocabulary, tokenizer = both(file_name)
    decoded = vocabulary.decode(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_edge_case_rows_round_trip_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 12)
    monkeypatch.setattr(bpe, "PORTION_IDS", 5)
    vocabulary, tokenizer = both(LOSSLESS)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 50_000)),
        (21, "a" * 100_001),
    ]
    rows += [(None, "twice")] * 2
    docs = with_conflicting_columns(make_corpus(spark, rows)).coalesce(2)
    actual = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.decoded == (row.text or "")
        assert (
            row.token_ids == tokenizer.encode(row.decoded, add_special_tokens=False).ids
        )


def test_sample_document_digests_match_reference_tokenizer(spark, tiny_tables):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer, expected = both(WORD_ENDS)[1], []
    for row in stored_documents(tiny_tables):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert sorted(token_digests(spark, tiny_tables).collect()) == sorted(expected)


def test_rejects_merges_out_of_training_order():
    with pytest.raises(ValueError, match="a later merge"):
        MergeRules.of([(2, 0, 3), (0, 1, 2)])


def test_rejects_tokenizer_without_word_splitting(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], LOSSLESS).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(str(tmp_path / "whole.json"))
