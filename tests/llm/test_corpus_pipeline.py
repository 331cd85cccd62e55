"""Tests for each stage of the corpus pipeline."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from wakeledger.llm.staging import stage

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tiny_tables, tmp_path):
    sample = pq.read_table(f"{tiny_tables}/documents.parquet")
    original = max(sample.to_pylist(), key=lambda row: len(row["text"]))
    injected = {
        1000: "12 34 ...",
        1001: original["text"],
        1002: original["text"].replace(" ", "  ") + " more",
    }
    extra_rows = [
        original | {"doc_id": doc_id, "text": text} for doc_id, text in injected.items()
    ]
    table = pa.concat_tables([sample, pa.Table.from_pylist(extra_rows, sample.schema)])
    pq.write_table(table, tmp_path / "documents.parquet")

    docs, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, apply_stage in STAGES.items():
        assert docs.columns == sample.column_names
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        ids[name] = Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())

    assert set(table["doc_id"].to_pylist()) - ids["language_id"].keys() == {1000}
    assert len(ids["exact_dedup"]) == len(set(sample["text"].to_pylist())) + 1
    assert {original["doc_id"], 1001, 1002} & ids["exact_dedup"].keys() == {1001, 1002}
    assert (
        1002 not in ids["simhash_near_dedup"] and len(ids["simhash_near_dedup"]) > 170
    )
    assert ids["source_mixing"].keys() < ids["simhash_near_dedup"].keys()
    assert set(ids["source_mixing"].values()) == {1, 2}
    assert ids["bpe_encoding"] == ids["source_mixing"]
    assert docs.filter("n_tokens = 0 OR n_tokens <> size(token_ids)").isEmpty()


def edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 30_000), "long", "en"),
        (None, "no id"),
    ]
    return with_conflicting_columns(
        make_corpus(spark, rows + [(21, "the same row")] * 2)
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 4, 6, 20, None, 21, 21]),
        ("exact_dedup", [1, 2, 3, 4, 5, 6, 7, 20, None, 21]),
        ("simhash_near_dedup", [0, 3, 4, 5, 6, 7, 20, None, 21]),
        ("source_mixing", [3, 4, 5, 6, 7, None, 21, 21] * 2 + [20]),
    ],
)
def test_stage_keeps_expected_edge_case_rows_unchanged(spark, name, kept):
    docs = edge_case_documents(spark)
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    result_df = STAGES[name](spark, docs, "")
    assert result_df.columns == docs.columns
    assert Counter(result_df.collect()) == Counter(
        rows_by_id[doc_id] for doc_id in kept
    )


def test_bpe_stage_tokenizes_every_edge_case_row(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    docs = edge_case_documents(spark)
    expected = [
        (row.doc_id, *tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in docs.collect()
    ]
    actual = STAGES["bpe_encoding"](spark, docs, "").collect()
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == Counter(expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
