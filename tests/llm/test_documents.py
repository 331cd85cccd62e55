"""Tests for filtering documents by key."""

from tests.builders import values
from tests.llm.corpora import make_corpus, get_physical_plan
from wakeledger.llm.documents import document_key, filter_documents_by_key
from wakeledger.llm.staging import stage


def test_filter_by_key_shuffles_each_side_once_and_deduplicates(spark, large):
    rows = [
        (1, "a", "y"),
        (1, "a", "x"),
        (1, "b"),
        (2, "a"),
        (None, None),
        (None, None),
    ]
    docs = stage(make_corpus(spark, rows))
    keys_df = stage(
        docs.filter("doc_id IS DISTINCT FROM 2").select(document_key().alias("key"))
    )
    filtered_df = filter_documents_by_key(docs, keys_df)
    assert get_physical_plan(filtered_df).count("Exchange") == 2
    assert values(filtered_df, "doc_id", "text", "source") == [
        (None, None, None),
        (1, "a", "x"),
        (1, "b", None),
    ]
