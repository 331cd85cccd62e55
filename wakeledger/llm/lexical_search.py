"""Exact BM25 ranking of documents for text queries, using integer scores.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    regexp_extract_all,
    translate,
)

from wakeledger.llm.arrays import pack_arrays, portions, run_start_mask, unpacked
from wakeledger.llm.ball_tree import BallNode, TopKResults, SparseRows
from wakeledger.llm.documents import text_or_empty
from wakeledger.llm.staging import (
    iter_bounded_batches,
    limit_arrow_batch_size,
    stage_large_rows,
    stage_parts,
)
from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.ranking import get_top_n_per_group
from wakeledger.schemas import BIGINT, INT, build_schema
from wakeledger.sources.tables import create_literal_df

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BATCH_TERMS = 2**18
BLOCK_BYTES = 2**23
RANKING_SCHEMA = build_schema(item_id=BIGINT, rank=INT, doc_id=BIGINT, score=BIGINT)

# Maps each UTF-8 byte to its lowercase form if it can be part of a term, and to a space otherwise.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_BLOCK_SCHEMA = "documents bigint, length bigint, terms array<bigint>, holders array<bigint>, rows binary"


class CorpusStats(NamedTuple):
    """The number of ``documents`` with at least one term, and their total ``length`` in terms."""

    documents: int
    length: int


@runs_in_task
@dataclass(frozen=True)
class Bm25:
    """BM25 scoring: a document scores the sum of weight * impact over the distinct query terms."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 per cent"
            )

    def weight(self, doc_freq: int, corpus: CorpusStats) -> int:
        """Return the IDF, in thousandths, of a term that occurs in ``doc_freq`` documents."""
        return math.floor(
            1000 * math.log((2 * corpus.documents + 2) / (2 * doc_freq + 1))
        )

    def impacts(
        self, term_freqs: SparseRows, doc_lengths: np.ndarray, corpus: CorpusStats
    ) -> SparseRows:
        """Return the saturated, length-normalized term frequencies, in millionths."""
        scaled_lengths = (
            self.b_percent
            * doc_lengths.astype(object)
            * corpus.documents
            // corpus.length
        )
        norms = np.repeat(
            100 - self.b_percent + scaled_lengths.astype(np.int64),
            np.diff(term_freqs.offsets),
        )
        impacts = (
            10**9
            * term_freqs.values
            // (1000 * term_freqs.values + self.k1_tenths * norms)
        )
        return term_freqs._replace(values=impacts.astype(np.int32))


def rank_documents(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    batch_terms: int = BATCH_TERMS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents per query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has an integer ``item_id`` and a ``text``. Rows with the same id, including null,
    are merged into one query with the union of their terms. Only positive scores are returned, so
    a query without terms produces no rows. Ranks start at 1, and ties go to the smaller
    ``doc_id``. Duplicate documents are counted and ranked separately. Documents with a null id
    contribute to the corpus statistics but are never returned.

    Documents are never shuffled. Queries are sent to the tasks in batches of ``batch_terms``
    terms, and a longer query gets its own batch. Each batch scans the texts once and stores the
    frequencies of its terms in index blocks covering up to ``block_bytes`` of text. Each task
    searches one ball tree per block, prunes using the scores from earlier blocks, and emits up to
    ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    term = explode(array_distinct(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)))
    query_terms = (
        queries.select(col("item_id").cast("bigint"), term.alias("term"))
        .groupBy("item_id")
        .agg(collect_set(col("term").cast("binary")).alias("terms"))
    )
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    batches = iter_bounded_batches(query_terms, "terms", batch_terms)
    rankings = (
        _rank_query_batch(batch, texts, k, scoring, block_bytes) for batch in batches
    )
    return stage_parts(
        create_literal_df(docs.sparkSession, [], RANKING_SCHEMA), rankings
    )


def _rank_query_batch(
    batch: list[Row], texts: DataFrame, k: int, scoring: Bm25, block_bytes: int
) -> DataFrame:
    terms = pa.array([query.terms for query in batch], pa.list_(pa.binary()))
    encoded_terms = terms.flatten().dictionary_encode()
    build_index = partial(
        _index_batches, vocabulary=encoded_terms.dictionary, block_bytes=block_bytes
    )
    blocks = stage_large_rows(texts.mapInArrow(build_index, _BLOCK_SCHEMA))

    corpus = CorpusStats(
        *(total or 0 for total in blocks.groupBy().sum(*CorpusStats._fields).first())
    )
    block_doc_freqs = blocks.select(inline(arrays_zip("terms", "holders")))
    doc_freqs = dict(block_doc_freqs.groupBy("terms").sum("holders").collect())
    term_ids = encoded_terms.indices.to_pylist()
    weights = [
        scoring.weight(doc_freqs.get(term_id, 0), corpus) for term_id in term_ids
    ]
    search = partial(
        _search,
        item_ids=pa.array([query.item_id for query in batch], pa.int64()),
        queries=SparseRows(
            np.array(terms.offsets, np.int64), np.array(term_ids), np.array(weights)
        ),
        k=k,
        scoring=scoring,
        corpus=corpus,
    )
    candidates = blocks.select("rows").mapInArrow(
        search, "item_id bigint, doc_id bigint, score bigint"
    )
    top_k = get_top_n_per_group(candidates, ["item_id"], [desc("score"), "doc_id"], k)
    return top_k.withColumnRenamed("rank_no", "rank")


def _index_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in portions(batch["text"], block_bytes):
            yield _build_index_block(batch[chunk], vocabulary)


def _build_index_block(docs: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Build one row with the block's partial corpus statistics and its searchable documents."""
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in docs["text"].to_pylist()],
        pa.binary(),
    )
    tokens = pc.split_pattern(normalized, b" ")
    doc_indices = tokens.value_parent_indices().to_numpy()
    terms = tokens.flatten()
    doc_lengths = np.bincount(
        doc_indices[pc.binary_length(terms).to_numpy() > 0], minlength=len(docs)
    )
    token_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(token_ids >= 0)
    pairs, term_freqs = np.unique(
        doc_indices[in_vocab] << 32 | token_ids[in_vocab], return_counts=True
    )
    doc_indices = pairs >> 32
    term_ids = pairs & 2**32 - 1
    doc_freqs = np.bincount(term_ids)

    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)[doc_indices]
    doc_indices = doc_indices[has_id]
    term_ids = term_ids[has_id]
    term_freqs = term_freqs[has_id]
    starts = np.flatnonzero(run_start_mask(doc_indices))
    matched_indices = doc_indices[starts]
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()
    rows = SparseRows(np.append(starts, len(doc_indices)), term_ids, term_freqs)
    return pa.record_batch(
        {
            "documents": [np.count_nonzero(doc_lengths)],
            "length": [doc_lengths.sum()],
            "terms": [np.flatnonzero(doc_freqs)],
            "holders": [doc_freqs[doc_freqs > 0]],
            "rows": [
                pack_arrays(
                    doc_ids[matched_indices], doc_lengths[matched_indices], *rows
                )
            ],
        }
    )


def _search(
    batches: Iterator[pa.RecordBatch],
    item_ids: pa.Array,
    queries: SparseRows,
    k: int,
    scoring: Bm25,
    corpus: CorpusStats,
) -> Iterator[pa.RecordBatch]:
    top_k = TopKResults(queries, k)
    for batch in batches:
        for block in batch["rows"].to_pylist():
            doc_ids, doc_lengths, *term_freqs = unpacked(block)
            if len(doc_ids):
                impacts = scoring.impacts(SparseRows(*term_freqs), doc_lengths, corpus)
                top_k.search(BallNode.around(doc_ids, impacts))
    hit_indices = np.nonzero(top_k.scores)
    columns = (
        item_ids.take(hit_indices[0]),
        top_k.ids[hit_indices],
        top_k.scores[hit_indices],
    )
    yield pa.record_batch(list(columns), ["item_id", "doc_id", "score"])
