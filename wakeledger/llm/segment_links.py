"""Find candidate links from document segments to matching segments of earlier documents.

Segment ``s`` of a document contains the windows that start at word positions ``s * span`` to
``(s + 1) * span - 1``. Only 64-bit window fingerprints are shuffled here, never the words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from wakeledger.llm.arrays import (
    lengths_to_offsets,
    portions,
    concat_ranges,
    run_start_mask,
)
from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.sizes import get_shuffle_partitions

# Bytes of text fingerprinted per chunk, and the average bytes of text covered by one bucket.
PORTION_BYTES = 5 * 2**20

_WINDOW_DTYPE = np.dtype([("fingerprint", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 21
_LINK_COLUMNS = ("doc_id", "segment", "source_id", "source_segment")


def segment_links(texts_df: DataFrame, window: int, span: int) -> DataFrame:
    """Return distinct links of ``doc_id``, ``segment``, ``source_id`` and ``source_segment``.

    ``texts_df`` must have a non-null ``doc_id`` and binary ``data``. When a window's fingerprint
    also occurs under a smaller id, its segment is linked to one earlier segment containing it. A
    passage shared by many documents therefore produces one link per document, not one per pair.

    Each link also has ``windows``, a bitmask of the segment's windows that produced the link.
    """
    if not 1 <= span <= 64:
        raise ValueError("a segment must have from 1 to 64 windows")
    total_bytes = texts_df.agg(F.sum(length("data"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / PORTION_BYTES),
        4 * get_shuffle_partitions(texts_df.sparkSession),
    )
    partition_fn = partial(_partition_windows, window=window, buckets=buckets)
    schema = (
        "doc_id bigint, segment int, source_id bigint, source_segment int, place int"
    )
    return (
        texts_df.select("doc_id", "data")
        # Sort so that a retried task produces the same chunks regardless of input row order.
        .sortWithinPartitions("doc_id", "data")
        .mapInArrow(partition_fn, "bucket bigint, windows binary")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _link(bucket, span), schema)
        .groupBy(*_LINK_COLUMNS)
        .agg(expr("bit_or(shiftleft(1L, place)) AS windows"))
    )


def compute_window_fingerprints(
    texts: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all windows, in input order, and the window count per text."""
    digests = [b"".join(map(xxhash.xxh3_64_digest, text.split())) for text in texts]
    word_counts = np.array([len(text_digests) // 8 for text_digests in digests])
    hashes = np.frombuffer(b"".join([*digests, bytes(8 * window)]), np.uint64)
    fingerprints = np.zeros(word_counts.sum(), np.uint64)
    for offset in range(window):
        fingerprints += hashes[offset : offset + len(fingerprints)]
        fingerprints *= _MULTIPLIER
    window_counts = np.maximum(word_counts - window + 1, 0)
    return (
        fingerprints[
            concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts)
        ],
        window_counts,
    )


@runs_in_task
def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in portions(batch["data"], PORTION_BYTES):
            windows = _salt_repeated_fingerprints(_windows(batch[chunk], window))
            bucket_ids = (
                (windows["fingerprint"] >> 32) * np.uint64(buckets) >> 32
            ).astype(np.int64)
            order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & 0xFFFFFFFF
            unique_ids, counts = np.unique(bucket_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": unique_ids,
                    "windows": _pack_windows(windows.take(order), counts),
                }
            )


def _windows(batch: pa.RecordBatch, window: int) -> np.ndarray:
    fingerprints, counts = compute_window_fingerprints(
        batch["data"].to_pylist(), window
    )
    windows = np.empty(len(fingerprints), _WINDOW_DTYPE)
    windows["fingerprint"] = fingerprints
    windows["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), counts)
    windows["start"] = concat_ranges(np.zeros_like(counts), counts)
    return windows


def _salt_repeated_fingerprints(windows: np.ndarray) -> np.ndarray:
    """Salt repeated fingerprints so that a very common window does not skew its bucket.

    Among the documents in this chunk that share a fingerprint, only the first keeps it unsalted.
    The others, plus a copy of the first, are salted with the first's id and bucketed separately.
    """
    is_candidate = _flag_duplicate_candidates(windows["fingerprint"])
    candidates, first_indices = _deduplicate_with_first_indices(windows[is_candidate])
    is_later = candidates["doc_id"] > candidates["doc_id"][first_indices]
    salted = candidates.copy()
    salted["fingerprint"] += (
        candidates["doc_id"][first_indices].astype(np.uint64) << 1 | 1
    ) * _MULTIPLIER
    salted_sources = salted[np.unique(first_indices[is_later])]
    return np.concatenate(
        [
            windows[~is_candidate],
            candidates[~is_later],
            salted_sources,
            salted[is_later],
        ]
    )


def _link(bucket: pa.Table, span: int) -> pa.Table:
    windows = _unpack_windows(bucket["windows"].combine_chunks())
    candidates, first_indices = _deduplicate_with_first_indices(
        windows[_flag_duplicate_candidates(windows["fingerprint"])]
    )
    sources = candidates[first_indices]
    link_columns = {
        "doc_id": candidates["doc_id"],
        "segment": candidates["start"] // span,
        "source_id": sources["doc_id"],
        "source_segment": sources["start"] // span,
        "place": candidates["start"] % span,
    }
    links = pa.table(link_columns).filter(candidates["doc_id"] > sources["doc_id"])
    return links.sort_by([("doc_id", "ascending"), ("segment", "ascending")])


def _flag_duplicate_candidates(fingerprints: np.ndarray) -> np.ndarray:
    """Flag all duplicates, with a few false positives, so that most windows skip the full sort."""
    sorted_fingerprints = np.sort(fingerprints)
    bitmap = np.zeros(2**_FILTER_BITS, bool)
    bitmap[
        _get_filter_index(sorted_fingerprints[~run_start_mask(sorted_fingerprints)])
    ] = True
    return bitmap.take(_get_filter_index(fingerprints))


def _get_filter_index(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.int64) & (2**_FILTER_BITS - 1)


def _deduplicate_with_first_indices(
    windows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct records and, for each, the first index with its fingerprint."""
    records = windows[
        np.lexsort([windows[field] for field in reversed(_WINDOW_DTYPE.names)])
    ]
    records = records[run_start_mask(records)]
    is_run_start = run_start_mask(records["fingerprint"])
    return records, np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def _pack_windows(windows: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each run of records into one binary value: all first bytes, then all second bytes, etc.

    Adjacent ids and segments differ in few bytes, so this layout compresses well in the shuffle.
    """
    data = np.empty(windows.nbytes, np.uint8)
    for byte_index, byte_offsets in enumerate(_iter_byte_offsets(counts)):
        data[byte_offsets] = windows.view(np.uint8)[
            byte_index :: _WINDOW_DTYPE.itemsize
        ]
    offsets = (lengths_to_offsets(counts) * _WINDOW_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _unpack_windows(packed: pa.Array) -> np.ndarray:
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    records = np.empty(len(data), np.uint8)
    counts = pc.binary_length(packed).to_numpy() // _WINDOW_DTYPE.itemsize
    for byte_index, byte_offsets in enumerate(_iter_byte_offsets(counts)):
        records[byte_index :: _WINDOW_DTYPE.itemsize] = data[byte_offsets]
    return records.view(_WINDOW_DTYPE)


def _iter_byte_offsets(counts: np.ndarray) -> Iterator[np.ndarray]:
    byte_offsets = concat_ranges(
        lengths_to_offsets(counts)[:-1] * _WINDOW_DTYPE.itemsize, counts
    )
    strides = np.repeat(counts, counts)
    for _ in range(_WINDOW_DTYPE.itemsize):
        yield byte_offsets
        byte_offsets += strides
