"""Exact substring deduplication: remove passages that also occur in earlier documents.

The reference text is split into shards of bounded size, and a suffix automaton is built for each.
Documents are streamed through the automata to compute matching statistics, and the maximal matches
that reach the length threshold are removed.

Probing every automaton with every document would be quadratic in the corpus size, so window
fingerprints first select the reference segments and the shards that each segment must probe.
Fingerprints are used only for routing; the automata compare the actual words. If a window is not
found in the shard it was routed to, a hash collision has occurred, and an extra pass looks up that
window by its words. Collisions therefore cause neither false positives nor false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
)

from wakeledger.llm.documents import (
    KEY_TYPE,
    nest_document,
    document_key,
    text_or_empty,
    unnest_document,
)
from wakeledger.llm.segment_links import segment_links, compute_window_fingerprints
from wakeledger.llm.staging import (
    iter_bounded_batches,
    limit_arrow_batch_size,
    stage,
    stage_parts,
)
from wakeledger.llm.suffix_automaton import SuffixAutomaton, estimate_max_bytes
from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.sizes import get_shuffle_partitions
from wakeledger.operators.skew import lookup_join

WINDOW_WORDS = 13
SEGMENT_WINDOWS = 64
SHARD_SEGMENTS = 256
BROADCAST_BYTES = 48 * 2**20

# Probe segments per reference segment in a bundle, to amortize the cost of building the automaton.
_PROBES_PER_SEGMENT = 4
# Adjacent segments share a shard, in runs of at most the shard size divided by this value.
_RUNS_PER_SHARD = 16
# Sentinel bundle id that distinguishes reference segments from probe segments.
_REFERENCE_MARKER = -1
_BUNDLES_PER_TASK = 16
# Maximum bytes of colliding fingerprints to look up in one pass.
_COLLISION_BYTES = 2**23

_KEY_DDL = f"key {KEY_TYPE}"
_MATCH_SCHEMA = (
    f"{_KEY_DDL}, start bigint, end bigint, missed binary, fingerprint binary"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CUT_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    segment_windows: int = SEGMENT_WINDOWS,
    shard_segments: int = SHARD_SEGMENTS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` or more words that also occurs under a smaller document id.

    Returns every row with its remaining ``text``, its original ``n_words``, ``n_removed``, and
    ``removed``: the maximal spans as zero-based, end-exclusive word offsets. A span is removed with
    its trailing whitespace; the rest of the text is unchanged, and null stays null.

    Words are compared exactly, and always against the original input rather than the deduplicated
    text. Repeats within one id are kept, so duplicate rows get identical results. Rows with a null
    id are excluded from matching. The last three arguments only affect performance.
    """
    texts = limit_arrow_batch_size(docs_df.filter("doc_id IS NOT NULL")).select(
        col("doc_id").cast("bigint"),
        document_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
    )
    routes_df, shards_df = _route_segments(
        stage(segment_links(texts, window, segment_windows)), shard_segments
    )
    segments_df = stage(
        texts.join(routes_df, "doc_id").mapInArrow(
            partial(_extract_segments, window=window, span=segment_windows),
            f"{_KEY_DDL}, start bigint, shard bigint, bundle bigint, windows bigint, words binary",
        )
    )
    matches_df = stage(
        _find_matches(segments_df, shards_df, window, segment_windows, broadcast_bytes)
    )
    spans_df = matches_df.filter("missed IS NULL").unionByName(
        _recheck_missed_windows(matches_df, texts, window)
    )
    doc_spans_df = stage(
        spans_df.groupBy("key").agg(collect_set(array("start", "end")).alias("spans"))
    )

    result_type = (
        "text binary, n_words bigint, n_removed bigint,"
        " removed array<struct<start: bigint, end: bigint>>"
    )
    removal_result = arrow_udf(_remove_spans_batch, result_type)(
        col("document.text").cast("binary"), "spans"
    )
    result_df = (
        nest_document(docs_df, key=document_key())
        .join(doc_spans_df, "key", "left")
        .withColumn("cut", removal_result)
    )
    document = col("document").withField("text", col("cut.text").cast("string"))
    result_columns = "n_words", "n_removed", "removed"
    return unnest_document(
        result_df.select(document.alias("document"), "cut.*"), *result_columns
    )


def _route_segments(
    links_df: DataFrame, shard_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the routes of each document's segments, and the number of ``bundles`` per shard.

    A shard's probe segments are hash-partitioned into bundles of bounded size, regardless of how
    many there are.
    """
    references_df = stage(
        links_df.selectExpr(
            "source_id AS doc_id", "source_segment AS segment"
        ).distinct()
    )
    num_shards = max(1, math.ceil(references_df.count() / shard_segments))
    run_length = math.ceil(shard_segments / _RUNS_PER_SHARD)

    def build_shard_expr(doc_id_col: str, segment_col: str) -> str:
        return f"pmod(xxhash64({doc_id_col}, {segment_col} div {run_length}), {num_shards}) AS shard"

    probes_df = stage(
        links_df.groupBy(
            "doc_id", "segment", expr(build_shard_expr("source_id", "source_segment"))
        ).agg(bit_or("windows").alias("windows"))
    )
    num_bundles = ceil(count("*") / (_PROBES_PER_SEGMENT * shard_segments))
    shards_df = stage(probes_df.groupBy("shard").agg(num_bundles.alias("bundles")))
    bundle_id = expr("pmod(xxhash64(doc_id, segment), bundles)")
    probe_routes_df = lookup_join(probes_df, shards_df, ["shard"], "inner").withColumn(
        "bundle", bundle_id
    )
    reference_routes_df = references_df.selectExpr(
        "*", build_shard_expr("doc_id", "segment"), f"{_REFERENCE_MARKER}L AS bundle"
    )
    routes_df = probe_routes_df.drop("bundles").unionByName(
        reference_routes_df.withColumn("windows", lit(0))
    )
    destinations = collect_list(array("segment", "shard", "bundle", "windows")).alias(
        "stops"
    )
    return stage(routes_df.groupBy("doc_id").agg(destinations)), shards_df


def _find_matches(
    segments_df: DataFrame,
    shards_df: DataFrame,
    window: int,
    span: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Run `_find_maximal_matches` on each bundle of probe segments with its shard's automaton.

    The automata are broadcast if their size bound fits in ``broadcast_bytes``. Otherwise each
    shard's text, a tenth of the size, is replicated to its bundles and the automaton built there.
    """
    is_reference = col("bundle") == _REFERENCE_MARKER
    references_df = segments_df.filter(is_reference)
    probes_df = segments_df.filter(~is_reference)
    num_references, text_bytes = references_df.agg(
        count("*"), F.sum(length("words"))
    ).first()
    # An explicit partition count stops Spark from coalescing these small but CPU-heavy partitions.
    num_bundles = shards_df.agg(F.sum("bundles")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(segments_df.sparkSession),
        num_bundles // _BUNDLES_PER_TASK,
    )

    if (
        estimate_max_bytes(num_references * (span + window), text_bytes or 0)
        <= broadcast_bytes
    ):
        by_shard = references_df.repartition(num_partitions, "shard").groupBy("shard")
        automata_df = by_shard.applyInArrow(
            _build_serialized_automaton, "shard bigint, automaton binary"
        )
        return (
            probes_df.repartition(num_partitions, "shard", "bundle")
            .groupBy("shard", "bundle")
            .agg(
                collect_list(struct("key", "start", "windows", "words")).alias(
                    "visitors"
                )
            )
            .join(broadcast(automata_df), "shard")
            .mapInArrow(
                partial(_probe_serialized_automata, window=window), _MATCH_SCHEMA
            )
        )

    def build_and_probe(bundle: pa.Table) -> pa.Table:
        reference_mask = bundle["is_reference"].to_numpy()
        return _find_maximal_matches(
            _build_automaton(bundle.filter(reference_mask)),
            bundle.filter(~reference_mask),
            window,
        )

    bundle_ids = explode(expr("sequence(0L, bundles - 1)"))
    replicated_df = (
        references_df.join(shards_df, "shard")
        .withColumn("bundle", bundle_ids)
        .drop("bundles")
    )
    return (
        probes_df.withColumn("is_reference", lit(False))
        .unionByName(replicated_df.withColumn("is_reference", lit(True)))
        .repartition(num_partitions, "shard", "bundle")
        .groupBy("shard", "bundle")
        .applyInArrow(build_and_probe, _MATCH_SCHEMA)
    )


def _recheck_missed_windows(
    matches_df: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return the missed windows that do occur in an earlier document. Misses are rare."""
    missed_df = matches_df.filter("missed IS NOT NULL")

    def find_first_occurrences(batch: list[Row]) -> DataFrame:
        wanted = np.sort(
            np.frombuffer(b"".join(row.fingerprint for row in batch), np.uint64)
        )
        search_fn = partial(_find_window_occurrences, wanted=wanted, window=window)
        occurrences_df = texts.select("doc_id", "data").mapInArrow(
            search_fn, "missed binary, holder bigint"
        )
        return occurrences_df.groupBy("missed").agg(F.min("holder").alias("holder"))

    collisions_df = missed_df.select("fingerprint").distinct()
    first_occurrences_df = stage_parts(
        missed_df.selectExpr("missed", "key.doc_id AS holder").limit(0),
        map(
            find_first_occurrences,
            iter_bounded_batches(collisions_df, "fingerprint", _COLLISION_BYTES),
        ),
    )
    joined_df = lookup_join(missed_df, first_occurrences_df, ["missed"], "inner")
    return joined_df.filter("holder < key.doc_id").drop("holder")


@runs_in_task
def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, span: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        routes = batch["stops"].flatten().flatten().to_numpy().reshape(-1, 4)
        starts, passages = routes[:, 0] * span, []
        for data, num_routes in zip(
            batch["data"], batch["stops"].value_lengths().to_pylist()
        ):
            words = data.as_py().split()
            doc_starts = starts[len(passages) : len(passages) + num_routes].tolist()
            passages += [
                b" ".join(words[start : start + span + window - 1])
                for start in doc_starts
            ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(batch["stops"].value_parent_indices()),
                "start": starts,
                "shard": routes[:, 1],
                "bundle": routes[:, 2],
                "windows": routes[:, 3],
                "words": pa.array(passages, pa.binary()),
            }
        )


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    doc_ids = references["key"].combine_chunks().field("doc_id")
    return SuffixAutomaton.of(
        set(zip(doc_ids.to_pylist(), references["words"].to_pylist()))
    )


def _build_serialized_automaton(shard: pa.Table) -> pa.Table:
    return (
        shard[:1]
        .select(["shard"])
        .append_column("automaton", [[_build_automaton(shard).to_bytes()]])
    )


def _probe_serialized_automata(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, probes in zip(batch["automaton"], batch["visitors"]):
            automaton = SuffixAutomaton.from_bytes(serialized.as_py())
            bundle = pa.Table.from_struct_array(probes.values)
            yield from _find_maximal_matches(automaton, bundle, window).to_batches()


def _find_maximal_matches(
    automaton: SuffixAutomaton, probes: pa.Table, window: int
) -> pa.Table:
    """Return the probes' maximal matches of at least ``window`` words, as ``start`` and ``end``.

    The matches are followed by the windows that were linked to this shard but not found in it.
    Only those rows have non-null ``missed`` (the window's words) and ``fingerprint`` values.
    """
    keys = probes["key"].combine_chunks()
    texts = probes["words"].to_pylist()
    match_lengths = automaton.matching_statistics(
        texts, keys.field("doc_id").to_numpy()
    )
    is_extendable = np.diff(match_lengths, append=0) > 0
    probe_idx, last_idx = np.nonzero((match_lengths >= window) & ~is_extendable)
    spans = [
        np.column_stack(
            [probe_idx, last_idx + 1 - match_lengths[probe_idx, last_idx], last_idx + 1]
        )
    ]
    missed = [None] * len(probe_idx)
    fingerprints = [None] * len(probe_idx)

    is_unmatched = match_lengths[:, window - 1 :] < window
    is_linked = (
        probes["windows"].to_numpy()[:, None] >> np.arange(is_unmatched.shape[1]) & 1
    )
    for probe_idx, start in np.argwhere(is_linked & is_unmatched):
        # Different texts with the same id share links, so the window may not exist in this text.
        if len(words := texts[probe_idx].split()[start : start + window]) == window:
            spans.append([(probe_idx, start, start + window)])
            missed.append(b" ".join(words))
            fingerprints.append(
                compute_window_fingerprints(missed[-1:], window)[0].tobytes()
            )

    probe_idx, start, end = np.vstack(spans).T
    offsets = probes["start"].to_numpy()[probe_idx]
    return pa.table(
        {
            "key": keys.take(probe_idx),
            "start": offsets + start,
            "end": offsets + end,
            "missed": pa.array(missed, pa.binary()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
        }
    )


def _find_window_occurrences(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the words of each window whose fingerprint is in ``wanted`` (sorted ascending)."""
    for batch in batches:
        for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["data"].to_pylist()):
            fingerprints, _ = compute_window_fingerprints([data], window)
            if len(
                starts := np.flatnonzero(
                    wanted[np.searchsorted(wanted[:-1], fingerprints)] == fingerprints
                )
            ):
                words = data.split()
                passages = list(
                    {b" ".join(words[start : start + window]) for start in starts}
                )
                yield pa.record_batch(
                    {"missed": passages, "holder": [doc_id] * len(passages)}
                )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(_remove_spans, texts.to_pylist(), spans.to_pylist()),
        _CUT_RESULT_TYPE,
        size=len(texts),
    )


def _remove_spans(text: bytes | None, spans: list[list[int]] | None) -> tuple:
    byte_values = np.frombuffer(b" " + (text or b""), np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    if not spans:
        return text, len(word_starts), 0, []

    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    boundaries = [
        0,
        *np.append(word_starts, len(text))[np.ravel(merged)].tolist(),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(word_starts),
        sum(end - start for start, end in merged),
        merged,
    )
