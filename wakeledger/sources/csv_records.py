"""Split CSV text into records. Quotes are escaped by doubling, and backslashes are literal.

`split_texts` and `split_files` return ``file_name``, ``record_no`` and the raw ``record`` text.
Record 0 is the header, which is null for a file with no records. A leading byte-order mark and
empty lines are ignored, and a quote opens a quoted field only at the start of a field.

A quoted field may span lines only if it is eventually closed by a quote followed by a comma or the
end of a line. Otherwise the opening quote is treated as a stray quote: the record ends on that
line, `has_unclosed_quote` flags it, and the next line starts a new record.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lag,
    last,
    least,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from wakeledger.functions.text import matches
from wakeledger.operators.in_task import runs_in_task
from wakeledger.schemas import TEXT, build_schema
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.scratch import materialize, materialize_text
from wakeledger.sources.tables import create_literal_df

# All quantifiers are possessive, to avoid backtracking and deep recursion on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
QUOTED_FIELD = f'"{_INSIDE_QUOTES}"'
_FIELD_END = r"(?=,|\r?\n|\r?\z)"
_QUOTED_IN_ONE_LINE = r'"(?:[^"\n]++|"")*+"'
_QUOTED = rf"(?<![^,\n])(?:{QUOTED_FIELD}{_FIELD_END}|{_QUOTED_IN_ONE_LINE})"
_RECORD = rf'(?:{_QUOTED}|[^"\r\n]++|"|\r(?!\n))++'
_ENDS_IN_QUOTES = rf'(?:(?:{QUOTED_FIELD}|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_PARTS_SCHEMA = "block_id bigint, part bigint, record string, open boolean"


def split_texts(files_df: DataFrame) -> DataFrame:
    """Split a DataFrame with one ``file_name`` and ``csv_text`` row per file into records."""
    text = regexp_replace("csv_text", rf"\A{_BYTE_ORDER_MARK}", "")
    records = posexplode_outer(regexp_extract_all(text, lit(_RECORD), 0))
    return files_df.select("file_name", records).selectExpr(
        "file_name", "bigint(coalesce(pos, 0)) AS record_no", "col AS record"
    )


def split_files(spark: SparkSession, path: str) -> DataFrame:
    """Split a file, or all files under a folder, into records. Files may be of any size.

    Spark's CSV reader processes a multiline file in a single task. This function instead reads the
    file's blocks as lines in parallel. A backward pass determines whether a quote left open by a
    line is ever closed. Each line is then a transition function over two states (inside or outside
    quotes), and a forward prefix scan of those transitions finds the lines that start a record.

    Each block is assembled by the task that reads it. The only text shuffled is that of headers and
    of records that cross a block boundary. Broadcast tables have one row per block.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    depth = Folder(spark, path).depth()
    value = col("value")
    has_quote = value.contains('"')
    quote_prefixed = concat(lit('"'), value)
    ends_field = has_quote & ~matches(value, _INSIDE_QUOTES)
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        "value",
        has_unclosed_quote(value).alias("if_outside"),
        (~has_quote | matches(quote_prefixed, _ENDS_IN_QUOTES)).alias("if_inside"),
        when(ends_field, quote_prefixed.rlike(rf"\A{QUOTED_FIELD}{_FIELD_END}")).alias(
            "closes"
        ),
    )
    file_name = _relative_name(col("file"), depth).alias("file_name")
    block_id = monotonically_increasing_id().alias("block_id")
    blocks_df = materialize(
        _compute_block_contexts(lines_df).select("*", file_name, block_id)
    )
    records_df = _merge_record_parts(
        materialize_text(_build_record_parts(lines_df, blocks_df)), blocks_df
    )
    files_df = create_literal_df(
        spark, ([file] for file in text_df.inputFiles()), build_schema(file=TEXT)
    )
    headers_df = (
        records_df.filter("record_no = 0")
        .unionByName(files_df.select(file_name), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(lit(0).cast("bigint").alias("record_no"), F.max("record").alias("record"))
    )
    return materialize(headers_df).union(records_df.filter("record_no > 0"))


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the text ends inside a quoted field."""
    return record.contains('"') & matches(record, _ENDS_IN_QUOTES)


def decode_uri_escapes(encoded: Column) -> Column:
    """Decode a percent-encoded URI path, preserving literal plus signs."""
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _resolve_stray_quotes(lines_df: DataFrame) -> DataFrame:
    """Treat a line that opens a quoted field as ending outside it, unless a later line closes it.

    ``closes`` is whether a line would properly close a field that is open at its start, or null if
    the field would stay open. ``closed_later`` is the first non-null ``closes`` in later blocks.
    """
    reverse_window = Window.partitionBy("file", "block").orderBy(desc("line"))
    later_lines = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    is_closed = coalesce(
        last("closes", ignorenulls=True).over(later_lines), "closed_later"
    )
    return (
        lines_df.withColumn("closed", is_closed)
        .withColumn("if_outside", expr("if_outside AND closed"))
        .withColumn("if_inside", expr("if_inside AND (closed OR closes IS NULL)"))
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    ``if_outside`` and ``if_inside`` say whether a row ends inside quotes for each starting state.
    A row either preserves the state, toggles it, or resets it to a fixed value.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    reset_state = expr("if(if_outside = if_inside, if_outside <> swapped, NULL)")
    return (
        df.withColumn(
            "swapped",
            expr("count_if(if_outside > if_inside)").over(running_window) % 2 == 1,
        )
        .withColumn("settled", last(reset_state, ignorenulls=True).over(running_window))
        .withColumn("if_outside", expr("coalesce(settled, false) <> swapped"))
        .withColumn("if_inside", expr("coalesce(settled, true) <> swapped"))
    )


def _compute_block_contexts(lines_df: DataFrame) -> DataFrame:
    """Compute ``entered_inside`` and ``closed_later`` so each block can be parsed independently."""
    block_window = Window.partitionBy("file", "block").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    later_blocks = file_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Most lines preserve the state. Collapse them into one sentinel row, so no block is dropped.
    line_key = expr("if(if_outside OR closes IS NOT NULL, line, -1) AS line")
    transitions_df = lines_df.select(
        "file", "block", line_key, "if_outside", "if_inside", "closes"
    )
    transitions_df = materialize(transitions_df.distinct())
    closed_later = coalesce(
        last("closes", ignorenulls=True).over(later_blocks), lit(False)
    )
    lookahead_df = (
        transitions_df.groupBy("file", "block")
        .agg(expr("min_by(closes, line) FILTER (WHERE closes IS NOT NULL) AS closes"))
        .select("file", "block", closed_later.alias("closed_later"))
    )
    state_cols = "if_outside", "if_inside", "closed_later"
    blocks_df = (
        _accumulate_quote_state(
            _resolve_stray_quotes(transitions_df.join(lookahead_df, ["file", "block"])),
            block_window,
        )
        .groupBy("file", "block")
        .agg(*(max_by(name, "line").alias(name) for name in state_cols))
    )
    entered_inside = (
        lag("if_outside", default=False).over(file_window).alias("entered_inside")
    )
    return _accumulate_quote_state(blocks_df, file_window).select(
        "file", "block", entered_inside, "closed_later"
    )


def _build_record_parts(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Group each block's lines into record parts. Part 0 continues a record from an earlier block.

    The broadcast join keeps the lines of each block contiguous and in order.
    """
    joined_df = lines_df.join(broadcast(blocks_df.drop("file_name")), ["file", "block"])
    return joined_df.drop("file", "block", "line").mapInArrow(
        _assemble_blocks, _PARTS_SCHEMA
    )


@runs_in_task
def _assemble_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[pa.Table]:
        for batch in batches:
            for start, end in pairwise(_group_boundaries(batch["block_id"].to_numpy())):
                yield pa.table(batch[start:end])

    for _, block_chunks in groupby(
        iter_chunks(), lambda chunk: chunk["block_id"][0].as_py()
    ):
        yield from _assemble_block(block_chunks)


def _assemble_block(chunks: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield the record parts of one block, buffering incomplete records until the next chunk."""
    buffered, in_quotes, last_part_no = [], None, 0
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        lines = pa.concat_tables([*buffered, chunk])
        is_last = next_chunk is None
        in_quotes = (
            lines["entered_inside"][0].as_py() if in_quotes is None else in_quotes
        )
        is_open = _ends_in_quotes(
            lines, in_quotes, not is_last or lines["closed_later"][0].as_py()
        )
        num_ready = (
            len(lines) if is_last else np.flatnonzero(~is_open).max(initial=-1) + 1
        )
        buffered = [lines[num_ready:]]
        if not num_ready:
            continue
        texts = lines["value"][:num_ready].combine_chunks()
        is_start = ~np.r_[in_quotes, is_open[: num_ready - 1]]
        is_blank = pc.is_in(texts, pa.array(["", "\r"], texts.type)).to_numpy(
            zero_copy_only=False
        )
        keep_mask = ~(is_start & is_blank)
        part_nos = last_part_no + np.cumsum(is_start[keep_mask])
        offsets = _group_boundaries(part_nos)
        part_lines = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), texts.filter(keep_mask)
        )
        yield pa.record_batch(
            {
                "block_id": pa.repeat(lines["block_id"][0], len(part_lines)),
                "part": part_nos[offsets[:-1]],
                "record": pc.binary_join(part_lines, pa.scalar("\n", texts.type)),
                "open": is_open[:num_ready][keep_mask][offsets[1:] - 1],
            }
        )
        in_quotes = False
        last_part_no = part_nos.max(initial=last_part_no)


def _ends_in_quotes(
    lines: pa.Table, entered_inside: bool, closed_later: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes.

    This is the NumPy equivalent of `_resolve_stray_quotes` followed by `_accumulate_quote_state`.
    """
    indices = np.arange(len(lines))
    ends_field = pc.is_valid(lines["closes"]).to_numpy()
    close_flags = np.r_[
        pc.fill_null(lines["closes"], False).to_numpy()[ends_field], closed_later
    ]
    is_closed = close_flags[np.cumsum(ends_field)]
    if_outside = lines["if_outside"].to_numpy() & is_closed
    if_inside = lines["if_inside"].to_numpy() & (is_closed | ~ends_field)
    toggled = np.cumsum(if_outside & ~if_inside) % 2 == 1
    last_reset = np.maximum.accumulate(np.where(if_outside == if_inside, indices, -1))
    return (
        np.where(last_reset < 0, entered_inside, (if_outside ^ toggled)[last_reset])
        ^ toggled
    )


def _group_boundaries(group_ids: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal, non-negative IDs, then the array length."""
    return np.append(np.flatnonzero(np.diff(group_ids, prepend=-1)), len(group_ids))


def _merge_record_parts(parts_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Number the records of each file, and reassemble the few that cross a block boundary."""
    record_offset = F.sum("parts").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("parts")
    counts_df = (
        parts_df.groupBy("block_id")
        .agg(F.max("part").alias("parts"))
        .join(blocks_df, "block_id")
    )
    numbered_df = parts_df.join(
        broadcast(materialize(counts_df.withColumn("before", record_offset))),
        "block_id",
    )
    numbered_df = numbered_df.withColumn("record_no", expr("before + part - 1"))
    is_partial = expr("open OR part = 0")
    sorted_parts = sort_array(collect_list(struct("block", "record")))["record"]
    merged_df = (
        numbered_df.filter(is_partial)
        .groupBy("file", "file_name", "record_no")
        .agg(array_join(sorted_parts, "\n").alias("record"))
    )
    record = col("record")
    trimmed = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    complete_df = numbered_df.filter(~is_partial).select(merged_df.columns)
    return complete_df.union(merged_df).withColumn("record", trimmed).drop("file")


def _relative_name(uri: Column, depth: int) -> Column:
    """Return the path relative to the folder at ``depth``, or the file name if it is no deeper."""
    segments = array_remove(split(uri, "/"), "")
    relative_segments = F.slice(
        segments, least(lit(depth + 1), size(segments)), size(segments)
    )
    return decode_uri_escapes(array_join(relative_segments, "/"))
