"""Detect and mask PII using only built-in Spark functions.

For each PII kind, a regex finds candidate spans, a validator drops false positives, and context
words raise or lower the score. All processing is row-level and needs no shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from wakeledger.llm.documents import text_or_empty
from wakeledger.llm.expressions import let, prefix_scan
from wakeledger.llm.recognizers import RECOGNIZERS, Recognizer

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Offsets are zero-based code point positions, with exclusive ends. Spans are sorted by start,
    then by recognizer order. Each kind yields its leftmost non-overlapping matches; a match that
    fails validation is dropped and its substrings are not retried. Spans of different kinds may
    overlap. Null or empty text yields no spans, and rows are processed independently.
    """

    def find_spans(text: Column) -> Column:
        candidates = (
            _find_recognizer_spans(text, rec, order)
            for order, rec in enumerate(recognizers)
        )
        accepted = F.filter(
            concat(*candidates), lambda span: span["score"] >= min_score
        )
        return transform(
            sort_array(accepted),
            lambda span: struct(
                *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
            ),
        )

    return docs.withColumn("spans", let(text_or_empty(), find_spans))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` from `detect_pii` in ``text`` with labels such as ``<EMAIL>``.

    Overlapping spans are merged and take the label of the first. Text without spans, including
    null text, is left unchanged.
    """
    spans = col("spans")

    # UTF-32 is fixed-width, so taking a substring does not require scanning from the start.
    def apply_masks(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def mask_span(span: Column, i: Column) -> Column:
            label = concat(lit("<"), upper(span["kind"]), lit(">"))
            prefix = slice_text(max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(prefix, label))

        suffix = slice_text(element_at(max_ends, -1), length("text"))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    running_max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    text = let(
        encode("text", "UTF-32"),
        lambda data: let(running_max_ends, lambda ends: apply_masks(data, ends)),
    )
    return docs.withColumn("text", when(size(spans) > 0, text).otherwise(col("text")))


def _find_recognizer_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return one struct per match, with a null score if the match fails validation.

    Spark does not expose the offsets of all matches. Splitting on the same pattern gives the gaps
    between them, and the cumulative length of gaps and matches gives the offsets.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _compute_context_score(
                recognizer, before=gaps[i], after=gaps[i + 1]
            )
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(order).alias("order"),
                lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                when(recognizer.confirms(matches[i]), score).alias("score"),
            )

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(prefix_scan(lengths, lambda a, b: a + b), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    may_match = reduce(or_, (text.contains(char) for char in recognizer.needs or [""]))
    return coalesce(when(may_match, let(candidates, build_spans_if_matched)), array())


def _compute_context_score(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """Adjust the base score using context words on either side, stopping at adjacent matches."""
    window_size = lit(CONTEXT_CHARACTERS)
    context = lower(
        concat_ws(" ", right(before, window_size), left(after, window_size))
    )

    def score_words(words: Column) -> Column:
        def contains_any(keywords: str) -> Column:
            return arrays_overlap(words, lit(keywords.split())).cast("int")

        net_support = contains_any(recognizer.supporting) - contains_any(
            recognizer.opposing
        )
        return recognizer.score + CONTEXT_WEIGHT * net_support

    return let(split(context, r"\P{L}+"), score_words)
