"""Main text extraction from web pages, using a conditional random field over their text blocks.

Pages have an ``html`` column. Labelled pages also have ``main_text``: the blocks to keep, in page
order, separated by blank lines.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, shiftrightunsigned, xxhash64

from wakeledger.llm.arrays import lengths_to_offsets, portions
from wakeledger.llm.crf import SequenceBatch, Crf
from wakeledger.llm.documents import nest_document, unnest_document
from wakeledger.llm.page_blocks import (
    ARTICLE,
    FORM,
    UNMARKED,
    TextBlock,
    ElementContext,
    leaf_blocks,
)
from wakeledger.llm.staging import limit_arrow_batch_size, stage
from wakeledger.llm.stock_pages import generate_synthetic_pages
from wakeledger.operators.in_task import runs_in_task

SAMPLE_SIZE = 500
NUM_FEATURES = 2**16
BLOCK_SEPARATOR = "\n\n"

_CHUNK_BYTES = 2**20
# Semantic HTML tags that identify the role of a page region.
_LANDMARK_TAGS = frozenset("article aside footer header main nav section".split())


def label_by_markup(pages: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Label a sample of pages automatically, keeping those whose markup identifies the article."""

    @arrow_udf("string")
    def extract_article_text(htmls: pa.Array) -> pa.Array:
        parsed_pages = map(leaf_blocks, htmls.to_pylist())
        articles = (
            (block.text for block in page if block.place.zone == ARTICLE)
            for page in parsed_pages
        )
        return pa.array(map(BLOCK_SEPARATOR.join, articles), pa.string())

    sample = _sample(pages.select("html"), sample_size)
    return stage(sample.withColumn("main_text", extract_article_text("html"))).filter(
        "main_text <> ''"
    )


def train_extractor(labelled: DataFrame, sample_size: int = SAMPLE_SIZE) -> Crf:
    """Train on at most ``sample_size`` full labelled pages, plus `generate_synthetic_pages`.

    Sampling is hash-based, so the model is independent of row order and partitioning. Pages are
    deduplicated, and those with a null in either column are dropped. Each page is augmented with
    a copy that has its landmarks stripped, to simulate pages without semantic markup.
    """
    sample = _sample(labelled.select("html", "main_text"), sample_size)
    training_pages = sample.union(
        generate_synthetic_pages(labelled.sparkSession)
    ).withColumn("lot", _hash_fraction(sample))
    schema = "lot double, features array<array<int>>, labels array<int>"
    examples = (
        training_pages.mapInArrow(_build_training_examples, schema)
        .toArrow()
        .sort_by("lot")
    )
    features, labels = (
        examples[name].combine_chunks() for name in ("features", "labels")
    )
    return Crf.fit(
        _to_sequence_batch(features), labels.flatten().to_numpy(), (NUM_FEATURES, 2)
    )


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add each page's main ``text``: the blocks kept by the model's most likely label sequence.

    Pages of any length and nesting depth are processed in full, without a shuffle, and each input
    row produces one output row. The text is empty if the page is null or empty, or if no block is
    kept. A block is dropped when keeping and dropping it are equally likely.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            for chunk in portions(htmls, _CHUNK_BYTES):
                yield _predict_main_texts(htmls[chunk].to_pylist(), model)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it per reference.
    text = extract.asNondeterministic()(coalesce("html", lit("")))
    return unnest_document(
        nest_document(limit_arrow_batch_size(pages), text=text), "text"
    )


def _hash_fraction(df: DataFrame) -> Column:
    return shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53


def _sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows without nulls, filtering before the shuffle."""
    sampled = (
        limit_arrow_batch_size(df)
        .dropna()
        .filter(_hash_fraction(df) * df.count() < sample_size)
    )
    return sampled.distinct().orderBy(_hash_fraction(df)).limit(sample_size)


@runs_in_task
def _predict_main_texts(htmls: list[str], model: Crf) -> pa.Array:
    pages = [leaf_blocks(html) for html in htmls]
    sequences = _to_sequence_batch(_extract_features(pages))
    keep_masks = np.split(model.decode(sequences), sequences.lengths.cumsum())
    texts = (
        compress((block.text for block in page), mask)
        for page, mask in zip(pages, keep_masks)
    )
    return pa.array(map(BLOCK_SEPARATOR.join, texts), pa.string())


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, labels = [], []
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            page = leaf_blocks(html)
            pages += [
                page,
                [
                    block._replace(place=_strip_semantic_markup(block.place))
                    for block in page
                ],
            ]
            labels += [_label_blocks(page, main_text)] * 2
        yield pa.record_batch(
            {
                "lot": batch["lot"].to_numpy().repeat(2),
                "features": _extract_features(pages),
                "labels": pa.array(labels, pa.list_(pa.int32())),
            }
        )


def _label_blocks(page: list[TextBlock], main_text: str) -> list[int]:
    """Label blocks 1 if in ``main_text``, else 0. Among duplicates, article blocks match first."""
    remaining_counts = Counter(
        " ".join(text.split()) for text in main_text.split(BLOCK_SEPARATOR)
    )
    labels = [0] * len(page)
    for i in sorted(range(len(page)), key=lambda i: page[i].place.zone != ARTICLE):
        labels[i] = int(remaining_counts[page[i].text] > 0)
        remaining_counts[page[i].text] -= 1
    return labels


def _strip_semantic_markup(context: ElementContext) -> ElementContext:
    def replace_landmark(tag: str) -> str:
        return "div" if tag in _LANDMARK_TAGS else tag

    ancestors = frozenset(map(replace_landmark, context.ancestors))
    zone = FORM if "form" in (context.tag, *ancestors) else UNMARKED
    return ElementContext(
        replace_landmark(context.tag),
        replace_landmark(context.parent_tag),
        ancestors,
        zone=zone,
    )


def _to_sequence_batch(page_features: pa.Array) -> SequenceBatch:
    blocks = page_features.flatten()
    offsets = lengths_to_offsets(blocks.value_lengths().to_numpy())
    return SequenceBatch(
        page_features.value_lengths().to_numpy(), offsets, blocks.flatten().to_numpy()
    )


def _extract_features(pages: list[list[TextBlock]]) -> pa.Array:
    """Return hashed features per block of each page, cached since most descriptors repeat."""
    cache: dict[tuple, list[int]] = {}

    def hash_features(descriptor: tuple) -> list[int]:
        if descriptor not in cache:
            cache[descriptor] = sorted(
                crc32(name.encode()) % NUM_FEATURES
                for name in _feature_names(*descriptor)
            )
        return cache[descriptor]

    features = [
        [hash_features(descriptor) for descriptor in _describe_blocks(page)]
        for page in pages
    ]
    return pa.array(features, pa.list_(pa.list_(pa.int32())))


def _describe_blocks(page: list[TextBlock]) -> Iterator[tuple]:
    """Yield each block's context and bucketed length, link density, ending and container prose."""
    prose_lengths = Counter()
    for block in page:
        prose_lengths[block.container] += len(block.text) * (1 - block.link_share)
    max_prose_length = max(prose_lengths.values(), default=0) or 1
    for text, link_density, context, container in page:
        ending = "legal" if "©" in text else "stop" if text[-1] in ".!?…。" else "open"
        length = (text.count(" ") + 1).bit_length()
        yield context, min(length, 8), round(3 * link_density), ending, int(
            4 * prose_lengths[container] / max_prose_length
        )


def _feature_names(
    context: ElementContext, length: int, links: int, ending: str, prose: int
) -> list[str]:
    """Return feature names crossed with the zone, since they matter most in unmarked zones."""
    names = [
        "",
        f"tag={context.tag}",
        f"path={context.parent_tag}/{context.tag}",
        f"length={length}",
        f"links={links}",
        f"ending={ending}",
        f"prose={prose}",
        f"prose={prose} tag={context.tag}",
        *(f"ancestor={tag}" for tag in context.ancestors),
        *(f"word={word}" for word in context.words),
    ]
    return [f"{context.zone} {name}" for name in names]
