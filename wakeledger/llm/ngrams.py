"""Hashed character n-grams of texts, as sparse TF-IDF vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeledger.llm.arrays import lengths_to_offsets, portions
from wakeledger.operators.in_task import runs_in_task

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

# The text index and feature id are packed into 32 bits, and a chunk's arrays should fit in cache.
_CHUNK_TEXTS = 2**10
_CHUNK_BYTES = 2**17
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE, _FIRST_COMBINING_MARK = 0x20, 0x300


@dataclass(frozen=True)
class NgramCounts:
    """Feature counts for a batch of texts in CSR layout; text i starts at ``offsets[i]``.

    Every text has at least one feature, because it is padded with spaces.
    """

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return each feature's sublinear term frequency times ``idf``, L2-normalised per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.add.reduceat(values * values, self.offsets[:-1]))
        return values / np.repeat(norms, np.diff(self.offsets))


@runs_in_task
def count_ngrams(texts: pa.Array) -> Iterator[NgramCounts]:
    """Yield n-gram counts for consecutive chunks of non-null texts, never splitting a text.

    Texts are lower-cased and padded with spaces. Each run of whitespace, digits and Western
    punctuation collapses to one space, so n-grams capture word boundaries.
    """
    for start in range(0, len(texts), _CHUNK_TEXTS):
        batch = texts[start : start + _CHUNK_TEXTS]
        for chunk in portions(batch, _CHUNK_BYTES):
            yield _count_chunk_ngrams(
                [f" {text.lower()} " for text in batch[chunk].to_pylist()]
            )


def _count_chunk_ngrams(texts: list[str]) -> NgramCounts:
    lengths = [len(text) for text in texts]
    starts = lengths_to_offsets(lengths)[:-1]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )

    all_codes = np.arange(codes.max() + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(all_codes.view("U1"))
    is_script = (all_codes >= _FIRST_COMBINING_MARK) & ~np.strings.isspace(
        all_codes.view("U1")
    )
    has_letter = np.logical_or.reduceat(is_letter.take(codes), starts)
    codes = np.where(is_letter | is_script, all_codes, _SPACE).take(codes)
    keep_mask = np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))
    keep_mask[starts] = True
    codes = codes[keep_mask]
    text_ids = text_ids[keep_mask]

    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[shift:]) * _MULTIPLIER
        within_text = text_ids[: len(hashes)] == text_ids[shift:]
        keys.append((text_ids[shift:] | hashes >> (32 - FEATURE_BITS))[within_text])
    distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(
        distinct >> FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return NgramCounts(
        offsets, (distinct % NUM_FEATURES).astype(np.int32), counts, has_letter
    )
