"""Language identification by logistic regression on TF-IDF character n-grams."""

from bisect import bisect_left
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from wakeledger.llm.documents import nest_document, text_or_empty, unnest_document
from wakeledger.llm.ftrl import Example, Ftrl, SparseWeights, fit_temperature, softmax
from wakeledger.llm.ngrams import NUM_FEATURES, NgramCounts, count_ngrams
from wakeledger.llm.staging import limit_arrow_batch_size, stage
from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.skew import lookup_join

UNDETERMINED = "und"
SAMPLE_SIZE = 6000

# Every Nth sampled document is held out from training and used to calibrate the scores.
_CALIBRATION_STEP = 5
# Each document is augmented with an excerpt of one of these lengths, so that scores stay
# calibrated for short texts.
_EXCERPT_CHARACTERS = (20, 40, 80, 160)
_PARAMETER_SCHEMA = """languages array<string>, features array<int>, classes array<int>,
    values array<float>, temperature double"""


class _Scorer:
    """Computes logits for a few languages at a time to avoid building the full weight matrix."""

    def __init__(self, weights: SparseWeights, languages: int, idf: np.ndarray):
        tables = weights.tables(languages)
        self._tables = [
            (feature_ids, np.pad(table, [(1, 0), (0, 0)]))
            for feature_ids, table in tables
        ]
        self._idf = idf

    def logits(self, ngrams: NgramCounts) -> np.ndarray:
        values = ngrams.tf_idf(self._idf)[:, None]
        logits = []
        for feature_ids, table in self._tables:
            feature_to_row = np.zeros(NUM_FEATURES, np.int32)
            feature_to_row[feature_ids] = np.arange(1, len(table))
            contributions = table.take(feature_to_row[ngrams.features], axis=0) * values
            logits.append(np.add.reduceat(contributions, ngrams.offsets[:-1]))
        return np.hstack(logits)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    The class labels in ``weights`` are indices into ``languages``, which is sorted by code point.
    """

    languages: list[str]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float

    def prediction(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its calibrated probability ``score``.

        ``text`` must not be null.
        """

        @arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _Scorer(self.weights, len(self.languages), self.idf)
            for texts in batches:
                for ngrams in count_ngrams(texts):
                    yield self._judge(ngrams, scorer)

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it per reference.
        return predict.asNondeterministic()(text)

    def _judge(self, ngrams: NgramCounts, scorer: _Scorer) -> pa.StructArray:
        class_names = np.array([*self.languages, UNDETERMINED], object)
        labels = np.full(len(ngrams.has_letter), -1)
        scores = np.zeros(len(ngrams.has_letter))
        if self.languages:
            logits = scorer.logits(ngrams)[ngrams.has_letter]
            probs = softmax(logits.astype(float) / self.temperature)
            labels[ngrams.has_letter], scores[ngrams.has_letter] = probs.argmax(
                1
            ), probs.max(1)
        return pa.StructArray.from_arrays(
            [pa.array(class_names[labels]), scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and a letter in their ``text``.

    Document frequencies are computed over all such rows. The weights and temperature are fitted
    in a single task, on the full texts of a hash-based sample of at most ``sample_size`` rows.
    Half of the sample is allocated equally across languages, and half in proportion to their row
    counts. The model supports every language in the sample, with no limit on their number, and is
    independent of row order and partitioning. Duplicate rows are counted separately. If there are
    no usable rows, the model has no languages.
    """
    labelled = limit_arrow_batch_size(docs).filter(
        col("lang").isNotNull() & _has_letter()
    )
    lang_counts = stage(labelled.groupBy("lang").count())
    num_languages, num_docs = lang_counts.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    idf = _compute_idf(labelled, num_docs)
    sampling_weight = 1 / max(1, num_docs) + 1 / (num_languages * col("count"))
    sampling_rates = lang_counts.select(
        "lang", (sampling_weight * sample_size / 2).alias("rate")
    )
    fit = partial(_fit, idf=idf, learner=learner)
    params = (
        _sample(labelled, sampling_rates, sample_size)
        .mapInArrow(fit, _PARAMETER_SCHEMA)
        .toArrow()
    )
    languages, *weights = (
        column.combine_chunks().flatten() for column in params.columns[:-1]
    )
    (temperature,) = params["temperature"].to_pylist() or [1.0]
    return LanguageModel(
        languages.to_pylist(), idf, SparseWeights(*map(np.array, weights)), temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Ties go to the first language in code point order.
    """
    predictions = nest_document(
        limit_arrow_batch_size(docs), guess=model.prediction(text_or_empty())
    )
    return unnest_document(
        predictions.select("document", "guess.*"), "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. At any text length, a low score indicates mixed or unsupported
    languages. Texts without letters are always dropped. If the model has no languages, all other
    rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    is_allowed = col("guess.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    is_confident = col("guess.score") >= min_score
    predictions = nest_document(
        limit_arrow_batch_size(docs), guess=model.prediction(text_or_empty())
    )
    return unnest_document(predictions.filter(is_allowed & is_confident))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    partial_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "feature int, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


@runs_in_task
def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        for ngrams in count_ngrams(batch["text"]):
            np.add.at(doc_freqs, ngrams.features, 1)
    feature_ids = np.flatnonzero(doc_freqs).astype(np.int32)
    yield pa.record_batch({"feature": feature_ids, "texts": doc_freqs[feature_ids]})


def _sample(
    labelled: DataFrame, sampling_rates: DataFrame, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` rows into one partition, in a reproducible random order."""
    hash_fraction = shiftrightunsigned(xxhash64("doc_id", "lang", "text"), 11) / 2**53
    with_rates = lookup_join(
        labelled.select("text", "lang", hash_fraction.alias("lot")),
        sampling_rates,
        ["lang"],
        "inner",
    )
    sampled = with_rates.filter("lot < rate")
    return (
        sampled.orderBy("lot")
        .limit(sample_size)
        .repartition(1)
        .sortWithinPartitions(xxhash64("lot"))
    )


def _fit(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, learner: Ftrl
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield one `_PARAMETER_SCHEMA` row, or nothing if the sample is empty."""
    rows = [
        row for batch in batches for row in batch.select(["text", "lang"]).to_pylist()
    ]
    if not rows:
        return
    languages = sorted({row["lang"] for row in rows})
    holdout_slice = slice(_CALIBRATION_STEP - 1, None, _CALIBRATION_STEP)
    holdout_texts, holdout_labels = _augment_with_excerpts(
        rows[holdout_slice], languages
    )
    del rows[holdout_slice]

    texts, labels = _augment_with_excerpts(rows, languages)
    examples, label_iter = [], iter(labels)
    for ngrams in count_ngrams(texts):
        splits = ngrams.offsets[1:-1]
        features = np.split(ngrams.features, splits)
        values = np.split(ngrams.tf_idf(idf), splits)
        examples += map(Example, features, values, label_iter)
    weights = learner.fit(examples, len(languages))

    scorer = _Scorer(weights, len(languages), idf)
    logits = np.array(
        [
            text_logits
            for ngrams in count_ngrams(holdout_texts)
            for text_logits in scorer.logits(ngrams)
        ]
    )
    params = {"languages": languages, **weights._asdict()}
    params["temperature"] = fit_temperature(logits, holdout_labels)
    yield pa.record_batch({name: [value] for name, value in params.items()})


def _augment_with_excerpts(
    rows: list[dict], languages: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return each text followed by an excerpt from its middle, and their language indices."""
    texts = []
    for row, length in zip(rows, cycle(_EXCERPT_CHARACTERS)):
        start = max(0, len(row["text"]) - length) // 2
        texts += [row["text"], row["text"][start : start + length]]
    labels = np.repeat([bisect_left(languages, row["lang"]) for row in rows], 2)
    return pa.array(texts, pa.large_string()), labels
