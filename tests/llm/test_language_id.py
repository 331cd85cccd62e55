"""Tests for language identification: features, training, calibration and held-out accuracy."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import values
from tests.llm.corpora import make_corpus, stored_documents, with_conflicting_columns
from wakeledger.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from wakeledger.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from wakeledger.llm.ngrams import count_ngrams
from wakeledger.llm.queries import document_languages, is_held_out, read_documents

# Training data for two synthetic languages.
LABELLED = [(n, "kala mika " * (n + 1), None, "ka") for n in range(20)] + [
    (n, "zurg borz " * (n - 19), None, "zu") for n in range(20, 40)
]


def test_ngram_counts_match_naive_enumeration():
    texts = {"Abab,  ab!": " abab ab ", "": " ", "12 ?": " ", "É中𝔘": " é中𝔘 "}
    (ngrams,) = count_ngrams(pa.array(list(texts)))
    for counts, cleaned in zip(
        np.split(ngrams.counts, ngrams.offsets[1:-1]), texts.values()
    ):
        expected = Counter(
            cleaned[i : i + n] for n in (1, 2, 3) for i in range(len(cleaned) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())
    assert ngrams.has_letter.tolist() == [True, False, False, True]


def test_l1_penalty_zeroes_uninformative_feature():
    examples = [
        Example(np.array([n % 2, 2]), np.array([1, 0.1]), n % 2) for n in range(50)
    ]
    weights = Ftrl(l1=0.3).fit(examples, classes=2)
    assert weights.features.tolist() == weights.classes.tolist() == [0, 1]
    assert (weights.values > 0).all()


def test_weights_match_published_ftrl_update_rule():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.5, l1=0.2, epochs=2)
    examples = [
        Example(rng.permutation(12)[:3], rng.random(3), n % 3) for n in range(20)
    ]
    state = {(i, label): (0, 0) for features, _, label in examples for i in features}

    def weight(key) -> float:
        z, n = state.get(key, (0, 0))
        scale = (learner.beta + math.sqrt(n)) / learner.alpha + learner.l2
        return (
            0 if abs(z) <= learner.l1 else -(z - math.copysign(learner.l1, z)) / scale
        )

    for features, inputs, label in examples * 2:
        feature_values = list(zip(features, inputs))
        exp_logits = [
            math.exp(sum(weight((i, c)) * x for i, x in feature_values))
            for c in range(3)
        ]
        for (i, x), c in product(feature_values, range(3)):
            if (i, c) in state:
                (z, n), gradient = state[i, c], x * (
                    exp_logits[c] / sum(exp_logits) - (c == label)
                )
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / learner.alpha
                state[i, c] = z + gradient - sigma * weight((i, c)), n + gradient**2
    actual = {(i, c): value for i, c, value in zip(*learner.fit(examples, 3))}
    assert actual == pytest.approx(
        {key: weight(key) for key in state if weight(key)}, abs=1e-5
    )


def test_scores_match_tf_idf_softmax_and_ties_pick_first_language(spark):
    def count_features(text: str) -> dict[int, int]:
        (ngrams,) = count_ngrams(pa.array([text]))
        return dict(zip(ngrams.features, ngrams.counts))

    model = train_language_model(make_corpus(spark, LABELLED))
    text = "kala zurg borz borz"
    doc_freqs = Counter(
        feature for row in LABELLED for feature in count_features(row[1])
    )
    tf_idf = {
        feature: (1 + math.log(count)) * (1 + math.log(41 / (1 + doc_freqs[feature])))
        for feature, count in count_features(text).items()
    }
    logits = np.zeros(2)
    for feature, language, weight in zip(*model.weights):
        logits[language] += (
            weight * tf_idf.get(feature, 0) / math.hypot(*tf_idf.values())
        )
    probability = 1 / (1 + math.exp((logits[0] - logits[1]) / model.temperature))
    docs = make_corpus(spark, [(1, text)])
    prediction = identify_languages(docs, model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "zu",
        pytest.approx(probability, abs=1e-5),
    )
    zero_model = replace(
        model, weights=model.weights._replace(values=0 * model.weights.values)
    )
    assert values(identify_languages(docs, zero_model), "lang_pred", "score") == [
        ("ka", 0.5)
    ]


def test_identifies_real_languages_despite_many_noisy_labels(spark):
    noisy_rows = [(n, chr(0x4E00 + n) * 3, None, f"junk {n}") for n in range(1500)]
    model = train_language_model(make_corpus(spark, LABELLED + noisy_rows))
    assert len(model.languages) == 1502 and len(model.weights.values) < 20_000
    docs = make_corpus(spark, [(1, "mika kala"), (2, "borz zurg")])
    assert values(identify_languages(docs, model), "lang_pred") == [("ka",), ("zu",)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_tables):
    labels = {row["doc_id"]: row["lang"] for row in stored_documents(sample_tables)}
    actual = document_languages(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    held_out = [row for row in actual if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(actual) == len(labels) and accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_predictions_ignore_held_out_labels_and_partitioning(
    spark, tiny_tables, tmp_path
):
    masked = when(is_held_out(), "xx").otherwise(col("lang"))
    docs = read_documents(spark, tiny_tables).withColumns(
        {"lang": masked, "source": lit("s")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(document_languages(spark, str(tmp_path)).collect())
    assert actual == sorted(document_languages(spark, tiny_tables).collect())


def test_classifies_and_filters_edge_case_rows(spark):
    invalid_rows = [
        (50, None, None, "xx"),
        (51, "123", None, "xx"),
        (52, "kala", None, None),
    ]
    model = train_language_model(
        make_corpus(spark, LABELLED + invalid_rows), sample_size=30
    )
    assert model.languages == ["ka", "zu"]

    rows = [
        (1, None),
        (2, ""),
        (3, "4 + 5"),
        (4, "ZURG " * 100_000),
        *[(None, "mika")] * 2,
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    actual = values(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert [language for _, language, _ in actual] == [
        "ka",
        "ka",
        "und",
        "und",
        "und",
        "zu",
    ]
    assert all(
        score == 0 if language == "und" else score > 0.5
        for _, language, score in actual
    )

    result_df = filter_by_language(docs, model)
    assert result_df.columns == docs.columns and values(result_df, "doc_id") == [
        (None,),
        (None,),
        (4,),
    ]
    assert values(filter_by_language(docs, model, languages=["zu"]), "doc_id") == [(4,)]


def test_drops_low_scoring_texts_regardless_of_length(spark):
    model = train_language_model(make_corpus(spark, LABELLED))
    mixed = "kala mika zurg " * 20
    docs = make_corpus(
        spark, [(1, "kala mika " * 30), (2, mixed), (3, mixed[:-1]), (4, "4 + 5")]
    )
    high_score, *low_scores, _ = (
        row.score for row in sorted(identify_languages(docs, model).collect())
    )
    threshold = (high_score + max(low_scores)) / 2
    assert values(filter_by_language(docs, model, threshold), "doc_id") == [(1,)]
    assert filter_by_language(docs, model, threshold, languages=["zu"]).isEmpty()


def test_model_without_labels_predicts_und_and_keeps_texts_with_letters(spark):
    docs = make_corpus(spark, [(1, "kala"), (2, "...")])
    model = train_language_model(docs)
    assert (
        values(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert values(filter_by_language(docs, model), "doc_id") == [(1,)]
