"""Round-trip tests for saving and loading models. The inline page is synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.builders import values
from wakeledger.llm.main_text import extract_main_text, train_extractor
from wakeledger.llm.model_files import load_model, save_model
from wakeledger.llm.vector_codes import Codebooks, encode_vectors


def test_saved_codebooks_preserve_precision_and_are_not_overwritten(spark, tmp_path):
    path = f"{tmp_path}/codebooks"
    large_value = 2**53 + 1
    codebooks = Codebooks(np.array([[[0, 0], [large_value, -3]], [[5, 5], [1, 2]]]))
    save_model(spark, codebooks, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, Codebooks(codebooks.entries + 1), path)

    loaded = load_model(spark, path)
    vectors = spark.createDataFrame(
        [(1, [large_value, -3, 4, 5])], "vec_id int, vector array<bigint>"
    )
    assert loaded.sha256() == codebooks.sha256()
    assert values(encode_vectors(vectors, loaded), "codes", "error") == [([1, 0], 1)]


def test_empty_codebooks_preserve_shape_and_dtype(spark, tmp_path):
    save_model(spark, Codebooks(np.zeros((4, 0, 0), np.int64)), f"{tmp_path}/empty")
    entries = load_model(spark, f"{tmp_path}/empty").entries
    assert (entries.shape, entries.dtype) == ((4, 0, 0), np.int64)


def test_loaded_extractor_handles_unseen_pages(spark, tmp_path):
    model = train_extractor(spark.createDataFrame([], "html string, main_text string"))
    save_model(spark, model, f"{tmp_path}/extractor")
    loaded = load_model(spark, f"{tmp_path}/extractor")
    assert all(map(np.array_equal, loaded, model))
    pages = spark.createDataFrame(
        [("<nav>Home</nav><article><p>A day at sea.",)], "html string"
    )
    assert values(extract_main_text(pages, loaded), "text") == [("A day at sea.",)]
