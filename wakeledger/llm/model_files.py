"""Persist codebooks and text extractors as Parquet, so later jobs can reuse a trained model.

Vector codes can only be decoded with the codebooks that produced them, and a crawl that is
extracted incrementally should use the same model on every run.
"""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import SparkSession

from wakeledger.llm.crf import Crf
from wakeledger.llm.vector_codes import Codebooks

_MODEL_CLASSES = {cls.__name__: cls for cls in (Codebooks, Crf)}


def save_model(spark: SparkSession, model: Codebooks | Crf, path: str) -> None:
    """Write a model to a new directory, as one row per array with its ``shape`` and ``values``.

    A model's size depends only on its parameters, not on the training data.
    """
    arrays = asdict(model) if isinstance(model, Codebooks) else model._asdict()
    columns = {
        "kind": [type(model).__name__] * len(arrays),
        "name": list(arrays),
        "shape": [array.shape for array in arrays.values()],
        "values": [array.ravel() for array in arrays.values()],
    }
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Codebooks | Crf:
    """Load a model written by `save_model`, restoring its values exactly."""
    table = spark.read.parquet(path).toArrow()
    arrays = {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(table["name"], table["shape"], table["values"])
    }
    return _MODEL_CLASSES[table["kind"][0].as_py()](**arrays)
