"""Small synthetic corpora and helpers for the corpus operator tests."""

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeledger.schemas import BIGINT, TEXT, build_schema
from wakeledger.sources.tables import create_literal_df

DOCUMENT_SCHEMA = build_schema(doc_id=BIGINT, text=TEXT, source=TEXT, lang=TEXT)

# Names that collide with the operators' intermediate and output columns, plus one with a dot.
CONFLICTING_COLUMN_NAMES = "document key size shard slot rank name spans guess cut score stream data taken a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    "\x00",
    "İ 𝔘\xa0né\u0301e ΑΣ",
    "12 34",
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""
    return create_literal_df(
        spark, ([*row, None, None][:4] for row in rows), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns with conflicting names, which must not affect any operator."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of random words."""
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(num_words))


def stored_documents(input_dir: str) -> list[dict]:
    """Read the documents table in ``input_dir`` as a list of dicts."""
    return pq.read_table(f"{input_dir}/documents.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes its tasks write."""

    def get_total_shuffle_write() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before
