"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wakeledger.session import is_local_mode, with_defaults
from wakeledger.sources.filesystem import Folder

SHARED_FOLDER = "spark.checkpoint.dir"

# Thread-local Spark property, inherited by the threads that `run_concurrently` starts.
_SCOPE = "wakeledger.scratch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TEXT_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2**22)}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts as long as the enclosing `scratch_scope`, or else as long as the application.
    """
    parent_path = spark.sparkContext.getLocalProperty(_SCOPE) or _get_shared_folder(
        spark
    )
    return Folder(spark, parent_path).create_temporary(f"wakeledger-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams don't accumulate them."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE)
    with Folder(spark, _get_shared_folder(spark)).temporary("wakeledger-scope") as path:
        sc.setLocalProperty(_SCOPE, path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` that also cleans up shuffle files as soon as each action completes."""
    with scratch_scope(spark), with_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        yield


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics. ``options`` are
    passed to the writer.
    """
    path = f"{scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_text(rows: DataFrame) -> DataFrame:
    """Materialize large text data with zstd, using small row groups so files are splittable."""
    return materialize(rows, **_TEXT_OPTIONS)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER} to a folder that all executors can reach"
        )
    # In local mode all tasks run in this process, so they can share its temp directory.
    return tempfile.gettempdir()
