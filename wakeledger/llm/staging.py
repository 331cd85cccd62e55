"""Staging and batching helpers that bound the disk and memory usage of operators."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Row

from wakeledger.session import set_defaults
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2**24),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and have Spark delete its shuffle files.

    The shuffle files are never needed again, so a job's disk usage is that of its largest step
    rather than the sum of all steps.
    """
    return _written(df, f"{scratch_folder(df.sparkSession, 'stage')}/rows")


def stage_parts(empty_df: DataFrame, parts: Iterable[DataFrame]) -> DataFrame:
    """Stage any number of parts sequentially into one table with the columns of ``empty_df``."""
    path = f"{scratch_folder(empty_df.sparkSession, 'parts')}/rows"
    staged_df = empty_df
    for part_df in parts:
        staged_df = _written(part_df.select(empty_df.columns), path, "append")
    return staged_df


def stage_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order and `stage` each result.

    Once a step's result is written, its intermediate results and its staged input are deleted.
    """
    spark = df.sparkSession
    results_dir = Folder(spark, scratch_folder(spark, "steps"))
    cleanup_input = None
    for step in steps:
        name, cleanup_result = results_dir.reserve("rows")
        with scratch_scope(spark):
            df = _written(step(df), results_dir.child(name))
        if cleanup_input:
            cleanup_input()
        cleanup_input = cleanup_result
    return df


def stage_large_rows(df: DataFrame) -> DataFrame:
    """Materialize rows of up to a few megabytes each in the shared scratch directory.

    Row groups are kept small because Spark reads thousands of rows per batch unless the row group
    ends first.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'blocks')}/rows"
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return limit_arrow_batch_size(spark.read.schema(df.schema).parquet(path))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size, unless already configured, and return ``df``.

    A batch sent to Python exists in several copies, all outside the executor's heap. For text
    data, Spark's default costs each task a few hundred megabytes of off-heap memory.
    """
    set_defaults(df.sparkSession, _SMALL_BATCH_CONF)
    return df


def iter_bounded_batches(df: DataFrame, column: str, limit: int) -> Iterator[list[Row]]:
    """Yield batches of rows whose arrays in ``column`` total at most ``limit`` elements.

    A row that exceeds the limit gets its own batch. This bounds the data sent to tasks at once.
    Rows are fetched one partition at a time.
    """
    batch, batch_size = [], 0
    for row in df.toLocalIterator():
        row_size = max(1, len(row[column]))
        if batch and batch_size + row_size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(row)
        batch_size += row_size
    if batch:
        yield batch


def _written(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    spark = df.sparkSession
    temp_conf_keys = set_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        df.write.parquet(path, mode)
    finally:
        for key in temp_conf_keys:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path)
