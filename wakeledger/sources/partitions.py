"""Overwrite selected partitions of a dataset without modifying the others."""

import re
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from wakeledger.sources.filesystem import Folder


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    values: Collection[date | str],
    file_format: str,
    options: Mapping[str, str],
    clear_absent: bool = True,
) -> None:
    """Overwrite ``<path>/<partition_column>=<value>`` for each of ``values`` with ``df``.

    ``df`` must not contain any other partition values. Spark commits the new files only after all
    of them are written, so a failed write changes nothing. Partitions that receive no rows are
    truncated unless ``clear_absent`` is False.
    """
    folder = Folder(df.sparkSession, path)

    def list_files(partition: str) -> list[str]:
        return Folder(folder.spark, folder.child(partition)).names()

    def build_writer(output_df: DataFrame) -> DataFrameWriter:
        return output_df.write.format(file_format).options(**options).mode("overwrite")

    existing = {
        f"{partition_column}={value}" for value in values if clear_absent
    } & set(folder.names())
    files_before_write = {partition: list_files(partition) for partition in existing}
    if len(values) == 1:
        # Use a literal so that tasks skip sorting their rows by the partition column.
        df = df.withColumn(partition_column, lit(min(values)))
    build_writer(df).partitionBy(partition_column).option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)
    for partition, file_names in files_before_write.items():
        if list_files(partition) == file_names:
            build_writer(df.drop(partition_column).limit(0)).save(
                folder.child(partition)
            )


def list_partition_dates(folder: Folder, column: str) -> list[date]:
    """Return the sorted dates of the ``<column>=yyyy-MM-dd`` partitions in ``folder``."""
    matches = (
        re.fullmatch(rf"{column}=(\d{{4}}-\d\d-\d\d)", name) for name in folder.names()
    )
    return [date.fromisoformat(match[1]) for match in matches if match]
