"""Exports for dashboards and spreadsheets. A failed export leaves the previous one in place."""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from wakeledger.columns import header_of
from wakeledger.schemas import BIGINT, TEXT, build_schema
from wakeledger.sources.csv_files import CSV_OPTIONS
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.history_table import Run, run_label, run_labels
from wakeledger.sources.partitions import replace_partitions
from wakeledger.sources.tables import create_literal_df

# Exports are moved here once a newer one replaces them. They are never read again.
SUPERSEDED_FOLDER = "_superseded"

_RUN_COLUMN = "export_run"


def export_csv(
    rows: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    order: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Overwrite the export at ``path`` with spreadsheet-sized CSV files, each with a header row.

    With ``order``, rows are sorted by those columns, nulls last, across the files in name order.
    The sort range-partitions on all of them, so a skewed first column is also split. Columns
    missing from ``headers`` use their names as headers. ``compression`` is a codec such as
    ``gzip``, intended for files that are consumed by programs.
    """
    if order:
        rows = rows.orderBy(*map(asc_nulls_last, order))
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        writer = _rename_to_headers(rows, headers or {}).write.options(**CSV_OPTIONS)
        writer.csv(staging_path, compression=compression)


def export_runs(
    rows: DataFrame,
    path: str,
    headers: Mapping[str, str],
    runs: Collection[Run],
    show_date: bool = True,
) -> None:
    """Overwrite only the partitions for ``runs`` in an export that is partitioned by run.

    ``rows`` are assigned to runs by ``batch_date``. A run of None covers rows with a null date.
    """
    labeled_df = rows.withColumn(_RUN_COLUMN, run_labels())
    # If a header would collide with the partition column, fall back to the column name.
    overrides = {
        field.name: field.name
        for field in rows.schema
        if header_of(field).lower() == _RUN_COLUMN
    }
    output_df = _rename_to_headers(
        labeled_df if show_date else labeled_df.drop("batch_date"),
        {**headers, **overrides},
    )
    replace_partitions(
        output_df, path, _RUN_COLUMN, list(map(run_label, runs)), "csv", CSV_OPTIONS
    )


def export_lines(
    rows: DataFrame, path: str, header: Column, order: Sequence[str] = ()
) -> None:
    """Like `export_csv`, but write a preformatted ``line`` column with any number of fields."""
    rows_per_file = int(CSV_OPTIONS["maxRecordsPerFile"])
    # The low 33 bits of the ID restart in each partition, so they line up with file boundaries.
    is_first_in_file = monotonically_increasing_id() % 2**33 % rows_per_file == 0
    # A placeholder row with a null line sorts first, so even an empty export gets a header.
    placeholder_df = create_literal_df(
        rows.sparkSession, [(None,)], build_schema(line=TEXT)
    )
    if order:
        rows = rows.unionByName(placeholder_df, allowMissingColumns=True).orderBy(
            *order
        )
    elif rows.isEmpty():
        rows = placeholder_df
    lines_df = rows.select(concat_ws("\n", when(is_first_in_file, header), "line"))
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        lines_df.write.option("maxRecordsPerFile", rows_per_file).text(staging_path)


def export_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at ``path`` with Parquet files and return a DataFrame that reads them."""
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, applying ``schema`` by position. A missing export is read as empty."""
    if not Folder(spark, path).exists():
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, recursiveFileLookup="true")
        .csv(path)
    )


def read_numbered_csv_export(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a CSV export and add ``line_no``, the row number across its files in name order."""
    records_df = read_csv_export(spark, path, schema).withColumn(
        "_file", col("_metadata.file_name")
    )
    row_counts = dict(sorted(records_df.groupBy("_file").count().collect()))
    offsets_df = create_literal_df(
        spark,
        zip(row_counts, accumulate(row_counts.values(), initial=0)),
        build_schema(_file=TEXT, _offset=BIGINT),
    )
    row_number_in_file = row_number().over(
        Window.partitionBy("_file").orderBy("_read_order")
    )
    return (
        records_df.withColumn("_read_order", monotonically_increasing_id())
        .withColumn("_in_file", row_number_in_file)
        .join(offsets_df, "_file")
        .select(expr("_offset + _in_file AS line_no"), *schema.names)
    )


def resolve_headers(rows: DataFrame, headers: Mapping[str, str]) -> list[str]:
    """Return each column's header from ``headers``, falling back to its source header."""
    return [headers.get(field.name, header_of(field)) for field in rows.schema]


def move_to_superseded(folder: Folder, name: str, export_root: Folder) -> str:
    """Move a replaced entry to the superseded folder and return its path within ``export_root``."""
    superseded_path = f"{SUPERSEDED_FOLDER}/{name}-{uuid.uuid4().hex}"
    export_root.subfolder(SUPERSEDED_FOLDER).create()
    folder.move(name, export_root.child(superseded_path))
    return superseded_path


def _rename_to_headers(rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    return rows.toDF(*resolve_headers(rows, headers))


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the write succeeds.

    Raise `FileExistsError` if ``path`` contains anything other than a previous export.
    """
    target = Folder(spark, path)
    if unexpected_names := [
        name for name in target.names() if not name.startswith("part-")
    ]:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected_names[0]}"
        )
    parent, name = target.parent(), target.name
    with parent.temporary("_draft") as temp_path:
        staging = Folder(spark, temp_path)
        yield staging.child(name)
        if not target.exists():
            staging.move(name, path)
            return
        superseded_path = move_to_superseded(parent, name, parent)
        try:
            staging.move(name, path)
        except BaseException:
            parent.move(superseded_path, path)
            raise
