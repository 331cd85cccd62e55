"""Tests for archive writes: scan count for large deliveries and Parquet write options."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import day, table, values
from wakeledger.sources import archive
from wakeledger.sources.daily_table import DailyTable


def test_large_delivery_with_many_small_partitions_is_scanned_once(
    spark, warehouse, monkeypatch
):
    def spy_write(daily_table: DailyTable, df, *args, **kwargs) -> None:
        scans.append(df.rdd.getNumPartitions() / num_partitions)
        original_write(daily_table, df, *args, **kwargs)

    scans = []
    original_write = DailyTable.write
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(DailyTable, "write", spy_write)
    monkeypatch.setattr(archive, "ROWS_PER_SORT", 3)
    batch_date_expr = "date_add(DATE '2024-01-02', int(id % 3)) AS batch_date"
    df = spark.range(3 * num_partitions, numPartitions=num_partitions).selectExpr(
        "id AS imono", batch_date_expr
    )
    warehouse.archive.store("roster", df, [day(2), day(3), day(4)], 3 * num_partitions)
    assert scans == [1]
    assert values(warehouse.archive.read("roster"), *df.columns) == values(
        df, *df.columns
    )


def test_archive_omits_dictionaries_and_statistics_and_supports_filters(
    spark, warehouse
):
    roster = table(spark, "roster", *[{"imono": 1}] * 50, {"imono": 2}, {}).coalesce(1)
    warehouse.archive.store("roster", roster, [day(2)])
    (file,) = Path(warehouse.archive.path).glob("roster/*/part-*")
    column = pq.read_metadata(file).row_group(0).column(0)
    assert not column.has_dictionary_page and not column.is_stats_set
    filters = "imono = 1", "imono > 1", "imono IS NULL"
    assert [
        warehouse.archive.read("roster").filter(predicate).count()
        for predicate in filters
    ] == [50, 1, 1]
