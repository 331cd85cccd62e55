"""Tests that the amount of data sorted per task does not grow with table size."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from wakeledger.operators import timeline
from wakeledger.operators.timeline import Timeline
from wakeledger.sources.versioned_table import VersionedTable


def test_large_timeline_uses_more_tasks_without_extra_shuffles(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(timeline, "ROWS_PER_WINDOW_TASK", 2000)
    df = spark.range(60_000).selectExpr("id % 6000 AS imono", "id")
    lagged_timeline = Timeline.of(df, ["imono"], ["id"]).previous(last="id")
    totals_df = lagged_timeline.running_sum(total=col("id") - col("last")).rows()
    totals_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("total"))
        .collect()
    )
    assert all(
        row_count < 3000 and total == 54_000 for _, row_count, total in partition_stats
    )


def test_publish_splits_rows_by_predicate_without_sorting(spark, tmp_path, monkeypatch):
    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        partitions_per_write.append(writer._df.select("is_apart").distinct().count())
        original_parquet(writer, *args, **kwargs)

    partitions_per_write = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.publish(
        spark.range(10).selectExpr("nullif(id, 9) AS id"), "1", apart="id < 4"
    )
    assert partitions_per_write == [1, 1]
    assert versioned_table.read().count() == 10
    assert (
        versioned_table.read(skip=lambda predicates: predicates == ["id < 4"]).count()
        == 6
    )
