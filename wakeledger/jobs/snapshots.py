"""Daily archives of consumed inputs and snapshots of the missing-report table."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wakeledger.concurrency import run_concurrently
from wakeledger.plans.compliance import get_missing_as_of
from wakeledger.sources.archive import Archive
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.warehouse import Warehouse


def archive_inputs(archive: Archive, sources: dict[str, DataFrame]) -> None:
    """Archive each source's batches that are not yet marked as consumed."""

    def archive_new_batches(source: str, df: DataFrame) -> None:
        archive.store(source, df, set(distinct_days(df)) - archive.consumed(source))

    run_concurrently(
        archive.spark,
        *(partial(archive_new_batches, *source) for source in sources.items())
    )


def archive_report(archive: Archive, sources: Collection[str]) -> DataFrame:
    """Return total and distinct row counts by source and archive date."""

    def count_rows(source: str) -> DataFrame:
        df = archive.read(source).drop("source_file")
        return (
            df.groupBy(df.columns)
            .agg(count("*").alias("_copies"))
            .groupBy(lit(source).alias("source_name"), "archive_date")
            .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        )

    return reduce(DataFrame.union, map(count_rows, sources))


def snapshot_missing_reports(
    warehouse: Warehouse, ledger_df: DataFrame, runs: Collection[date]
) -> None:
    """Snapshot the ledger's missing-report rows as of the day before each run, under that date."""
    snapshot_dates = [run_date - timedelta(days=1) for run_date in runs]
    warehouse.missing_snapshots.write(
        get_missing_as_of(ledger_df, snapshot_dates), snapshot_dates
    )
