"""Input tables for the daily jobs, read from Parquet, CSV or a database."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wakeledger.columns import union_by_header, rename_conflicting_columns
from wakeledger.concurrency import run_concurrently
from wakeledger.functions.times import is_in_dates
from wakeledger.schemas import (
    CSV_RECORDS,
    DATE,
    TABLES,
    check_schema,
    check_schemas,
    extend_schema,
)
from wakeledger.sources.archive import SOURCE_FILE
from wakeledger.sources.csv_files import OTHER_FIELDS, CsvInput
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.database import Database
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.layouts import DAILY_INPUT_LAYOUTS
from wakeledger.sources.partitions import list_partition_dates
from wakeledger.sources.tables import read_stored, create_literal_df

ErrorsByRun = Mapping[date, Exception]


class ReportDatabase(NamedTuple):
    """The five source tables of the extract, with one field per table name."""

    noon_reports: DataFrame
    engine_info: DataFrame
    feed_rate: DataFrame
    vessel_info: DataFrame
    item_master: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> ReportDatabase:
        """Read the declared columns from Parquet copies of the tables. All of them are required."""
        tables = _read_all(spark, folder, cls._fields)
        check_schemas(tables)
        return cls(*(df.select(TABLES[table].names) for table, df in tables.items()))

    @classmethod
    def from_jdbc(
        cls, spark: SparkSession, database: Database, since: datetime | None = None
    ) -> ReportDatabase:
        """Read the tables over JDBC, optionally limited to what reports from ``since`` on need."""
        lower_bounds = defaultdict(dict)
        if since:
            lower_bounds["noon_reports"] = lower_bounds["feed_rate"] = {
                "reporttime": since
            }
            if (
                min_event_id := database.lowest(spark, "noon_reports", reporttime=since)
            ) is not None:
                lower_bounds["engine_info"] = {"eventid": min_event_id}
        return cls(
            *(
                database.read(spark, table, **lower_bounds[table])
                for table in cls._fields
            )
        )


class Deliveries(NamedTuple):
    """The daily inputs, with one field per table name. Voyages are only validated and archived.

    CSV inputs also include ``csv_records``: the raw text of every record, with the reason for any
    that failed to load.

    When each run has its own files, ``arrived`` holds the runs that were delivered, including
    empty ones, and ``faults`` holds the errors for those that are unreadable or missing a column.
    """

    consumption: DataFrame
    roster: DataFrame
    active_voyages: DataFrame | None = None
    csv_records: DataFrame | None = None
    arrived: frozenset[date] = frozenset()
    faults: ErrorsByRun = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, runs: Collection[date] | None = None
    ) -> Deliveries:
        """Read all columns of the Parquet deliveries, covering at least ``runs``.

        If a table is partitioned by ``batch_date``, each partition is validated independently.
        """
        readers = (
            partial(_read_daily_input, spark, folder, table, runs)
            for table in DAILY_INPUT_LAYOUTS
        )
        tables, arrived_runs, errors_per_table = zip(*run_concurrently(spark, *readers))
        all_errors = {
            run: error for errors in errors_per_table for run, error in errors.items()
        }
        return cls(*tables, arrived=frozenset().union(*arrived_runs), faults=all_errors)

    @classmethod
    def from_files(
        cls, spark: SparkSession, run: date, sources: Sequence[str | DataFrame]
    ) -> Deliveries:
        """Read one run's consumption, roster and voyages from any sources `CsvInput` supports."""
        source_layouts = zip(sources, DAILY_INPUT_LAYOUTS.values(), strict=True)
        csv_inputs = run_concurrently(
            spark, *(partial(CsvInput.read, spark, *pair) for pair in source_layouts)
        )
        tables = [
            csv_input.rows().withColumnRenamed("file_name", SOURCE_FILE)
            for csv_input in csv_inputs
        ]
        record_dfs = (
            csv_input.records().withColumns(
                {"source_name": lit(table), SOURCE_FILE: "file_name"}
            )
            for table, csv_input in zip(DAILY_INPUT_LAYOUTS, csv_inputs)
        )
        tables.append(reduce(DataFrame.union, record_dfs))
        return cls(*(df.withColumn("batch_date", lit(run)) for df in tables))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, runs: Collection[date]
    ) -> Deliveries:
        """Read the available deliveries for ``runs`` from ``<folder>/<yyyy-MM-dd>/<table>.csv``.

        Each path may be a single file or a folder of part files that each have a header row.
        """

        def read_run(run: date) -> Deliveries:
            return cls.from_files(
                spark,
                run,
                [f"{folder}/{run}/{name}.csv" for name in DAILY_INPUT_LAYOUTS],
            )

        arrived_runs = frozenset(runs).intersection(list_csv_runs(spark, folder))
        inputs_by_run, errors = _read_each_run(spark, arrived_runs, read_run)
        schemas = *(TABLES[table] for table in DAILY_INPUT_LAYOUTS), CSV_RECORDS
        empty_dfs = [create_literal_df(spark, [], schema) for schema in schemas]
        tables = (
            reduce(union_by_header, dfs)
            for dfs in zip(empty_dfs, *inputs_by_run.values())
        )
        return cls(*tables, arrived_runs, errors)

    def tables(self) -> dict[str, DataFrame]:
        """Return the available input DataFrames by table name."""
        return {
            name: df for name, df in self._asdict().items() if isinstance(df, DataFrame)
        }

    def runs(self) -> list[date]:
        """Return the sorted dates on which any input was delivered."""
        date_dfs = (df.select("batch_date") for df in self.tables().values())
        return sorted(
            self.arrived.union(distinct_days(reduce(DataFrame.union, date_dfs)))
        )

    def of_runs(self, runs: Collection[date]) -> Deliveries:
        """Filter the inputs to the given runs, excluding all rows of failed deliveries."""
        run_filter = is_in_dates(run for run in runs if run not in self.faults)
        return Deliveries(
            **{name: df.filter(run_filter) for name, df in self.tables().items()},
            arrived=self.arrived.intersection(runs),
            faults={run: self.faults[run] for run in runs if run in self.faults},
        )

    def conformed(self) -> Deliveries:
        """Conform the inputs to their declared schemas, renaming extra columns that conflict.

        Missing optional columns are null. A missing required column or a wrong type is an error.
        """
        input_tables = {
            name: df
            for name, df in self.tables().items()
            if name in DAILY_INPUT_LAYOUTS
        }
        return self._replace(
            **{name: _conform_to_schema(df, name) for name, df in input_tables.items()}
        )


def list_csv_runs(spark: SparkSession, folder: str) -> list[date]:
    """Return the dates for which ``folder`` has a subfolder of delivered CSV files."""
    names = Folder(spark, folder).names()
    return [
        date.fromisoformat(name)
        for name in names
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]


def _read_all(
    spark: SparkSession, folder: str, tables: Collection[str]
) -> dict[str, DataFrame]:
    readers = (partial(read_stored, spark, folder, table) for table in tables)
    return dict(zip(tables, run_concurrently(spark, *readers)))


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    declared_schema = TABLES[table]
    df = rename_conflicting_columns(
        df, [*declared_schema.names, SOURCE_FILE, OTHER_FIELDS]
    )
    for name in set(DAILY_INPUT_LAYOUTS[table].optional) - set(df.columns):
        df = df.withColumn(name, lit(None).cast(declared_schema[name].dataType))
    return check_schema(df, table)


def _read_each_run(
    spark: SparkSession, runs: Collection[date], read_fn: Callable[[date], Any]
) -> tuple[dict[date, Any], ErrorsByRun]:
    """Call ``read_fn`` for each run and return the results and the errors, both in date order."""

    def try_read(run: date) -> Any:
        try:
            return read_fn(run)
        except Exception as error:
            return error

    runs = sorted(runs)
    results = dict(
        zip(runs, run_concurrently(spark, *(partial(try_read, run) for run in runs)))
    )
    errors = {
        run: result for run, result in results.items() if isinstance(result, Exception)
    }
    return {run: result for run, result in results.items() if run not in errors}, errors


def _read_daily_input(
    spark: SparkSession, folder: str, table: str, runs: Collection[date] | None
) -> tuple[DataFrame, list[date], ErrorsByRun]:
    """Return a table's valid rows and, if it is partitioned by run, the runs and their errors."""
    table_folder = Folder(spark, f"{folder}/{table}.parquet")
    paths = {
        run: table_folder.child(f"batch_date={run}")
        for run in list_partition_dates(table_folder, "batch_date")
    }
    if not paths:
        return read_stored(spark, folder, table), [], {}

    def scan_partitions(schema: StructType, dates: list[date]) -> DataFrame:
        reader = spark.read.schema(extend_schema(schema, batch_date=DATE)).options(
            basePath=table_folder.path
        )
        return _conform_to_schema(reader.parquet(*map(paths.get, dates)), table)

    def read_validated_schema(run: date) -> StructType:
        schema = (
            spark.read.parquet(paths[run], mergeSchema=True).drop("batch_date").schema
        )
        scan_partitions(schema, [run])
        return schema

    arrived_runs = [run for run in paths if runs is None or run in runs]
    schemas, errors = _read_each_run(spark, arrived_runs, read_validated_schema)
    runs_by_schema = defaultdict(list)
    for run, schema in schemas.items():
        runs_by_schema[schema].append(run)
    scans = (scan_partitions(*group) for group in runs_by_schema.items())
    return (
        reduce(union_by_header, scans, create_literal_df(spark, [], TABLES[table])),
        arrived_runs,
        errors,
    )
