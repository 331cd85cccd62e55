"""Date-partitioned tables with one partition per day."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeledger.columns import align_to_schema
from wakeledger.functions.times import is_in_dates
from wakeledger.schemas import quote_column_names
from wakeledger.sources.commits import CommitConflict, redone_if_overtaken
from wakeledger.sources.csv_files import CSV_OPTIONS
from wakeledger.sources.filesystem import Folder, Journal
from wakeledger.sources.partitions import list_partition_dates, replace_partitions
from wakeledger.sources.tables import STORE_OPTIONS, create_literal_df

_DEFAULT_OPTIONS = {"csv": CSV_OPTIONS, "parquet": STORE_OPTIONS}


class DailyTable:
    """A Parquet or CSV table with Hive-style partitions: ``<path>/<day_column>=yyyy-MM-dd``.

    A run overwrites only its own partitions, so earlier ones are never read or rewritten and reruns
    are idempotent. Parquet tables support schema evolution, with columns matched by header: a
    column added by a later run is null in earlier partitions. Before the first write, the table is
    empty and has the ``declared`` schema.

    Set ``mirrors_input`` if the table has roughly one row per input row. Inputs already arrive as
    well-sized daily files, so such a table is written without a shuffle. ``options`` replace the
    default options for the file format.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: StructType | None = None,
        day_column: str = "batch_date",
        file_format: str = "parquet",
        mirrors_input: bool = False,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.day_column = day_column
        self._declared = declared
        self._format = file_format
        self._mirrors_input = mirrors_input
        self._options = options or _DEFAULT_OPTIONS.get(file_format, {})
        self._folder = Folder(spark, path)
        self._schemas = Journal(spark, self._folder.child("_schema"))

    @redone_if_overtaken
    def write(
        self, rows: DataFrame, days: Collection[date], clear_absent: bool = True
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, ignoring rows for other dates.

        A partition with no new rows is cleared unless ``clear_absent`` is false. If a concurrent
        writer adds columns, the write is retried with column names that do not collide with them.
        """

        def check_schema_conflict(last_record: dict | None) -> dict:
            if last_record and StructType.fromJson(last_record) not in (
                stored_schema,
                schema,
            ):
                raise CommitConflict(
                    f"another writer has changed the columns of {self.path}"
                )
            return schema.jsonValue()

        stored_schema = self._schema()
        rows, schema = align_to_schema(rows, stored_schema)
        rows = rows.filter(is_in_dates(days, self.day_column))
        if not self._mirrors_input:
            # Rebalance to coalesce small partitions into few files and split large ones over tasks.
            rows = rows.hint("rebalance", self.day_column)
        replace_partitions(
            rows,
            self.path,
            self.day_column,
            days,
            self._format,
            self._options,
            clear_absent,
        )
        # Persist the merged schema so that readers do not have to open every file to infer it.
        if schema != stored_schema:
            self._schemas.update(check_schema_conflict)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for ``days``."""
        schema = self._schema() or self._declared
        if not schema:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        paths = [
            self._partition(day) for day in self.days() if days is None or day in days
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = (
            self.spark.read.format(self._format).schema(schema).options(**self._options)
        )
        return (
            reader.option("basePath", self.path)
            .load(paths)
            .select(quote_column_names(schema.names))
        )

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return list_partition_dates(self._folder, self.day_column)

    def _partition(self, day: date) -> str:
        return self._folder.child(f"{self.day_column}={day}")

    def _schema(self) -> StructType:
        record = self._schemas.last()
        return StructType.fromJson(record) if record else StructType()


def distinct_days(rows: DataFrame, day_column: str = "batch_date") -> list[date]:
    """Return the distinct non-null dates in a column, in ascending order.

    Collecting is safe because the result size is bounded by the date range, not the row count.
    """
    return sorted(day for (day,) in rows.select(day_column).distinct().collect() if day)
