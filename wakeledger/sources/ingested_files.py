"""Storage for records from CSV files that arrive incrementally and may be redelivered."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeledger.concurrency import run_concurrently
from wakeledger.operators.skew import lookup_join
from wakeledger.sources.csv_files import CsvInput
from wakeledger.sources.keyed_table import KeyedTable

_DELIVERY_COLUMN = "file_delivery"


class IngestedFiles:
    """A typed ``rows`` table and a ``quarantine`` table, both partitioned by delivery.

    A file index maps each file to the delivery with its current records. The index is written
    last, which makes each delivery atomic. A redelivered file replaces only its own records, and
    only if it loads successfully.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = KeyedTable(spark, f"{path}/files", ["file_name"])

    def add(self, csv_input: CsvInput) -> None:
        """Append a delivery as a new partition and update the file index."""
        delivery_id = f"d{uuid.uuid4().hex}"
        partition = f"{_DELIVERY_COLUMN}={delivery_id}"
        run_concurrently(
            self.spark,
            lambda: csv_input.rows().write.parquet(f"{self.path}/rows/{partition}"),
            lambda: csv_input.skipped().write.parquet(
                f"{self.path}/quarantine/{partition}"
            ),
        )
        loaded_files_df = csv_input.files.filter("fault IS NULL")
        self._files.upsert(
            loaded_files_df.select(
                "file_name", lit(delivery_id).alias(_DELIVERY_COLUMN)
            )
        )

    def read(self) -> DataFrame:
        """Return the current records of every file, merging schemas across deliveries."""
        df = self.spark.read.option("mergeSchema", "true").parquet(f"{self.path}/rows")
        current_df = lookup_join(
            df, self._files.read(), ["file_name", _DELIVERY_COLUMN], "left_semi"
        )
        return current_df.drop(_DELIVERY_COLUMN)

    def quarantine(self) -> DataFrame:
        """Return the skipped files and records from all deliveries, with the reason for each."""
        return self.spark.read.parquet(f"{self.path}/quarantine")
