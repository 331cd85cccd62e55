"""Streaming aggregations over consumption data. There is no watermark, so late rows are kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    min_by,
    size,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from wakeledger.functions.numbers import is_finite
from wakeledger.functions.times import to_utc_ntz
from wakeledger.plans.boiler import (
    MEASURES,
    RATE,
    Thresholds,
    boiler_history,
    is_boiler_line,
)
from wakeledger.plans.compliance import filter_identified_rows, report_status
from wakeledger.plans.consumption import REQUIRED_IDS, TEXT_FORMATS
from wakeledger.plans.generators import EVENT_KEY
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.keyed_table import KeyedTable
from wakeledger.sources.scratch import materialize, scratch_scope
from wakeledger.streaming.runner import start_stream
from wakeledger.streaming.sinks import AppendSink


class MachinesPerDay:
    """Tracks report status per vessel and day. A late report updates a missing day to ok."""

    KEY = ("imono", "vessel_name", "event_date")
    READS = (*KEY, "machine_id", "batch_date")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._days = KeyedTable(spark, f"{path}/days", self.KEY)

    def start(
        self, consumption_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        # The state per key is a set of machine codes, bounded by the fleet-wide code list.
        machine_count = size(collect_set("machine_id")).cast("bigint")
        daily_status_df = (
            filter_identified_rows(consumption_df)
            .groupBy(*self.KEY)
            .agg(
                machine_count.alias("machine_count"),
                report_status(machine_count).alias("report_status"),
                F.min("batch_date").alias("first_batch"),
                F.max("batch_date").alias("last_batch"),
            )
        )
        writer = daily_status_df.writeStream.outputMode("update").foreachBatch(
            self._days.upsert
        )
        return start_stream(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the current status of every vessel-day."""
        return self._days.read()


class BoilerWindows:
    """Aggregates boiler metrics per division over sliding windows starting each UTC midnight."""

    READS = (*REQUIRED_IDS, *TEXT_FORMATS, "span_name", "division", RATE, "batch_date")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: int = 7,
        thresholds: Thresholds = Thresholds(),
    ):
        self.spark = spark
        self.path = path
        self.days = days
        self.thresholds = thresholds
        self._windows = KeyedTable(
            spark, f"{path}/windows", ["window_start", "division"]
        )

    def start(
        self, consumption_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        windowed_df = (
            boiler_history(consumption_df.select(*self.READS).filter(is_finite(RATE)))
            .groupBy(window("event_datetime", f"{self.days} days", "1 day"), "division")
            .agg(
                count("*").alias("readings"),
                count_if(col(RATE) > self.thresholds.firing_rate).alias(
                    "firing_readings"
                ),
                avg(RATE).alias("mean_rate"),
                F.max(RATE).alias("max_rate"),
            )
            .select(
                to_utc_ntz(col("window.start")).cast("date").alias("window_start"), "*"
            )
            .drop("window")
        )
        writer = windowed_df.writeStream.outputMode("update").foreachBatch(
            self._windows.upsert
        )
        return start_stream(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the current metrics for every window."""
        return self._windows.read()


class BoilerAlerts:
    """Emits one alert per event with avoidable boiler use, deduplicating redelivered events.

    Spark's keyed state tracks the batch dates on which each event was sent, so a micro-batch only
    scans those partitions for existing alerts.
    """

    READS = (*EVENT_KEY, "span_name", "machine_id", *MEASURES, "batch_date")

    def __init__(
        self, spark: SparkSession, path: str, thresholds: Thresholds = Thresholds()
    ):
        self.spark = spark
        self.path = path
        self.thresholds = thresholds
        self._alerts = AppendSink(spark, f"{path}/alerts", by="batch_date")

    def start(
        self, consumption_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Deliveries must arrive complete and in date order."""
        date_asc_rate_desc = struct("batch_date", -col(RATE))
        events_df = (
            consumption_df.filter(is_boiler_line() & self.thresholds.all_exceeded())
            .dropna(subset=EVENT_KEY)
            .groupBy(EVENT_KEY)
            .agg(
                F.min("batch_date").alias("batch_date"),
                min_by(RATE, date_asc_rate_desc).alias(RATE),
                collect_set("batch_date").alias("sent_on"),
            )
        )
        writer = events_df.writeStream.outputMode("update").foreachBatch(self._raise)
        return start_stream(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return all alerts, each with its triggering batch and its maximum rate in that batch."""
        return self._alerts.read()

    def _raise(self, events_df: DataFrame, batch_id: int) -> None:
        # State is only committed when the batch is evaluated, so materialize it even on a replay.
        with scratch_scope(self.spark):
            events_df = materialize(events_df)
            if batch_id:
                batch_dates = distinct_days(
                    events_df.select(explode("sent_on").alias("batch_date"))
                )
                existing_alerts_df = self._alerts.read(batch_dates, before=batch_id)
                events_df = events_df.join(
                    existing_alerts_df, list(EVENT_KEY), "left_anti"
                )
            self._alerts.append(events_df.drop("sent_on"), batch_id)
