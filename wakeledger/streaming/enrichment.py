"""Incrementally join the report, engine and feed-rate streams, however late a match arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from wakeledger.concurrency import run_concurrently
from wakeledger.operators.skew import fan_out_join
from wakeledger.plans.extract import engine_readings, feed_readings
from wakeledger.plans.reports import FEED_KEY, filter_by_event_type
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.scratch import materialize, scratch_scope
from wakeledger.streaming.runner import start_stream
from wakeledger.streaming.sinks import AppendSink


class IncrementalJoin:
    """An inner join of two append-only tables that emits only the new matches of each micro-batch.

    Spark's stream-stream join processes all rows for a key in one task. Here both sides are
    persisted and each micro-batch is joined to them with a batch join that splits skewed keys. If
    the tables are partitioned ``by`` a date column, only the micro-batch's partitions are read.
    Otherwise, reads are limited to its range of the first join key.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], by: str | None = None
    ):
        self.spark = spark
        self._keys = keys
        self._by = by
        self._left = AppendSink(spark, f"{path}/left", by)
        self._right = AppendSink(spark, f"{path}/right", by)

    def add(self, left_df: DataFrame, right_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch to both sides and return the matches with at least one new row."""
        run_concurrently(
            self.spark,
            lambda: self._left.append(left_df, batch_id),
            lambda: self._right.append(right_df, batch_id),
        )
        left_matches_df = self._pairs(left_df, self._near(self._right, left_df))
        right_matches_df = self._pairs(
            self._near(self._left, right_df, before=batch_id), right_df
        )
        return materialize(left_matches_df.unionByName(right_matches_df))

    def _near(
        self, sink: AppendSink, batch_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        if self._by:
            return sink.read(distinct_days(batch_df, self._by), before)
        join_key = col(self._keys[0])
        min_key, max_key = batch_df.agg(F.min(join_key), F.max(join_key)).first()
        return sink.read(before=before).filter(join_key.between(min_key, max_key))

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        joined_df = fan_out_join(
            left_df, (right_df.withColumn("_matched", lit(True)), self._keys)
        )
        return joined_df.filter("_matched").drop("_matched")


class EnrichedReports:
    """Joins each report to its engine and feed-rate readings, regardless of arrival order."""

    COLUMNS = ("eventid", "imono", "reporttime", "spantype", "aveoutput", "feed_rate")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._with_rates = IncrementalJoin(
            spark, f"{path}/rates", ["day", *FEED_KEY], by="day"
        )
        self._with_outputs = IncrementalJoin(spark, f"{path}/outputs", ["eventid"])
        self._enriched = AppendSink(spark, f"{path}/reports")

    def start(
        self,
        noon_reports_df: DataFrame,
        engine_info_df: DataFrame,
        feed_rate_df: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over the three inputs, or resume it from its checkpoint."""
        day = expr("date(reporttime) AS day")
        reports_df = filter_by_event_type(noon_reports_df).dropna(
            subset=["eventid", *FEED_KEY]
        )
        rates_df = feed_readings(feed_rate_df).dropna(subset=FEED_KEY)
        outputs_df = engine_readings(engine_info_df).dropna(subset=["eventid"])
        combined_df = (
            reports_df.select(
                struct("eventid", *FEED_KEY, "spantype", day).alias("report")
            )
            .unionByName(
                rates_df.select(struct("*", day).alias("rate")),
                allowMissingColumns=True,
            )
            .unionByName(
                outputs_df.select(struct("*").alias("output")), allowMissingColumns=True
            )
        )
        writer = combined_df.writeStream.foreachBatch(self._update)
        return start_stream(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the joined rows from all completed micro-batches."""
        return self._enriched.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            materialized_df = materialize(batch_df)
            reports_df, rates_df, outputs_df = (
                materialized_df.filter(col(source).isNotNull()).select(f"{source}.*")
                for source in materialized_df.columns
            )
            with_rates_df = self._with_rates.add(reports_df, rates_df, batch_id)
            enriched_df = self._with_outputs.add(with_rates_df, outputs_df, batch_id)
            self._enriched.append(enriched_df.select(*self.COLUMNS), batch_id)
