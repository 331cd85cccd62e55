"""Streaming aggregations over noon reports. Late-arriving reports are never dropped."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wakeledger.functions.durations import (
    SECONDS_PER_HOUR,
    seconds_between,
    span_seconds,
    to_hours,
)
from wakeledger.operators.skew import lookup_join
from wakeledger.operators.timeline import Timeline
from wakeledger.plans.hours import compute_booked_seconds
from wakeledger.plans.reports import (
    REPORT_ORDER,
    filter_with_vessel_and_time,
    filter_by_event_type,
)
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.keyed_table import KeyedTable
from wakeledger.sources.scratch import materialize, scratch_scope
from wakeledger.streaming.runner import start_stream
from wakeledger.streaming.sinks import AppendSink

VESSEL_DAY_KEY = ["imono", "day"]

# Totals within a period, plus the boundary values needed to merge it with adjacent periods.
_SUMMARY_COLUMNS = (
    "reports",
    "seconds",
    "first_span",
    "last_reporttime",
    "last_spantype",
)


class PropellingTotals:
    """Incrementally maintains total propelling hours per vessel.

    A late report changes the time booked by the next report, so all reports are stored,
    partitioned by day. Daily summaries are partitioned by month, and monthly summaries are nested
    in each vessel's totals row. A micro-batch reads and re-aggregates only the affected days and
    months; other partitions are never scanned.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._reports = AppendSink(spark, f"{path}/reports", by="day")
        self._days = AppendSink(spark, f"{path}/days", by="month")
        self._totals = KeyedTable(spark, f"{path}/totals", ["imono"])

    def start(
        self, noon_reports: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over noon reports."""
        reports = filter_with_vessel_and_time(
            filter_by_event_type(noon_reports)
        ).selectExpr(
            "imono", "date(reporttime) AS day", *REPORT_ORDER, "spantime", "spantype"
        )
        writer = reports.writeStream.foreachBatch(self._update)
        return start_stream(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the current totals, with the time and span type of each vessel's latest report."""
        return self._totals.read().drop("months")

    def _update(self, reports: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            batch_df = materialize(reports)
            days = distinct_days(batch_df, "day")
            self._reports.append(batch_df, batch_id)
            keys_df = batch_df.select(VESSEL_DAY_KEY).distinct()
            affected = lookup_join(
                self._reports.read(days), keys_df, VESSEL_DAY_KEY, "left_semi"
            )
            metadata = {
                "month": trunc("day", "month"),
                "batch_id": lit(batch_id).cast("bigint"),
            }
            self._days.append(_summarise_days(affected).withColumns(metadata), batch_id)

            daily_versions = self._days.read({day.replace(day=1) for day in days})
            vessels = batch_df.select("imono").distinct()
            daily_df = _latest(
                daily_versions.join(vessels, "imono", "left_semi"), "month", "day"
            )
            monthly_df = _merge_summaries(daily_df, ["imono", "month"], "day").drop(
                "periods"
            )
            existing_df = self._totals.matching(vessels, before=batch_id)
            self._totals.upsert(
                _update_vessel_totals(monthly_df, existing_df), batch_id
            )


def _summarise_days(reports: DataFrame) -> DataFrame:
    sort_key = struct(*REPORT_ORDER)
    return (
        Timeline.of(reports, VESSEL_DAY_KEY, REPORT_ORDER)
        .previous(last_span_type="spantype")
        .with_columns(span=span_seconds(col("spantime")))
        .rows()
        .groupBy(VESSEL_DAY_KEY)
        .agg(
            count("*").alias("reports"),
            F.sum(compute_booked_seconds("last_span_type", col("span"))).alias(
                "seconds"
            ),
            min_by("span", sort_key).alias("first_span"),
            F.max("reporttime").alias("last_reporttime"),
            max_by("spantype", sort_key).alias("last_spantype"),
        )
    )


def _latest(summaries: DataFrame, *period_cols: str) -> DataFrame:
    latest_values = (max_by(name, "batch_id").alias(name) for name in _SUMMARY_COLUMNS)
    return summaries.groupBy("imono", *period_cols).agg(*latest_values)


def _merge_summaries(
    summaries: DataFrame, keys: list[str], period_col: str
) -> DataFrame:
    """Roll up consecutive period summaries per key. The calendar bounds the size of ``periods``."""
    prev_type = lag("last_spantype").over(Window.partitionBy(keys).orderBy(period_col))
    return (
        summaries.withColumn(
            "opening_seconds", compute_booked_seconds(prev_type, col("first_span"))
        )
        .groupBy(keys)
        .agg(
            F.sum("reports").alias("reports"),
            (F.sum("seconds") + F.sum("opening_seconds")).alias("seconds"),
            min_by("first_span", period_col).alias("first_span"),
            F.max("last_reporttime").alias("last_reporttime"),
            max_by("last_spantype", period_col).alias("last_spantype"),
            collect_list(struct(period_col, *_SUMMARY_COLUMNS)).alias("periods"),
        )
    )


def _update_vessel_totals(
    monthly_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Recompute vessel totals, with ``monthly_df`` replacing matching months in ``existing_df``."""
    if existing_df is not None:
        old_df = existing_df.select("imono", inline("months"), lit(0).alias("batch_id"))
        monthly_df = _latest(
            monthly_df.withColumn("batch_id", lit(1)).unionByName(old_df), "month"
        )
    return _merge_summaries(monthly_df, ["imono"], "month").select(
        "imono",
        "reports",
        to_hours(col("seconds")).alias("total_hours"),
        "last_reporttime",
        "last_spantype",
        col("periods").alias("months"),
    )


class ReportingGaps:
    """Tracks each vessel's reporting gaps longer than ``min_gap_hours``, up to ``horizon``.

    New reports can only shrink gaps, so the only state needed per vessel is its intervals of
    regular reporting. Each micro-batch is merged into those intervals; raw reports are not stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon: datetime, min_gap_hours: int = 48
    ):
        if min_gap_hours < 24:
            raise ValueError("silent_hours must be at least 24")
        self.spark = spark
        self.path = path
        self._horizon = lit(str(horizon)).cast("timestamp_ntz")
        self._silent_seconds = min_gap_hours * SECONDS_PER_HOUR
        self._vessels = KeyedTable(spark, f"{path}/gaps", ["imono"])

    def start(
        self, noon_reports: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over noon reports."""
        reports = filter_with_vessel_and_time(filter_by_event_type(noon_reports))
        times_df = reports.filter(col("reporttime") < self._horizon).select(
            "imono", "reporttime"
        )
        writer = times_df.writeStream.foreachBatch(self._update)
        return start_stream(self.spark, writer, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return the current gaps. ``gap_end`` is null for a gap still open at the horizon."""
        return self._vessels.read().select("imono", inline("gaps"))

    def _update(self, times_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Gaps exceed 24 hours, so only the first and last report of each day are needed.
            bounds = F.min("reporttime").alias("first"), F.max("reporttime").alias(
                "last"
            )
            daily_df = times_df.groupBy("imono", expr("date(reporttime) AS day")).agg(
                *bounds
            )
            intervals = materialize(daily_df.drop("day"))
            existing_df = self._vessels.matching(
                intervals.select("imono"), before=batch_id
            )
            if existing_df is not None:
                intervals = intervals.union(
                    existing_df.select("imono", inline("stretches"))
                )
            self._vessels.upsert(self._with_gaps(self._merged(intervals)), batch_id)

    def _merged(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("imono").orderBy("first", "last")
        prev_max_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_interval = (
            seconds_between(prev_max_end, col("first")) > self._silent_seconds
        )
        return (
            intervals.withColumn("resumes", is_new_interval)
            .withColumn("stretch", count_if("resumes").over(window))
            .groupBy("imono", "stretch")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )

    def _with_gaps(self, intervals: DataFrame) -> DataFrame:
        next_start = lead("first").over(Window.partitionBy("imono").orderBy("first"))
        gap_seconds = seconds_between(col("last"), coalesce("gap_end", self._horizon))
        gap = struct(
            col("last").alias("gap_start"),
            "gap_end",
            to_hours(gap_seconds).alias("gap_hours"),
        )
        return (
            intervals.withColumn("gap_end", next_start)
            .groupBy("imono")
            .agg(
                collect_list(struct("first", "last")).alias("stretches"),
                collect_list(when(gap_seconds > self._silent_seconds, gap)).alias(
                    "gaps"
                ),
            )
        )
