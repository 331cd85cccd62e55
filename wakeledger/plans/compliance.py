"""Daily reporting compliance per vessel: the ledger and the missing-report matrix."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    least,
    map_from_arrays,
    map_values,
    map_zip_with,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from wakeledger.functions.times import format_day_first
from wakeledger.functions.values import array_literal
from wakeledger.operators.skew import fan_out_join
from wakeledger.plans.consumption import get_dated_rows
from wakeledger.schemas import BIGINT, BOOLEAN, DATE, TEXT, build_schema
from wakeledger.sources.scratch import materialize

OK, MISSING = "ok", "missing"
RUN_VESSEL_KEY = ["batch_date", "imono"]
MATRIX_VESSEL_KEY = ["division", "imono", "vessel_name"]
MATRIX_CELLS_SCHEMA = build_schema(
    division=TEXT,
    imono=BIGINT,
    vessel_name=TEXT,
    event_date=DATE,
    ledger_rows=BIGINT,
    report_status=TEXT,
    highlight=BOOLEAN,
)


def report_status(machine_count: Column) -> Column:
    """Return ``ok`` if at least one machine was reported, otherwise ``missing``."""
    return when(machine_count > 0, OK).otherwise(MISSING)


def filter_identified_rows(consumption: DataFrame) -> DataFrame:
    """Keep the consumption rows that count as reports: those with a vessel number, name and date."""
    return get_dated_rows(consumption.filter("vessel_name IS NOT NULL"))


def machines_per_day(consumption: DataFrame) -> DataFrame:
    """Count distinct machines by run, vessel, reported name and event date.

    Machine codes are first aggregated into one bitmask per range of 64. This is exact for any
    codes, and shuffles one row per vessel-day where a distinct count would shuffle one per machine.
    """
    group_keys = [*RUN_VESSEL_KEY, "reported_name", "event_date"]
    return (
        filter_identified_rows(consumption)
        .withColumnRenamed("vessel_name", "reported_name")
        .groupBy(*group_keys, shiftright("machine_id", 6))
        .agg(expr("bit_or(shiftleft(1L, int(machine_id & 63))) AS machines"))
        .groupBy(group_keys)
        .agg(expr("zeroifnull(sum(bit_count(machines))) AS machine_count"))
    )


def ledger(consumption: DataFrame, roster: DataFrame) -> DataFrame:
    """Left-join the roster to the days each vessel reported in that run, and add ``report_status``.

    The join key is skewed: many vessels report under one placeholder number, so a single roster
    row can match a large part of a run. Extra roster columns are preserved.
    """
    joined_df = fan_out_join(
        roster, (materialize(machines_per_day(consumption)), RUN_VESSEL_KEY)
    )
    return joined_df.withColumn("report_status", report_status(col("machine_count")))


def get_missing_as_of(ledger_df: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """For each ``snapshot_date``, return the ``missing`` rows of all runs on or before that date."""
    later_dates = F.filter(
        array_literal(snapshot_dates, "date"), lambda day: day >= col("batch_date")
    )
    missing_df = ledger_df.filter(col("report_status") == MISSING)
    return missing_df.withColumn("snapshot_date", explode(later_dates))


def build_reported_cells(ledger_df: DataFrame, with_silent: bool = False) -> DataFrame:
    """Build one row per vessel, with a ``cells`` entry for each day that has ledger rows.

    Vessels that never reported are included, with empty ``cells``, only if ``with_silent`` is set.
    """
    required_cols = (
        MATRIX_VESSEL_KEY if with_silent else [*MATRIX_VESSEL_KEY, "event_date"]
    )
    cell = when(
        col("event_date").isNotNull(), struct("event_date", "ledger_rows", "ok")
    )
    return (
        ledger_df.dropna(subset=required_cols)
        .groupBy(*MATRIX_VESSEL_KEY, "event_date")
        .agg(
            count("*").alias("ledger_rows"),
            bool_and(col("report_status") == OK).alias("ok"),
        )
        .groupBy(MATRIX_VESSEL_KEY)
        .agg(collect_list(cell).alias("cells"))
    )


def merge_cells(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge the `build_reported_cells` outputs for two parts of a ledger.

    A vessel's cells are merged by date only if the dates overlap; otherwise they are concatenated.
    """

    def alias_cells(df: DataFrame, name: str) -> DataFrame:
        return df.select(*MATRIX_VESSEL_KEY, col("cells").alias(name))

    def index_by_date(name: str) -> Column:
        return map_from_arrays(f"{name}.event_date", name)

    def merge_cell(day: Column, stored_cell: Column, new_cell: Column) -> Column:
        row_count = zeroifnull(stored_cell["ledger_rows"]) + zeroifnull(
            new_cell["ledger_rows"]
        )
        ok = least(stored_cell["ok"], new_cell["ok"])
        return struct(
            day.alias("event_date"), row_count.alias("ledger_rows"), ok.alias("ok")
        )

    merged_by_date = map_values(
        map_zip_with(index_by_date("stored"), index_by_date("new"), merge_cell)
    )
    dates_overlap = arrays_overlap("stored.event_date", "new.event_date")
    merged = when(dates_overlap, merged_by_date).otherwise(concat("stored", "new"))
    return (
        alias_cells(stored_df, "stored")
        .join(alias_cells(new_df, "new"), MATRIX_VESSEL_KEY, "full")
        .select(*MATRIX_VESSEL_KEY, coalesce(merged, "stored", "new").alias("cells"))
    )


@dataclass(frozen=True)
class ComplianceMatrix:
    """A vessel-by-day matrix. A cell is ``ok`` if it has ledger rows and all of them are ``ok``.

    Each vessel is one row with an array of one cell per day. The calendar bounds the array's size,
    and missing days are filled in within the array, which avoids a cross join of vessels and days.
    The days are held in the single row of ``calendar``, so query plans do not grow with their number.
    """

    vessels: DataFrame
    calendar: DataFrame

    @classmethod
    def of(cls, ledger_df: DataFrame, dense: bool = False) -> ComplianceMatrix:
        """Build the matrix from the ledger rows that have both a vessel and an event date.

        If ``dense`` is set, also include vessels that never reported and days with no reports.
        """
        return cls.of_cells(
            materialize(build_reported_cells(ledger_df, with_silent=dense)), dense
        )

    @classmethod
    def of_cells(cls, cells_df: DataFrame, dense: bool = False) -> ComplianceMatrix:
        """Build the matrix from the materialized output of `build_reported_cells`."""
        days_expr = (
            "sequence(min(day), max(day))" if dense else "sort_array(collect_set(day))"
        )
        calendar = cells_df.select(explode("cells.event_date").alias("day")).selectExpr(
            f"coalesce({days_expr}, array()) AS days"
        )
        missing_cells = transform(
            array_except("days", "cells.event_date"),
            lambda day: struct(
                day.alias("event_date"), expr("0L AS ledger_rows"), expr("false AS ok")
            ),
        )
        df = cells_df.withColumn("days", calendar.scalar())
        return cls(
            df.withColumn("cells", sort_array(concat("cells", missing_cells))), calendar
        )

    def labels(self) -> Column:
        """Return an array with the ``dd-MM-yyyy`` header of each day."""
        return self.calendar.select(
            transform("days", lambda day: format_day_first(day))
        ).scalar()

    def statuses(self) -> Column:
        """Return an array with a vessel's status, ``ok`` or ``missing``, for each day."""
        return transform("cells.ok", _to_status_label)

    def long(self, **extra_cols: Column) -> DataFrame:
        """Explode to one row per cell, with ``highlight`` set on those a report should show in red.

        ``extra_cols`` are computed once per vessel, before the cells are exploded.
        """
        vessel_cols = *MATRIX_VESSEL_KEY, *extra_cols
        cells_df = self.vessels.withColumns(extra_cols).select(
            *vessel_cols, inline("cells")
        )
        return cells_df.select(
            *vessel_cols,
            "event_date",
            "ledger_rows",
            _to_status_label(col("ok")).alias("report_status"),
            (~col("ok")).alias("highlight"),
        )

    def summary(self) -> DataFrame:
        """Return one row per vessel with its cells as text and status counts, in a fixed schema."""
        cells = zip_with(
            "labels", self.statuses(), lambda day, status: concat_ws("=", day, status)
        )
        return self.vessels.withColumn("labels", self.labels()).select(
            *MATRIX_VESSEL_KEY,
            array_join(cells, ",").alias("cells"),
            expr("bigint(size(array_remove(cells.ok, false))) AS ok_days"),
            expr("bigint(size(array_remove(cells.ok, true))) AS missing_days"),
        )


def _to_status_label(ok: Column) -> Column:
    return when(ok, OK).otherwise(MISSING)
