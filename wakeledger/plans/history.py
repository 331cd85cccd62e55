"""Merging daily increments into the hours history.

An increment is a fresh extract of the last few days. Its cutoff is its earliest report time, and
it overwrites all rows from that cutoff onward, for all vessels. This is how late-arriving,
corrected and deleted reports are restated.

All increments are applied in a single pass rather than sequentially. A row is retained after a run
if and only if it is earlier than the cutoff of every later increment. All rows preceding a
retained row are also retained, so hours can be booked from the retained rows alone.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from wakeledger.columns import restore_headers
from wakeledger.functions.durations import (
    parse_duration,
    parse_loose_duration,
    span_seconds,
    to_hours,
    to_seconds,
)
from wakeledger.functions.text import empty_to_null
from wakeledger.functions.times import (
    HISTORY_TIME_TEXT,
    LOCAL_TIME_TEXT,
    SPAN_TIME_TEXT,
)
from wakeledger.functions.values import array_literal, nulls_last_key
from wakeledger.operators.timeline import Timeline
from wakeledger.plans.hours import compute_booked_seconds, format_booked_span
from wakeledger.plans.reports import REPORT_ORDER
from wakeledger.schemas import DATE, FULL_HOURS_HISTORY, LOCAL_TIME, build_schema
from wakeledger.sources.scratch import materialize
from wakeledger.sources.tables import create_literal_df

VERSION = "version"
BOOKED_COLUMNS = ("last_span_type", "prop_hours", "hours", "cumulative_hours")

# Where present, these order the running sum for rows that tie on all columns affecting their hours.
_FINAL_TIEBREAKERS = ("vesselname", "aveoutput", "feed_rate", "remarks")
_CLOSING_ORDER = (*REPORT_ORDER, "spantype")

Cutoffs = dict[date, datetime]


class IncrementSummary(NamedTuple):
    """An increment's row count, count of rows with a non-null vessel, and cutoff, if any."""

    row_count: int = 0
    vessel_rows: int = 0
    cutoff: datetime | None = None


@dataclass(frozen=True)
class BookingRules:
    """Options for booking hours on the rows of an increment.

    Without ``carry_over``, a vessel's first row in an increment has no previous report and books
    zero hours. With it, the vessel's last row before the cutoff serves as the previous report.

    Ties on time and ID are broken by ``tie_columns`` if given, otherwise by span type and
    duration.
    """

    carry_over: bool = False
    tie_columns: Sequence[str] = ()


def import_history(hours_history: DataFrame) -> DataFrame:
    """Parse the raw opening history. Unparseable times become null; unparseable durations, 0 hours."""
    return hours_history.withColumns(
        {
            "reporttime": HISTORY_TIME_TEXT.parse(col("reporttime")),
            "prophours": empty_to_null("prophours"),
            "hours": zeroifnull(to_hours(parse_duration(col("prophours")))),
        }
    ).withColumnsRenamed({"feedrate": "feed_rate", "prophours": "prop_hours"})


def recompute_hours(history: DataFrame) -> DataFrame:
    """Recompute the hours and running totals of a 20-column history from its durations alone.

    The source values may be rounded, stale or include years that have since been truncated, so
    they are only kept for reference, as ``stated_hours`` and ``stated_total``. A missing or
    unparseable duration books zero hours, and a row without a vessel has a total of 0. Ties on
    time and ID are broken by the remaining columns, starting with ``remarks``.
    """
    excluded_columns = "imono", *REPORT_ORDER, "hours", "cumulative_hours"
    tiebreakers = [
        "remarks",
        *(name for name in FULL_HOURS_HISTORY.names if name not in excluded_columns),
    ]
    parsed_df = history.withColumns(
        {
            "stated_hours": "hours",
            "stated_total": "cumulative_hours",
            "_seconds": zeroifnull(parse_loose_duration(col("prop_hours"))),
        }
    )
    return (
        Timeline.of(parsed_df, ["imono"], REPORT_ORDER)
        .running_sum(tiebreakers, _total=col("_seconds"))
        .with_columns(
            hours=to_hours(col("_seconds")), cumulative_hours=_compute_total_hours()
        )
        .rows()
        .drop("_seconds", "_total")
    )


def count_unparseable_values(hours_history: DataFrame) -> dict[str, int]:
    """Count the unparseable ``times`` and ``durations`` in the opening history."""
    raw_time = col("reporttime")
    raw_duration = col("prophours")
    counts_df = hours_history.agg(
        count_if(HISTORY_TIME_TEXT.rejects(raw_time)).alias("times"),
        count_if((raw_duration != "") & parse_duration(raw_duration).isNull()).alias(
            "durations"
        ),
    )
    return counts_df.first().asDict()


def import_increments(report_increments: DataFrame) -> DataFrame:
    """Parse the time columns of raw increments. Unparseable values become null rather than raising."""
    return report_increments.withColumns(
        {
            "reporttime": LOCAL_TIME_TEXT.parse(col("reporttime")),
            "spantime": SPAN_TIME_TEXT.parse(col("spantime")),
        }
    )


def compute_increment_stats(increments: DataFrame) -> DataFrame:
    """Aggregate the `IncrementSummary` fields to one row per ``batch_date``, whatever the volume."""
    return increments.groupBy("batch_date").agg(
        count("*").alias("row_count"),
        count("imono").alias("vessel_rows"),
        expr("min(if(imono IS NULL, NULL, reporttime)) AS cutoff"),
    )


def add_cutoff(increments: DataFrame) -> DataFrame:
    """Add each increment's ``cutoff`` to its rows."""
    cutoffs_df = compute_increment_stats(increments).select("batch_date", "cutoff")
    return increments.join(broadcast(cutoffs_df), "batch_date")


def summarise_increments(increments: DataFrame) -> dict[date, IncrementSummary]:
    """Collect `compute_increment_stats` into a dict keyed by run date, in date order."""
    stats_rows = sorted(compute_increment_stats(increments).collect())
    return {run_date: IncrementSummary(*summary) for run_date, *summary in stats_rows}


def get_cutoffs(summaries: dict[date, IncrementSummary]) -> Cutoffs:
    """Return each run's cutoff, in date order. Runs without a cutoff are no-ops and are omitted."""
    return {
        run_date: summary.cutoff
        for run_date, summary in summaries.items()
        if summary.cutoff
    }


def before(timestamp: datetime) -> str:
    """Build a SQL predicate for rows before ``timestamp``. These strings sort chronologically."""
    return f"reporttime < TIMESTAMP_NTZ '{timestamp.isoformat(' ', 'microseconds')}'"


def build_retention_predicate(cutoffs: Cutoffs) -> str:
    """Build a SQL predicate for the history rows that none of these increments overwrites."""
    return before(min(cutoffs.values())) if cutoffs else "true"


def select_balance_rows(history: DataFrame) -> DataFrame:
    """Select the columns needed to book later rows: vessel, sort key, span type and exact seconds."""
    return _add_exact_seconds(history).select("imono", *_CLOSING_ORDER, "_seconds")


def closing_rows(balance: DataFrame, *keys: str) -> DataFrame:
    """Reduce `select_balance_rows` output to each vessel's last row, with its total seconds."""
    return (
        balance.groupBy(*keys, "imono")
        .agg(
            F.max(nulls_last_key(*_CLOSING_ORDER)).alias("last"),
            F.sum("_seconds").alias("_seconds"),
        )
        .select(
            *keys, "imono", *(f"last.{name}" for name in _CLOSING_ORDER), "_seconds"
        )
    )


def get_added_rows(
    increments: DataFrame, cutoffs: Cutoffs, versions: Sequence[date] = (date.max,)
) -> DataFrame:
    """Return the increment rows retained as of each run in ``versions``, tagged with that version."""
    limits_df = create_literal_df(
        increments.sparkSession,
        (
            (run_date, version, limit)
            for version in versions
            for run_date, limit in _compute_retention_limits(cutoffs, version).items()
            if run_date
        ),
        build_schema(batch_date=DATE, **{VERSION: DATE}, _until=LOCAL_TIME),
    )
    joined_df = increments.filter("imono IS NOT NULL").join(
        broadcast(limits_df), "batch_date"
    )
    return _filter_before_limit(joined_df).select(*increments.columns, VERSION)


def splice(
    history: DataFrame,
    increments: DataFrame,
    cutoffs: Cutoffs | None = None,
    rules: BookingRules = BookingRules(),
) -> DataFrame:
    """Return the full history after applying the increments in ``cutoffs`` (all by default).

    Columns are matched by name and all pass through. A history that already has its running
    totals is neither shuffled nor sorted.
    """
    if cutoffs is None:
        cutoffs = get_cutoffs(summarise_increments(increments))
    if "cumulative_hours" in history.columns:
        added_df = book_added_rows(
            history, increments, cutoffs, [date.max], rules
        ).drop(VERSION)
        return added_df.unionByName(
            history.filter(build_retention_predicate(cutoffs)), allowMissingColumns=True
        )
    booked_df = _book_hours(
        _build_unbooked_history(history, increments, cutoffs), ["imono"], rules
    )
    return booked_df.select(_get_history_columns(history, increments))


def book_added_rows(
    history: DataFrame,
    increments: DataFrame,
    cutoffs: Cutoffs,
    versions: Sequence[date],
    rules: BookingRules = BookingRules(),
    balance: DataFrame | None = None,
) -> DataFrame:
    """Return `get_added_rows` with hours and with running totals that continue from ``history``.

    The history is reduced to one closing row per vessel, so only the new rows are sorted. If
    ``balance`` provides its pre-aggregated `select_balance_rows`, the history is not scanned.
    """
    balance = select_balance_rows(history) if balance is None else balance
    closing_df = _get_closing_rows_by_version(balance, cutoffs, versions)
    combined_df = materialize(
        _union_kept_and_added(closing_df, get_added_rows(increments, cutoffs, versions))
    )
    return (
        _book_hours(combined_df, [VERSION, "imono"], rules)
        .filter("_run IS NOT NULL")
        .unionByName(history.limit(0), allowMissingColumns=True)
        .select(*_get_history_columns(history, increments), VERSION)
    )


def lost_hours(history: DataFrame, increments: DataFrame) -> DataFrame:
    """Compute each vessel's booked hours with and without carry-over, and the difference."""
    unbooked_df = _build_unbooked_history(
        history, increments, get_cutoffs(summarise_increments(increments))
    )
    booked_seconds = col("booked")
    carried_seconds = col("carried")
    return (
        _add_previous_report(unbooked_df, ["imono"], BookingRules())
        .with_columns(
            booked=_seconds(carry_over=False), carried=_seconds(carry_over=True)
        )
        .rows()
        .groupBy("imono")
        .agg(
            count("*").alias("reports"),
            to_hours(F.sum(booked_seconds)).alias("booked_hours"),
            to_hours(F.sum(carried_seconds)).alias("carried_hours"),
            to_hours(F.sum(carried_seconds) - F.sum(booked_seconds)).alias(
                "lost_hours"
            ),
            count_if(carried_seconds > booked_seconds).alias("reports_affected"),
        )
    )


def _compute_retention_limits(
    cutoffs: Cutoffs, version: date
) -> dict[date | None, datetime | None]:
    """Map each run up to ``version``, and the history (key None), to the earliest later cutoff."""
    limits, earliest_cutoff = {}, None
    for run_date in sorted(
        (run_date for run_date in cutoffs if run_date <= version), reverse=True
    ):
        limits[run_date] = earliest_cutoff
        earliest_cutoff = min(cutoffs[run_date], earliest_cutoff or datetime.max)
    return limits | {None: earliest_cutoff}


def _filter_before_limit(df: DataFrame) -> DataFrame:
    return df.filter("_until IS NULL OR reporttime < _until").drop("_until")


def _add_exact_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("_seconds", to_seconds(col("hours")))


def _compute_total_hours() -> Column:
    return when(col("imono").isNotNull(), to_hours(col("_total"))).otherwise(0.0)


def _get_history_columns(
    history: DataFrame, increments: DataFrame
) -> list[Column | str]:
    input_fields = {
        field.name.lower(): field for field in (*increments.schema, *history.schema)
    }
    passthrough_fields = [
        field for name, field in input_fields.items() if name not in BOOKED_COLUMNS
    ]
    return [*restore_headers(passthrough_fields), *BOOKED_COLUMNS]


def _get_closing_rows_by_version(
    balance: DataFrame, cutoffs: Cutoffs, versions: Sequence[date]
) -> DataFrame:
    """Return each vessel's last retained row per version, with its total retained seconds.

    Most versions retain the same history rows, so rows are aggregated once per retention limit.
    """
    versions_by_limit = defaultdict(list)
    for version in versions:
        versions_by_limit[_compute_retention_limits(cutoffs, version)[None]].append(
            version
        )
    limits = posexplode(array_literal(versions_by_limit, "timestamp_ntz")).alias(
        "_limit", "_until"
    )
    version = explode(
        array_literal(versions_by_limit.values(), "array<date>")[col("_limit")]
    )
    closing_df = closing_rows(
        _filter_before_limit(balance.select("*", limits)), "_limit"
    )
    return closing_df.withColumn(VERSION, version).drop("_limit")


def _build_unbooked_history(
    history: DataFrame, increments: DataFrame, cutoffs: Cutoffs
) -> DataFrame:
    retained_df = _add_exact_seconds(history.filter(build_retention_predicate(cutoffs)))
    return _union_kept_and_added(
        retained_df, get_added_rows(increments, cutoffs).drop(VERSION)
    )


def _union_kept_and_added(retained_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Union retained and added rows. ``_run`` is non-null on the rows still to be booked."""
    booking_columns = {
        "_run": col("batch_date"),
        "_span": span_seconds(col("spantime")),
        "last_span_type": lit(None).cast("int"),
        "prop_hours": lit(None).cast("string"),
    }
    return added_df.withColumns(booking_columns).unionByName(
        retained_df, allowMissingColumns=True
    )


def _add_previous_report(
    df: DataFrame, partition_keys: list[str], rules: BookingRules
) -> Timeline:
    return Timeline.of(df, partition_keys, REPORT_ORDER).previous(
        rules.tie_columns or ("spantype", "_span"),
        _last_type="spantype",
        _last_run="_run",
    )


def _get_last_span_type(carry_over: bool) -> Column:
    return (
        col("_last_type")
        if carry_over
        else expr("if(_last_run = _run, _last_type, NULL)")
    )


def _override_if_added(value: Column, fallback_column: str) -> Column:
    return when(col("_run").isNotNull(), value).otherwise(col(fallback_column))


def _seconds(carry_over: bool) -> Column:
    return _override_if_added(
        compute_booked_seconds(_get_last_span_type(carry_over), col("_span")),
        "_seconds",
    )


def _book_hours(
    df: DataFrame, partition_keys: list[str], rules: BookingRules
) -> DataFrame:
    timeline = _add_previous_report(df, partition_keys, rules)
    sum_tiebreakers = (
        "spantype",
        "_seconds",
        *(name for name in _FINAL_TIEBREAKERS if name in df.columns),
    )
    if rules.tie_columns:
        timeline = timeline.tie_breaker("_tie", rules.tie_columns)
        sum_tiebreakers = ("_tie",)
    last_span_type = _get_last_span_type(rules.carry_over)
    return (
        timeline.with_columns(
            last_span_type=_override_if_added(last_span_type, "last_span_type"),
            prop_hours=_override_if_added(
                format_booked_span(last_span_type), "prop_hours"
            ),
            _seconds=_seconds(rules.carry_over),
        )
        .running_sum(sum_tiebreakers, _total=col("_seconds"))
        .with_columns(
            hours=to_hours(col("_seconds")), cumulative_hours=_compute_total_hours()
        )
        .rows()
    )
