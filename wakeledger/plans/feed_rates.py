"""Cylinder-oil feed rates: by vessel, by engine type, over time and against engine load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    expr,
    floor,
    grouping_id,
    least,
    lit,
    make_dt_interval,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from wakeledger.functions.durations import SECONDS_PER_HOUR, to_hours
from wakeledger.functions.numbers import band, finite_or_null, is_finite, weighted_mean
from wakeledger.functions.text import empty_to_null
from wakeledger.functions.times import month_start
from wakeledger.operators.ranking import compute_exact_median, get_top_n_per_group
from wakeledger.operators.skew import lookup_join
from wakeledger.operators.timeline import Timeline
from wakeledger.plans.hours import book_reports, compute_cumulative_seconds
from wakeledger.plans.reports import (
    FEED_KEY,
    REPORT_ORDER,
    get_max_engine_outputs,
    compute_mean_feed_rates,
    filter_with_vessel_and_time,
    filter_by_event_type,
)
from wakeledger.plans.vessels import decode_vessels, engine_types
from wakeledger.sources.inputs import ReportDatabase
from wakeledger.sources.scratch import materialize

OUTPUT_BAND_WIDTH = 10
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
MAX_BROADCAST_BANDS = 500_000


def nearest_readings(
    reports: DataFrame, feed_rate: DataFrame, tolerance_minutes: int = 30
) -> DataFrame:
    """Match each report to its vessel's nearest reading in time, preferring the earlier on a tie.

    Reports and readings are unioned into one timeline, so each report only checks the previous
    and next reading. This avoids a range join, which would explode on dense readings.
    """
    readings_df = (
        filter_with_vessel_and_time(feed_rate.filter(is_finite("qa")))
        .groupBy(FEED_KEY)
        .agg(struct("reporttime", F.min("qa").alias("qa")).alias("reading"))
    )
    combined_df = reports.select("eventid", *FEED_KEY).unionByName(
        readings_df, allowMissingColumns=True
    )
    tolerance = make_dt_interval(mins=lit(tolerance_minutes))
    candidates = []
    for direction in ("before", "after"):
        distance = F.abs(col(f"{direction}.reporttime") - col("reporttime"))
        candidate = struct(
            distance.alias("distance"), f"{direction}.reporttime", f"{direction}.qa"
        )
        candidates.append(when(distance <= tolerance, candidate))
    return (
        Timeline.of(combined_df, ["imono"], REPORT_ORDER)
        .extremes(col("reading"), greatest_so_far="before", least_to_come="after")
        .with_columns(nearest=least(*candidates))
        .rows()
        .filter("reading IS NULL")
        .selectExpr(
            "eventid",
            *FEED_KEY,
            "nearest.reporttime AS feed_time",
            "nearest.qa AS feed_rate",
            """CASE
                WHEN nearest IS NULL THEN 'none'
                WHEN nearest.reporttime = reporttime THEN 'exact'
                ELSE 'near'
            END AS match_type""",
        )
    )


def aggregate_by_running_hours(
    database: ReportDatabase, band_hours: int = 250
) -> DataFrame:
    """Compute the hours-weighted feed rate by engine type, cumulative hours and engine load."""
    reports = filter_by_event_type(database.noon_reports)
    hours = to_hours(col("seconds"))
    hours_band = expr(f"total_seconds DIV {band_hours * SECONDS_PER_HOUR}") * band_hours
    propelling_df = compute_cumulative_seconds(reports).filter("seconds > 0")
    vessel_stats_df = (
        lookup_join(
            propelling_df,
            compute_mean_feed_rates(database.feed_rate),
            FEED_KEY,
            "inner",
            reports,
        )
        .join(get_max_engine_outputs(database.engine_info), "eventid", "left")
        .groupBy(
            "imono",
            hours_band.alias("hours_band"),
            band("output", OUTPUT_BAND_WIDTH).alias("output_band"),
        )
        .agg(
            count("*").alias("reports"),
            F.sum("seconds").alias("seconds"),
            weighted_mean("rate", hours).alias("rate"),
        )
    )
    return (
        lookup_join(
            vessel_stats_df,
            engine_types(database.vessel_info),
            ["imono"],
            skewed_like=reports,
        )
        .groupBy("me_type", "hours_band", "output_band")
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("vessels"),
            to_hours(F.sum("seconds")).alias("hours"),
            weighted_mean("rate", hours).alias("mean_feed_rate"),
        )
    )


def compute_fleet_rollup(database: ReportDatabase) -> DataFrame:
    """Roll up the unbounded extract by ownership, vessel kind and manager, with subtotals.

    The extract itself is never built. Readings are pre-aggregated per report and reports per
    vessel, and the fan-out that duplicate join keys would cause is applied as weights.
    """

    def aggregate_readings(
        df: DataFrame, keys: list[str], column: str, alias: str
    ) -> DataFrame:
        value = finite_or_null(column)
        aggregates = (
            count("*").alias("rows"),
            count(value).alias("n"),
            F.sum(value).alias("sum"),
        )
        return df.groupBy(keys).agg(struct(*aggregates).alias(alias))

    reports = filter_by_event_type(database.noon_reports).select("eventid", *FEED_KEY)
    vessel_stats_df = (
        lookup_join(
            reports,
            aggregate_readings(database.feed_rate, FEED_KEY, "qa", "feed"),
            FEED_KEY,
        )
        .join(
            aggregate_readings(
                database.engine_info, ["eventid"], "aveoutput", "engine"
            ),
            "eventid",
            "left",
        )
        .groupBy("imono")
        .agg(
            expr("count(*) AS reports"),
            expr("sum(coalesce(engine.rows, 1) * coalesce(feed.rows, 1)) AS row_count"),
            expr("sum(feed.sum * coalesce(engine.rows, 1)) AS feed_sum"),
            expr("sum(feed.n * coalesce(engine.rows, 1)) AS feed_n"),
            expr("sum(engine.sum * coalesce(feed.rows, 1)) AS output_sum"),
            expr("sum(engine.n * coalesce(feed.rows, 1)) AS output_n"),
        )
    )
    levels = ["ownership", "vessel_kind", "ship_management"]
    weighted_columns = ["row_count", "feed_sum", "feed_n", "output_sum", "output_n"]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    vessels_df = decode_vessels(database.vessel_info, database.item_master)
    dimensions_df = vessels_df.select(
        "imono", *(empty_to_null(level).alias(level) for level in levels)
    )
    return (
        vessel_stats_df.join(dimensions_df, "imono", "left")
        .groupingSets(
            [["imono", *levels[:n]] for n in range(len(levels) + 1)], "imono", *levels
        )
        .agg(
            depth,
            F.max("reports").alias("reports"),
            *(F.sum(c).alias(c) for c in weighted_columns),
        )
        .groupBy("depth", *levels)
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(reports) AS reports"),
            expr("count(imono) AS vessels"),
            expr("try_divide(sum(feed_sum), sum(feed_n)) AS mean_feed_rate"),
            expr("try_divide(sum(output_sum), sum(output_n)) AS mean_output"),
        )
    )


def compare_trailing_weeks(feed_rate: DataFrame) -> DataFrame:
    """Compare each vessel's daily feed rate with its trailing seven days and the seven before."""
    daily_df = (
        filter_with_vessel_and_time(feed_rate.filter(is_finite("qa")))
        .select(*FEED_KEY, "qa")
        .distinct()
        .groupBy("imono", col("reporttime").cast("date").alias("reading_date"))
        .agg(count("*").alias("readings"), F.sum("qa").alias("total"))
    )
    vessel_window = Window.partitionBy("imono").orderBy(unix_date("reading_date"))
    current_week = vessel_window.rangeBetween(-6, 0)
    previous_week = vessel_window.rangeBetween(-13, -7)
    rate_sum = F.sum("total")
    reading_count = F.sum("readings")
    return daily_df.withColumns(
        {
            "day_mean": expr("total / readings"),
            "week_readings": reading_count.over(current_week),
            "week_mean": rate_sum.over(current_week) / reading_count.over(current_week),
            "previous_week_mean": rate_sum.over(previous_week)
            / reading_count.over(previous_week),
        }
    ).drop("total")


def rank_over_lubricated_vessels(
    reports: DataFrame, feed_rate: DataFrame, vessel_info: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` vessels by hours-weighted feed rate for each engine type."""
    propelling_df = (
        book_reports(filter_with_vessel_and_time(reports)).rows().filter("seconds > 0")
    )
    vessel_stats_df = materialize(
        lookup_join(
            propelling_df,
            compute_mean_feed_rates(feed_rate),
            FEED_KEY,
            "inner",
            skewed_like=reports,
        )
        .groupBy("imono")
        .agg(
            to_hours(F.sum("seconds")).alias("hours"),
            weighted_mean("rate", to_hours(col("seconds"))).alias("mean_feed_rate"),
        )
        .join(engine_types(vessel_info).filter("me_type IS NOT NULL"), "imono")
    )
    rank_order = [F.round("mean_feed_rate", 9).desc(), "imono"]
    return (
        get_top_n_per_group(vessel_stats_df, ["me_type"], rank_order, top_n)
        .join(
            compute_exact_median(
                vessel_stats_df, ["me_type"], "mean_feed_rate", "imono"
            ),
            "me_type",
        )
        .selectExpr(
            "me_type",
            "rank_no",
            "imono",
            "hours",
            "mean_feed_rate",
            "median AS peer_median",
        )
    )


def compute_monthly_percentiles(
    feed_rate: DataFrame, vessel_info: DataFrame
) -> DataFrame:
    """Approximate `QUANTILES` by engine type and month with mergeable sketches (0.1% rank error)."""
    readings_df = feed_rate.filter(is_finite("qa") & col("reporttime").isNotNull())
    approx_quantiles = percentile_approx("qa", list(QUANTILES.values()), 1000)
    return (
        lookup_join(readings_df, engine_types(vessel_info), ["imono"])
        .groupBy("me_type", month_start("reporttime"))
        .agg(count("*").alias("readings"), approx_quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def fit_vessel_effects(
    reports: DataFrame,
    engine_info: DataFrame,
    feed_rate: DataFrame,
    iterations: int = 10,
) -> DataFrame:
    """Estimate each vessel's feed rate adjusted for the fleet-wide effect of engine load.

    Vessel and load effects are fitted alternately (backfitting). Both are means, so the iterations
    only need a count and a sum per vessel and load band rather than the individual reports.
    """
    band_stats_df = materialize(
        lookup_join(reports, compute_mean_feed_rates(feed_rate), FEED_KEY, "inner")
        .join(get_max_engine_outputs(engine_info), "eventid")
        .groupBy("imono", floor(col("output") / OUTPUT_BAND_WIDTH).alias("band"))
        .agg(count("*").alias("n"), F.sum("rate").alias("total"))
    )
    can_broadcast = (
        band_stats_df.select("band").distinct().count() <= MAX_BROADCAST_BANDS
    )
    partitioned_df = band_stats_df.repartition("imono")
    fitted_df = partitioned_df.withColumn("effect", lit(0.0))
    vessel_effect_sql = "sum(total - n * effect) OVER (PARTITION BY imono) / sum(n) OVER (PARTITION BY imono)"
    for _ in range(iterations - 1):
        load_effects_df = (
            fitted_df.withColumn("level", expr(vessel_effect_sql))
            .groupBy("band")
            .agg(expr("sum(total - n * level) / sum(n) AS effect"))
        )
        if can_broadcast:
            fitted_df = partitioned_df.join(broadcast(load_effects_df), "band")
        else:
            fitted_df = lookup_join(
                band_stats_df, materialize(load_effects_df), ["band"], "inner"
            )
    return fitted_df.groupBy("imono").agg(
        expr("sum(n) AS reports"),
        expr("sum(total) / sum(n) AS mean_feed_rate"),
        expr("sum(total - n * effect) / sum(n) AS adjusted_feed_rate"),
    )
