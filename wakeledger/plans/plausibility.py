"""Data quality checks for input that parses correctly but is implausible."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from wakeledger.functions.numbers import exceeds, is_finite
from wakeledger.operators.ranking import compute_exact_median
from wakeledger.operators.skew import lookup_join
from wakeledger.sources.scratch import materialize

# Upper bound in degrees Celsius; higher readings are assumed to be in Fahrenheit.
MAX_SEA_TEMPERATURE = 40

# An engine output above this is assumed to be in kilowatts rather than a percentage.
MAX_ENGINE_LOAD = 110

# Cylinder oil is fed at about 1 g/kWh, so a rate above this indicates a misplaced decimal point.
MAX_FEED_RATE = 5

# Oil rates have no common scale, so the threshold is relative. A rate above this multiple of the
# median for the same vessel, machine and activity indicates a misplaced decimal point.
TENFOLD_RATIO = 7
_OIL_PEER_KEY = ["imono", "machine_id", "span_name"]


def find_suspect_readings(
    reports: DataFrame,
    engine_info: DataFrame,
    feed_rate: DataFrame,
    consumption: DataFrame,
) -> DataFrame:
    """Return the count and range of implausible readings by vessel, source table and ``issue``."""
    kilowatt_outputs_df = engine_info.filter(
        exceeds("aveoutput", MAX_ENGINE_LOAD)
    ).join(reports, "eventid")
    temperature_column = "seawater_temperature"
    rate_column = "oil_consumption_rate"
    issue_dfs = (
        _unpivot_issues(
            "engine_info", kilowatt_outputs_df, output_in_kilowatts=col("aveoutput")
        ),
        _unpivot_issues(
            "feed_rate",
            feed_rate,
            feed_rate_not_positive=when(col("qa") <= 0, col("qa")),
            feed_rate_tenfold=_value_if_above("qa", MAX_FEED_RATE),
        ),
        _unpivot_issues(
            "consumption",
            _find_peer_outliers(consumption, rate_column),
            oil_rate_tenfold=col(rate_column),
        ),
        _unpivot_issues(
            "consumption",
            consumption,
            output_in_kilowatts=_value_if_above("ave_output", MAX_ENGINE_LOAD),
            temperature_in_fahrenheit=_value_if_above(
                temperature_column, MAX_SEA_TEMPERATURE
            ),
            oil_rate_negative=when(col(rate_column) < 0, col(rate_column)),
        ),
    )
    return (
        reduce(DataFrame.union, issue_dfs)
        .groupBy("imono", "source_name", "issue")
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def find_marker_faults(markers: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Find batches with a missing or duplicate marker, a marker but no rows, or a null date.

    ``feeds`` maps each feed name to its table. A batch without a marker never triggers a run.
    """
    feed_markers_df = markers.filter(col("feed").isin(*feeds)).selectExpr(
        "feed", "batch_date", "true AS marker"
    )
    feed_dfs = (
        feeds[feed].select(lit(feed), "batch_date", lit(False)) for feed in feeds
    )
    issue_sql = """CASE
        WHEN batch_date IS NULL THEN 'no_date'
        WHEN markers = 0 THEN 'no_marker'
        WHEN row_count = 0 THEN 'no_rows'
        WHEN markers > 1 THEN 'repeated'
    END"""
    return (
        reduce(DataFrame.union, feed_dfs, feed_markers_df)
        .groupBy("feed", "batch_date")
        .agg(
            expr("count_if(marker) AS markers"),
            expr("count_if(NOT marker) AS row_count"),
        )
        .withColumn("issue", expr(issue_sql))
        .filter("issue IS NOT NULL")
    )


def _find_peer_outliers(consumption: DataFrame, rate_column: str) -> DataFrame:
    """Return the rows whose rate exceeds `TENFOLD_RATIO` times their peer group's median.

    Idle rows are excluded; otherwise every use of a mostly idle machine would be flagged.
    """
    active_df = consumption.filter(is_finite(rate_column) & (col(rate_column) > 0))
    medians_df = materialize(
        compute_exact_median(active_df, _OIL_PEER_KEY, rate_column, "event_id")
    )
    joined_df = lookup_join(active_df, medians_df, _OIL_PEER_KEY, "inner")
    return joined_df.filter(col(rate_column) > TENFOLD_RATIO * col("median"))


def _value_if_above(column: str, threshold: float) -> Column:
    return when(exceeds(column, threshold), col(column))


def _unpivot_issues(source_name: str, df: DataFrame, **issues: Column) -> DataFrame:
    """Unpivot to one row per reading and issue.

    Each expression in ``issues`` must return the value if it is suspect and null otherwise.
    """
    flagged_df = df.select(
        "imono", *(value.alias(issue) for issue, value in issues.items())
    )
    return (
        flagged_df.dropna(how="all", subset=list(issues))
        .unpivot("imono", list(issues), "issue", "value")
        .filter("value IS NOT NULL")
        .withColumn("source_name", lit(source_name))
    )
