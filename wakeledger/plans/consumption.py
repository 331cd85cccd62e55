"""Validating, typing and merging the daily oil-consumption feed."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    struct,
    when,
)

from wakeledger.functions.numbers import FLAG_TEXT, nan_to_null
from wakeledger.functions.text import empty_to_null, first_word
from wakeledger.functions.times import DATE_TEXT, INSTANT_TEXT
from wakeledger.schemas import (
    CONSUMPTION,
    DOUBLE,
    GENERATOR_FLAGS,
    LINE_KEY,
    TEXT,
    quote_column_names,
)

# The span_name value this feed uses for a vessel under propulsion.
PROPELLING_SPAN = "Propelling"

# A row is valid if these IDs are non-null and no TEXT_FORMATS column holds an unparseable value.
REQUIRED_IDS = ("voyage_id", "vessel_id", "machine_id")
TEXT_FORMATS = {
    "event_datetime": INSTANT_TEXT,
    "span_time": INSTANT_TEXT,
    "event_date": DATE_TEXT,
    **dict.fromkeys(GENERATOR_FLAGS, FLAG_TEXT),
}

HAS_LINE_KEY = "event_id IS NOT NULL AND machine_id IS NOT NULL"


def get_valid_rows(consumption: DataFrame) -> DataFrame:
    """Return the rows that pass validation, cast to their types and with ``span_time3`` added.

    Empty strings and NaN become null, nothing is trimmed, and undeclared columns pass through.
    """
    null_normalizers = {TEXT: empty_to_null, DOUBLE: nan_to_null}
    input_columns = consumption.columns
    typed_columns = {
        field.name: null_normalizers[field.dataType](field.name)
        for field in CONSUMPTION
        if field.dataType in null_normalizers and field.name in input_columns
    }
    typed_columns |= {
        name: fmt.convert(col(name)) for name, fmt in TEXT_FORMATS.items()
    }
    if "span_time2" in input_columns:
        typed_columns["span_time3"] = first_word(typed_columns["span_time2"])
    valid_df = consumption.filter(is_valid()).withColumns(typed_columns)
    return valid_df.select(
        quote_column_names(
            sorted(valid_df.columns, key=lambda name: name == "batch_date")
        )
    )


def get_invalid_rows(consumption: DataFrame) -> DataFrame:
    """Return the raw rows that `get_valid_rows` rejects, listing each failure in ``bad_columns``."""
    failed_columns = (
        when(failed, name) for name, failed in _build_failure_conditions().items()
    )
    return consumption.filter(~is_valid()).withColumn(
        "bad_columns", concat_ws(",", *failed_columns)
    )


def is_valid() -> Column:
    """Return whether a raw row passes validation. The result is never null."""
    return ~reduce(or_, _build_failure_conditions().values())


def get_dated_rows(consumption: DataFrame) -> DataFrame:
    """Return the rows with a vessel and a parseable ``event_date``, cast to a date.

    No other validation is applied.
    """
    raw_date = col("event_date")
    dated_df = consumption.filter(
        col("imono").isNotNull() & DATE_TEXT.accepts(raw_date)
    )
    return dated_df.withColumn("event_date", DATE_TEXT.convert(raw_date))


def count_generators_in_use() -> Column:
    """Count the running diesel generators from the typed flag columns."""
    return expr(" + ".join(f"coalesce({flag}, 0)" for flag in GENERATOR_FLAGS))


def is_propelling_span() -> Column:
    """Return whether a row's span was spent propelling; false if ``span_name`` is null."""
    return col("span_name").eqNullSafe(PROPELLING_SPAN)


def tonnes(rate: Column, minutes: Column) -> Column:
    """Compute the tonnes of oil consumed over a span from a rate in tonnes per day."""
    return rate * (minutes / 60) / 24


def merge_lines(stored: DataFrame | None, consumption: DataFrame) -> DataFrame:
    """Upsert batches into ``stored``, a previous result of this function, with one row per line key.

    The latest batch takes precedence, with ties broken by highest rate and then vessel number.
    Each line tracks its batch dates, so the merge is idempotent and independent of batch order.
    """
    lines_df = consumption.filter(HAS_LINE_KEY).select(
        *LINE_KEY,
        "imono",
        nan_to_null("oil_consumption_rate").alias("oil_consumption_rate"),
        col("batch_date").alias("last_batch"),
        "batch_date",
    )
    if stored is not None:
        existing_df = stored.withColumn("batch_date", explode("batch_dates"))
        lines_df = lines_df.union(existing_df.select(lines_df.columns))
    return (
        lines_df.groupBy(*LINE_KEY)
        .agg(
            F.max(struct("last_batch", "oil_consumption_rate", "imono")).alias(
                "winner"
            ),
            collect_set("batch_date").alias("batch_dates"),
        )
        .selectExpr(
            *LINE_KEY,
            "winner.imono",
            "winner.oil_consumption_rate",
            "array_min(batch_dates) AS first_batch",
            "winner.last_batch",
            "bigint(size(batch_dates)) AS deliveries",
            "sort_array(batch_dates) AS batch_dates",
        )
    )


def _build_failure_conditions() -> dict[str, Column]:
    """Map each validated column to the condition under which it fails validation."""
    null_checks = {name: col(name).isNull() for name in REQUIRED_IDS}
    return null_checks | {
        name: fmt.rejects(col(name)) for name, fmt in TEXT_FORMATS.items()
    }
