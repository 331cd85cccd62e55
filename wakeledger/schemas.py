"""Declared schemas of the input tables, and of the outputs that can be read back from CSV."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
INSTANT = TimestampType()


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or a column has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so they are safe to select. Undeclared names may contain dots."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


NOON_REPORTS_SCHEMA = build_schema(
    eventid=BIGINT,
    imono=BIGINT,
    eventtype=TEXT,
    reporttime=LOCAL_TIME,
    spantime=LOCAL_TIME,
    spantype=INT,
    entered_at=LOCAL_TIME,
)
ENGINE_INFO_SCHEMA = build_schema(eventid=BIGINT, aveoutput=DOUBLE)
FEED_RATE_SCHEMA = build_schema(imono=BIGINT, reporttime=LOCAL_TIME, qa=DOUBLE)
VESSEL_INFO = build_schema(
    imono=BIGINT,
    vesselname=TEXT,
    deldate=DATE,
    metype=TEXT,
    typeofvessel=TEXT,
    charterer=TEXT,
    shipyard=TEXT,
    shipmanagement=TEXT,
    mename=TEXT,
    ownership=TEXT,
)
ITEM_MASTER = build_schema(itemno=TEXT, itemvalue=TEXT, title=TEXT)

INCREMENT = build_schema(
    imono=BIGINT,
    vesselname=TEXT,
    vessel_kind=TEXT,
    shipyard=TEXT,
    ownership=TEXT,
    charterer=TEXT,
    delivery_date=DATE,
    ship_management=TEXT,
    me_name=TEXT,
    me_type=TEXT,
    reporttime=LOCAL_TIME,
    spantime=LOCAL_TIME,
    spantype=INT,
    eventid=BIGINT,
    aveoutput=DOUBLE,
    feed_rate=DOUBLE,
)
FULL_HOURS_HISTORY = extend_schema(
    INCREMENT,
    last_span_type=INT,
    prop_hours=TEXT,
    hours=DOUBLE,
    cumulative_hours=DOUBLE,
)
REPORT_INCREMENTS = build_schema(
    eventid=BIGINT,
    imono=BIGINT,
    reporttime=TEXT,
    spantime=TEXT,
    spantype=INT,
    batch_date=DATE,
)
HOURS_HISTORY = build_schema(
    eventid=BIGINT,
    imono=BIGINT,
    vesselname=TEXT,
    reporttime=TEXT,
    spantype=INT,
    aveoutput=DOUBLE,
    feedrate=DOUBLE,
    prophours=TEXT,
)

# Consumption feed fields: (column name, header in the source files, data type).
CONSUMPTION_FIELDS = (
    ("event_id", "EventID", TEXT),
    ("voyage_id", "VoyageID", BIGINT),
    ("voyage_no", "VoyageNo", TEXT),
    ("vessel_id", "VesselID", BIGINT),
    ("vessel_name", "VesselName", TEXT),
    ("imono", "IMONo", BIGINT),
    ("division", "Division", TEXT),
    ("event_datetime", "EventDateTime", TEXT),
    ("event_date", "Event Date", TEXT),
    ("event_name", "EventName", TEXT),
    ("span_name", "SpanName", TEXT),
    ("span_time", "SpanTime", TEXT),
    ("span_time2", "SpanTime2", TEXT),
    ("is_wind_direction_na", "IsWindDirectionNA", TEXT),
    ("is_swell_direction_na", "IsSwellDirectionNA", TEXT),
    ("seawater_temperature", "SeawaterTemperature", DOUBLE),
    ("is_dg1_used", "IsDG1Used", TEXT),
    ("is_dg2_used", "IsDG2Used", TEXT),
    ("is_dg3_used", "IsDG3Used", TEXT),
    ("is_dg4_used", "IsDG4Used", TEXT),
    ("is_dg5_used", "IsDG5Used", TEXT),
    ("is_dg6_used", "IsDG6Used", TEXT),
    ("ave_output", "AveOutput", DOUBLE),
    ("machine_id", "MachineID", BIGINT),
    ("machine_name", "machine_name", TEXT),
    ("oil_name", "oil_name", TEXT),
    ("oil_consumption_rate", "OilConsumptionRate", DOUBLE),
    ("remarks", "Remarks", TEXT),
)
CONSUMPTION = build_schema(
    **{name: dtype for name, _, dtype in CONSUMPTION_FIELDS}, batch_date=DATE
)
GENERATOR_FLAGS = tuple(f"is_dg{number}_used" for number in range(1, 7))

# Deduplication key: a resent line replaces the earlier one. Matching on oil_name is null-safe.
LINE_KEY = ("event_id", "machine_id", "oil_name")

CSV_TEXTS = build_schema(file_name=TEXT, csv_text=TEXT)
CSV_RECORDS = build_schema(
    file_name=TEXT,
    record_no=BIGINT,
    record=TEXT,
    reason=TEXT,
    source_name=TEXT,
    batch_date=DATE,
)
ROSTER = build_schema(imono=BIGINT, vessel_name=TEXT, division=TEXT, batch_date=DATE)
ACTIVE_VOYAGES = build_schema(
    voyage_id=BIGINT,
    voyage_no=TEXT,
    voyage_status=TEXT,
    vessel_name=TEXT,
    batch_date=DATE,
)
RUN_MARKERS = build_schema(
    marker_id=BIGINT, feed=TEXT, batch_date=DATE, arrived_at=LOCAL_TIME
)

LEDGER = build_schema(
    batch_date=DATE,
    imono=BIGINT,
    vessel_name=TEXT,
    division=TEXT,
    reported_name=TEXT,
    event_date=DATE,
    machine_count=BIGINT,
    report_status=TEXT,
)
BOILER_HISTORY = build_schema(
    **{name: dtype for name, _, dtype in CONSUMPTION_FIELDS}
    | {"event_datetime": INSTANT, "event_date": DATE, "span_time": INSTANT}
    | dict.fromkeys(GENERATOR_FLAGS, INT),
    span_time3=TEXT,
    batch_date=DATE,
)

TABLES = {
    "noon_reports": NOON_REPORTS_SCHEMA,
    "engine_info": ENGINE_INFO_SCHEMA,
    "feed_rate": FEED_RATE_SCHEMA,
    "vessel_info": VESSEL_INFO,
    "item_master": ITEM_MASTER,
    "report_increments": REPORT_INCREMENTS,
    "hours_history": HOURS_HISTORY,
    "consumption": CONSUMPTION,
    "roster": ROSTER,
    "active_voyages": ACTIVE_VOYAGES,
    "run_markers": RUN_MARKERS,
    "consumption_files": CSV_TEXTS,
    "roster_files": CSV_TEXTS,
    "voyage_files": CSV_TEXTS,
    "boiler_history_files": CSV_TEXTS,
    "hours_history_files": CSV_TEXTS,
}


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in TABLES[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df


def check_schemas(tables: Mapping[str, DataFrame]) -> None:
    """Run `check_schema` on each DataFrame in a mapping keyed by table name."""
    for table, df in tables.items():
        check_schema(df, table)
